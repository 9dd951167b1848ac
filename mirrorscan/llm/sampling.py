"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 5):
    """True for the fixed share of ids (one in ``folds``) that models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def bounded_sample(rows: DataFrame, id_col: str, label_col: str, rows_per_label: int,
                   weight_col: str | None = None) -> DataFrame:
    """About ``rows_per_label`` rows of each label, chosen by a hash of the id; all rows of a rarer label.

    The labels are counted without reading other columns, so the sample's size doesn't follow the table's.
    ``weight_col`` names a column to add: how many rows of its label each sampled row stands for.
    """
    counts = rows.groupBy(label_col).count().select(
        F.col(label_col), (F.lit(float(rows_per_label)) / F.col("count")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.join(F.broadcast(counts), label_col).filter(draw < F.col("_share"))
    if weight_col:
        chosen = chosen.withColumn(weight_col, 1 / F.least(F.lit(1.0), F.col("_share")))
    return chosen.drop("_share")
