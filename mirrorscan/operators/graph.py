"""Connected components of an edge table, as iterated joins and aggregates.

Each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label. Labels only decrease and stay
inside the component, so the rounds end, with every node labelled by the
smallest node id of its component; pointer jumping keeps the number of rounds
near the logarithm of the component diameter. Every round is checkpointed to
the shared folder, so lineage stays short and a lost executor recomputes one
round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorscan.sources.store import work_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node; component is the smallest id reachable.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either direction).
    """
    work_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("id").distinct().select("id", F.col("id").alias("label")).checkpoint(eager=True)
    moved = True
    while moved:
        offered = (both.join(labels.select(F.col("id").alias("src"), F.col("label").alias("offer")), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("offer").alias("offer")))
        stepped = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        via = labels.select(F.col("id").alias("label"), F.col("label").alias("via"))
        labels = stepped.join(via, "label", "left").select("id", "old", F.least("label", "via").alias("label"))
        labels = labels.checkpoint(eager=True)
        moved = not labels.filter(F.col("label") != F.col("old")).isEmpty()
        labels = labels.select("id", "label")
    return labels.withColumnRenamed("label", "component")
