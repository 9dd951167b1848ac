"""Mix sources to target weights by temperature, as a training order made of blocks.

A source's weight is its share of all tokens to the power of an exponent: 1 keeps the shares, 0 makes sources
equal. The exponent is found by repeated section, each pass over the sources' totals narrowing the bracket
sixteenfold, so that the weights reach a target entropy, or that no source is repeated more often than allowed.

The weights become a budget of tokens for each source. Its documents are dealt into blocks; every epoch goes
through the blocks in another random order, and the source's last epoch ends when its budget is spent. Sums
are kept per block, so only the documents of one block, and the blocks of one source, ever meet in a task.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorscan.sources.store import work_root

BLOCK_ROWS = 1000
SECTIONS, PASSES = 16, 5


def word_tokens(text: Column) -> Column:
    """Words of a text, and one for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def exponent(totals: DataFrame, budget: float | None, max_repeats: float | None, entropy: float | None) -> tuple:
    """(exponent, scale): a source of share x is gone through ``scale * x ** (exponent - 1)`` times.

    ``totals`` has ``share``, a positive number for each source; ``budget`` is in multiples of all tokens. Of the
    exponents from 0 to 1, the lowest that keeps to the limit on repeats is taken, or the highest that reaches
    the entropy (in nats); 1 if none keeps to the limit, 0 if none reaches the entropy.
    """
    def measured(points: list[float]) -> list:
        a, x = F.col("a"), F.col("share")
        power, times = F.pow(x, a), F.pow(x, a - 1)
        found = (totals.withColumn("a", F.explode(F.array(*map(F.lit, points)))).groupBy("a")
                 .agg(F.sum(power).alias("z"), F.sum(power * a * F.log(x)).alias("e"),
                      F.min(times).alias("least"), F.max(times).alias("most")).orderBy("a").collect())
        return [(r.a, budget / r.z if budget else 1 / r.least, r.most, log(r.z) - r.e / r.z) for r in found]

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / SECTIONS
        rows = measured(sorted({low + step * k for k in range(SECTIONS + 1)}))
        if not rows:
            return 1.0, 1.0
        if entropy is not None:
            good = [r for r in rows if r[3] >= entropy - 1e-9]
            best = good[-1] if good else rows[0]
            low, high = best[0], min(high, best[0] + step)
        else:
            good = [r for r in rows if max_repeats is None or r[1] * r[2] <= max_repeats + 1e-9]
            best = good[0] if good else rows[-1]
            low, high = max(low, best[0] - step), best[0]
    return best[0], best[1]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                budget: float | None = None, max_repeats: float | None = 4.0, entropy: float | None = None,
                step_tokens: int = 1 << 20, seed: int = 0) -> DataFrame:
    """The training order: one row for each time that a document is used.

    Columns: the id and the source, ``n_tokens``, ``epoch`` (from 0) and ``step``. Steps number runs of
    about ``step_tokens`` tokens, in which sources have their weights. ``budget`` is the number of tokens to
    train on as a multiple of all tokens; without it, the budget is the smallest that uses every document.
    Null is a source of its own. A source's last document is used if its first token is within the budget.
    """
    work_root(docs.sparkSession)
    named = F.when(F.col(source_col).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(source_col).cast("string")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), named.alias("name"),
                       word_tokens(F.col(text_col)).cast("long").alias("n_tokens")).checkpoint()
    totals = rows.groupBy("name").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    everything = totals.agg(F.sum("tokens")).first()[0] or 1
    totals = totals.withColumn("share", F.col("tokens") / everything).checkpoint()
    power, scale = exponent(totals, budget, max_repeats, entropy)
    planned = totals.select("name", "tokens", F.greatest(
        F.lit(1.0) if budget is None else F.lit(0.0), scale * F.pow("share", F.lit(power - 1))).alias("times"))
    used, n = totals.join(planned.select("name", "times"), "name").agg(
        F.sum(F.col("times") * F.col("tokens")), F.sum("n")).first()
    steps = max(1, round((used or 1) / step_tokens))

    # every source is dealt over the same number of blocks, so a block has at most about BLOCK_ROWS documents
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 + (n or 0) // BLOCK_ROWS)))
    before = Window.partitionBy("name", "block").orderBy(F.xxhash64(F.lit(seed + 1), F.col("id")), "id").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = dealt.withColumn("inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    earlier = Window.partitionBy("name", "epoch").orderBy(
        F.xxhash64(F.lit(seed), F.col("epoch"), F.col("block")), "block").rowsBetween(Window.unboundedPreceding, -1)
    last_epoch = F.greatest(F.lit(0), F.ceil(F.col("times") - 1e-9) - 1).cast("int")
    blocks = (dealt.groupBy("name", "block").agg(F.sum("n_tokens").alias("size")).join(planned, "name")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
              .withColumn("start", F.col("epoch") * F.col("tokens") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .withColumn("quota", F.col("times") * F.col("tokens"))
              .filter("start < quota").select("name", "block", "epoch", "start", "quota"))
    at = F.col("start") + F.col("inside")
    return (placed.join(blocks, ["name", "block"]).filter(at < F.col("quota") - 1e-6)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "n_tokens", "epoch",
                    F.floor(at / F.col("quota") * steps).alias("step")))
