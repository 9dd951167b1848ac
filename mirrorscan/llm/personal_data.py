"""Find and redact personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give spans that always count. Loose ones propose more, such as an address written with
"at" and "dot", or a card number with a wrong digit; these may overlap. Boosted trees judge the proposals by
format and context. They learn from proposals of the corpus itself, where those that a strict pattern confirms are
the positive ones; checks like the card's check digit are no features, so the trees weigh what the rest looks
like. The threshold is set on proposals held back from learning, for a wanted precision.

Everything is DataFrame expressions and Spark ML, so texts stay in the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorscan.llm.sampling import bounded_sample
from mirrorscan.sources.store import work_root

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats, and starts only where a run of such characters does, keep long runs linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|[\[({]at[\])}])\x20?[a-z0-9-]++"
              r"(?:\x20?(?:\.|[\[({]dot[\])}])\x20?[a-z0-9-]++)++"),
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\x20?[.,]\x20?[0-9]{1,3}+){3}(?![0-9.])",
    "card": r"(?<![0-9])(?<![0-9][\x20.-])[0-9](?:[\x20.-]?[0-9]){14,18}+(?![0-9])",
    "phone": r"(?<![0-9+])(?<![0-9][\x20().-])(?:\+|00|\()[0-9](?:[\x20().-]{0,2}[0-9]){7,14}+(?![0-9])",
}
# Texts without these have nothing for the patterns to find: every match of either pattern passes.
NEEDED = {"email": r"@|[\[({][aA][tT][\])}]", "ip": r"[0-9]\x20?[.,]\x20?[0-9]++\x20?[.,]\x20?[0-9]"} | dict.fromkeys(
    ("card", "phone"), r"[0-9][\x20().,0-9-]{5,}[0-9]")
# What stands for "@", "." and "+" in spans that are written otherwise than the strict patterns ask.
SPELLED = {r"(?i)\x20?[\[({]at[\])}]\x20?": "@", r"(?i)\x20?[\[({]dot[\])}]\x20?": ".", r"\x20?([@.])\x20?": "$1", "^00": "+"}
DISGUISED = r"(?i)[\[({](?:at|dot)[\])}]"
CONTEXT = 24
SPAN = "array<struct<kind:int,start:int,stop:int>>"
MATCHES = "array<struct<kind:int,start:int,stop:int,match:string,before:string,after:string>>"
CHUNK = 256
FEATURES = ["kind", "length", "digits", "letters", "dots", "dashes", "blanks", "brackets", "plus", "ats",
            "ends_word", "joins_word", "named", "lines"]


def _once(value: Column, use) -> Column:
    """``use(value)``, where the value is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_chunks(items: Column, first: Column, step, add) -> Column:
    """Fold ``items`` by ``step`` in chunks, so that long lists aren't copied once per item.

    ``first`` is what to begin with, and ``add(done, chunk)`` takes in the result of a chunk that began with ``done``.
    """
    def fold(all_items: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor(F.size(all_items) / CHUNK).cast("int"))
        return F.aggregate(chunks, first, lambda done, c: _once(step(done, F.slice(all_items, c * CHUNK + 1, CHUNK)), lambda x: add(done, x)))
    return _once(items, fold)


def _found(text: Column, patterns: dict[str, str], kind: int) -> Column:
    """All matches of a kind's pattern, with where they start and stop in code points, and the text between them and the next."""
    pattern, needed = patterns[KINDS[kind]], NEEDED[KINDS[kind]]
    none = f"cast(array() as {MATCHES})"

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        stop = start + F.length(pair["match"])
        return F.struct(stop.alias("at"), F.concat(done["out"], F.array(F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), pair["match"].alias("match"),
            F.right(pair["before"], F.lit(CONTEXT)).alias("before"), F.left(pair["after"], F.lit(CONTEXT)).alias("after")))).alias("out"))

    pairs = _once(F.split(text, pattern, -1), lambda gaps: F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m, i: F.struct(m.alias("match"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after"))))
    placed = _in_chunks(
        pairs, F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{MATCHES}>)").alias("out")),
        lambda done, part: F.aggregate(part, F.struct(done["at"].alias("at"), F.expr(none).alias("out")), place),
        lambda done, part: F.struct(part["at"].alias("at"), F.concat(done["out"], F.array(part["out"])).alias("out")))
    return F.when(text.rlike(needed), F.flatten(placed["out"])).otherwise(F.expr(none))


def _luhn(digits: Column) -> Column:
    def doubled(d: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(match, r"\."), lambda part: F.right(part, F.lit(4)).cast("int") <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, ordered by kind and start."""
    def of_kind(k: int, kind: str) -> Column:
        return F.transform(F.filter(_found(text, STRICT, k), lambda m: _valid(kind, m["match"])),
                           lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return F.concat(*(of_kind(k, kind) for k, kind in enumerate(KINDS))).cast(SPAN)


def proposals(text: Column) -> Column:
    """Spans of the loose patterns with their text and what stands between them and others of their kind."""
    return F.concat(*(_found(text, LOOSE, k) for k in range(len(KINDS))))


def _compared(found: DataFrame) -> DataFrame:
    """One row per proposal: whether it overlaps a strict span (``taken``), and one of its own kind (``confirmed``).

    Both kinds of spans of a text are put in order, proposals by their stop and strict spans by their start. A strict span
    overlaps a proposal if it comes earlier in this order and stops after the proposal's start.
    """
    loose = found.select("key", F.explode("loose").alias("p")).select("key", F.col("p.stop").alias("at"), F.lit(False).alias("strict"), "p")
    strict = found.select("key", F.explode("base").alias("b")).select(
        "key", F.col("b.start").alias("at"), F.lit(True).alias("strict"),
        F.struct("b.kind", "b.start", "b.stop", *(F.lit(None).cast("string").alias(c) for c in ("match", "before", "after"))).alias("p"))
    so_far = Window.partitionBy("key").orderBy("at", "strict").rowsBetween(Window.unboundedPreceding, 0)
    last = [F.max(F.when(F.col("strict") & (F.col("p.kind") == k), F.col("p.stop"))).over(so_far) for k in range(len(KINDS))]
    rows = loose.union(strict).withColumn("last", F.array(*last)).filter("not strict")
    return rows.select("key", "p.*", F.coalesce(F.get("last", F.col("p.kind")) > F.col("p.start"), F.lit(False)).alias("confirmed"),
                       F.coalesce(F.array_max("last") > F.col("p.start"), F.lit(False)).alias("taken"))


def _featured(rows: DataFrame) -> DataFrame:
    """Adds ``FEATURES``; those of the match are taken from its usual spelling, so a disguised span looks like a plain one."""
    usual = F.col("match")
    for pattern, sign in SPELLED.items():
        usual = F.regexp_replace(usual, pattern, sign)
    rows = rows.withColumn("usual", usual)

    def count(pattern: str) -> Column:
        return F.regexp_count("usual", F.lit(pattern)).cast("double")
    return rows.withColumns({
        "length": F.length("usual").cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "dots": count(r"\."), "dashes": count("-"), "blanks": count(r"\x20"), "brackets": count(r"[()\[\]{}]"),
        "plus": count(r"\+"), "ats": count("@"),
        "ends_word": F.col("after").rlike(r"^(?:$|[\s.,;!?])").cast("double"),
        "joins_word": F.col("before").rlike(r"[\p{L}\p{N}_=\"'/-]$").cast("double"),
        "named": F.col("before").rlike(r"(?i)(?:mail|contact|write|tel|phone|call|mobile|card|visa|pay|ip|host|server)\W").cast("double"),
        "lines": F.col("before").rlike(r"[\n|]\s*$").cast("double")})


def fit_judge(rows: DataFrame, per_label: int = 4000, precision: float = 0.98) -> tuple[PipelineModel, float] | None:
    """Boosted trees for ``rows`` of proposals with ``confirmed``, and the threshold that gives the precision.

    About ``per_label`` proposals of each kind and label are learned from, weighted to stand for all. Addresses
    written with "at" or "dot" in brackets are no evidence: that no strict pattern confirms them says nothing about
    them. None if the sample holds one label only, or if no threshold reaches the precision on the fifth of all
    proposals that is held back.
    """
    rows = rows.filter(F.col("confirmed") | ~F.col("match").rlike(DISGUISED))
    rows = rows.withColumns({"label": F.col("confirmed").cast("int"), "id": F.xxhash64("key", "kind", "start")}).withColumn(
        "group", F.col("kind") * 2 + F.col("label"))
    held = F.pmod(F.xxhash64(F.lit("held"), F.col("id")), F.lit(5)) == 0
    sample = _featured(bounded_sample(rows.filter(~held), "id", "group", per_label, "weight")).select(
        "label", "weight", *FEATURES).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=1).fit(assembler.transform(sample))
    judge = PipelineModel([assembler, trees])
    steps = (judge.transform(_featured(rows.filter(held)))
             .groupBy(F.floor(vector_to_array("probability")[1] * 50).alias("step"))
             .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect())
    good = n = 0
    threshold = None
    for r in steps:
        good, n = good + r.good, n + r.n
        if good < precision * n:
            break
        threshold = r.step / 50
    return None if threshold is None else (judge, max(0.5, threshold))


def personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", precision: float = 0.98) -> DataFrame:
    """Per row: its id, a ``key`` of id and text, ``base`` spans and all ``spans``, each an array of (kind, start, stop).

    ``kind`` counts ``KINDS`` from 0; places are code points from 0, the stop exclusive. Base spans are those of the
    strict patterns. Null texts have no spans. Equal rows have equal spans.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .select("id", F.xxhash64("id", "text").alias("key"), strict_spans(text).alias("base"), proposals(text).alias("loose"))
             .checkpoint())
    rows = _compared(found).checkpoint()
    learned = fit_judge(rows, precision=precision)
    if learned is None:
        return found.select(F.col("id").alias(id_col), "key", "base", F.col("base").alias("spans"))
    judge, threshold = learned
    added = (judge.transform(_featured(rows.filter(~F.col("taken"))))
             .filter(vector_to_array("probability")[1] >= threshold)
             .groupBy("key").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("added")))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPAN))))
    return found.select("id", "key", "base").join(added, "key", "left").select(
        F.col("id").alias(id_col), "key", "base", every.alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; all columns and rows stay."""
    spans = personal_data(docs, text_col, id_col).filter(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    ordered = F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    rows = rows.join(spans.select("key", ordered.alias("spans")), "key", "left")
    text, names = F.col("row")[text_col], F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def replace(done: Column, s: Column) -> Column:
        """``done`` has the place reached, the text so far, and the piece of the text at hand with its place."""
        between = F.substr(done["piece"], done["at"] - done["origin"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], between, F.get(names, s["kind"]))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), out.alias("out"), done["piece"].alias("piece"), done["origin"].alias("origin"))

    def chunk(done: Column, part: Column) -> Column:
        stop = F.coalesce(F.array_max(F.transform(part, lambda s: s["stop"])), done["at"])
        piece = F.substr(text, done["at"] + 1, F.greatest(stop - done["at"], F.lit(0)))
        return F.aggregate(part, F.struct(done["at"].alias("at"), F.lit("").alias("out"), piece.alias("piece"), done["at"].alias("origin")), replace)

    clean = _once(_in_chunks(F.col("spans"), F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out")), chunk,
                             lambda done, part: F.struct(part["at"].alias("at"), F.concat(done["out"], F.array(part["out"])).alias("out"))),
                  lambda done: F.concat(F.array_join(done["out"], ""), F.substr(text, done["at"] + 1)))
    clean = F.when(F.col("spans").isNull(), text).otherwise(clean)
    return rows.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
