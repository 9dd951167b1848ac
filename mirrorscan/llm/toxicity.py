"""Toxicity of texts, scored after their disguises are undone.

Words written with digits and signs for letters, with letters repeated, or with letters set apart are seen as the
output of a noisy channel. Each such passage is a lattice: a sign may stand for itself or for letters it
resembles, a repeated letter or a separator may be noise. A Viterbi search finds the likeliest reading under
a character trigram model of the corpus. A logistic model then scores the restored text by how often it has
the words and word beginnings that best tell the labelled texts apart.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.llm.sampling import bounded_sample
from mirrorscan.sources.store import work_root

# letters that a digit or sign is written for
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SIGNS = re.escape("".join(LOOKALIKES))
SEPARATORS = " .-_*"
MARKS = "!(|+@"  # signs that often stand next to a word as themselves
UNIT = rf"(?:[^\W\d_]|[{SIGNS}])"
PASSAGE = re.compile(UNIT + "+")
# A passage with this may be disguised. In scripts of thousands of characters, such as Chinese, double ones are usual.
HINT = re.compile(rf"[{SIGNS}]|([^\W\d_\u2e80-\U0010ffff])\1")
SET_APART = re.compile(rf"(?<![^\W_]){UNIT}(?:[ .\-_*]{UNIT}){{3,}}(?![^\W_])")
LETTER = re.compile(r"[^\W\d_]")
WORD = re.compile(r"[^\W\d_]+")
UNSEEN, UNSEEN_ELSEWHERE = log(1e-5), -5.0  # trigrams that the model lacks, in alphabets and in such scripts
MOST_TRIGRAMS = 500_000
SAMPLE_TASKS = 16  # the labelled sample has a bounded size, whatever the number of files it comes from
LEVELS = (1, 2, 4)


class ToxicityModel(NamedTuple):
    """Log-probabilities of character trigrams; each feature's place; weights by feature and level; intercept."""

    trigrams: dict[str, float]
    features: dict[str, int]
    weights: np.ndarray
    intercept: float


def restore(noisy: str, trigrams: dict[str, float]) -> str:
    """The likeliest reading of a passage, which may be the passage itself.

    Words have double letters of their own, so the first one to be taken for noise costs much. Who doubles one
    letter doubles others, so the next ones cost little.
    """
    # by the last two characters read, and whether a double was noise: the score, and the reading as (reading before, character)
    paths: dict[tuple[str, bool], tuple[float, tuple | None]] = {("  ", False): (0.0, None)}
    for i, c in enumerate(noisy):
        again = i > 0 and noisy[i - 1] == c
        if not again and c.isalpha():  # nothing but itself, as most characters are
            plain: dict[tuple[str, bool], tuple[float, tuple | None]] = {}
            for (last, doubled), (score, read) in paths.items():
                known = trigrams.get(last + c)
                total, state = score + (_unseen(last + c) if known is None else known), (last[1] + c, doubled)
                if state not in plain or total > plain[state][0]:
                    plain[state] = (total, (read, c))
            paths = plain
            continue
        run = c * 3 in noisy[max(0, i - 2):i + 3]
        options = [(x, -1.0) for x in LOOKALIKES.get(c, "")]
        if c in LOOKALIKES:
            options.append((c, -1.0 if run or c in MARKS else -4.0))
        elif c.isalpha():
            options.append((c, 0.0))
        if c in SEPARATORS:
            options += [("", -0.5), (" ", 0.0)]
        elif again and run:
            options.append(("", -0.5))
        new: dict[tuple[str, bool], tuple[float, tuple | None]] = {}

        def reach(last: str, doubled: bool, total: float, read: tuple | None) -> None:
            if (last, doubled) not in new or total > new[last, doubled][0]:
                new[last, doubled] = (total, read)

        for (last, doubled), (score, read) in paths.items():
            if again and not run and c.isalpha():
                reach(last, True, score - (1.0 if doubled else 6.0), read)
            for x, cost in options or [("", -2.0)]:
                if not x:
                    reach(last, doubled, score + cost, read)
                elif x not in LOOKALIKES:
                    known = trigrams.get(last + x)
                    reach((last + x)[-2:], doubled, score + cost + (_unseen(last + x) if known is None else known), (read, x))
                elif not again or last == "  ":  # equal signs are read alike; one that stands for itself ends the word
                    reach("  ", doubled, score + cost + _end(last, trigrams), (read, x))
        paths = new
    read = max((score + _end(last, trigrams), k, read) for k, ((last, _), (score, read)) in enumerate(paths.items()))[2]
    out = []
    while read:
        read, x = read
        out.append(x)
    return "".join(reversed(out))


def _unseen(gram: str) -> float:
    return UNSEEN if max(gram) < "\u2e80" else UNSEEN_ELSEWHERE


def _end(last: str, trigrams: dict[str, float]) -> float:
    return 0.0 if last[1] == " " else trigrams.get(last + " ", _unseen(last))


def plain_text(text: str, trigrams: dict[str, float]) -> str:
    """Lower-case text with its disguised passages restored."""
    return _undisguised(_joined(text, trigrams), lambda passage: _restored(passage, trigrams))


def _undisguised(text: str, read) -> str:
    """The text with ``read`` applied to each passage that may be disguised."""
    return PASSAGE.sub(lambda m: read(m[0]) if HINT.search(m[0]) else m[0], text) if HINT.search(text) else text


def _joined(text: str, trigrams: dict[str, float]) -> str:
    return SET_APART.sub(lambda m: _restored(m[0], trigrams), text.lower())


def _restored(noisy: str, trigrams: dict[str, float]) -> str:
    return restore(noisy, trigrams) if LETTER.search(noisy) else noisy


class FeatureCounter:
    """Counts the features of restored texts; ``names`` maps those to count to their places (None: all, by name).

    Apart from letters set apart, disguises don't reach across white space. So the features of each distinct run of
    other characters are kept for the texts to come, and so is the reading of each distinct passage in it.
    """

    def __init__(self, trigrams: dict[str, float], names: dict[str, int] | None = None):
        self.trigrams, self.names, self.known, self.readings = trigrams, names, {}, {}
        self.heads = {name[:4] for name in names or ()}  # a word with a named feature begins like one

    def _read(self, passage: str) -> str:
        reading = self.readings.get(passage)
        if reading is None:
            if len(self.readings) > 200_000:
                self.readings.clear()
            reading = self.readings[passage] = _restored(passage, self.trigrams)
        return reading

    def _features(self, run: str) -> list:
        words = WORD.findall(_undisguised(run, self._read))
        if self.names is None:
            return [f for word in words for f in word_features(word)]
        return [self.names[f] for word in words if word[:4] in self.heads for f in word_features(word) if f in self.names]

    def count(self, text: str) -> Counter:
        counts: Counter = Counter()
        for run, n in Counter(_joined(text, self.trigrams).split()).items():
            features = self.known.get(run)
            if features is None:
                if len(self.known) > 200_000:
                    self.known.clear()
                features = self.known[run] = self._features(run)
            for f in features:
                counts[f] += n
        return counts


def word_features(word: str) -> tuple[str, ...]:
    """The word, and its beginnings of four to eight letters, which inflected forms share."""
    return (word, *(word[:n] + "-" for n in range(4, min(8, len(word)) + 1)))


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram is in the words of the texts, where a word has two blanks before it and one behind it."""
    counts: Counter = Counter()
    words: list[str] = []
    waiting = 0

    def spell() -> None:
        codes = np.frombuffer("  ".join(["", *words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        inside = (codes[1:-1] != 32) | (codes[2:] != 32)
        grams, n = np.unique((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[inside], return_counts=True)
        counts.update(dict(zip(grams.tolist(), n.tolist(), strict=True)))
        words.clear()

    for batch in batches:
        for text in batch.column(0):
            found = WORD.findall(text.as_py().lower())
            words += found
            waiting += len(found)
            if waiting > 200_000:
                spell()
                waiting = 0
    spell()
    names = ["".join(chr(gram >> shift & 0x1FFFFF) for shift in (42, 21, 0)) for gram in counts]
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])


def fit_trigrams(texts: DataFrame) -> dict[str, float]:
    """Log P(third character | first two) in the words of all texts (one column); null texts are left out.

    Scripts with thousands of characters have many millions of trigrams. The ``MOST_TRIGRAMS`` most frequent are kept;
    the others cost as much as unseen ones.
    """
    counts = texts.dropna().mapInArrow(_trigram_counts, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "gram").limit(MOST_TRIGRAMS).collect()
    context: Counter = Counter()
    for gram, n in rows:
        context[gram[:2]] += n
    return {gram: log((n + 0.1) / (context[gram[:2]] + 5)) for gram, n in rows}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows_per_label: int = 10_000, n_features: int = 400) -> ToxicityModel | None:
    """Learn from about ``rows_per_label`` texts of label 0 and of label 1; None if either is missing.

    Null texts and labels are left out. Only the bounded sample of labels is sent to where the texts are. The
    character model needs no labels and is counted on all of ``docs``.
    """
    spark = docs.sparkSession
    work_root(spark)
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = bounded_sample(marks.filter(F.col("label").isin(0, 1)), "id", "label", rows_per_label)
    chosen = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
              .join(F.broadcast(sample), "id").repartition(SAMPLE_TASKS).checkpoint())
    trigrams = fit_trigrams(docs.select(text_col))
    shared = spark.sparkContext.broadcast(trigrams)

    def having(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, texts_with = FeatureCounter(shared.value), (Counter(), Counter())
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts_with[label].update(features.count(text).keys())
        for label, counts in enumerate(texts_with):
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([label] * len(counts), pa.int32()),
                                              pa.array(list(counts.values()), pa.int64())], ["feature", "label", "n"])

    sums = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(sums) < 2:
        return None
    share = F.col("toxic") / sums[1] - F.col("clean") / sums[0]
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 1) / (sums[0] + sums[1]))
    best = (chosen.select("label", "text").mapInArrow(having, "feature string, label int, n long").groupBy("feature")
            .agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("label"))).alias("clean"))
            .filter("toxic + clean >= 3").orderBy(F.desc(F.abs(share) / spread), "feature").limit(n_features).collect())
    features = {r.feature: i for i, r in enumerate(best)}
    shared_features = spark.sparkContext.broadcast(features)

    @F.arrow_udf("array<double>")
    def levels(texts: pa.Array) -> pa.Array:
        chosen_features = FeatureCounter(shared.value, shared_features.value)
        out = np.zeros((len(texts), len(shared_features.value), len(LEVELS)))
        for k, t in enumerate(texts):
            for f, n in chosen_features.count(t.as_py()).items():
                out[k, f] = np.greater_equal(n, LEVELS)
        return pa.array(list(out.reshape(len(texts), -1)), pa.list_(pa.float64()))

    vectors = chosen.select("label", array_to_vector(levels("text")).alias("features")).checkpoint().coalesce(2)
    model = LogisticRegression(labelCol="label", regParam=0.002, elasticNetParam=0.5, maxIter=60,
                               standardization=False).fit(vectors)
    return ToxicityModel(trigrams, features, model.coefficients.toArray().reshape(len(features), len(LEVELS)), model.intercept)


def toxicity(text: Column | str, model: ToxicityModel | None) -> Column:
    """The probability that a text is toxic, 0 to 1. Null counts as empty; without a model every score is 0."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        if m is None:
            yield from (pa.array(np.zeros(len(texts))) for texts in batches)
            return
        weight = np.concatenate([np.zeros((len(m.features), 1)), np.cumsum(m.weights, 1)], 1).tolist()
        features = FeatureCounter(m.trigrams, m.features)
        for texts in batches:
            out = np.full(len(texts), m.intercept)
            for k, t in enumerate(texts):
                out[k] += sum(weight[f][bisect_right(LEVELS, n)] for f, n in features.count(t.as_py() or "").items())
            yield pa.array(1 / (1 + np.exp(-out)))
    return score(text)
