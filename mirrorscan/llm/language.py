"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a space. Runs of one to three characters are
hashed into a fixed number of buckets. Spark counts the buckets per language over a bounded sample of
labelled texts; the matrix of log-probabilities, whose size the parameters fix, is broadcast, and each
batch of texts is scored by summing the matrix rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorscan.llm import text as tx
from mirrorscan.llm.sampling import bounded_sample

UNDETERMINED = "und"
BUCKET_BITS = 16
MAX_GRAM = 3


class LanguageModel(NamedTuple):
    """Languages by name, their log prior, and log P(bucket | language) with one row per bucket."""

    languages: list[str]
    prior: np.ndarray
    log_p: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space if it is no letter."""
    out = np.full(0x110000, 0x20, np.uint32)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            low = c.lower()
            out[point] = ord(low) if len(low) == 1 else point
    return out


def _characters(s: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """The slice's letters and spaces, and the bounds of its texts among them."""
    points = np.frombuffer(s.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.zeros(len(s.data) + 1, np.int64)
    np.cumsum((s.data & 0xC0) != 0x80, out=before[1:])
    return _letters().take(points), before[s.bounds]


def _grams(chars: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: the positions of n-grams that begin with a letter, and their buckets."""
    whole = chars != 0x20
    code = np.zeros(len(chars), np.uint32)
    for n in range(1, MAX_GRAM + 1):
        code = code[:max(0, len(chars) - n + 1)]
        code = (code + chars[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        if n > 1:
            ends = bounds[1:] - n + 1
            whole[ends[ends >= bounds[:-1]]] = False  # here the text has too few characters left
        at = np.flatnonzero(whole[:len(code)])
        yield at, code.take(at) >> np.uint32(32 - BUCKET_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each bucket per language in one task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for s in tx.slices(batch.column(1)):
            chars, bounds = _characters(s)
            of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            here = langs[s.first:s.first + len(bounds) - 1]
            for at, bucket in _grams(chars, bounds):
                for lang in set(here):
                    sums = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                    sums += np.bincount(bucket[(here == lang)[of[at]]], minlength=1 << BUCKET_BITS)
    for lang, sums in totals.items():
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(sums[found])],
            names=["lang", "bucket", "n"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows_per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from about ``rows_per_language`` texts of each language; null texts and labels are left out."""
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .filter(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    chosen = bounded_sample(rows, "id", "lang", rows_per_language)
    counts = (chosen.select("lang", "text").mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((1 << BUCKET_BITS, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    log_p = np.log(table + smoothing) - np.log(table.sum(0) + smoothing * len(table))
    if languages:
        log_p -= log_p.mean(1, keepdims=True)  # odds between languages stay; sums over long texts stay small
    return LanguageModel(languages, np.full(len(languages), -np.log(max(1, len(languages)))), log_p.astype(np.float32))


def classify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    names, scores = [], []
    for s in tx.slices(texts):
        chars, bounds = _characters(s)
        n = len(bounds) - 1
        lettered = tx.per_text(chars != 0x20, bounds) > 0
        total = np.tile(model.prior, (n, 1))
        for at, bucket in _grams(chars, bounds) if model.languages else ():
            cuts = np.searchsorted(at, bounds)
            filled = np.flatnonzero(cuts[1:] > cuts[:-1])
            if len(filled):
                total[filled] += np.add.reduceat(model.log_p.take(bucket, 0), cuts[filled], axis=0)
        if not model.languages:
            names += [UNDETERMINED] * n
            scores.append(np.zeros(n))
            continue
        best = total.argmax(1)
        sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        scores.append(np.where(lettered, sure, 0.0))
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
        names=["lang_pred", "score"])


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of the likeliest language (``lang_pred``) and its posterior probability (``score``).

    Null texts and texts without a letter get ``und`` and 0, as does every text if the model knows no language.
    """
    from pyspark.sql import SparkSession
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return classify(texts, shared.value)
    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``."""
    return (docs.select(F.col(id_col), language(F.col(text_col), model).alias("_found"))
            .select(id_col, "_found.*"))
