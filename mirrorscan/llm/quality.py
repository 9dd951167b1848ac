"""Quality rules on repetition, from a suffix array over the words of each text.

Sorted suffixes that follow one another share the longest common prefixes; the longest one a suffix
shares with a neighbour is the longest passage that begins there and occurs elsewhere in the text.
The spans of all passages of at least ``min_repeat`` words are united, and a text passes while the
share of its words in them, and its longest repeated passage, stay within limits.

One suffix array serves all texts of a slice: suffixes are ranked by prefix doubling on word
fingerprints that differ between texts, so no passage is shared across texts, and only suffixes
that still tie take part in the next doubling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorscan.llm import text as tx

REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeated_share double, longest_repeat long, base_failed boolean, kept boolean")
SYMBOLS = b"#*$%&|<>"


def longest_repeats(w: tx.Words) -> np.ndarray:
    """For each word, the length in words of the longest passage that starts there and recurs in its text.

    The two occurrences may overlap.
    """
    n = len(w.codes)
    best = np.zeros(n, np.int64)
    if n < 2:
        return best
    stop = w.first[w.text + 1]
    key = tx.mix(w.codes + w.text.astype(np.uint64) * np.uint64(tx.WINDOW_BASE))
    order = np.argsort(key)
    head = np.ones(n, bool)
    head[1:] = key[order][1:] != key[order][:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    size, tied = 1, _tied(order, head)
    while len(tied[0]):
        slots, members = tied
        best[members] = size  # each shares at least so many words with a neighbour
        ahead = members + size
        follow = np.where(ahead < stop[members], rank[np.minimum(ahead, n - 1)] + 1, 0)
        both = rank[members] * (n + 1) + follow
        by = np.argsort(both)
        members, both = members[by], both[by]
        order[slots] = members
        fresh = np.ones(len(by), bool)
        fresh[1:] = both[1:] != both[:-1]
        rank[members] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))]
        # a text's last words have nothing ahead: two such suffixes of equal length never tie further
        size *= 2
        tied = _tied_slots(slots, members, fresh)
    _extend(w, order, stop, best)
    return best


def _tied(order: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _tied_slots(np.arange(len(order)), order, head)


def _tied_slots(slots: np.ndarray, members: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the suffix order, and the suffixes there, that still tie with a neighbour."""
    keep = ~head
    keep[:-1] |= ~head[1:]
    return slots[keep], members[keep]


def _extend(w: tx.Words, order: np.ndarray, stop: np.ndarray, best: np.ndarray) -> None:
    """Raise ``best`` from a power of two to the exact longest common prefix with either neighbour."""
    pairs = np.flatnonzero((best[order[1:]] > 0) & (best[order[:-1]] > 0) & (w.text[order[1:]] == w.text[order[:-1]]))
    a, b = order[pairs], order[pairs + 1]
    if not len(a):
        return
    room = np.minimum(stop[a] - a, stop[b] - b)
    shared = np.zeros(len(a), np.int64)
    step = 1 << int(min(room.max(), 2 * best.max())).bit_length()
    power, inverse = tx._powers(tx.WINDOW_BASE, max(20, int(len(w.codes) + 1).bit_length()))
    total = np.zeros(len(w.codes) + 1, np.uint64)
    np.cumsum(w.codes * power[:len(w.codes)], out=total[1:])
    while step:
        longer = np.flatnonzero(shared + step <= room)
        i, j, k = a[longer] + shared[longer], b[longer] + shared[longer], step
        same = (total[i + k] - total[i]) * inverse[i] == (total[j + k] - total[j]) * inverse[j]
        shared[longer[same]] += step
        step >>= 1
    best[:] = 0
    np.maximum.at(best, a, shared)
    np.maximum.at(best, b, shared)


def _repeat_words(w: tx.Words) -> np.ndarray:
    """Which words lie in a three-word window that its text holds twice or more."""
    at, codes = tx.windows(w, 3)
    key = tx.mix(codes + w.text[at].astype(np.uint64) * np.uint64(tx.WORD_BASE))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return tx.covered(at[twice], 3, len(w.codes))


def _duplicate_lines(s: tx.Slice, w: tx.Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(s.data == 0x0A)
    starts = np.union1d(s.bounds[:-1], breaks + 1)
    starts = starts[starts < len(s.data)]
    ends = np.minimum(np.append(starts[1:], len(s.data)), len(s.data))
    ends = ends - (s.data[ends - 1] == 0x0A)
    filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[filled], ends[filled]
    of = np.searchsorted(s.bounds, starts, "right") - 1
    key = tx.mix(tx.byte_spans(s, starts, ends) + of.astype(np.uint64) * np.uint64(tx.WINDOW_BASE))
    _, firsts = np.unique(key, return_index=True)
    n = len(s.bounds) - 1
    return np.bincount(of, minlength=n) - np.bincount(of[firsts], minlength=n)


def measure(texts: pa.Array, min_repeat: int, max_share: float, max_repeat: int) -> pa.StructArray:
    columns: list[list[np.ndarray]] = [[] for _ in range(9)]
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    for s in tx.slices(texts):
        w = tx.words(s)
        n_words = np.diff(w.first)
        letters = (s.data & 0xC0) != 0x80
        chars = np.zeros(len(s.data) + 1, np.int64)
        np.cumsum(letters, out=chars[1:])
        repeat_words = tx.per_text(_repeat_words(w), w.first)
        repeats = longest_repeats(w)
        long = np.flatnonzero(repeats >= min_repeat)
        share = tx.per_text(tx.covered(long, repeats[long], len(w.codes)), w.first) / np.maximum(n_words, 1)
        longest = np.zeros(len(n_words), np.int64)
        np.maximum.at(longest, w.text, repeats)
        failed = (n_words < 50) | (100 * repeat_words > 50 * n_words)
        found = (n_words, tx.per_text(chars[w.ends] - chars[w.starts], w.first), tx.per_text(symbol[s.data], s.bounds),
                 _duplicate_lines(s, w), repeat_words, share, longest, failed,
                 ~failed & (share <= max_share) & (longest <= max_repeat))
        for column, values in zip(columns, found, strict=True):
            column.append(values)
    kinds = [pa.int64()] * 5 + [pa.float64(), pa.int64(), pa.bool_(), pa.bool_()]
    arrays = [pa.array(np.concatenate(c) if c else [], kind) for c, kind in zip(columns, kinds, strict=True)]
    return pa.StructArray.from_arrays(arrays, names=[x.split()[0] for x in REPORT.split(", ")])


def quality(text: Column | str, min_repeat: int = 8, max_share: float = 0.3, max_repeat: int = 100) -> Column:
    """A struct of counts and the verdict ``kept`` for each text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` and ``n_repeat_words`` (words in three-word windows found twice or more) describe
    the text; ``base_failed`` marks texts of under 50 words or with over half their words in such
    windows. ``repeated_share`` and ``longest_repeat`` come from the suffix array; a text is kept if it
    isn't ``base_failed`` and both are within ``max_share`` and ``max_repeat`` words. Null and empty
    texts have no words and are rejected.
    """
    @F.arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        return measure(texts, min_repeat, max_share, max_repeat)
    return report(text)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One row per row of ``docs``: its id and the fields of ``quality``. Repeated rows are judged alike."""
    return (docs.select(F.col(id_col), quality(F.col(text_col), **limits).alias("_report"))
            .select(id_col, "_report.*"))
