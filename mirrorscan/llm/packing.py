"""Pack tokenized documents into sequences through several context sizes.

Each task packs the documents of its partition, so nothing is shuffled. A document's full windows are sequences
of their own. What is left of it goes to the tier of the smallest context size that holds it. A sequence is then
begun with a piece from the longest tier, and its gap is filled from shorter tiers: by whole pieces while one
fits, at the end by a part of one. What is left at the end of a task, less than a window, fills sequences
of the shorter context sizes, down to one token. So no sequence needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorscan.llm import text as tx

END_ID = 0
GROUP = 64
PIECES = ("id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, step_group long")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoders(model: str):
    """The tokenizer itself, and a faster encoder of the same vocabulary for plain text."""
    import tiktoken
    from tokenizers import Tokenizer
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in kept]
    byte = {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(moved)}
    spec = json.loads(model)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    plain = re.compile("|".join([r"[^\t\n\r\x20-\x7e\xa1-ɏ]", r"\s{1000}", *map(re.escape, special)]))
    return Tokenizer.from_str(model), tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), plain


def encode(text: str, model: str) -> np.ndarray:
    """The text's ids without added tokens, then the end id."""
    exact, fast, unusual = _encoders(model)
    ids = exact.encode(text, add_special_tokens=False).ids if unusual.search(text) else fast.encode_ordinary(text)
    return np.array([*ids, END_ID], np.uint32)


class _Packer:
    """Pieces that wait, by tier, and the sequences made so far. A piece: (document id, start, ids, its document's length)."""

    def __init__(self, window: int, number: int):
        self.window, self.number, self.groups = window, number, number
        self.tiers: list[list] = [[] for _ in range(window.bit_length())]
        self.waiting = 0
        self.made: list[list] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        self.made += [[(doc_id, at, ids[at:at + self.window], len(ids))] for at in range(0, whole, self.window)]
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:], len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.tiers[(len(piece[2]) - 1).bit_length()].append(piece)
        self.waiting += len(piece[2])

    def _fill(self, size: int) -> None:
        """One full sequence of waiting pieces, longest tier first."""
        sequence, gap = [], size
        while gap:
            fitting = next((t for t in range(gap.bit_length() - 1, -1, -1) if self.tiers[t]), None)
            if fitting is None or (not sequence and size == self.window):
                fitting = next(t for t in (range(len(self.tiers) - 1, -1, -1) if not sequence else range(len(self.tiers)))
                               if self.tiers[t])
            doc_id, start, ids, n = self.tiers[fitting].pop()
            self.waiting -= len(ids)
            if len(ids) > gap:
                self._wait((doc_id, start + gap, ids[gap:], n))
            sequence.append((doc_id, start, ids[:gap], n))
            gap -= len(sequence[-1][2])
        self.made.append(sequence)

    def pack(self, last: bool = False) -> pa.RecordBatch:
        """Rows of all sequences that can be filled; of every piece, if it is the ``last`` call."""
        while self.waiting >= self.window:
            self._fill(self.window)
        while last and self.waiting:
            self._fill(1 << (self.waiting.bit_length() - 1))
        rows = []
        # attention costs the square of a piece: costly and cheap sequences are dealt to the groups in turn
        cost = sorted(range(len(self.made)), key=lambda k: -sum(len(p[2]) ** 2 for p in self.made[k]))
        groups = -(-len(self.made) // GROUP)
        group = {k: self.groups + (turn % groups if turn // groups % 2 else groups - 1 - turn % groups)
                 for turn, k in enumerate(cost)}
        for k, sequence in enumerate(self.made):
            offset, length = 0, sum(len(p[2]) for p in sequence)
            for doc_id, start, ids, n in sequence:
                rows.append((doc_id, start, ids.tobytes(), n, self.number + k, offset, length, group[k]))
                offset += len(ids)
        self.number += len(self.made)
        self.groups += groups
        self.made = []
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                          names=[x.split()[0] for x in PIECES.split(", ")])


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A byte-level BPE tokenizer's file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024) -> DataFrame:
    """One row for each piece of a document: the ids from ``start`` on, and the sequence and offset they go to.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's file. ``token_ids`` holds unsigned little-endian
    32-bit ids; ``doc_tokens`` counts all ids of the document with its end id. ``window`` is a power of two, and so
    is every ``sequence_length``. A ``step_group`` is a set of up to 64 sequences; groups of one task cost about
    the same. Null texts are empty: they have their end id only. Repeated rows are packed each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            for s in tx.slices(texts):
                for k in range(s.first, s.first + len(s.bounds) - 1):
                    packer.add(ids[k], encode(texts[k].as_py(), shared.value))
                yield packer.pack()
        yield packer.pack(last=True)

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)
            .withColumnRenamed("id", id_col))
