"""Column expressions over fingerprints held as arrays of signed 64-bit words.

All of these are built-in Spark expressions (XOR, ``bit_count``, shifts), so
they stay inside whole-stage code generation; the word loop is unrolled when
the plan is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def hamming(a: Column, b: Column, n_words: int) -> Column:
    """Number of differing bits between two word arrays of length ``n_words``."""
    terms = [F.bit_count(a.getItem(i).bitwiseXOR(b.getItem(i))) for i in range(n_words)]
    return reduce(lambda x, y: x + y, terms).cast("int")


def popcount(a: Column, n_words: int) -> Column:
    terms = [F.bit_count(a.getItem(i)) for i in range(n_words)]
    return reduce(lambda x, y: x + y, terms).cast("int")


def slice16(word: Column, k: int) -> Column:
    """Bits 16k .. 16k+15 of a 64-bit word as a non-negative int."""
    return F.shiftrightunsigned(word, 16 * k).bitwiseAND(F.lit(0xFFFF)).cast("int")


def set_bit_positions(words: Column, n_words: int) -> Column:
    """Ascending array of the positions of one bits (bit i worth 2^i)."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(n_words * 64 - 1)),
        lambda i: F.call_function(
            "shiftrightunsigned", F.element_at(words, F.floor(i / 64).cast("int") + 1), i % 64
        ).bitwiseAND(F.lit(1)) == 1,
    )
