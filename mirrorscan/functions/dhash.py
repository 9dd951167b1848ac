"""Gray conversion, integer bilinear resize and the difference hash.

All arithmetic is integer so that every machine gives the same fingerprint:

* gray: the sample itself for gray images; ``(299 R + 587 G + 114 B + 500) div 1000``
  for colour, alpha ignored;
* resize: bilinear with half-pixel centres. Per axis (source size S, target T,
  output index x): ``u = clamp((2x+1)S - T, 0, 2T(S-1))``, ``x0 = u div 2T``,
  ``x1 = min(x0+1, S-1)``, weights ``2T - u mod 2T`` on x0 and ``u mod 2T`` on x1;
  both axes are combined exactly and divided by ``4 Tcols Trows``, rounding half up;
* hash of size n: resize to n+1 columns by n rows; bit ``row*n + col`` is 1 when
  column col+1 is strictly brighter than column col; bit i is worth 2^i.

A fingerprint is carried two ways: lower-case hex of n²/4 digits (most
significant first, for display and grouping) and 64-bit words, lowest word
first, as signed two's-complement integers (for Hamming distance in Spark).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


# How a copy may have been flipped or turned (clockwise), as functions of the (H, W) gray grid.
ORIENTATIONS = {
    "mirror": np.fliplr,
    "turn90": lambda g: np.rot90(g, 3),
    "turn180": lambda g: np.rot90(g, 2),
    "turn270": np.rot90,
    "mirror90": lambda g: np.rot90(np.fliplr(g), 3),
    "mirror180": lambda g: np.rot90(np.fliplr(g), 2),
    "mirror270": lambda g: np.rot90(np.fliplr(g)),
}


def to_gray(pixels: np.ndarray) -> np.ndarray:
    """(H, W, C) uint8 -> (H, W) uint8 luma."""
    if pixels.shape[2] == 1:
        return pixels[:, :, 0]
    p = pixels.astype(np.int32)
    return ((299 * p[:, :, 0] + 587 * p[:, :, 1] + 114 * p[:, :, 2] + 500) // 1000).astype(np.uint8)


@lru_cache(maxsize=256)  # a matrix for a large picture takes up to a megabyte
def axis_weights(source: int, target: int) -> np.ndarray:
    """(target, source) matrix of the whole-numbered weights of one resize axis; rows sum to 2*target."""
    m = np.zeros((target, source))
    x = np.arange(target)
    u = np.clip((2 * x + 1) * source - target, 0, 2 * target * (source - 1))
    x0 = u // (2 * target)
    x1 = np.minimum(x0 + 1, source - 1)
    frac = u % (2 * target)
    np.add.at(m, (x, x0), 2 * target - frac)
    np.add.at(m, (x, x1), frac)
    m.setflags(write=False)
    return m


def resize(gray: np.ndarray, cols: int, rows: int) -> np.ndarray:
    """Bilinear resize of an (H, W) gray grid to (rows, cols), exact integers."""
    h, w = gray.shape
    wy = axis_weights(h, rows)
    wx = axis_weights(w, cols)
    # floating point multiplies much faster, and whole numbers of this size are exact in it
    acc = (wy @ gray.astype(np.float64) @ wx.T).astype(np.int64)
    denom = 4 * cols * rows
    return ((acc + denom // 2) // denom).astype(np.uint8)


def hash_bits(gray: np.ndarray, n: int) -> np.ndarray:
    """The n*n difference bits of a gray grid, index row*n + col."""
    small = resize(gray, n + 1, n).astype(np.int16)
    return (small[:, 1:] > small[:, :-1]).ravel()


def n_words(n: int) -> int:
    return (n * n + 63) // 64


def pack(bits: np.ndarray, n: int) -> tuple[str, list[int]]:
    """Bits (bit i worth 2^i) -> (hex text of n²/4 digits, signed 64-bit words, low first)."""
    words = n_words(n)
    padded = np.zeros(words * 64, bool)
    padded[: bits.size] = bits
    raw = np.packbits(padded, bitorder="little").tobytes()
    digits = (n * n + 3) // 4
    text = raw[::-1].hex()[-digits:]
    return text, np.frombuffer(raw, "<i8").tolist()


def fingerprint(gray: np.ndarray, n: int) -> tuple[str, list[int]]:
    return pack(hash_bits(gray, n), n)


def words_from_hex(text: str, n: int) -> list[int]:
    """Inverse of the hex form: signed 64-bit words, lowest first."""
    value = int(text, 16)
    out = []
    for _ in range(n_words(n)):
        w = value & 0xFFFFFFFFFFFFFFFF
        out.append(w - (1 << 64) if w >= 1 << 63 else w)
        value >>= 64
    return out
