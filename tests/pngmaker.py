"""A small PNG writer for tests: every filter type, and deliberately damaged files."""

import struct
import zlib

import numpy as np

COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def _chunk(kind: bytes, payload: bytes) -> bytes:
    return struct.pack(">I", len(payload)) + kind + payload + struct.pack(">I", zlib.crc32(kind + payload) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def filter_rows(pixels: np.ndarray, filters) -> bytes:
    """Filter each row with the given PNG filter types (cycled)."""
    h, w, c = pixels.shape
    data = pixels.reshape(h, w * c).astype(int)
    out = bytearray()
    prev = [0] * (w * c)
    for r in range(h):
        f = filters[r % len(filters)]
        line = data[r].tolist()
        out.append(f)
        for i, x in enumerate(line):
            a = line[i - c] if i >= c else 0
            b = prev[i]
            ul = prev[i - c] if i >= c else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, ul)][f]
            out.append((x - pred) % 256)
        prev = line
    return bytes(out)


def encode(pixels: np.ndarray, filters=(0,), depth: int = 8, interlace: int = 0) -> bytes:
    h, w, c = pixels.shape
    header = struct.pack(">IIBBBBB", w, h, depth, COLOUR_TYPES[c], 0, 0, interlace)
    raw = zlib.compress(filter_rows(pixels, filters))
    half = len(raw) // 2
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", raw[:half])
            + _chunk(b"IDAT", raw[half:]) + _chunk(b"IEND", b""))


def gray(values) -> np.ndarray:
    a = np.asarray(values, np.uint8)
    return a[:, :, None]
