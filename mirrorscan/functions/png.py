"""Strict PNG decoding for one object's bytes.

Spark has no decoder for an image held in a binary column, so this small helper
runs inside Arrow-batched tasks (see ``mirrorscan.operators.decode``). It checks
the file the way the PNG standard defines it: the 8-byte signature, a CRC for
every chunk, an IHDR header first, consecutive IDAT chunks whose zlib stream
ends cleanly and holds exactly the expected number of bytes, and an IEND chunk.
Rows are unfiltered with all five PNG filter types, whole or in the seven passes
of an interlaced file.

Samples come out with 8 bits, whatever their depth in the file. Palette colours become
RGB, or RGBA if the palette has transparency; gray with alpha becomes RGBA.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# PNG colour type -> samples per pixel, and the bit depths it may have.
FORMATS = {0: (1, (1, 2, 4, 8, 16)), 2: (3, (8, 16)), 3: (1, (1, 2, 4, 8)), 4: (2, (8, 16)), 6: (4, (8, 16))}
# First row, first column, row step and column step of each pass of an interlaced file.
PASSES = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))

MISSING = "missing"
EMPTY = "empty"
NOT_PNG = "not_png"
CORRUPT = "corrupt"


class Decoded:
    """Result of decoding: ``reason`` is None for a valid image."""

    __slots__ = ("reason", "width", "height", "channels", "pixels")

    def __init__(self, reason, width=None, height=None, channels=None, pixels=None):
        self.reason = reason
        self.width = width
        self.height = height
        self.channels = channels
        self.pixels = pixels  # uint8 array of shape (height, width, channels)


def _chunks(data: bytes):
    """Yield (type, payload) for every chunk; raise ValueError on damage."""
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while True:
        if pos + 12 > end:
            raise ValueError("truncated chunk")
        (length,) = struct.unpack_from(">I", data, pos)
        if length > 0x7FFFFFFF or pos + 12 + length > end:
            raise ValueError("truncated chunk")
        ctype = data[pos + 4 : pos + 8]
        payload = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack_from(">I", data, pos + 8 + length)
        if zlib.crc32(ctype + payload) & 0xFFFFFFFF != crc:
            raise ValueError("bad crc")
        yield ctype, payload
        pos += 12 + length
        if ctype == b"IEND":
            return


def _unfilter_simple(data: np.ndarray, ftypes: np.ndarray, h: int, w: int, bpp: int) -> np.ndarray:
    """Rows using only None, Sub and Up: one vector step per row."""
    stride = w * bpp
    out = np.empty((h, stride), np.uint8)
    prev = np.zeros(stride, np.uint8)
    for r in range(h):
        f = ftypes[r]
        line = data[r]
        if f == 0:
            cur = line
        elif f == 1:
            cur = np.cumsum(line.reshape(w, bpp), axis=0, dtype=np.uint8).reshape(stride)
        else:
            cur = line + prev
        out[r] = cur
        prev = out[r]
    return out


def _unfilter_wavefront(data: np.ndarray, ftypes: np.ndarray, h: int, w: int, bpp: int) -> np.ndarray:
    """General unfiltering, vectorised over anti-diagonals of the pixel grid.

    A pixel depends on its left, upper and upper-left neighbours only, so all
    pixels with the same row + column sum can be reconstructed together.
    """
    raw = data.reshape(h, w, bpp).astype(np.int32)
    x = np.zeros((h + 1, w + 1, bpp), np.int32)  # zero row on top, zero column on the left
    ft = ftypes.astype(np.int32)
    for d in range(h + w - 1):
        r = np.arange(max(0, d - w + 1), min(h - 1, d) + 1)
        c = d - r
        a = x[r + 1, c]
        b = x[r, c + 1]
        ul = x[r, c]
        f = ft[r][:, None]
        pa = np.abs(b - ul)
        pb = np.abs(a - ul)
        pc = np.abs(a + b - 2 * ul)
        paeth = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, ul))
        pred = np.where(
            f == 0, 0,
            np.where(f == 1, a, np.where(f == 2, b, np.where(f == 3, (a + b) >> 1, paeth))),
        )
        x[r + 1, c + 1] = (raw[r, c] + pred) & 255
    return x[1:, 1:].astype(np.uint8).reshape(h, w * bpp)


def decode_png(content: bytes | None) -> Decoded:
    """Decode ``content``; the reason says why an object is not a valid image."""
    if content is None:
        return Decoded(MISSING)
    if len(content) == 0:
        return Decoded(EMPTY)
    if not content.startswith(PNG_SIGNATURE):
        return Decoded(NOT_PNG)
    try:
        return _decode_checked(content)
    except (ValueError, zlib.error, struct.error):
        return Decoded(CORRUPT)


def _unfiltered(raw: np.ndarray, h: int, stride: int, bpp: int) -> np.ndarray:
    """Rows of ``stride`` bytes from rows that begin with their filter type."""
    rows = raw.reshape(h, 1 + stride)
    ftypes, data = rows[:, 0], rows[:, 1:]
    if (ftypes > 4).any():
        raise ValueError("bad filter type")
    unfilter = _unfilter_wavefront if (ftypes >= 3).any() else _unfilter_simple
    return unfilter(data, ftypes, h, stride // bpp, bpp)


def _samples(rows: np.ndarray, w: int, channels: int, depth: int) -> np.ndarray:
    """(height, width, channels) samples as stored, without scaling."""
    if depth == 16:
        return rows.view(">u2").reshape(len(rows), w, channels)
    if depth < 8:
        bits = np.unpackbits(rows, axis=1)[:, :w * depth].reshape(len(rows), w, depth)
        rows = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(2, dtype=np.uint8)
    return rows.reshape(len(rows), w, channels)


def _colours(samples: np.ndarray, colour: int, depth: int, palette: bytes | None, alpha: bytes | None) -> np.ndarray:
    """8-bit gray, RGB or RGBA pixels."""
    if colour == 3:
        if not palette or len(palette) % 3 or samples.max() >= len(palette) // 3:
            raise ValueError("colour outside the palette")
        colours = np.frombuffer(palette, np.uint8).reshape(-1, 3)
        if alpha is not None:
            opacity = np.full((len(colours), 1), 255, np.uint8)
            opacity[:len(alpha), 0] = np.frombuffer(alpha[:len(colours)], np.uint8)
            colours = np.hstack([colours, opacity])
        return colours[samples[:, :, 0]]
    if depth != 8:
        most = (1 << depth) - 1
        samples = ((samples.astype(np.uint32) * 255 + most // 2) // most).astype(np.uint8)
    return samples[:, :, [0, 0, 0, 1]] if colour == 4 else samples


def _decode_checked(content: bytes) -> Decoded:
    header = None
    idat = []
    idat_closed = False
    seen_end = False
    extra = {}
    for ctype, payload in _chunks(content):
        if header is None:
            if ctype != b"IHDR" or len(payload) != 13:
                raise ValueError("IHDR must come first")
            header = struct.unpack(">IIBBBBB", payload)
            continue
        if ctype == b"IDAT":
            if idat_closed:
                raise ValueError("IDAT chunks must be consecutive")
            idat.append(payload)
        elif idat:
            idat_closed = True
        elif ctype in (b"PLTE", b"tRNS"):
            extra[ctype] = payload
        if ctype == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise ValueError("incomplete stream")
    width, height, depth, colour, compression, filtering, interlace = header
    if width == 0 or height == 0 or width > 0x7FFFFFFF or height > 0x7FFFFFFF:
        raise ValueError("bad size")
    channels, depths = FORMATS.get(colour, (0, ()))
    if depth not in depths or compression or filtering or interlace > 1:
        raise ValueError("unknown format")
    bpp = max(1, channels * depth // 8)
    passes = PASSES if interlace else ((0, 0, 1, 1),)
    sizes = [(max(0, -(-(height - r) // dr)), max(0, -(-(width - c) // dc))) for r, c, dr, dc in passes]
    strides = [-(-w * channels * depth // 8) for _, w in sizes]
    expected = sum(h * (1 + stride) for (h, w), stride in zip(sizes, strides, strict=True) if w)
    if expected > 1032 * sum(map(len, idat)):  # deflate shrinks data by no more than this
        raise ValueError("header claims more pixels than the image data can hold")
    inflater = zlib.decompressobj()
    raw = inflater.decompress(b"".join(idat), expected + 1)
    if not inflater.eof or inflater.unconsumed_tail or len(raw) != expected:
        raise ValueError("image data does not decompress to the expected size")
    samples, at = np.empty((height, width, channels), np.uint16 if depth == 16 else np.uint8), 0
    for (r, c, dr, dc), (h, w), stride in zip(passes, sizes, strides, strict=True):
        if h and w:
            rows = _unfiltered(np.frombuffer(raw, np.uint8, h * (1 + stride), at), h, stride, bpp)
            samples[r::dr, c::dc] = _samples(rows, w, channels, depth)
            at += h * (1 + stride)
    pixels = _colours(samples, colour, depth, extra.get(b"PLTE"), extra.get(b"tRNS"))
    return Decoded(None, width, height, pixels.shape[2], pixels)
