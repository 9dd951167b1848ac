"""Decoding of one JPEG file's bytes: baseline and progressive Huffman-coded files with 8-bit samples.

Photographs arrive as bytes in a table, for which Spark has no decoder. The steps follow the JPEG standard (ITU-T T.81):
entropy-coded scans fill a grid of coefficients per component, an inverse cosine transform turns each 8 x 8 block into
samples, and colour components are brought to full size. Only the entropy-coded part, where each code's place depends on
the one before, is a loop; everything else runs on whole arrays.

A file is valid if its scans cover every block of every component. One that stops inside a scan is ``corrupt``, as
are arithmetic-coded, lossless, 12-bit and four-ink files.
"""

from __future__ import annotations

import re
import struct
from array import array
from functools import lru_cache

import numpy as np

from mirrorscan.functions.png import CORRUPT, NOT_PNG, Decoded, decode_png

START = b"\xff\xd8"
MARKER = re.compile(rb"\xff+[^\x00\xff\xd0-\xd7]")
RESTART = re.compile(rb"\xff+[\xd0-\xd7]")


def _zigzag() -> list[int]:
    """Row-major positions of an 8 x 8 block along its anti-diagonals, in turn upwards and downwards."""
    cells = sorted(((r, c) for r in range(8) for c in range(8)), key=lambda x: (sum(x), x[0] if sum(x) % 2 else x[1]))
    return [r * 8 + c for r, c in cells]


ZIGZAG = _zigzag()


def _cosines() -> np.ndarray:
    """``basis[u, x]``: the value at sample x of frequency u."""
    u, x = np.indices((8, 8))
    return np.where(u == 0, np.sqrt(0.125), 0.5 * np.cos((2 * x + 1) * u * np.pi / 16))


COSINES = _cosines()


@lru_cache(maxsize=64)
def _codes(counts: bytes, symbols: bytes) -> list[int]:
    """For every 16 bits that may follow: length * 256 + symbol of the code they begin with, or 0."""
    table = np.zeros(1 << 16, np.int64)
    at, k = 0, 0
    for length, count in enumerate(counts, 1):
        for symbol in symbols[k:k + count]:
            table[at:at + (1 << 16 - length)] = length * 256 + symbol
            at += 1 << 16 - length
        k += count
    if at > 1 << 16 or k > len(symbols):
        raise ValueError("bad code table")
    return table.tolist()


class _Component:
    def __init__(self, ident: int, across: int, down: int, table: int):
        self.ident, self.across, self.down, self.table = ident, across, down, table
        self.covered = False

    def lay_out(self, width: int, height: int, most_across: int, most_down: int) -> None:
        """Blocks that hold samples, and blocks stored, which fill whole groups of interleaved blocks."""
        self.used = (-(-height * self.down // (8 * most_down)), -(-width * self.across // (8 * most_across)))
        self.stored = (-(-height // (8 * most_down)) * self.down, -(-width // (8 * most_across)) * self.across)
        self.values = array("i", bytes(256 * self.stored[0] * self.stored[1]))


class _Bits:
    """Coded bits between two restarts: ``ahead[i]`` holds the 40 bits from byte i on; ``at`` is the next bit."""

    def __init__(self, data: bytes):
        data = data.replace(b"\xff\x00", b"\xff")
        self.size, self.at = 8 * len(data), 0
        padded = np.frombuffer(data + bytes(260), np.uint8).astype(np.int64)
        self.ahead = sum(padded[k:len(padded) - 4 + k] << (32 - 8 * k) for k in range(5)).tolist()
        self.zeros_left = 0  # blocks whose remaining coefficients are known to be unchanged

    def take(self, n: int) -> int:
        at = self.at
        self.at = at + n
        return self.ahead[at >> 3] >> 40 - n - (at & 7) & (1 << n) - 1


def _difference(bits: _Bits, table: list[int]) -> int:
    code = table[bits.take(16)]
    if not code:
        raise ValueError("bad code")
    bits.at += (code >> 8) - 16
    return _signed(bits, code & 15)


def _signed(bits: _Bits, n: int) -> int:
    value = bits.take(n)
    return value if not n or value >> n - 1 else value - (1 << n) + 1


def _first_pass(bits: _Bits, table: list[int], values: array, base: int, start: int, stop: int, shift: int) -> None:
    """Coefficients ``start`` to ``stop`` of one block, in a baseline scan or the first scan of a progressive file."""
    if bits.zeros_left:
        bits.zeros_left -= 1
        return
    ahead, at, k = bits.ahead, bits.at, start
    while k <= stop:
        code = table[ahead[at >> 3] >> 24 - (at & 7) & 0xFFFF]
        if not code:
            raise ValueError("bad code")
        at += code >> 8
        run, n = code >> 4 & 15, code & 15
        if n:
            k += run
            if k > stop:
                raise ValueError("too many coefficients")
            value = ahead[at >> 3] >> 40 - n - (at & 7) & (1 << n) - 1
            at += n
            values[base + ZIGZAG[k]] = (value if value >> n - 1 else value - (1 << n) + 1) << shift
            k += 1
        elif run == 15:
            k += 16
        else:
            bits.at = at
            bits.zeros_left = (1 << run) + bits.take(run) - 1
            return
    bits.at = at


def _refine(bits: _Bits, table: list[int], values: array, base: int, start: int, stop: int, shift: int) -> None:
    """One more bit for coefficients that aren't zero, and new ones of size 1."""
    k, step = start, 1 << shift

    def correct(place: int) -> None:
        if bits.take(1) and not abs(values[place]) & step:
            values[place] += step if values[place] > 0 else -step

    while k <= stop and not bits.zeros_left:
        code = table[bits.take(16)]
        if not code:
            raise ValueError("bad code")
        bits.at += (code >> 8) - 16
        run, n = code >> 4 & 15, code & 15
        new = 0
        if n:
            new = step if bits.take(1) else -step
        elif run < 15:
            bits.zeros_left = (1 << run) + bits.take(run)
            break
        while k <= stop:
            place = base + ZIGZAG[k]
            k += 1
            if values[place]:
                correct(place)
            elif run:
                run -= 1
            else:
                values[place] = new
                break
    if bits.zeros_left:
        bits.zeros_left -= 1
        for j in range(k, stop + 1):
            if values[base + ZIGZAG[j]]:
                correct(base + ZIGZAG[j])


def _scan(parts: list[tuple[_Component, list[int] | None, list[int] | None]], spectral: tuple[int, int, int, int], data: bytes,
          restart: int, progressive: bool) -> None:
    """Read one scan. ``parts`` has each component with its tables for first and for other coefficients."""
    start, stop, seen, shift = spectral
    if len(parts) == 1:
        component = parts[0][0]
        rows, columns = component.used
        blocks = [(parts[0], 0, 0)]
        strides = {component.ident: (1, 1)}
    else:
        first = parts[0][0]
        rows, columns = first.stored[0] // first.down, first.stored[1] // first.across
        blocks = [(part, r, c) for part in parts for r in range(part[0].down) for c in range(part[0].across)]
        strides = {part[0].ident: (part[0].down, part[0].across) for part in parts}
    pieces = iter(RESTART.split(data))
    for group in range(rows * columns):
        if group == 0 or restart and group % restart == 0:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("image data ends early")
            bits, last = _Bits(piece), dict.fromkeys(strides, 0)
        row, column = divmod(group, columns)
        for (component, direct, others), r, c in blocks:
            down, across = strides[component.ident]
            base = 64 * ((row * down + r) * component.stored[1] + column * across + c)
            if start == 0:
                if seen:
                    component.values[base] |= bits.take(1) << shift
                else:
                    last[component.ident] += _difference(bits, direct)
                    component.values[base] = last[component.ident] << shift
            if stop:
                (_refine if seen else _first_pass)(bits, others, component.values, base, max(1, start), stop, shift)
        if bits.at > bits.size:
            raise ValueError("image data ends early")
    for component, _, _ in parts:
        component.covered |= start == 0


def _samples(component: _Component, steps: np.ndarray, height: int, width: int, most_down: int, most_across: int) -> np.ndarray:
    """The component at full size, as (height, width) levels from 0 to 255."""
    rows, columns = component.stored
    blocks = np.frombuffer(component.values, np.int32).reshape(rows * columns, 8, 8) * steps
    levels = COSINES.T @ blocks @ COSINES
    plane = levels.reshape(rows, columns, 8, 8).swapaxes(1, 2).reshape(rows * 8, columns * 8)
    y, x = np.arange(height) * component.down // most_down, np.arange(width) * component.across // most_across
    return np.clip(np.rint(plane + 128), 0, 255)[y[:, None], x]


def _colour(planes: list[np.ndarray], plain: bool) -> np.ndarray:
    """Gray or red, green and blue samples; ``plain`` says that the components are these colours already."""
    if len(planes) == 1:
        return planes[0][:, :, None].astype(np.uint8)
    if not plain:
        light, blue, red = planes[0], planes[1] - 128, planes[2] - 128
        planes = [light + 1.402 * red, light - 0.344136 * blue - 0.714136 * red, light + 1.772 * blue]
    return np.clip(np.rint(np.stack(planes, 2)), 0, 255).astype(np.uint8)


def _decode(content: bytes) -> Decoded:
    steps, direct, others = {}, {}, {}
    frame, components, restart, adobe, progressive = None, {}, 0, None, False
    at = 2
    while at + 4 <= len(content):
        found = MARKER.match(content, at)
        if not found:
            raise ValueError("marker expected")
        kind, at = content[found.end() - 1], found.end()
        if kind == 0xD9:
            break
        (length,) = struct.unpack_from(">H", content, at)
        body, at = content[at + 2:at + length], at + length
        if len(body) != length - 2:
            raise ValueError("truncated segment")
        if kind == 0xDB:
            while body:
                size = 128 if body[0] >> 4 else 64
                table = np.zeros(64)
                table[ZIGZAG] = np.frombuffer(body[1:1 + size], ">u2" if size == 128 else np.uint8)
                steps[body[0] & 15], body = table.reshape(8, 8), body[1 + size:]
        elif kind == 0xC4:
            while body:
                n = sum(body[1:17])
                (others if body[0] >> 4 else direct)[body[0] & 15] = _codes(body[1:17], body[17:17 + n])
                body = body[17 + n:]
        elif kind in (0xC0, 0xC1, 0xC2):
            depth, height, width, n = struct.unpack_from(">BHHB", body)
            progressive = kind == 0xC2
            components = {body[k]: _Component(body[k], body[k + 1] >> 4, body[k + 1] & 15, body[k + 2]) for k in range(6, 6 + 3 * n, 3)}
            if frame or depth != 8 or not height or not width or n not in (1, 3) or len(components) != n:
                raise ValueError("unsupported frame")
            most = max(c.across for c in components.values()), max(c.down for c in components.values())
            if min(min(c.across, c.down) for c in components.values()) < 1 or max(most) > 4:
                raise ValueError("bad sampling factors")
            if height * width > 512 * len(content):  # each block takes a bit at least
                raise ValueError("header claims more pixels than the image data can hold")
            frame = height, width
            for c in components.values():
                c.lay_out(width, height, *most)
        elif 0xC3 <= kind <= 0xCF and kind != 0xC8:
            raise ValueError("unsupported coding")
        elif kind == 0xDD:
            (restart,) = struct.unpack(">H", body)
        elif kind == 0xEE and body[:5] == b"Adobe" and len(body) >= 12:
            adobe = body[11]
        elif kind == 0xDA:
            end = MARKER.search(content, at)
            data, at = content[at:end.start() if end else len(content)], end.start() if end else len(content)
            n = body[0]
            start, stop, approximation = body[1 + 2 * n:4 + 2 * n]
            parts = [(components[body[k]], direct.get(body[k + 1] >> 4), others.get(body[k + 1] & 15)) for k in range(1, 1 + 2 * n, 2)]
            if not parts or stop > 63 or start > stop or (progressive and start == 0 < stop) or (start and n > 1):
                raise ValueError("bad scan")
            _scan(parts, (start, stop, approximation >> 4, approximation & 15), data, restart, progressive)
    if not frame or not all(c.covered for c in components.values()):
        raise ValueError("image data is missing")
    planes = [_samples(c, steps[c.table], *frame, most[1], most[0]) for c in components.values()]
    pixels = _colour(planes, adobe == 0 or bytes(components) == b"RGB")
    return Decoded(None, frame[1], frame[0], pixels.shape[2], pixels)


def decode_jpeg(content: bytes) -> Decoded:
    """Decode a file that begins like a JPEG; the reason is ``corrupt`` if it is damaged or of an unsupported kind."""
    try:
        return _decode(content)
    except (ValueError, KeyError, IndexError, TypeError, OverflowError, struct.error):
        return Decoded(CORRUPT)


def decode_picture(content: bytes | None) -> Decoded:
    """Decode a PNG or JPEG file, told apart by its first bytes; anything else is ``not_picture``."""
    if content and content.startswith(START):
        return decode_jpeg(content)
    decoded = decode_png(content)
    return Decoded("not_picture") if decoded.reason == NOT_PNG else decoded
