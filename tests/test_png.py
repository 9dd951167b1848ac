import struct
import zlib

import numpy as np
import pytest

import javaimages
from mirrorscan.functions import png
from pngmaker import encode, gray


def _random(shape, seed=3):
    return np.random.default_rng(seed).integers(0, 256, shape, dtype=np.uint8)


@pytest.mark.parametrize("channels", [1, 3, 4])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_round_trip_every_filter(channels, filters):
    pixels = _random((7, 11, channels))
    d = png.decode_png(encode(pixels, filters))
    assert d.reason is None
    assert (d.width, d.height, d.channels) == (11, 7, channels)
    assert np.array_equal(d.pixels, pixels)


def test_reasons_for_damaged_content():
    good = encode(_random((4, 5, 3)), (4,))
    assert png.decode_png(None).reason == "missing"
    assert png.decode_png(b"").reason == "empty"
    assert png.decode_png(b"GIF89a....").reason == "not_png"
    assert png.decode_png(good[:-7]).reason == "corrupt"  # truncated before the end
    flipped = bytearray(good)
    flipped[40] ^= 0xFF  # inside the first IDAT: its CRC no longer matches
    assert png.decode_png(bytes(flipped)).reason == "corrupt"
    assert png.decode_png(good[:8]).reason == "corrupt"


KINDS = [("TYPE_BYTE_BINARY", 1), ("TYPE_BYTE_INDEXED", 3), ("TYPE_USHORT_GRAY", 1), ("TYPE_BYTE_GRAY", 1), ("TYPE_3BYTE_BGR", 3), ("TYPE_4BYTE_ABGR", 4)]


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("kind, channels", KINDS)
def test_every_kind_equals_another_decoder(spark, kind, channels, interlaced):
    content = javaimages.convert(spark, encode(_random((13, 21, 3))), "png", kind, interlaced)
    assert content[28] == interlaced
    d = png.decode_png(content)
    assert (d.reason, d.width, d.height, d.pixels.shape[2]) == (None, 21, 13, channels)
    if kind != "TYPE_USHORT_GRAY":  # the other decoder brightens 16-bit gray
        assert np.array_equal(np.broadcast_to(d.pixels[:, :, :3], (13, 21, 3)), javaimages.pixels(spark, content))


def test_sixteen_bits_and_transparency():
    def chunk(k, p):
        return struct.pack(">I", len(p)) + k + p + struct.pack(">I", zlib.crc32(k + p))

    def file(w, h, depth, colour, rows, *extra):
        header = struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, 0)
        return png.PNG_SIGNATURE + chunk(b"IHDR", header) + b"".join(extra) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")
    assert png.decode_png(file(3, 1, 16, 0, b"\0\0\0\x80\x80\xff\xff")).pixels.ravel().tolist() == [0, 128, 255]
    assert png.decode_png(file(2, 1, 8, 4, b"\0\x05\x06\x07\x08")).pixels.tolist() == [[[5, 5, 5, 6], [7, 7, 7, 8]]]
    assert png.decode_png(file(3, 1, 4, 0, b"\0\x0f\x10")).pixels.ravel().tolist() == [0, 255, 17]
    palette = chunk(b"PLTE", bytes(range(6)))
    assert png.decode_png(file(2, 1, 1, 3, b"\0\x40", palette, chunk(b"tRNS", b"\x09"))).pixels.tolist() == [[[0, 1, 2, 9], [3, 4, 5, 255]]]
    assert png.decode_png(file(2, 1, 2, 3, b"\0\x80", palette)).reason == "corrupt"  # a colour that the palette lacks
    assert png.decode_png(file(2, 1, 8, 3, b"\0\0\0")).reason == "corrupt"
    assert png.decode_png(file(2, 1, 3, 0, b"\0\0\0")).reason == "corrupt"


def test_short_image_data_is_corrupt():
    header = struct.pack(">IIBBBBB", 4, 4, 8, 0, 0, 0, 0)

    def chunk(k, p):
        return struct.pack(">I", len(p)) + k + p + struct.pack(">I", zlib.crc32(k + p) & 0xFFFFFFFF)
    # three rows of data for a four-row image
    data = zlib.compress(b"\x00" * 5 * 3)
    blob = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", data) + chunk(b"IEND", b"")
    assert png.decode_png(blob).reason == "corrupt"


def test_gray_helper_shape():
    assert gray([[1, 2], [3, 4]]).shape == (2, 2, 1)


def test_header_with_an_impossible_size_is_corrupt():
    content = bytearray(encode(gray([[1, 2], [3, 4]])))
    content[16:24] = b"\x7f\xff\xff\xff" * 2
    content[29:33] = zlib.crc32(content[12:29]).to_bytes(4, "big")
    assert png.decode_png(bytes(content)).reason == png.CORRUPT
