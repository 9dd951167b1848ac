import numpy as np
import pytest

import javaimages
from mirrorscan.functions import jpeg
from pngmaker import encode


def _photo(height, width):
    """A made-up photograph: smooth shades with some noise."""
    y, x = np.indices((height, width))
    shades = np.stack([128 + 100 * np.sin(x / 9 + k) * np.cos(y / (7 + k)) for k in range(3)], 2)
    return np.clip(shades + np.random.default_rng(1).normal(0, 6, shades.shape), 0, 255).astype(np.uint8)


@pytest.mark.parametrize("size", [(8, 8), (33, 50), (70, 17), (1, 1)])
@pytest.mark.parametrize("kind, progressive", [("TYPE_BYTE_GRAY", False), ("TYPE_BYTE_GRAY", True), ("TYPE_3BYTE_BGR", False), ("TYPE_3BYTE_BGR", True)])
def test_pixels_equal_another_decoder(spark, kind, progressive, size):
    content = javaimages.convert(spark, encode(_photo(*size)), "jpeg", kind, progressive, 0.8)
    assert (b"\xff\xc2" in content) == progressive
    d = jpeg.decode_picture(content)
    assert (d.reason, d.height, d.width, d.channels) == (None, *size, 1 if kind == "TYPE_BYTE_GRAY" else 3)
    other = javaimages.pixels(spark, content).astype(int)
    if d.channels == 1:
        apart = abs(d.pixels - other)
    else:  # decoders spread the halved colours differently, but not the brightness
        apart = abs((d.pixels - other) @ [0.299, 0.587, 0.114])
    assert apart.max() <= 2 and apart.mean() < 0.6


def test_damaged_files(spark):
    content = javaimages.convert(spark, encode(_photo(40, 40)), "jpeg", "TYPE_3BYTE_BGR", False, 0.9)
    assert jpeg.decode_picture(content[:-2]).reason is None  # only the end marker is missing
    for cut in (2, 3, 20, 200, 400, len(content) // 2, len(content) - 12):
        assert jpeg.decode_picture(content[:cut]).reason == "corrupt"
    rng = np.random.default_rng(0)
    for _ in range(200):  # whatever the damage, there is an answer
        broken = bytearray(content)
        broken[rng.integers(2, len(broken))] = rng.integers(256)
        assert jpeg.decode_picture(bytes(broken)).reason in (None, "corrupt")
    assert [jpeg.decode_picture(c).reason for c in (None, b"", b"GIF89a")] == ["missing", "empty", "not_picture"]
    assert jpeg.decode_picture(encode(_photo(3, 4))).reason is None
