import numpy as np

from mirrorscan.functions import dhash


def test_flat_image_hashes_to_zero():
    text, words = dhash.fingerprint(np.full((8, 9), 77, np.uint8), 8)
    assert text == "0" * 16 and words == [0]


def test_rising_image_sets_every_bit():
    g = np.tile(np.arange(9, dtype=np.uint8) * 10, (8, 1))
    text, words = dhash.fingerprint(g, 8)
    assert text == "f" * 16 and words == [-1]


def test_lowest_and_highest_bit():
    g = np.zeros((8, 9), np.uint8)
    g[0, 1] = 5  # row 0: column 1 brighter than column 0 -> bit 0
    assert dhash.fingerprint(g, 8) == ("0000000000000001", [1])
    g = np.zeros((8, 9), np.uint8)
    g[7, 8] = 5  # row 7: column 8 brighter than column 7 -> bit 63
    text, words = dhash.fingerprint(g, 8)
    assert text == "8000000000000000" and words == [-(1 << 63)]


def test_resize_laws():
    g = np.random.default_rng(1).integers(0, 256, (8, 9), dtype=np.uint8)
    assert np.array_equal(dhash.resize(g, 9, 8), g)
    assert (dhash.resize(np.full((37, 51), 123, np.uint8), 9, 8) == 123).all()
    assert (dhash.resize(np.full((1, 1), 9, np.uint8), 33, 32) == 9).all()


def test_exact_halving_is_block_mean_rounded_half_up():
    g = np.random.default_rng(2).integers(0, 256, (16, 18), dtype=np.uint8)
    out = dhash.resize(g, 9, 8).astype(int)
    blocks = g.astype(int).reshape(8, 2, 9, 2).sum(axis=(1, 3))
    assert np.array_equal(out, (blocks + 2) // 4)


def test_gray_rule():
    rgb = np.array([[[10, 200, 30], [0, 0, 0]]], np.uint8)
    assert dhash.to_gray(rgb).tolist() == [[(299 * 10 + 587 * 200 + 114 * 30 + 500) // 1000, 0]]
    same = np.full((2, 3, 4), 55, np.uint8)
    assert (dhash.to_gray(same) == 55).all()
    g = np.arange(6, dtype=np.uint8).reshape(2, 3, 1)
    assert np.array_equal(dhash.to_gray(g), g[:, :, 0])


def test_wide_hash_words_round_trip():
    g = np.random.default_rng(5).integers(0, 256, (32, 33), dtype=np.uint8)
    text, words = dhash.fingerprint(g, 32)
    assert len(text) == 256 and len(words) == 16
    assert dhash.words_from_hex(text, 32) == words
    bits = dhash.hash_bits(g, 32)
    assert int(text, 16) == sum(1 << i for i, b in enumerate(bits) if b)
