"""Plain-Python derivations of job results from the tables, for comparison."""

import re
from functools import lru_cache

import pyarrow.parquet as pq

from mirrorscan.functions import dhash, png


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct(rs, key):
    out = {}
    for r in rs:
        out.setdefault(r[key], r)
    return out


def fingerprints(content, n):
    d = png.decode_png(content)
    if d.reason:
        return None
    text, _ = dhash.fingerprint(dhash.to_gray(d.pixels), n)
    return int(text, 16)


def listed_keys(root):
    keys = set()
    for r in rows(root, "manifest_lines"):
        key = re.sub(r"^[ \t\r\n]+|[ \t\r\n]+$", "", r["line_text"])
        if key:
            keys.add((r["list_name"].split("/", 1)[0], key))
    return keys


def hash_index(root):
    keys = listed_keys(root)
    out = {}
    for i, r in distinct(rows(root, "images"), "image_id").items():
        if (r["bucket"], r["object_key"]) in keys:
            fp = fingerprints(r["content"], 32)
            if fp is not None:
                out[i] = dict(r, fp=fp)
    counts = {}
    for r in out.values():
        counts[r["fp"]] = counts.get(r["fp"], 0) + 1
    for r in out.values():
        r["n_same"] = counts[r["fp"]]
    return out


def upload_fps(root, n):
    out = {}
    for i, r in distinct(rows(root, "uploads"), "upload_id").items():
        fp = fingerprints(r["content"], n)
        if fp is not None:
            out[i] = fp
    return out


def hex_of(fp, n):
    return f"{fp:0{n * n // 4}x}"


@lru_cache(maxsize=None)
def pictures(root, table="images", key="image_id"):
    """Every distinct row by its key, with ``decoded`` and, of valid pictures, the fingerprints ``fp8`` and ``fp32``."""
    out = {}
    for i, r in distinct(rows(root, table), key).items():
        d = png.decode_png(r["content"])
        valid = d.reason is None
        out[i] = dict(r, decoded=d, fp8=fingerprints(r["content"], 8) if valid else None,
                      fp32=fingerprints(r["content"], 32) if valid else None)
    return out


def far(a, b):
    """Number of differing bits."""
    return (a ^ b).bit_count()


def verdicts(root, index):
    """Each upload's first match in the index: upload_id -> (distance, fingerprint, image_id), or None."""
    out = {}
    for u, r in pictures(root, "uploads", "upload_id").items():
        near = [(far(r["fp32"], x["fp"]), hex_of(x["fp"], 32), i) for i, x in index.items()
                if r["fp32"] is not None and far(r["fp32"], x["fp"]) <= 10]
        out[u] = min(near, default=None)
    return out


def families(index):
    """Lists of indexed images that are connected by steps of at most 10 bits, lone images left out."""
    left, out = set(index), []
    while left:
        group, todo = [], [left.pop()]
        while todo:
            i = todo.pop()
            group.append(i)
            near = {j for j in left if far(index[i]["fp"], index[j]["fp"]) <= 10}
            left -= near
            todo += near
        if len(group) > 1:
            out.append(sorted(group))
    return out
