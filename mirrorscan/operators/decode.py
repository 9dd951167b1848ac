"""Decode image bytes into pixels, gray grids and fingerprints in one pass.

``image_features`` is the only place that touches image bytes. It runs the
PNG/NumPy kernel with ``mapInArrow`` (Arrow batches, no per-row serialisation),
keeps every other input column as it is, and adds the requested outputs. Jobs
ask only for the small outputs they need, so the bytes are dropped inside the
same task that read them and never reach a shuffle.

Outputs:

``reason``          null when valid, else 'missing', 'empty', 'not_png' or 'corrupt'
``valid``           reason is null
``width``, ``height``, ``channels``
``pixels``          decoded samples, row by row, channels in stored order
``gray``            8-bit gray grid, width*height bytes
``resized8``        the 9 x 8 grid the size-8 fingerprint compares
``grid32``          the 33 x 32 grid the size-32 fingerprint compares
``content_length``  byte length of the content (null when missing)
``content_sha``     SHA-256 of non-empty content, for byte-identity grouping
``pixel_sha``       SHA-256 of (width, height, channels, pixels) of valid images
``fp8``/``words8``  size-8 fingerprint as hex and as one signed 64-bit word
``fp32``/``words32`` size-32 fingerprint as hex and as sixteen 64-bit words
``turned32``        size-32 fingerprints, as hex and words, of the picture in each of ``dhash.ORIENTATIONS``
"""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from mirrorscan.functions import dhash, png

OUTPUT_TYPES = {
    "reason": T.StringType(),
    "valid": T.BooleanType(),
    "width": T.IntegerType(),
    "height": T.IntegerType(),
    "channels": T.IntegerType(),
    "pixels": T.BinaryType(),
    "gray": T.BinaryType(),
    "resized8": T.BinaryType(),
    "grid32": T.BinaryType(),
    "content_length": T.LongType(),
    "content_sha": T.BinaryType(),
    "pixel_sha": T.BinaryType(),
    "fp8": T.StringType(),
    "words8": T.ArrayType(T.LongType()),
    "fp32": T.StringType(),
    "words32": T.ArrayType(T.LongType()),
    "turned32": T.ArrayType(T.StructType([T.StructField("fp", T.StringType()), T.StructField("words", T.ArrayType(T.LongType()))])),
}

_ARROW_TYPES = {
    "reason": pa.string(),
    "valid": pa.bool_(),
    "width": pa.int32(),
    "height": pa.int32(),
    "channels": pa.int32(),
    "pixels": pa.binary(),
    "gray": pa.binary(),
    "resized8": pa.binary(),
    "grid32": pa.binary(),
    "content_length": pa.int64(),
    "content_sha": pa.binary(),
    "pixel_sha": pa.binary(),
    "fp8": pa.string(),
    "words8": pa.list_(pa.int64()),
    "fp32": pa.string(),
    "words32": pa.list_(pa.int64()),
    "turned32": pa.list_(pa.struct([("fp", pa.string()), ("words", pa.list_(pa.int64()))])),
}

SMALL_FEATURES = (
    "reason", "valid", "width", "height", "channels", "content_length",
    "content_sha", "pixel_sha", "fp8", "words8", "fp32", "words32",
)

ROWS = 64  # pictures whose outputs a task holds before it passes them on


def _row_outputs(content, outputs, decode, measures):
    decoded = decode(content)
    values = dict.fromkeys(outputs)
    if "reason" in values:
        values["reason"] = decoded.reason
    if "valid" in values:
        values["valid"] = decoded.reason is None
    if "content_length" in values:
        values["content_length"] = None if content is None else len(content)
    if "content_sha" in values and content:
        values["content_sha"] = hashlib.sha256(content).digest()
    if decoded.reason is not None:
        return values
    pixels = decoded.pixels
    values["width"] = decoded.width if "width" in values else None
    values["height"] = decoded.height if "height" in values else None
    values["channels"] = decoded.channels if "channels" in values else None
    if "pixels" in values:
        values["pixels"] = pixels.tobytes()
    if "pixel_sha" in values:
        head = struct.pack(">III", decoded.width, decoded.height, decoded.channels)
        values["pixel_sha"] = hashlib.sha256(head + pixels.tobytes()).digest()
    gray = None
    if measures or any(k in values for k in ("gray", "resized8", "grid32", "fp8", "words8", "fp32", "words32", "turned32")):
        gray = dhash.to_gray(pixels)
    if "gray" in values:
        values["gray"] = gray.tobytes()
    if "resized8" in values:
        values["resized8"] = dhash.resize(gray, 9, 8).tobytes()
    if "grid32" in values:
        values["grid32"] = dhash.resize(gray, 33, 32).tobytes()
    if "fp8" in values or "words8" in values:
        text, words = dhash.fingerprint(gray, 8)
        values["fp8"] = text if "fp8" in values else None
        values["words8"] = words if "words8" in values else None
    if "fp32" in values or "words32" in values:
        text, words = dhash.fingerprint(gray, 32)
        values["fp32"] = text if "fp32" in values else None
        values["words32"] = words if "words32" in values else None
    if "turned32" in values:
        turned = (dhash.fingerprint(turn(gray), 32) for turn in dhash.ORIENTATIONS.values())
        values["turned32"] = [{"fp": text, "words": words} for text, words in turned]
    return values | {name: measure(gray) for name, measure in measures.items()}


def _kernel(content_col: str, keep: list[str], outputs: tuple[str, ...], decode, load, measures: dict, types: dict):
    def run(batches):
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            cols = {k: [] for k in types}
            for content in batch.column(content_col):
                content = content.as_py() if load is None else load(content.as_py())
                row = _row_outputs(content, outputs, decode, measures)
                for k in types:
                    cols[k].append(row.get(k))
            arrays = [batch.column(k) for k in keep]
            arrays += [pa.array(cols[k], type=kind) for k, kind in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + list(types))
    return run


def image_features(df: DataFrame, outputs=SMALL_FEATURES, content_col: str = "content", decode=png.decode_png,
                   load=None, measures: dict | None = None) -> DataFrame:
    """Replace ``content_col`` by the requested decoded outputs, keeping other columns.

    ``decode`` turns bytes into a ``png.Decoded``. If ``content_col`` holds no bytes but names them, such as a path,
    ``load`` gets the bytes for each value, inside the task. ``measures`` names further columns, each with its type and a
    function that computes it from the gray grid of a valid picture, so that the grid itself never leaves the task.
    """
    measures = measures or {}
    outputs = tuple(outputs)
    unknown = set(outputs) - set(OUTPUT_TYPES)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}")
    keep = [f.name for f in df.schema.fields if f.name != content_col]
    fields = [f for f in df.schema.fields if f.name != content_col]
    fields += [T.StructField(k, OUTPUT_TYPES[k]) for k in outputs]
    fields += [T.StructField(k, kind) for k, (kind, _) in measures.items()]
    types = {k: _ARROW_TYPES[k] for k in outputs} | {k: to_arrow_type(kind) for k, (kind, _) in measures.items()}
    functions = {k: measure for k, (_, measure) in measures.items()}
    return df.mapInArrow(_kernel(content_col, keep, outputs, decode, load, functions, types), T.StructType(fields))
