"""Order-free comparison of result rows from Spark and DuckDB."""

import datetime
import math
import os


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    if isinstance(v, datetime.datetime):
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
