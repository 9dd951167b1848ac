import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from mirrorscan.functions.png import decode_png
from mirrorscan.operators import decode
from pngmaker import encode


def test_outputs_are_passed_on_a_few_pictures_at_a_time():
    batch = pa.RecordBatch.from_pydict({"image_id": list(range(200)), "content": pa.array([None] * 200, pa.binary())})
    run = decode._kernel("content", ["image_id"], ("reason",), decode_png, None, {}, {"reason": pa.string()})
    out = list(run([batch]))
    assert max(b.num_rows for b in out) <= 64
    assert pa.Table.from_batches(out).to_pydict() == {"image_id": list(range(200)), "reason": ["missing"] * 200}


def test_measures_see_the_gray_grid_of_valid_pictures(spark):
    png = encode(np.full((3, 5, 1), 7, np.uint8))
    rows = spark.createDataFrame([(1, png), (2, None)], "image_id long, content binary")
    out = decode.image_features(rows, ("valid",), measures={"total": (T.LongType(), lambda gray: int(gray.sum()))})
    assert sorted(map(tuple, out.collect())) == [(1, True, 105), (2, False, None)]
