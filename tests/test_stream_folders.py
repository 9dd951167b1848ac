import os

import pyarrow.parquet as pq

from mirrorscan.streaming import index_updates
from rows import bag, data_root


def test_a_table_of_several_files_streams_like_one_file(spark, tmp_path):
    source = data_root("sf0.001")
    for name in os.listdir(source):
        if name != "images.parquet":
            os.symlink(f"{source}/{name}", tmp_path / name)
    rows = pq.read_table(f"{source}/images.parquet")
    (tmp_path / "images.parquet").mkdir()
    half = len(rows) // 2
    pq.write_table(rows[:half], tmp_path / "images.parquet" / "part-0.parquet")
    pq.write_table(rows[half:], tmp_path / "images.parquet" / "part-1.parquet")
    one = bag(index_updates.stream_index_registrations(spark, source).collect())
    several = bag(index_updates.stream_index_registrations(spark, str(tmp_path)).collect())
    assert one and one == several
