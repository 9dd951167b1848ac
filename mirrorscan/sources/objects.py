"""Picture files in storage, one per image, listed, read, written and deleted by Spark tasks.

Files are named by their image's id and lie in numbered subfolders, so that a hundred million of them can be listed in
parallel and never pass through the driver. Tasks reach storage through PyArrow, which knows local and shared folders,
HDFS and the common object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorscan.sources import store

SUBFOLDERS = 256
LISTED = "image_id long, path string, size long, modified long"
FILE_NAME = re.compile(r"(\d{1,18})(\.\w+)?$")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if re.match(r"[a-z0-9]+:", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(image_id, path, size, modified) of every file below ``folder`` whose name is a number, with any extension.

    Each task lists some of the subfolders; no file is opened. The result shows the folder as it is when it is computed.
    """
    root = store.qualified(spark, folder)
    system, inside = filesystem(root)
    top = system.get_file_info(fs.FileSelector(inside, allow_not_found=True))
    subfolders = [x.base_name for x in top if x.type == fs.FileType.Directory] + [""]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inside = filesystem(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                place = fs.FileSelector(f"{inside}/{name}", recursive=bool(name), allow_not_found=True)
                found = [(int(m[1]), f"{root}{x.path.removeprefix(inside)}", x.size, x.mtime_ns) for x in system.get_file_info(place)
                         if x.type == fs.FileType.File and (m := FILE_NAME.fullmatch(x.base_name))]
                columns = zip(*found, strict=True) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, [pa.int64(), pa.string(), pa.int64(), pa.int64()], strict=True)],
                    names=["image_id", "path", "size", "modified"])

    names = spark.createDataFrame([(x,) for x in subfolders], "name string")
    return names.repartition(min(len(subfolders), 4 * spark.sparkContext.defaultParallelism)).mapInArrow(run, LISTED)


def read_file(path: str) -> bytes | None:
    """The bytes of a file, or None if it is gone."""
    system, inside = filesystem(path)
    try:
        with system.open_input_stream(inside) as f:
            return f.read()
    except FileNotFoundError:
        return None


class ObjectFolder:
    """A new folder of picture files in the work folder.

    Every instance makes a folder of its own and can delete files there only, never files that were there before.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = store.qualified(spark, f"{store.work_root(spark)}/objects/{uuid.uuid4().hex}")
        system, inside = filesystem(self.path)
        system.create_dir(inside, recursive=True)

    def files(self) -> DataFrame:
        """The files that are there now; see ``list_files``."""
        return list_files(self.spark, self.path).checkpoint()

    def _each(self, rows: DataFrame, act) -> None:
        """Call ``act(file system, subfolder, file, *other columns)`` for every row, in tasks."""
        root = self.path

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, inside = filesystem(root)
            for batch in batches:
                for image_id, *others in zip(*(batch.column(k) for k in range(batch.num_columns)), strict=True):
                    subfolder = f"{inside}/{image_id.as_py() % SUBFOLDERS:03d}"
                    act(system, subfolder, f"{subfolder}/{image_id.as_py()}", *(x.as_py() for x in others))
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["n"])

        rows.mapInArrow(run, "n long").agg(F.sum("n")).collect()

    def put(self, images: DataFrame) -> None:
        """Write the ``content`` of each ``image_id``, replacing files of the same image. Null contents write nothing.

        A file appears whole or not at all, so tasks can be repeated.
        """
        def write(system: fs.FileSystem, subfolder: str, file: str, content: bytes) -> None:
            system.create_dir(subfolder, recursive=True)
            part = f"{file}.{uuid.uuid4().hex}.part"
            with system.open_output_stream(part) as out:
                out.write(content)
            system.move(part, file)

        self._each(images.filter("image_id is not null and content is not null").select("image_id", "content"), write)

    def delete(self, images: DataFrame) -> None:
        """Delete the files of each ``image_id``. Files that are gone already are no error, so a stopped run can be repeated."""
        def remove(system: fs.FileSystem, subfolder: str, file: str) -> None:
            try:
                system.delete_file(file)
            except FileNotFoundError:
                pass

        self._each(images.filter("image_id is not null").select("image_id").distinct(), remove)
