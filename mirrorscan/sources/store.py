"""Versioned tables in the cluster's shared work folder.

Indexes, vector tables, audit logs and derived caches live below the folder the
session names in ``spark.checkpoint.dir`` (a shared, fault-tolerant file system
on a cluster). Each write goes to a fresh version folder::

    <root>/<name>/v=<stamp>-<tag>-<id>/_params/   one-row JSON of parameters
    <root>/<name>/v=<stamp>-<tag>-<id>/data/      Parquet, with Spark's _SUCCESS marker

A version is complete once ``data/_SUCCESS`` exists, so a job stopped half-way
leaves an incomplete folder that readers ignore, and a rerun writes one new
complete version. Older versions stay readable.

``materialize`` keeps one copy of a derived table per input signature (paths,
sizes and modification times of the inputs plus parameters). ``extend`` keeps a
derived table that grows with its source: files added to the source are worked
on once, and what is stored for earlier files stays as it is.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CODE_VERSION = "2"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A cluster session must name one. A local session without it gets a fresh
    scratch folder for this run, so single-machine trials need no setup.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as tasks on any machine understand it."""
    fs, p = _hadoop(spark, path)
    return fs.makeQualified(p).toString()


def input_signature(spark: SparkSession, paths: list[str]) -> list:
    """Length and modification time of every file under the given paths."""
    out = []
    for path in paths:
        fs, p = _hadoop(spark, path)
        if not fs.exists(p):
            out.append([path, None])
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
        out.append([path, sorted(entries)])
    return out


def _digest(obj) -> str:
    return hashlib.sha1(json.dumps(obj, sort_keys=True, default=str).encode()).hexdigest()[:20]


def source_key(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """Short digest naming a set of inputs (and parameters) by their current files."""
    return _digest([CODE_VERSION, params or {}, input_signature(spark, paths)])


def new_version_path(spark: SparkSession, name: str, tag: str = "w") -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:]
    return f"{work_root(spark)}/{name}/v={stamp}-{tag}-{uuid.uuid4().hex[:8]}"


def write_params(spark: SparkSession, version_path: str, params: dict) -> None:
    payload = json.dumps(params, sort_keys=True, default=str)
    spark.createDataFrame([(payload,)], "params string").coalesce(1).write.mode(
        "errorifexists").text(f"{version_path}/_params")


def read_params(spark: SparkSession, version_path: str) -> dict:
    row = spark.read.text(f"{version_path}/_params").first()
    return json.loads(row[0])


def write_version(df: DataFrame, name: str, params: dict | None = None,
                  partition_by: list[str] | None = None, tag: str = "w") -> str:
    """Write ``df`` as a new complete version of table ``name``; return its folder.

    ``tag`` names the kind of write (such as 'build' or 'takedowns') so that
    readers can pick the latest version of one kind.
    """
    spark = df.sparkSession
    path = new_version_path(spark, name, tag)
    write_params(spark, path, dict(params or {}))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/data")
    return path


def complete_versions(spark: SparkSession, name: str, tag: str | None = None) -> list[str]:
    """Folders of complete versions of ``name`` (of one tag if given), oldest first."""
    fs, base = _hadoop(spark, f"{work_root(spark)}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("v=") and (
                tag is None or p.getName().split("-")[-2] == tag):
            marker = spark._jvm.org.apache.hadoop.fs.Path(p, "data/_SUCCESS")
            if fs.exists(marker):
                out.append((p.getName(), p.toString()))
    return [path for _, path in sorted(out)]


def latest_version(spark: SparkSession, name: str, tag: str | None = None) -> str | None:
    versions = complete_versions(spark, name, tag)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.parquet(f"{version_path}/data")


def source_files(spark: SparkSession, path: str) -> list[tuple]:
    """(path, length, modification time) of each data file of the table at ``path``."""
    [(_, entries)] = input_signature(spark, [path])
    return [tuple(e) for e in entries or [] if not e[0].rsplit("/", 1)[-1].startswith(("_", "."))]


def continued_key(spark: SparkSession, path: str, params: dict | None = None) -> str:
    """Name for what is stored about the table at ``path``; it stays the same while files are only added.

    A changed or removed file gives a new name, so that everything stored for the table starts afresh.
    """
    files = source_files(spark, path)
    table = f"sources/{_digest([CODE_VERSION, path])}"
    latest = latest_version(spark, table, tag="files")
    known = {tuple(r) for r in read_version(spark, latest).collect()} if latest else set()
    continued = latest is not None and known <= set(files)
    name = read_params(spark, latest)["name"] if continued else uuid.uuid4().hex[:20]
    if not continued or len(known) < len(files):
        write_version(spark.createDataFrame(files, "path string, length long, modified long").coalesce(1), table,
                      {"name": name}, tag="files")
    return _digest([name, params or {}])


def extend(spark: SparkSession, name: str, path: str, params: dict, key: str, build) -> DataFrame:
    """The stored table derived from the table at ``path``, brought up to date with files added since.

    ``build(files)`` returns the rows of the given files, one per ``key``; rows whose key is stored already are
    left out, as they are copies.
    """
    table = f"cache/{name}/{continued_key(spark, path, params)}"
    versions = complete_versions(spark, table)
    done = {f for v in versions for f in read_params(spark, v)["files"]}
    fresh = [f for f, _, _ in source_files(spark, path) if f not in done]
    if fresh or not versions:
        rows = build(fresh or [path])
        if versions:
            stored = spark.read.parquet(*[f"{v}/data" for v in versions]).select(key)
            rows = rows.join(stored, key, "left_anti").select(rows.columns)
        versions.append(write_version(rows, table, {"files": fresh}))
    return spark.read.parquet(*[f"{v}/data" for v in versions])


def materialize(spark: SparkSession, name: str, inputs: list[str], params: dict, build) -> DataFrame:
    """Return the stored copy of a derived table, building it once per input signature.

    ``build()`` returns the DataFrame to store. The stored copy cuts the lineage,
    so later jobs and retries start from the written table.
    """
    key = _digest([CODE_VERSION, name, params, input_signature(spark, inputs)])
    path = f"{work_root(spark)}/cache/{name}/{key}"
    if not exists(spark, f"{path}/_SUCCESS"):
        attempt = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
        build().write.mode("errorifexists").parquet(attempt)
        fs, src = _hadoop(spark, attempt)
        _, dst = _hadoop(spark, path)
        if not fs.rename(src, dst) and not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(dst, "_SUCCESS")):
            raise RuntimeError(f"could not publish {path}")
    return spark.read.parquet(path)
