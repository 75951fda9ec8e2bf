"""Routed file sinks and their manifests.

Rows are routed by ordinary columns: each distinct key gets its own folder
through ``partitionBy``, and a ``repartition`` on the same keys first puts
every key in exactly one task, so each write makes one file per key (or per
key and shard).  Keys are copied into helper columns before partitioning
because ``partitionBy`` removes its columns from the files, and a record must
keep all of its fields.

Re-runs are safe: batch writes use dynamic partition overwrite, so a re-run
replaces exactly the folders it writes and leaves the others alone, and the
output committer stages files until the job succeeds.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landkeep.schemas import top_level_fields
from landkeep.sources.avro import avro_format, no_records


def _strip_scheme(path: str) -> str:
    p = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", path)
    p = re.sub(r"^//+", "/", p)
    return posixpath.normpath(p)


def _fixed_prefix(path: str) -> str:
    """Longest leading part of a path or glob without wildcard characters."""
    parts = _strip_scheme(path).split("/")
    fixed = []
    for part in parts:
        if any(ch in part for ch in "*?[{"):
            break
        fixed.append(part)
    return "/".join(fixed) or "/"


def assert_disjoint(inputs: str | Sequence[str], output: str) -> None:
    """Refuse an output location that overlaps the input files.

    Output written inside the tree an input glob covers would be read back as
    input by the next run, and an input inside the output would be
    overwritten while it is read.
    """
    out = _strip_scheme(output)
    # A file path's own folder is where a sibling output would land.  Many files share few folders.
    folders = {
        raw.rpartition("/")[0] or "/" if raw.endswith(".avro") and "/" in raw else raw: raw
        for raw in ([inputs] if isinstance(inputs, str) else inputs)
    }
    for folder, raw in folders.items():
        tree = _fixed_prefix(folder)
        for a, b in ((out, tree), (tree, out)):
            if a == b or a.startswith(b.rstrip("/") + "/"):
                raise ValueError(f"output {output} overlaps input {raw}")


def gather_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows with every key in exactly one task, keys being spread over all shuffle partitions.

    With the number given, adaptive execution leaves the partitions alone.  It
    would judge them by their bytes and give thousands of small files to one
    task, but making a file takes its time however small it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def write_routed(
    df: DataFrame,
    root: str,
    keys: Sequence[str],
    fmt: str,
    schema_json: str | None = None,
    shard: Column | None = None,
    overwrite: bool = True,
    observation: Observation | None = None,
    split_large: bool = False,
) -> None:
    """Write ``df`` with one folder per distinct value of ``keys``.

    ``keys`` must be columns of ``df`` that are not part of the record; they
    become folder names and leave the files.  With ``shard`` the rows of one
    key are spread over at most as many files as ``shard`` has values,
    otherwise each key is written as exactly one file.  ``split_large`` lets
    Spark spread a key that holds much of the data over several tasks and
    files instead, by the sizes it measures.  ``overwrite`` replaces
    only the folders this write produces.  ``observation`` counts the rows as
    they reach the files, after the exchange, so a task that runs again is not
    counted twice.
    """
    spark = df.sparkSession
    part_cols = [F.col(k) for k in keys]
    if shard is not None:
        df = df.withColumn("__shard", shard)
        part_cols.append(F.col("__shard"))
    routed = df.hint("rebalance", *part_cols) if split_large else gather_keys(df, *part_cols)
    if shard is not None:
        routed = routed.drop("__shard")
    if observation is not None:
        routed = routed.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = routed.write.format(fmt)
    if fmt == "avro" or fmt == avro_format(spark):
        writer = writer.format(avro_format(spark))
    if schema_json is not None:
        writer = writer.option("avroSchema", schema_json)
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.partitionBy(*keys).save(root)


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _new_files(spark: SparkSession, root: str, keys: Sequence[str]) -> dict[str, list[str]]:
    """Newly written data files by leaf folder of a routed layout; one glob lists them all."""
    fs, pattern = hadoop_path(spark, "/".join([root.rstrip("/"), *[f"{k}=*" for k in keys], "part-*"]))
    by_leaf: dict[str, list[str]] = {}
    for status in fs.globStatus(pattern) or []:
        folder, _, name = status.getPath().toString().rpartition("/")
        by_leaf.setdefault(folder, []).append(name)
    return by_leaf


def publish_file_names(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    name_for: Callable[[dict[str, str]], str],
    into: str | None = None,
) -> int:
    """Give each newly written file of a routed layout a stable public name.

    ``keys`` are the folder levels under ``root`` (``<key>=<value>``) and
    ``name_for`` maps the escaped folder values of a leaf to a file name.
    A leaf holding one new data file gets that name; a leaf holding several
    gets ``-<i>`` before the extension.  Files that already carry a public
    name are left alone, so publishing twice is harmless.  With ``into`` the
    files move to that folder, and ``name_for`` gives their path below it.
    It is one rename per file, metadata work only.
    """
    fs, _ = hadoop_path(spark, root)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    renamed, made = 0, set()
    for folder, names in _new_files(spark, root, keys).items():
        parts = folder.split("/")[-len(keys):] if keys else []
        values = {k: p[len(k) + 1 :] for k, p in zip(keys, parts)}
        target = f"{into or folder}/{name_for(values)}"
        parent = target.rpartition("/")[0]
        if into and parent not in made:
            fs.mkdirs(Path(parent))
            made.add(parent)
        for i, name in enumerate(sorted(names)):
            final = target
            if len(names) > 1:
                stem, dot, ext = target.rpartition(".")
                final = f"{stem}-{i:05d}{dot}{ext}" if dot else f"{target}-{i:05d}"
            if not fs.rename(Path(f"{folder}/{name}"), Path(final)):
                raise OSError(f"could not publish {folder}/{name} as {final}")
            renamed += 1
    return renamed


@contextmanager
def _scoped_conf(spark: SparkSession, settings: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _listing_settings(spark: SparkSession) -> dict[str, str]:
    # Keep folder keys as text, and list many folders per task: one task per
    # folder costs more than the listing itself.
    return {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(8, spark.sparkContext.defaultParallelism * 2)
        ),
    }


def read_routed(
    spark: SparkSession,
    root: str | Sequence[str],
    fmt: str,
    schema_json: str | None = None,
    keys: Sequence[str] = (),
    base: str | None = None,
) -> DataFrame:
    """Read a routed layout back, keeping folder keys as text.

    Without this, Spark would turn the keys ``007`` and ``7`` into the same
    integer.  Loading the root folder (not a glob) also honours a streaming
    sink's commit log, so files of unfinished batches are never read.
    ``keys`` are folder keys the result must have even when none exist.  A
    glob or a list of folders needs a ``base``, below which all folder names are
    keys.
    """
    reader = spark.read.format(avro_format(spark) if fmt == "avro" else fmt)
    if schema_json is not None:
        reader = reader.option("avroSchema", schema_json)
    if base is not None:
        reader = reader.option("basePath", base)
    with _scoped_conf(spark, _listing_settings(spark)):
        df = reader.load(root if isinstance(root, str) else list(root))
    # A layout with no key folders yet (nothing written) still has its keys.
    for key in keys:
        if key not in df.columns:
            df = df.withColumn(key, F.lit(None).cast("string"))
    return df


def read_if_written(spark: SparkSession, base: str, pattern: str, schema_json: str, keys: Sequence[str]) -> DataFrame:
    """The Avro records below the folders of ``base`` that match a pattern, or an empty table if none does.

    Of the folder keys only ``keys`` become columns.
    """
    fs, path = hadoop_path(spark, f"{base}/{pattern}")
    if not fs.globStatus(path):
        return no_records(spark, schema_json).withColumns({key: F.lit(None).cast("string") for key in keys})
    records = read_routed(spark, f"{base}/{pattern}", "avro", schema_json, keys, base)
    return records.select(*top_level_fields(schema_json), *keys)


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add the path and name of the file each row was read from."""
    return df.withColumn("file_path", F.col("_metadata.file_path")).withColumn(
        "file_name", F.col("_metadata.file_name")
    )


def file_manifest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, files and one file name per key of a routed layout read back."""
    with_files = with_file_columns(df)
    return with_files.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_path").cast("int").alias("n_files"),
        F.min("file_name").alias("file_name"),
    )
