"""Replacing files of a table while others read it and append to it.

Landing appends small files and keeps a log of its own, so its files can't be
merged or changed in place. Instead, rows are written anew under
``_rewritten`` inside the table, which Spark's readers skip, and an index
there names the files that the new ones replace. :func:`read_current` goes by
the latest index: a reader sees the table before a rewrite or after it, never
a mix, and files that landing adds meanwhile are read as they are. A run that
was cut off leaves files that no index names.

Replaced files stay on disk for readers that have begun; once those are done,
whoever keeps the storage can delete what :func:`replaced_files` lists. Run
one rewrite of a table at a time. The driver holds names of files, as it does
for any scan, but no rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.session import use_micros_timestamps

SIDE = "_rewritten"


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()), found


def _index(spark: SparkSession, root: str) -> tuple[set[str], set[str]] | None:
    """The files that others replace, and those that replace them; None for a table that was never rewritten."""
    files, table = _hadoop_path(spark, root)
    _, index = _hadoop_path(spark, f"{root}/{SIDE}/index")
    if not files.exists(table) or files.getFileStatus(table).isFile() or not files.exists(index):
        return None
    rows = spark.read.schema("file string, replaced boolean, version long").parquet(f"{root}/{SIDE}/index")
    latest = rows.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    names = rows.where(F.col("version") == latest).collect()
    return {r.file for r in names if r.replaced}, {r.file for r in names if not r.replaced}


def _within(spark: SparkSession, root: str, uris: Iterable[str]) -> set[str]:
    """Files, given as Spark names them, as paths inside the table."""
    files, table = _hadoop_path(spark, root)
    base = files.makeQualified(table).toUri().getPath().rstrip("/") + "/"
    return {path[path.index(base) + len(base) :] for path in map(unquote, uris)}


def _current(spark: SparkSession, root: str, schema: StructType) -> tuple[set[str], set[str], set[str]]:
    """The table's own files that count, those written anew that do, and those replaced."""
    replaced, new = _index(spark, root) or (set(), set())
    own = _within(spark, root, spark.read.schema(schema).parquet(root).inputFiles())
    return own - replaced, new, replaced


def _read(spark: SparkSession, root: str, schema: StructType, own: set[str], new: set[str]) -> list[DataFrame]:
    parts = [(own, root), (new, f"{root}/{SIDE}/data")]
    return [
        spark.read.schema(schema).option("basePath", base).parquet(*[f"{root}/{name}" for name in sorted(names)])
        for names, base in parts
        if names
    ]


def _rows(spark: SparkSession, schema: StructType, parts: list[DataFrame]) -> DataFrame:
    columns = schema.fieldNames()
    return reduce(DataFrame.unionAll, [p.select(*columns) for p in parts] or [spark.createDataFrame([], schema)])


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table's rows, each once, whether or not files of it were rewritten."""
    if _index(spark, root) is None:
        return spark.read.schema(schema).parquet(root)
    own, new, _ = _current(spark, root, schema)
    return _rows(spark, schema, _read(spark, root, schema, own, new))


def replaced_files(spark: SparkSession, root: str) -> list[str]:
    """Files of the table that no new reader opens, and those that a run which was cut off left behind.

    Ask while no rewrite of the table is running: its files are in no index yet.
    """
    replaced, new = _index(spark, root) or (set(), set())
    files, data = _hadoop_path(spark, f"{root}/{SIDE}/data")
    written = []
    if files.exists(data):
        found = files.listFiles(data, True)
        while found.hasNext():
            written.append(found.next().getPath().toUri().toString())
    left = {name for name in _within(spark, root, written) if name.endswith(".parquet")} - new
    return [f"{root}/{name}" for name in sorted(replaced | left)]


def _rewrite(
    spark: SparkSession, root: str, schema: StructType, chosen: set[str], partition: str | None, keep: Column | None = None
) -> None:
    """Write the rows of the ``chosen`` files anew, those that ``keep`` is true for, and publish the result."""
    own, new, replaced = _current(spark, root, schema)
    rows = _rows(spark, schema, _read(spark, root, schema, own & chosen, new & chosen))
    if keep is not None:
        rows = rows.where(keep)
    run = f"{root}/{SIDE}/data/run={uuid.uuid4().hex}"
    use_micros_timestamps(spark)
    # About one file for each partition, and more for those that are large.
    writer = rows.hint("rebalance", *([partition] if partition else [])).write
    (writer.partitionBy(partition) if partition else writer).parquet(run)
    written = _within(spark, root, spark.read.schema(schema).parquet(run).inputFiles())
    index = [(name, True) for name in replaced | chosen] + [(name, False) for name in (new - chosen) | written]
    # One file, which appears at once or not at all.
    names = spark.createDataFrame(index, "file string, replaced boolean").coalesce(1)
    names.write.parquet(f"{root}/{SIDE}/index/version={time.time_ns()}")


def merge_files(spark: SparkSession, root: str, schema: StructType, partition: str, before: str) -> None:
    """Merge the small files of every ``partition`` whose value is less than ``before``.

    Files that an earlier run has merged stay as they are, so a row is
    written once more and not with every run. Partitions with a single file to
    merge are left alone, and so is the one for NULL.
    """
    own, _, _ = _current(spark, root, schema)
    by_value: dict[str, set[str]] = {}
    for name in own:
        folder = name.split("/")[0]
        value = folder.removeprefix(f"{partition}=")
        if value != folder and value < before and not value.startswith("__"):
            by_value.setdefault(value, set()).add(name)
    chosen = set().union(*(names for names in by_value.values() if len(names) > 1))
    if chosen:
        _rewrite(spark, root, schema, chosen, partition)


def remove_rows(spark: SparkSession, root: str, schema: StructType, condition: Column, partition: str | None = None) -> None:
    """Remove the rows for which ``condition`` is true; only files that hold one are written anew."""
    own, new, _ = _current(spark, root, schema)
    held: set[str] = set()
    for part in _read(spark, root, schema, own, new):
        files = part.where(condition).select("_metadata.file_path").distinct().collect()
        held |= _within(spark, root, (r.file_path for r in files))
    if held:
        _rewrite(spark, root, schema, held, partition, ~F.coalesce(condition, F.lit(False)))
