"""Sinks: reports as headed CSV, typed Parquet tables, the landed trip table
partitioned by pickup year and month, and named views for ad-hoc SQL.

Outputs are never overwritten in place.  Each write goes to a new folder
named by a sortable run stamp, and readers pick the newest complete one, so
a stopped job leaves earlier results intact and no job deletes anything.
The landed trip table applies the same rule per partition: a rerun writes
only its months, as a new run, and readers take each month from the newest
complete run that holds it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_run_folder(base: str) -> str:
    """A fresh child folder of ``base`` whose name sorts by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{stamp}-{uuid.uuid4().hex[:8]}"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def latest_complete(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """Newest child folder of ``base`` that holds ``marker`` (a finished write)."""
    fs, jpath = filesystem(spark, base)
    if not fs.exists(jpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(("_", ".")):
            continue
        child = f"{base.rstrip('/')}/{name}"
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{child}/{marker}")):
            return child
    return None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark an output made of several writes as finished, so that ``latest_complete`` finds it."""
    fs, marker = filesystem(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def write_csv_report(df: DataFrame, base: str, order_by: list[str] | None = None) -> DataFrame:
    """Write a report as one headed CSV file, its lines ordered by ``order_by``, and return it read back.

    Reading back with the report's own schema gives the same typed rows and
    means the report is computed once, by the write.  One file holds it,
    because the size of a report is bounded by its key space (hours,
    classes, zones).
    NULL is written as an empty field, so empty text reads back as NULL;
    the published reports have no empty text keys.
    """
    spark = df.sparkSession
    schema = df.schema
    path = new_run_folder(base)
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def write_csv_layers(df: DataFrame, base: str, layer_by: list[str]) -> DataFrame:
    """Write a report too large for one file as headed CSV, a folder for each layer, and return it read back."""
    path = new_run_folder(base)
    _writer(df, layer_by).option("header", "true").csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", "true").csv(path).select(*df.columns)


def write_table(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write typed Parquet into a new run folder and return the table read back.

    The read-back cuts lineage: later stages start from the stored files
    rather than recomputing the plan, which also survives executor loss.
    """
    path = new_run_folder(base)
    _writer(df, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _writer(df: DataFrame, partition_by: list[str] | None):
    """A writer whose file count follows the size of each partition, not tasks times partitions.

    The rebalance hint lets adaptive execution merge a partition's small
    pieces and split a large one over several tasks.
    """
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


# Ends the folder name of a run that replaces the whole table.
WHOLE_RUN = "-whole"


def land_partitions(
    df: DataFrame, base: str, partition_by: list[str], whole: bool = False, emptied: list[str] | None = None
) -> str:
    """Write ``df`` partitioned by ``partition_by`` as a new run of the table at ``base``.

    Each run is a new folder; a run replaces, for readers, exactly the
    partitions it holds (see ``latest_partitions``).  A ``whole`` run
    replaces the table, so partitions that vanished from the input vanish
    for readers.  ``emptied`` names partitions (``year=2015/month=2``) that
    the run replaces even if it has no rows for them.  Nothing is
    overwritten or deleted, and a run stopped before its commit has no
    ``_SUCCESS`` marker, so readers never see it: no partial or doubled
    partition.
    """
    run = new_run_folder(base) + (WHOLE_RUN if whole else "")
    _writer(df, partition_by).parquet(run)
    for partition in emptied or []:
        fs, folder = filesystem(df.sparkSession, f"{run}/{partition}")
        fs.mkdirs(folder)
    return run


def _partition_dirs(fs, jvm, folder: str, depth: int) -> list[str]:
    if depth == 0:
        return [folder]
    out = []
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
        name = status.getPath().getName()
        if status.isDirectory() and "=" in name and not name.startswith(("_", ".")):
            out.extend(_partition_dirs(fs, jvm, f"{folder}/{name}", depth - 1))
    return out


def latest_partitions(spark: SparkSession, base: str, depth: int) -> dict[tuple[str, ...], str]:
    """For every partition of the table at ``base``, the folder of the newest complete run holding it."""
    fs, jpath = filesystem(spark, base)
    if not fs.exists(jpath):
        return {}
    jvm = spark.sparkContext._jvm
    runs = sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
    latest: dict[tuple[str, ...], str] = {}
    for name in runs:
        run = f"{base.rstrip('/')}/{name}"
        if name.startswith(("_", ".")) or not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/_SUCCESS")):
            continue
        if name.endswith(WHOLE_RUN):
            latest.clear()
        for leaf in _partition_dirs(fs, jvm, run, depth):
            latest[tuple(leaf[len(run) + 1 :].split("/"))] = leaf
    return latest


def read_latest_partitions(spark: SparkSession, base: str, depth: int, schema: T.StructType) -> DataFrame:
    """The table at ``base`` as readers see it: each partition from its newest complete run.

    The partition folders are read as plain folders, so the result holds
    the stored columns only; partition values follow from them.
    """
    paths = sorted(latest_partitions(spark, base, depth).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose each table as a session view for ad-hoc ``spark.sql`` queries."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
