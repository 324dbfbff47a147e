"""Tables derived from landing files, kept up to date file by file.

Every landing file has a key: a digest of its path, length and time of change.
A derived table stores the rows of each file apart, under that key.  Bringing
the table up to date therefore reads only files that are new or rewritten, and
rows of a file that was withdrawn or rewritten are no longer read.

Batches, streams and reruns of single months all write runs of the same kind.
Whichever wrote a file's rows last is the one that readers see, so a file never
counts twice, whoever brings it and however often.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.sinks import filesystem, land_partitions, latest_partitions
from tripflow.sources.tables import landed_path, read_files

# Holds, in each run, the keys of the files whose rows it has in full.
WHOLE_FILES = "_files"


def landing_files(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Key and path of every file of a landing table; a table that is not there has none."""
    fs, path = filesystem(spark, landed_path(spark, folder, name))
    found, waiting = {}, [path] if fs.exists(path) else []
    while waiting:
        for status in fs.listStatus(waiting.pop()):
            child = status.getPath()
            if child.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                waiting.append(child)
                continue
            parts = (child.toUri().getRawPath(), status.getLen(), status.getModificationTime())
            found[hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:16]] = child.toString()
    return found


def file_key() -> Column:
    """The key of the file that a row was read from; for tables just read, before any other step."""
    # Spark and the file system write a path's scheme and host in different ways.
    path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    parts = [path, F.col("_metadata.file_size"), F.unix_millis("_metadata.file_modification_time")]
    return F.substring(F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256), 1, 16)


def tagged(rows: DataFrame, source: str) -> DataFrame:
    """Rows just read, with the name of their table as ``source`` and their file's key as ``file``."""
    return rows.withColumns({"source": F.lit(source), "file": file_key()})


class FileTable:
    """A stored table whose rows have their file's key in ``file``."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType | str, partition_by: tuple[str, ...] = ()):
        self.spark, self.base, self.schema = spark, base.rstrip("/"), schema
        self.partition_by = [*partition_by, "part"]

    def add(self, rows: DataFrame, whole: list[str] | None = None, emptied: list[str] | None = None, replace: bool = False) -> str:
        """Store rows in one run and return its folder.

        ``whole`` names the files of which ``rows`` has everything, by default
        all that it has rows of.  ``emptied``
        names stored parts that the run replaces even if it has no rows for
        them, and ``replace`` makes it replace the table.
        """
        run = land_partitions(rows.withColumn("part", F.col("file")), self.base, self.partition_by, replace, emptied)
        if whole is None:
            fs, _ = filesystem(self.spark, run)
            pattern = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([run, *["*=*"] * len(self.partition_by)]))
            whole = sorted({found.getPath().getName().removeprefix("part=") for found in fs.globStatus(pattern)})
        for key in whole:
            fs, mark = filesystem(self.spark, f"{run}/{WHOLE_FILES}/{key}")
            fs.mkdirs(mark)
        return run

    def held(self) -> set[str]:
        """Keys of all files that are stored in full."""
        fs, base = filesystem(self.spark, self.base)
        marks = fs.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/*/{WHOLE_FILES}/*")) if fs.exists(base) else None
        return {mark.getPath().getName() for mark in marks or []}

    def parts(self) -> dict[tuple[str, ...], str]:
        """Folder of every stored part, by its partition values."""
        return latest_partitions(self.spark, self.base, len(self.partition_by))

    def read(self, keys: set[str]) -> DataFrame:
        """Rows of the files with these keys, each from the run that wrote it last."""
        paths = sorted(path for part, path in self.parts().items() if part[-1].removeprefix("part=") in keys)
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


def read_landed(spark: SparkSession, folder: str, name: str, keys: dict[str, str]) -> DataFrame:
    """Rows of chosen files of a landing table, tagged with ``source`` and ``file``."""
    return tagged(read_files(spark, landed_path(spark, folder, name), sorted(keys.values())), name)
