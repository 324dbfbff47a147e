"""Tables that cut a job's lineage, written to the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.workspace import shared_root

# A broadcast side may take this many bytes on every executor; a larger one is
# joined by shuffling both sides.
BROADCAST_BYTES = 64 << 20
# With this setting Spark deletes an execution's shuffle files when it ends.
# Otherwise they stay until the driver's garbage collector finds the plan unused,
# and many steps pile up on the executors' disks.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one run, each in a fresh folder under ``spark.checkpoint.dir``.

    A lost executor costs only the tasks it was running: later steps read the
    written files, not shuffle output.  ``drop`` frees a table of this run
    that nothing reads any more; the others stay until the shared folder is
    cleaned, because the returned result may still read them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = "/".join([shared_root(spark), "tripflow", "llm", f"{name}-{uuid.uuid4().hex}"])
        self._made: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table, free what its computation shuffled, and return it as read back."""
        path = f"{self.root}/{len(self._made)}-{uuid.uuid4().hex[:6]}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``keep`` of this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made[id(stored)])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def table_bytes(df: DataFrame) -> int:
    """Size of a table's rows in memory, from its row count and the lengths of its texts and lists."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        kind = field.dataType
        if isinstance(kind, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(kind, T.ArrayType):
            width = len(kind.elementType.fields) + 2 if isinstance(kind.elementType, T.StructType) else 1
            size += F.greatest(F.size(field.name), F.lit(0)) * F.lit(8 * width)
    return df.agg(F.sum(size)).first()[0] or 0


def small_side(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its measured size is within ``BROADCAST_BYTES``.

    A larger table is marked for a join by sorting, whatever Spark's own estimate says.
    """
    return F.broadcast(df) if table_bytes(df) <= BROADCAST_BYTES else df.hint("merge")
