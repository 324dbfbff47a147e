"""Exactly-once sinks for streaming aggregations.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
totals of the keys that batch touched; the running totals live in the state
store inside the checkpoint.  ``append_updates`` appends those rows to a
Parquet folder partitioned by batch id, and ``latest_per_key`` reads the
newest row of every key.  If a batch is replayed after a stop, it emits the
same totals under the same id again, so the read is unchanged: nothing is
lost, nothing doubles, and no file is ever rewritten or deleted.

A long-running stream adds one row per touched key per batch.
``compact_updates`` writes the latest row of every key as a snapshot beside
the sink, stamped with the last batch it covers; reads then take the newest
snapshot plus only the batch folders after it (partition pruning), so read
cost follows the number of keys, not the age of the stream.  The jobs call
``maybe_compact`` after each run, which compacts once enough batches have
piled up since the last snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sources.sinks import filesystem, latest_complete, path_exists, write_table


def append_updates(
    updates: DataFrame, sink: str, checkpoint: str, trigger_available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Start the aggregation in update mode, appending each batch's rows under its ``batch_id``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(sink)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    if name:
        writer = writer.queryName(name)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _snapshots(sink: str) -> str:
    return sink.rstrip("/") + "_snapshots"


def _rows_since_snapshot(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame | None:
    """Newest snapshot rows plus sink rows of later batches, or None when nothing was written.

    Without a ``schema`` the files must tell it, which they cannot if no batch had rows.
    """
    reader = spark.read.schema(f"{schema}, batch_id bigint") if schema else spark.read
    snapshot_path = latest_complete(spark, _snapshots(sink))
    parts = []
    upto = None
    if snapshot_path is not None:
        snapshot = reader.parquet(snapshot_path)
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        parts.append(snapshot)
    if path_exists(spark, sink):
        rows = reader.parquet(sink)
        if upto is not None:
            rows = rows.filter(F.col("batch_id") > F.lit(upto))
        parts.append(rows)
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], F.col("v.batch_id").alias("batch_id"))


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The newest emitted values of every key (an empty table if nothing was written yet)."""
    rows = _rows_since_snapshot(spark, sink, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest(rows, keys, values).drop("batch_id")


def compact_updates(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> str | None:
    """Write the latest row of every key as a new snapshot beside ``sink``; returns its folder."""
    rows = _rows_since_snapshot(spark, sink)
    if rows is None:
        return None
    write_table(_latest(rows, keys, values), _snapshots(sink))
    return latest_complete(spark, _snapshots(sink))


def batches_since_snapshot(spark: SparkSession, sink: str) -> int:
    """Number of batch folders in ``sink`` newer than its latest snapshot (a folder listing)."""
    snapshot_path = latest_complete(spark, _snapshots(sink))
    upto = -1
    if snapshot_path is not None:
        upto = spark.read.parquet(snapshot_path).agg(F.max("batch_id")).first()[0]
    fs, jpath = filesystem(spark, sink)
    if not fs.exists(jpath):
        return 0
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sum(1 for i in ids if i > upto)


def maybe_compact(spark: SparkSession, sink: str, keys: list[str], values: list[str], every: int = 50) -> str | None:
    """Compact the sink once more than ``every`` batches have arrived since its last snapshot."""
    if batches_since_snapshot(spark, sink) > every:
        return compact_updates(spark, sink, keys, values)
    return None
