"""Streaming account summary: tickets arrive as a stream, the summary stays current.

The stream de-duplicates ticket copies by ticket_id in the state store (so a
copy arriving in a later batch is still dropped) and keeps a streaming
aggregate per account. Each micro-batch's changed accounts are written by
``foreachBatch`` to a folder named after the batch id, overwriting it, so a
batch replayed after a restart writes the same rows again; the checkpoint
(offsets and state) makes the restart resume without loss or double
counting. There is no watermark: late tickets always count. Since every
ticket_id seen stays in the state, the state lives in RocksDB, on the
executors' disks, and a batch saves only what it changed.

Every MERGE_EVERY batches the latest row of each account is published as one
table. The current summary is that table with the few batches since, so reading
it costs the same however long the stream has run.

Every batch visits all state partitions, whatever it brings. So the files that wait when a stream
starts are read in at most BACKLOG_BATCHES batches, and its time grows with the tickets, not with the files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.functions.dates import utc_date
from rfmkit.operators.versions import PublishedTable
from rfmkit.session import new_work_path, table_path
from rfmkit.sources.tables import TICKET_ROLES

TICKET_SCHEMA = T.StructType([T.StructField(name, dtype) for name, dtype in TICKET_ROLES.items()])
# Batches whose changed accounts are kept apart before they are merged into one table.
MERGE_EVERY = 20
# Batches in which a stream reads the files that are there when it starts.
BACKLOG_BATCHES = 8
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, unless the session names another store.

    A query copies the session's settings when it starts, so they are put back afterwards.
    """
    added = {} if spark.conf.get(next(iter(STATE_SETTINGS)), None) else STATE_SETTINGS
    before = {key: spark.conf.get(key, None) for key in added}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _share_of_backlog(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Files per batch with which the files under ``path`` take at most BACKLOG_BATCHES batches."""
    try:
        files = len(spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException:  # a stream may start before its first file is there
        files = 0
    return max(-(-files // BACKLOG_BATCHES), 1)


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files read as a stream, oldest file first.

    By default a batch takes an equal share of the files that are there now. ``path`` may be a folder that files are added to, or a single file. The
    file source takes a plain path as its partition base, which must be a
    folder, so a single file is given as a one-file glob instead.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch or _share_of_backlog(spark, path, schema)))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def ticket_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Tickets read as a stream from Parquet files, oldest file first."""
    return file_stream(spark, path, TICKET_SCHEMA, files_per_batch)


def summary_updates(tickets: DataFrame) -> DataFrame:
    """Streaming per-account summary over tickets unique by ticket_id."""
    unique = (tickets.select("ticket_id", "account_id", "ticket_ts", "amount")
              .dropDuplicates(["ticket_id"]))
    return (unique.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.max("ticket_ts").alias("latest_ts"),
                 F.count(F.lit(1)).alias("num_tickets"),
                 F.sum("amount").alias("amount")))


def _merged(spark: SparkSession, updates_root: str) -> PublishedTable:
    return PublishedTable(spark, f"{updates_root}-merged")


def latest_updates(spark: SparkSession, updates_root: str, up_to_batch: int | None = None) -> DataFrame:
    """The newest update of each account: the last merged table and the batches since."""
    rows = spark.read.parquet(updates_root)
    if up_to_batch is not None:
        rows = rows.where(F.col("batch") <= F.lit(up_to_batch))
    table = _merged(spark, updates_root)
    merged = [v for v in table.versions() if up_to_batch is None or v <= up_to_batch]
    if merged:
        rows = rows.where(F.col("batch") > F.lit(merged[-1])).unionByName(table.read(merged[-1]))
    return (rows.groupBy("account_id")
            .agg(F.max("batch").alias("batch"),
                 F.max_by(F.struct("latest_ts", "num_tickets", "amount"), F.col("batch")).alias("s"))
            .select("account_id", "s.*", "batch"))


def current_summary(spark: SparkSession, updates_root: str,
                    up_to_batch: int | None = None) -> DataFrame:
    """The account summary as of a batch, by default the last one written."""
    return latest_updates(spark, updates_root, up_to_batch).select(
        "account_id", utc_date("latest_ts").alias("last_date"), F.col("num_tickets").cast("long"),
        F.col("amount").cast("decimal(28,2)"))


def write_batch(updates_root: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing one folder per batch id (idempotent)."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_root}/batch={batch_id}")
    return _write


def run_summary_stream(spark: SparkSession, source: str, updates_root: str, checkpoint: str,
                       on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process every ticket available now, then stop; resumable from checkpoint."""
    writer = write_batch(updates_root)

    def _batch(batch: DataFrame, batch_id: int) -> None:
        writer(batch, batch_id)
        if (batch_id + 1) % MERGE_EVERY == 0:
            _merged(spark, updates_root).publish(latest_updates(spark, updates_root, batch_id), version=batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    with state_on_disk(spark):
        query = (summary_updates(ticket_stream(spark, source))
                 .writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(_batch)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()


def streaming_account_summary(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The summary maintained by the stream after all tickets have arrived.

    With the ``root`` of an earlier run the stream goes on where that run stopped.
    """
    root = root or new_work_path(spark, "summary_stream")
    run_summary_stream(spark, table_path(base_dir, "tickets"), f"{root}/updates",
                       f"{root}/checkpoint")
    return current_summary(spark, f"{root}/updates")
