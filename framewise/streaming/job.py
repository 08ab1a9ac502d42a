"""Shared infrastructure for streaming jobs: workspace directory, trigger and idempotent sinks."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from framewise.session import setting, task_count
from framewise.sources.bucketed_table import BucketedTable
from framewise.sources.folder import open_folder
from framewise.sources.scratch import stage_briefly
from framewise.sources.tables import stream_table, table_bytes

_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_PARTITIONS_FILE = "state_partitions"
# Each partition keeps a state store open, so cap the count and defer excess input to later batches.
MAX_PARTITIONS_PER_TASK = 64

# Use RocksDB to keep state off the heap, since no watermark ever evicts it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    # Changelog checkpointing retains write buffers between batches, too costly with many stores.
    defaults = STATE_SETTINGS | (
        {_CHANGELOG_CHECKPOINTING_KEY: "false"}
        if n_partitions > task_count(spark)
        else {}
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        with setting(spark, "spark.sql.shuffle.partitions", n_partitions):
            yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A started job's streaming queries and a callable that reads their current output."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            for query in self.queries:
                query.stop()
        return self.result()


@dataclass(frozen=True)
class StreamHome:
    """Shared directory for a job's tables and checkpoints. Reusing it resumes the job.

    Without an ``interval`` such as ``"1 minute"``, a job processes the available data and stops.
    ``partition_bytes`` is the amount of `feed` input that one task aggregates per micro-batch.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    partition_bytes: int = 3 << 20

    def feed(self, data_dir: str, name: str) -> DataFrame:
        """Read a table as a rate-limited stream to bound task memory in a stateful job.

        A task holds all of a batch's keys for its state partition, and Spark fixes the partition
        count when a job first starts. The count is therefore derived from the initial backlog, and
        each batch is limited to the files that fit those partitions, with a minimum of one file.
        """
        folder = open_folder(self.spark, self.path)
        n_tasks = task_count(self.spark)
        if not folder.exists("checkpoints"):
            backlog_bytes = table_bytes(self.spark, data_dir, name)
            partitions_per_task = math.ceil(
                backlog_bytes / self.partition_bytes / n_tasks
            )
            n_partitions = n_tasks * min(
                max(partitions_per_task, 1), MAX_PARTITIONS_PER_TASK
            )
            folder.write(_PARTITIONS_FILE, [str(n_partitions).encode()])
        return stream_table(
            self.spark, data_dir, name, self._partitions() * self.partition_bytes
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: Sequence[str],
    ) -> BucketedTable:
        """Return a workspace table that supports upserts by key."""
        return BucketedTable(self.spark, f"{self.path}/{name}", schema, keys, bucket_by)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an append-only workspace table, which is empty before the first batch."""
        if not open_folder(self.spark, self.path).exists(name):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema).parquet(f"{self.path}/{name}").drop("batch")
        )

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Start appending a stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        return self._start(name, writer)

    def for_each_batch(
        self,
        name: str,
        updates: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start calling ``write_batch`` with each micro-batch of new or updated rows and its ID.

        The batch is materialized once, however often ``write_batch`` reads it. The last batch may
        be replayed after a restart, so ``write_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with stage_briefly(batch_df, self.spark) as staged_df:
                write_batch(staged_df, batch_id)

        return self._start(
            name, updates.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def repeat(self, name: str, action: Callable[[], None]) -> StreamingQuery:
        """Start calling ``action`` once per trigger interval."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self._start(name, ticks.writeStream.foreachBatch(lambda *_: action()))

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a table as a separate partition, which is overwritten on replay."""
        df.write.parquet(f"{self.path}/{name}/batch={batch_id}", mode="overwrite")

    def upsert(
        self,
        name: str,
        aggregates: DataFrame,
        keys: Sequence[str],
        bucket_by: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamJob:
        """Start upserting the results of a streaming aggregation into a table.

        ``enrich`` is applied to each batch of updated aggregates. Put joins there: they shuffle
        aggregates instead of events, and AQE, which streams lack, can split skewed partitions.
        """
        table = self.table(name, enrich(aggregates).schema, keys, bucket_by)

        def write_batch(batch_df: DataFrame, _: int) -> None:
            table.replace(enrich(batch_df))

        return StreamJob(
            [self.for_each_batch(name, aggregates, write_batch)], table.read
        )

    def _partitions(self) -> int:
        folder = open_folder(self.spark, self.path)
        if folder.exists(_PARTITIONS_FILE):
            return int(folder.read(_PARTITIONS_FILE))
        return task_count(self.spark)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.path}/checkpoints/{name}"
        with _state_store_defaults(self.spark, self._partitions()):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
