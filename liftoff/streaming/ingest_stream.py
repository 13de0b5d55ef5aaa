"""Incremental ingestion as a stream that takes what is new, stores it and stops.

Landed files are read with Structured Streaming; each micro-batch is one
ingestion run (``liftoff.plans.ingest.ingest_documents``) inside
``foreachBatch``.  The stored table itself holds the state: keys are
remembered forever, so no watermark is used and late lines or old launch dates
are never dropped.  The checkpoint records which files were taken; a restart
resumes after the last committed batch, and a batch replayed after a failure
adds only keys that are still missing.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftoff.operators.store import LaunchStore
from liftoff.plans.ingest import IngestResult, ingest_documents
from liftoff.session import configure_session


class BatchBudgetReached(RuntimeError):
    """Raised inside a micro-batch once a run's batch budget is used up.

    The batch is not committed, so the next start from the same checkpoint
    takes it up again.
    """


def landed_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from files under ``path``, oldest files first.

    Large Parquet files should hold several row groups: one is read by one task.
    """
    configure_session(spark)
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def json_lines_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed JSON Lines files as (landed_at, source_file,
    block_start, body), oldest files first.

    Streams cannot number rows, so pass ``prepare=add_line_positions`` to
    ``run_ingest_stream``: each micro-batch then gets ``line_pos`` and the
    columns of ``liftoff.sources.documents.read_json_lines``, and
    ``JSON_LINES_ORDER`` orders lines the same way.  Each file is read whole
    within one micro-batch, and batches follow file modification time.
    """
    configure_session(spark)
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("body"),
    )


def add_line_positions(batch: DataFrame) -> DataFrame:
    """A micro-batch of ``json_lines_stream`` with ``line_pos``: an id that
    grows with the line's position within its file split."""
    return batch.select("landed_at", "source_file", "block_start",
                        F.monotonically_increasing_id().alias("line_pos"), "body")


@dataclass
class StreamRun:
    """What one start of the stream did: one ingest result per micro-batch."""

    batches: list[IngestResult] = field(default_factory=list)
    stopped_early: bool = False

    @property
    def inserted(self) -> int:
        return sum(b.inserted for b in self.batches)

    @property
    def duplicate(self) -> int:
        return sum(b.duplicate for b in self.batches)

    @property
    def rejected(self) -> int:
        return sum(b.rejected for b in self.batches)


def run_ingest_stream(stream: DataFrame, store: LaunchStore, checkpoint: str, *,
                      run_time: dt.datetime | str | None = None,
                      order: Sequence[str] = ("doc_seq",), max_batches: int | None = None,
                      query_name: str | None = None,
                      prepare: Callable[[DataFrame], DataFrame] | None = None,
                      **ingest_options) -> StreamRun:
    """Run the ingest stream until it has caught up (or ``max_batches`` batches
    are done), then stop and refresh readers of the table.

    Each micro-batch's run id is derived from the checkpoint's batch id, so a
    replayed batch replaces its own outcome record instead of adding one.
    ``prepare``, when given, shapes each micro-batch before it is ingested.
    """
    run = StreamRun()
    lock = threading.Lock()
    tag = checkpoint.rstrip("/").rsplit("/", 1)[-1]
    # Only what ``prepare`` adds can differ when a batch is read again.
    ingest_options.setdefault("stored_order", prepare is None)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        with lock:
            if max_batches is not None and len(run.batches) >= max_batches:
                raise BatchBudgetReached(f"batch budget of {max_batches} used")
        session = configure_session(batch.sparkSession)
        batch_store = LaunchStore(session, store.root, store.table_name, store.view_name, store.buckets)
        if prepare is not None:
            batch = prepare(batch)
        result = ingest_documents(batch, batch_store, run_time=run_time,
                                  run_id=f"s{tag}-{batch_id:010d}", order=order,
                                  **ingest_options)
        with lock:
            run.batches.append(result)

    writer = (stream.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    try:
        query.awaitTermination()
    except Exception as err:
        if "BatchBudgetReached" not in str(err):
            raise
        run.stopped_early = True
    finally:
        if query.isActive:
            query.stop()
    store.spark.catalog.refreshTable(store.table_name)
    return run
