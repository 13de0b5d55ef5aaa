"""Ingestion runs: landed documents into the stored table, first write wins.

One run takes a DataFrame of landed lines (a body column plus a unique arrival
order, ``doc_seq`` by default) and:

1. parses and validates every line once and writes the narrow per-line record
   (arrival, key, reject reason; body and source kept only for rejects) to the
   run's outcome folder beside the store;
2. from that record, finds for each valid key its earliest line and keeps the
   keys not yet stored (partial aggregation, then an anti join on the key
   column only), and writes those winners' arrivals;
3. selects the winning lines by arrival, enriches only them and appends them.

Written folders cut the lineage between the steps, so a failed step is redone
from files, never from the store it is appending to.  Rerunning a run (same
``run_id``) or a retry after a partial append adds only keys still missing.  A
run that was stopped while it appended leaves a marker: done again, it also
counts as inserted what its stopped attempt had stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from liftoff.files import exists, put_marker, remove_own
from liftoff.operators.dedup import first_arrival_per_key, new_keys
from liftoff.operators.enrich import to_stored_rows
from liftoff.operators.store import LaunchStore
from liftoff.operators.validate import DEFAULT_REQUIRED, classify_documents
from liftoff.session import configure_session
from liftoff.sources.http import fetch_urls
from liftoff.sources.polls import POLL_ORDER, fetched_documents, poll_documents


def new_run_id() -> str:
    return "r" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + uuid.uuid4().hex[:8]


@dataclass
class IngestResult:
    """Counts of one run; they add up to the lines read."""

    run_id: str
    inserted: int
    duplicate: int
    rejected: int
    store: LaunchStore = field(repr=False)
    source: str = "documents"
    order: tuple[str, ...] = ("doc_seq",)
    key: str = "id"

    @property
    def lines(self) -> int:
        return self.inserted + self.duplicate + self.rejected

    def outcomes(self) -> DataFrame:
        """Per line: arrival, key, status ('inserted', 'duplicate' or
        'rejected') and reject reason."""
        return run_outcomes(self.store, self.run_id, self.source, self.order, self.key)

    def counts(self) -> DataFrame:
        spark = self.store.spark
        return spark.createDataFrame(
            [(self.inserted, self.duplicate, self.rejected)],
            "inserted BIGINT, duplicate BIGINT, rejected BIGINT")


def _lines_path(store: LaunchStore, source: str) -> str:
    return f"{store.outcomes_path(source)}/lines"


def _inserted_path(store: LaunchStore, source: str) -> str:
    return f"{store.outcomes_path(source)}/inserted"


def _run_folder(path: str, run_id: str) -> str:
    return f"{path}/run_id={run_id}"


def _write_run(df: DataFrame, path: str, run_id: str, mode: str = "overwrite") -> None:
    """Replace the run's folder, also when ``df`` is empty: a rerun of a run
    must never find the record of an earlier, finished attempt."""
    df.write.mode(mode).parquet(_run_folder(path, run_id))


def _read_run(store: LaunchStore, path: str, run_id: str) -> DataFrame:
    return store.spark.read.parquet(_run_folder(path, run_id))


def run_outcomes(store: LaunchStore, run_id: str, source: str = "documents",
                 order: Sequence[str] = ("doc_seq",), key: str = "id") -> DataFrame:
    lines = _read_run(store, _lines_path(store, source), run_id)
    inserted = _read_run(store, _inserted_path(store, source), run_id).select(
        *order, F.lit(True).alias("_inserted")).distinct()  # attempts may have chosen the same line
    return lines.join(inserted, on=list(order), how="left").select(
        "*",
        F.when(F.col("reject_reason").isNotNull(), "rejected")
        .when(F.col("_inserted"), "inserted").otherwise("duplicate").alias("status"),
    ).drop("_inserted")


def ingest_documents(documents: DataFrame, store: LaunchStore, *,
                     run_time: dt.datetime | str | None = None, run_id: str | None = None,
                     order: Sequence[str] = ("doc_seq",), key: str = "id",
                     required: Sequence[str] = DEFAULT_REQUIRED, body: str = "body",
                     keep_rejected: Sequence[str] = ("source_file", "body"),
                     seed: int = 42, source: str = "documents",
                     count_field: str = "payloads", stored_order: bool = False) -> IngestResult:
    """Append every valid landed line whose key is not stored yet; first write wins.

    ``order`` names the arrival columns (unique per line); among new lines of
    one key the smallest arrival wins.  ``run_time`` is the ingestion time
    stamped on the new rows (default 2024-01-01 00:00:00 UTC).  The store must
    exist (``LaunchStore.ensure``).  ``run_id`` stands for these very lines.

    ``stored_order`` says that the arrival columns are read from storage.  Where
    they are numbered while reading they can differ from scan to scan, so all
    steps then use one written copy of the lines, which goes when the run ends.
    """
    spark = configure_session(store.spark)
    run_id = run_id or new_run_id()
    order = tuple(order)
    keep = [c for c in keep_rejected if c in documents.columns and c not in order and c != key]
    copy = None
    if not stored_order:
        used = [c for c in documents.columns if c in (*order, *keep, body)]
        copy = f"{store.root}/landed-lines/{uuid.uuid4().hex}"
        documents.select(used).write.parquet(copy)
        documents = spark.read.parquet(copy)
    classified = classify_documents(documents, body, key, required, count_field)

    # Step 1: the per-line record, narrow except for rejected lines.
    lines = classified.select(
        *order, key, "reject_reason",
        *[F.when(F.col("reject_reason").isNotNull(), F.col(c)).alias(c) for c in keep])
    seen = Observation()
    _write_run(lines.observe(seen, F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")),
               _lines_path(store, source), run_id)
    lines = _read_run(store, _lines_path(store, source), run_id)

    # Step 2: the earliest line of each key that is not stored yet.
    valid = lines.where(F.col("reject_reason").isNull()).select(key, *order)
    winners = new_keys(first_arrival_per_key(valid, key, order), store.keys(), key)
    appending = f"{_run_folder(_inserted_path(store, source), run_id)}/_APPENDING"
    resumed, attempt = exists(spark, appending), uuid.uuid4().hex
    chosen_now = Observation()
    _write_run(winners.select(*order, key, F.lit(attempt).alias("attempt")).observe(chosen_now, F.count(F.lit(1)).alias("n")),
               _inserted_path(store, source), run_id, mode="append" if resumed else "overwrite")
    inserted = _read_run(store, _inserted_path(store, source), run_id)
    put_marker(spark, appending)

    # Step 3: enrich only the lines chosen now and append them.
    chosen = documents.join(inserted.where(F.col("attempt") == attempt).select(*order), on=list(order), how="left_semi")
    rows = to_stored_rows(
        classify_documents(chosen, body, key, required, count_field).where("reject_reason IS NULL"),
        run_time=run_time, key=key, seed=seed, count_field=count_field)
    appended = Observation()
    store.append(rows.observe(appended, F.count(F.lit(1)).alias("n")))

    # The lines were counted as they were written; only earlier attempts are not in these counts.
    n_lines, n_rejected, n_chosen = seen.get["n"], seen.get["rejected"], chosen_now.get["n"]
    n_inserted = inserted.agg(F.count_distinct(key)).first()[0] if resumed else n_chosen
    if appended.get["n"] != n_chosen:
        raise RuntimeError(f"run {run_id} chose {n_chosen} new lines but stored {appended.get['n']}")
    remove_own(spark, appending)
    if copy:
        remove_own(spark, copy)
    return IngestResult(run_id=run_id, inserted=n_inserted,
                        duplicate=n_lines - n_rejected - n_inserted,
                        rejected=n_rejected, store=store, source=source,
                        order=order, key=key)


@dataclass
class PipelineResult:
    """One end-to-end run: ingest counts, the summary view and the reports."""

    ingest: IngestResult
    created_table: bool
    summary: DataFrame
    reports: object

    def counts(self) -> DataFrame:
        return self.ingest.counts()


def run_pipeline(documents: DataFrame, store: LaunchStore, *,
                 run_time: dt.datetime | str | None = None,
                 initial_rows: DataFrame | None = None, export_dir: str | None = None,
                 strict_reports: bool = False, **ingest_options) -> PipelineResult:
    """Create the table if absent, ingest, replace the summary view and run the
    four reports over the updated table (exported when ``export_dir`` is given).

    Landed documents are not checked for readable dates or outcomes, so after
    an ingest the table may hold text such as ``"maybe"``.  By default the
    view and reports therefore read such values as unknown; with
    ``strict_reports`` they fail on them instead, as a cast would.  An export
    stops at the first failing report (recorded in the result) without undoing
    the ingest.  Storage errors propagate; they are not reported as duplicates.
    """
    from liftoff.plans.suite import export_report_suite, report_suite

    created = store.ensure(initial_rows)
    result = ingest_documents(documents, store, run_time=run_time, **ingest_options)
    summary = store.replace_summary_view(strict=strict_reports)
    if export_dir is not None:
        reports = export_report_suite(store.table(), export_dir, strict=strict_reports,
                                      raise_on_failure=False)
    else:
        reports = report_suite(store.table(), strict=strict_reports)
    return PipelineResult(ingest=result, created_table=created, summary=summary, reports=reports)


def ingest_in_runs(documents: DataFrame, store: LaunchStore, run_of: str, *,
                   max_runs: int | None = None, order: Sequence[str] = ("doc_seq",),
                   source: str = "documents", **ingest_options) -> DataFrame | None:
    """Ingest documents as successive runs, resuming after the last finished run.

    ``run_of`` is a SQL expression giving each line's run (for instance
    ``to_date(landed_at)`` for daily runs); runs are taken in ascending order.
    Runs already recorded in the store's progress log are skipped, so a call
    after a stop resumes where the previous one ended and a finished run done
    again adds nothing.  A run that has more lines than were recorded for it has
    late ones and is done again, which adds only the keys still missing.  Runs
    are ordered by the value of ``run_of``, so numbers count as numbers.  Up to ``max_runs`` runs are done per call, together in
    one pass: ordering arrivals by (run, arrival) makes that pass store exactly
    what the runs one after another would, and per-run counts are recorded.
    Every line needs a run: a NULL run raises ``ValueError`` instead of
    leaving the line out.  Returns the per-run counts of this call (None when
    nothing was left).
    """
    spark = store.spark
    progress_path = f"{store.root}/progress/{source}"
    with_run = documents.withColumn("_run", F.expr(run_of))
    arrival = F.col(order[0])
    runs = with_run.groupBy("_run").agg(
        F.count(F.lit(1)).alias("lines"), F.min(arrival).alias("first"), F.max(arrival).alias("last")).withColumn(
        "run", F.col("_run").cast("string"))
    if _path_has_data(spark, progress_path):
        recorded = spark.read.parquet(progress_path).groupBy("run").agg(
            F.max(F.expr("inserted + duplicate + rejected")).alias("recorded"))
        runs = runs.join(recorded, "run", "left").where("recorded IS NULL OR lines > recorded")
    if max_runs is not None:
        runs = runs.orderBy("_run").limit(max_runs)  # a NULL run comes first
    # Each step below asks which runs to take; written, the list costs one pass over the documents.
    to_do = f"{store.root}/runs-to-do/{uuid.uuid4().hex}"
    runs.select("_run", "first", "last").write.parquet(to_do)
    try:
        runs = spark.read.parquet(to_do)
        n_runs, without_run, first, last = runs.agg(
            F.count(F.lit(1)), F.count_if(F.col("_run").isNull()), F.min("first"), F.max("last")).first()
        if without_run:
            # A line without a run would never be ingested; refuse rather than drop it.
            raise ValueError(f"run expression {run_of!r} is NULL for some lines")
        if not n_runs:
            return None
        if ingest_options.get("stored_order") and isinstance(first, int):
            # Lines are mostly stored as they arrived, so files that hold none of these runs are not read.
            with_run = with_run.where(arrival.isNull() | arrival.between(first, last))
        chunk = with_run.join(runs.select("_run"), "_run", "left_semi")
        result = ingest_documents(chunk, store, order=("_run", *order), source=source, **ingest_options)
    finally:
        remove_own(spark, to_do)
    per_run = result.outcomes().groupBy(F.col("_run").cast("string").alias("run")).agg(
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "duplicate").alias("duplicate"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    ).withColumn("batch_run_id", F.lit(result.run_id))
    per_run.write.mode("append").parquet(progress_path)
    return spark.read.parquet(progress_path).where(F.col("batch_run_id") == result.run_id)


def run_progress(store: LaunchStore, source: str = "documents") -> DataFrame:
    """Per-run inserted, duplicate and rejected counts recorded so far."""
    return store.spark.read.parquet(f"{store.root}/progress/{source}")


def _path_has_data(spark, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except Exception as err:  # a missing folder is the only expected failure
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def ingest_polls(polls: DataFrame, store: LaunchStore, *, order: Sequence[str] = POLL_ORDER,
                 **options) -> tuple[IngestResult, dict[str, int]]:
    """Ingest the documents of all successful polls, and count the failed polls per reason.

    The lines of the run and the counted failures add up to the polls read.
    """
    failures = poll_documents(polls).where("NOT fetched").groupBy("failure").count().collect()
    result = ingest_documents(fetched_documents(polls), store, order=order, source="polls", **options)
    return result, {row["failure"]: row["count"] for row in failures}


def fetch_and_ingest(requests: DataFrame, store: LaunchStore, *, run_id: str | None = None,
                     fetch: Callable[[DataFrame], DataFrame] = fetch_urls, order: Sequence[str] = POLL_ORDER,
                     **options) -> tuple[IngestResult, DataFrame]:
    """Fetch every request, land the answers, ingest the launches among them, and tell what became of each request.

    ``fetch`` turns requests into answers in the shape of a poll log.  All answers
    are written beside the store, failed ones with their reason, before any is
    ingested; a run that is done again takes the written answers and sends no
    second request.  The returned rows have the ``order`` columns, a ``status``
    (``failed``, ``rejected``, ``inserted`` or ``duplicate``), the key and the reason.
    """
    spark = configure_session(store.spark)
    run_id = run_id or new_run_id()
    path = f"{store.root}/answers/run_id={run_id}"
    if not exists(spark, f"{path}/_SUCCESS"):
        answers = fetch(requests)
        if "polled_at" not in answers.columns:
            answers = answers.withColumnRenamed("fetched_at", "polled_at")
        poll_documents(answers).write.mode("overwrite").parquet(path)
    answers = spark.read.parquet(path)
    result = ingest_documents(answers.where("fetched").drop("fetched", "failure", "id"), store, run_id=run_id, order=order,
                              source="requests", stored_order=True, **options)
    failed = answers.where("NOT fetched").select(
        *order, F.lit("failed").alias("status"), F.lit(None).cast("string").alias("id"), F.col("failure").alias("reason"))
    return result, failed.unionByName(result.outcomes().select(
        *order, "status", "id", F.col("reject_reason").alias("reason")))
