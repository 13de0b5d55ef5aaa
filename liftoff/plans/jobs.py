"""Named jobs over a folder of tables, one function of (spark, tables_dir) each.

``tables_dir`` holds ``launch_documents``, ``stored_launches`` and
``poll_responses`` as Parquet.  Jobs that append never touch those inputs: the
stored table is first copied into a fresh store in the session's shared
checkpoint folder (``spark.checkpoint.dir``), and everything is written there.
Each job returns a DataFrame read after its writes have finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.functions import expr
from liftoff.functions.draws import uniform_draw
from liftoff.operators.dedup import first_arrival_per_key, new_keys
from liftoff.operators.enrich import (
    add_launch_delay,
    add_payload_mass,
    stamp_ingestion_time,
    to_stored_rows,
)
from liftoff.operators.rank import rank_all
from liftoff.operators.store import LaunchStore
from liftoff.operators.validate import (
    classify_documents,
    rejected_documents,
    rejection_summary,
    required_field_check as _required_field_check,
    valid_documents as _valid_documents,
)
from liftoff.plans import changes, reports
from liftoff.plans.fields import extract_json_fields as _extract_json_fields
from liftoff.plans.fields import launch_fields, launch_site_values
from liftoff.plans.ingest import fetch_and_ingest, ingest_documents, ingest_in_runs, ingest_polls, run_pipeline, run_progress
from liftoff.plans.measures import site_turnaround
from liftoff.plans.quality import field_quality
from liftoff.plans.suite import export_report_suite
from liftoff.schema import MASS, RAW, STORED_COLUMNS
from liftoff.session import configure_session, work_dir
from liftoff.sources import documents as docsrc
from liftoff.sources.http import land_urls
from liftoff.sources.polls import poll_documents, poll_outcomes


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "launch_documents")


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "stored_launches")


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "poll_responses")


def scratch_store(spark: SparkSession, tables_dir: str, purpose: str,
                  seed_from_stored: bool = True) -> LaunchStore:
    """A new store in the shared checkpoint folder, seeded with stored_launches."""
    root = work_dir(spark, purpose)
    name = "raw_launches_" + root.rsplit("-", 1)[-1]
    store = LaunchStore(spark, root, table_name=name)
    store.ensure(stored(spark, tables_dir).select(*STORED_COLUMNS) if seed_from_stored else None)
    return store


# -- reading and validating landed lines ---------------------------------------

def read_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docsrc.typed_document_fields(landed(spark, tables_dir)).select(
        "doc_seq", "is_object", "id", "name", "date_utc", "success", "launchpad", "payload_count")


def success_flag_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docsrc.success_flags(landed(spark, tables_dir)).select(
        "doc_seq", "raw_success", "success", "readable", "is_true")


def launch_year_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docsrc.launch_dates(landed(spark, tables_dir)).select(
        "doc_seq", "raw_date", "launch_ts", "launch_year", "readable")


def payload_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docsrc.payload_counts(landed(spark, tables_dir)).select("doc_seq", "payload_count")


def required_field_check(spark: SparkSession, tables_dir: str,
                         required=("id", "name", "date_utc")) -> DataFrame:
    return _required_field_check(landed(spark, tables_dir), required).select(
        "doc_seq", "reject_reason")


def valid_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_documents(classify_documents(landed(spark, tables_dir))).select(
        "doc_seq", "landed_at", "id", "body")


def rejected_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, written to the quarantine beside a store and read back."""
    store = scratch_store(spark, tables_dir, "rejects", seed_from_stored=True)
    result = ingest_documents(landed(spark, tables_dir), store, stored_order=True)
    return store.rejects(run_id=result.run_id).select(
        "doc_seq", "source_file", "body", "reject_reason")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed lines fail, for which reason, from how many files."""
    return rejection_summary(classify_documents(landed(spark, tables_dir)))


def rejected_documents_inline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_documents(classify_documents(landed(spark, tables_dir))).select(
        "doc_seq", "source_file", "body", "reject_reason")


# -- per-line enrichment --------------------------------------------------------

def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_documents(classify_documents(landed(spark, tables_dir)))


def enrich_payload_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_payload_mass(_valid(spark, tables_dir)).select("doc_seq", "id", "mass_2dp", "mass_kg")


def enrich_launch_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_launch_delay(_valid(spark, tables_dir)).select(
        "doc_seq", "id", "delay_2dp", "delay_minutes")


def stamp_ingestion_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stamp_ingestion_time(_valid(spark, tables_dir)).select(
        "doc_seq", "fetched_at_timestamp", "fetched_at_text")


def enrich_document_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_stored_rows(_valid(spark, tables_dir), keep=("doc_seq",)).select(
        "doc_seq", "id", "raw_data")


def repeatable_uniform_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, tables_dir).select(
        "id", expr(uniform_draw("id", "mass")).alias("u_mass"),
        expr(uniform_draw("id", "delay")).alias("u_delay"))


# -- keys -----------------------------------------------------------------------

def first_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(spark, tables_dir).select("id", "doc_seq")
    return first_arrival_per_key(valid).select("id", "doc_seq", "copies")


def new_keys_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(spark, tables_dir).select("id", "doc_seq")
    return new_keys(first_arrival_per_key(valid), stored(spark, tables_dir)).select("id", "doc_seq")


def documents_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(spark, tables_dir)
    winners = first_arrival_per_key(valid.select("id", "doc_seq")).select("doc_seq")
    chosen = valid.join(winners, on="doc_seq", how="left_semi")
    return to_stored_rows(chosen)


# -- storing --------------------------------------------------------------------

def ensure_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_store(spark, tables_dir, "ensure")
    store.ensure()
    store.ensure()
    return store.table()


def idempotent_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_store(spark, tables_dir, "insert")
    ingest_documents(landed(spark, tables_dir), store, stored_order=True)
    return store.table()


def insert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_store(spark, tables_dir, "outcomes")
    result = ingest_documents(landed(spark, tables_dir), store, stored_order=True)
    return result.outcomes().select("doc_seq", "id", "status", "reject_reason")


def summary_view_after_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view is made before the append and read after it.  Landed outcomes
    are not checked on ingest, so the view reads unreadable ones as unknown."""
    store = scratch_store(spark, tables_dir, "view")
    store.replace_summary_view(strict=False)
    ingest_documents(landed(spark, tables_dir), store, stored_order=True)
    return store.summary()


def launch_ingest_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_store(spark, tables_dir, "pipeline")
    result = run_pipeline(landed(spark, tables_dir), store, stored_order=True,
                          export_dir=f"{store.root}/reports")
    return result.counts()


def replay_ingest_restarts(spark: SparkSession, tables_dir: str, runs_per_call: int = 250) -> DataFrame:
    """Daily runs by landing day; each call resumes from the saved progress."""
    store = scratch_store(spark, tables_dir, "replay")
    documents = landed(spark, tables_dir)
    while ingest_in_runs(documents, store, "to_date(landed_at)", max_runs=runs_per_call,
                         stored_order=True) is not None:
        pass
    return store.table()


def ingest_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines ingested as daily runs by landing day, then the store's run
    records read back: per run, inserted, duplicate and rejected counts."""
    store = scratch_store(spark, tables_dir, "history")
    ingest_in_runs(landed(spark, tables_dir), store, "to_date(landed_at)", stored_order=True)
    return (run_progress(store).select("run", "inserted", "duplicate", "rejected", "batch_run_id")
            .orderBy("run"))


def poll_latest_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return poll_documents(polls(spark, tables_dir)).select(
        "poll_id", "polled_at", "fetched", "id", "failure")


def poll_outcomes_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of the latest-launch endpoint: poll outcomes and request times per URL."""
    return poll_outcomes(polls(spark, tables_dir))


def url_fetch_table(spark: SparkSession, tables_dir: str, timeout_s: float = 5.0) -> DataFrame:
    """Fetch every URL of the poll log once, on the executors, and land what it gives."""
    return land_urls(polls(spark, tables_dir), timeout_s=timeout_s)


def poll_ingest_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_store(spark, tables_dir, "polls")
    ingest_polls(polls(spark, tables_dir), store, keep_rejected=("poll_id", "body"),
                 stored_order=True)
    return store.table()


def fetch_land_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every request of the poll log, whose recorded answers stand in for the network."""
    store = scratch_store(spark, tables_dir, "requests")
    _, fates = fetch_and_ingest(polls(spark, tables_dir), store, fetch=lambda requests: requests)
    return fates.select("poll_id", "status", "id")


# -- launches that changed, or were missed, at the source ---------------------------

def changed_since_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.changed_since_stored(stored(spark, tables_dir), landed(spark, tables_dir))


def refresh_stored_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after it was brought up to date with the newest landed documents."""
    store = scratch_store(spark, tables_dir, "refresh")
    changes.refresh_stored_launches(store, landed(spark, tables_dir))
    return store.table()


def launch_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.version_history(landed(spark, tables_dir))


def missed_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of flight numbers that neither the stored launches nor any successful poll holds."""
    answers = polls(spark, tables_dir).where("status_code BETWEEN 200 AND 299").select("body")
    return changes.missed_numbers(stored(spark, tables_dir).select(F.col(RAW).alias("body")).union(answers))


# -- reports over the stored table -----------------------------------------------

def extract_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extract_json_fields(stored(spark, tables_dir))


def launch_site_json_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launch_site_values(stored(spark, tables_dir))


def launch_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.launch_aggregates(launch_fields(stored(spark, tables_dir)))


def launch_performance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.launch_performance_by_year(launch_fields(stored(spark, tables_dir)))


def launch_delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.launch_delay_by_year(launch_fields(stored(spark, tables_dir)))


def launch_site_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.launch_site_utilization(launch_fields(stored(spark, tables_dir)))


def launch_site_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly each site is used again; unreadable dates are passed over."""
    return site_turnaround(launch_fields(stored(spark, tables_dir), strict=False))


def top_payload_masses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_payload_masses_stored(stored(spark, tables_dir))


def global_mass_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_all(stored(spark, tables_dir).select("id", MASS), MASS, rank_col="launch_rank")
    return ranked.select("id", MASS, "launch_rank")


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "report-suite")
    return export_report_suite(stored(spark, tables_dir), out).lines


def adhoc_sql(spark: SparkSession, tables_dir: str,
              query: str | None = None) -> DataFrame:
    """User SQL over the stored table (``raw_launches``) and the summary view."""
    store = scratch_store(spark, tables_dir, "adhoc")
    store.replace_summary_view()
    spark.sql(f"CREATE OR REPLACE TEMP VIEW raw_launches AS SELECT * FROM {store.table_name}")
    if query is None:
        query = (
            "SELECT v.*, (SELECT count(*) FROM raw_launches"
            " WHERE try_variant_get(try_parse_json(raw_data), '$.upcoming', 'boolean'))"
            " AS upcoming_launches"
            f" FROM {store.view_name} v")
    return spark.sql(query)


# -- reports after an ingestion run -----------------------------------------------

def _after_ingest(spark: SparkSession, tables_dir: str, purpose: str) -> DataFrame:
    store = scratch_store(spark, tables_dir, purpose)
    ingest_documents(landed(spark, tables_dir), store, stored_order=True)
    return store.table()


def performance_by_year_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _after_ingest(spark, tables_dir, "perf")
    return reports.launch_performance_by_year(launch_fields(table, strict=False))


def top_payload_masses_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_payload_masses_stored(_after_ingest(spark, tables_dir, "top"))


def delay_by_year_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _after_ingest(spark, tables_dir, "delay")
    return reports.launch_delay_by_year(launch_fields(table, strict=False))


def site_utilization_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _after_ingest(spark, tables_dir, "sites")
    return reports.launch_site_utilization(launch_fields(table, strict=False))


def stored_table_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report field, how many stored documents hold it readably, as JSON
    null, not at all or unreadably: the values that would stop a strict report."""
    return field_quality(stored(spark, tables_dir))
