"""The stored launch table: one row per key, first write wins.

A ``LaunchStore`` is a Parquet catalog table plus an outcome log of every
ingestion run in a folder beside it (one partition per run, rejected lines kept
with their body and reason).  Ingestion only appends.  Steps that rewrite the
table, such as ``compact``, write all rows to a new folder first and then point
the table there, so a step that fails part way leaves the table as it was.  The
folder in use is recorded, and a session with a new catalog finds it again.  One
writer per store is assumed: the key check and the append are two steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.files import exists
from liftoff.functions import expr, ident
from liftoff.functions.casts import is_true
from liftoff.functions.jsonfields import field_text, parse_document
from liftoff.schema import DELAY, KEY, MASS, RAW, STORED_COLUMNS, STORED_DDL

SUMMARY_VIEW = "launch_aggregates_view"


def summary_sql(table: str, strict: bool = True) -> str:
    """SELECT text of the one-row launch summary over ``table``."""
    success = is_true(field_text(parse_document(RAW), "success"), strict=strict)
    return (
        f"SELECT count(*) AS total_launches,"
        f" count_if({success}) AS total_successful_launches,"
        f" avg({MASS}) AS average_payload_mass,"
        f" avg({DELAY}) AS average_launch_delay_minutes"
        f" FROM {table}"
    )


class LaunchStore:
    """A stored launch table under ``root``, registered as ``table_name``.

    With ``buckets`` the table's files are dealt out by a hash of the key.  A
    large batch is then checked against the stored keys without moving these, if
    the session has no more shuffle partitions than the table has buckets.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str = "raw_launches",
                 view_name: str = SUMMARY_VIEW, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_name = table_name
        self.view_name = view_name
        self.buckets = buckets
        self.folders_path = f"{self.root}/table-folders"
        self.outcomes_root = f"{self.root}/outcomes"

    # -- table -------------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table_name)

    def ensure(self, initial_rows: DataFrame | None = None) -> bool:
        """Create the table with its fixed schema when absent; True if created.

        An existing table is left untouched, also when only its folder exists and
        this session's catalog does not know it yet.  ``initial_rows`` seeds a new
        table (for instance the export of an earlier loader); it must hold one row
        per key.  The table appears once all of them are written.
        """
        if self.exists():
            return False
        if exists(self.spark, self.folders_path):
            self._create(self.table_name, self._folder())
            return False
        if initial_rows is None:
            initial_rows = self.spark.createDataFrame([], STORED_DDL)
        self._switch(self._write_folder(initial_rows))
        return True

    def _folder(self) -> str:
        """The folder that the table was last pointed to."""
        return self.spark.read.parquet(self.folders_path).agg(F.max_by("folder", "number")).first()[0]

    def _create(self, name: str, folder: str) -> None:
        dealt = f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {self.buckets} BUCKETS" if self.buckets else ""
        self.spark.sql(f"CREATE TABLE {ident(name)} ({STORED_DDL}) USING parquet {dealt} LOCATION '{folder}'")

    def _write_folder(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder as a table would hold them, and return it."""
        tag = uuid.uuid4().hex[:12]
        folder, name = f"{self.root}/launches-{tag}", f"{self.table_name}_{tag}"
        self._create(name, folder)
        try:
            self._insert(rows, name)
        finally:
            self.spark.sql(f"DROP TABLE {ident(name)}")  # the files of such a table stay
        return folder

    def _switch(self, folder: str) -> None:
        """Record ``folder`` as the table's, then point the table there."""
        number = 0
        if exists(self.spark, self.folders_path):
            number = self.spark.read.parquet(self.folders_path).agg(F.max("number")).first()[0] + 1
        self.spark.createDataFrame([(number, folder)], "number INT, folder STRING").coalesce(1).write.mode(
            "append").parquet(self.folders_path)
        if self.exists():
            self.spark.sql(f"ALTER TABLE {ident(self.table_name)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.table_name)
        else:
            self._create(self.table_name, folder)

    def table(self) -> DataFrame:
        """The stored rows as of now (refreshed, so appends by other sessions show)."""
        self.spark.catalog.refreshTable(self.table_name)
        return self.spark.table(self.table_name)

    def keys(self) -> DataFrame:
        """The stored keys; only the key column is scanned."""
        return self.table().select(KEY)

    def _insert(self, rows: DataFrame, table: str) -> None:
        """Add ``rows`` to ``table``; a row without a key fails the step."""
        key = expr(f"coalesce({KEY}, CAST(raise_error('a launch without a key cannot be stored') AS STRING))")
        rows = rows.select(key.alias(KEY), *STORED_COLUMNS[1:])
        if self.buckets:
            rows = rows.repartition(self.buckets, KEY)  # one file per bucket
        rows.write.insertInto(table)

    def append(self, rows: DataFrame) -> None:
        """Append rows whose keys the caller has checked to be new."""
        self._insert(rows, self.table_name)
        self.spark.catalog.refreshTable(self.table_name)

    def replace_rows(self, rows: DataFrame) -> None:
        """Make ``rows``, which may be derived from the table, its new content.

        The earlier files stay in their folder, for readers that still use them.
        """
        self._switch(self._write_folder(rows))

    def compact(self, file_bytes: int = 256 << 20) -> tuple[int, int]:
        """Merge small files into ones of about ``file_bytes``; returns their number before and after.

        Rows stay as they are.  Nothing is written if no file would be saved.
        """
        files = self.table().select("_metadata.file_path", "_metadata.file_size").distinct()
        before, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("file_size"), F.lit(0))).first()
        after = self.buckets or max(1, -(-size // file_bytes))
        if after >= before:
            return before, before
        # Without buckets, whole splits are put together and nothing is shuffled.
        self.replace_rows(self.table() if self.buckets else self.table().coalesce(after))
        return before, len(self.table().inputFiles())

    # -- summary view --------------------------------------------------------
    def replace_summary_view(self, strict: bool = True) -> DataFrame:
        """Drop and recreate the summary view over the table and return it.

        The view is stored as SQL over the catalog table, so each read sees the
        table as it is then, including later appends.
        """
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {ident(self.view_name)} AS "
            f"{summary_sql(ident(self.table_name), strict)}")
        return self.summary()

    def summary(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table_name)
        return self.spark.table(self.view_name)

    # -- outcome log ---------------------------------------------------------
    def outcomes_path(self, source: str = "documents") -> str:
        """Folder of the per-run records of one source: ``lines/run_id=<run>``
        (every line's arrival, key and reject reason) and ``inserted/run_id=<run>``."""
        return f"{self.outcomes_root}/{source}"

    def lines(self, source: str = "documents", run_id: str | None = None) -> DataFrame:
        """Per-line records of past runs (arrival, key, reject reason, run_id).

        Run ids are text; the ingestion code makes them start with a letter.
        """
        df = self.spark.read.parquet(f"{self.outcomes_path(source)}/lines")
        return df if run_id is None else df.where(F.col("run_id") == run_id)

    def rejects(self, source: str = "documents", run_id: str | None = None) -> DataFrame:
        """The quarantine: lines that could not be stored, with their reason
        (and, for documents, their body and source file)."""
        return self.lines(source, run_id).where(expr("reject_reason IS NOT NULL"))
