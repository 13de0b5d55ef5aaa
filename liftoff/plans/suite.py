"""The report suite: the four reports in order, exported as tab-separated text.

Each report is written to its own folder with a header line; values are joined
by tabs, NULL is written as ``None``, integers plainly, rates and hours with
two decimals and site masses with five.  A large report, such as one of very many
sites, is written by many tasks; its files in the order of their names hold its
rows in order.  Reports run in order and the first failure stops the suite.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from liftoff.plans.fields import launch_fields
from liftoff.plans.reports import (
    launch_delay_by_year,
    launch_performance_by_year,
    launch_site_utilization,
    top_payload_masses_stored,
)
from liftoff.schema import DELAY, MASS
from liftoff.session import work_dir

PERFORMANCE = "Launch Performance Over Time"
TOP_MASSES = "Top 5 Payload Masses"
DELAYS = "Launch Delay Breakdown"
SITES = "Launch Site Utilization"
TITLES = (PERFORMANCE, TOP_MASSES, DELAYS, SITES)

# How each report column is written: plain text, or a fixed number of decimals.
COLUMN_DECIMALS = {
    "success_rate_percentage": 2,
    "average_delay_hours": 2,
    "max_delay_hours": 2,
    "average_payload_mass_kg": 5,
}


def report_suite(stored: DataFrame, strict: bool = True, k: int = 5,
                 fields: DataFrame | None = None) -> "OrderedDict[str, DataFrame]":
    """The four reports over the stored table, by title, in order.

    ``fields`` is the typed projection of ``stored``, where it exists already.
    """
    fields = launch_fields(stored, strict) if fields is None else fields
    return OrderedDict([
        (PERFORMANCE, launch_performance_by_year(fields)),
        (TOP_MASSES, top_payload_masses_stored(stored, k)),
        (DELAYS, launch_delay_by_year(fields)),
        (SITES, launch_site_utilization(fields)),
    ])


def formatted(report: DataFrame) -> DataFrame:
    """The report with every value as the text the export writes."""
    cols = []
    for name in report.columns:
        places = COLUMN_DECIMALS.get(name)
        # format_string writes a NULL argument as 'null', so NULL is tested first.
        text = (F.when(F.col(name).isNotNull(), F.format_string(f"%.{places}f", F.col(name)))
                if places is not None else F.col(name).cast("string"))
        cols.append(F.coalesce(text, F.lit("None")).alias(name))
    return report.select(*cols)


@dataclass
class SuiteResult:
    """Exported folders by title, the lines read back, and the first failure."""

    folders: "OrderedDict[str, str]"
    lines: DataFrame
    failed_report: str | None = None
    error: BaseException | None = field(default=None, repr=False)


def _written_fields(stored: DataFrame, strict: bool) -> DataFrame:
    """The columns that reports read, written once so that documents are not parsed for each report."""
    path = work_dir(stored.sparkSession, "report-fields")
    launch_fields(stored, strict).select(
        "launch_year", "success", "launch_site", "site_key", MASS, DELAY).write.parquet(path)
    return stored.sparkSession.read.parquet(path)


def _slug(title: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in title.lower())


def export_report_suite(stored: DataFrame, out_dir: str, strict: bool = True, k: int = 5,
                        raise_on_failure: bool = True) -> SuiteResult:
    """Write each report to ``out_dir``/<nn>_<title> and read the lines back.

    The returned ``lines`` has one row per exported line (``report``, ``line``):
    each report's header, then its rows in report order.
    """
    spark = stored.sparkSession
    reports: OrderedDict[str, DataFrame] = OrderedDict()
    folders: OrderedDict[str, str] = OrderedDict()
    failed, error = None, None
    for index, title in enumerate(TITLES):
        folder = f"{out_dir.rstrip('/')}/{index:02d}_{_slug(title)}"
        try:
            # The first report reads every field that can be unreadable, so it is the one that fails here.
            reports = reports or report_suite(stored, strict, k, _written_fields(stored, strict))
            (formatted(reports[title]).write.mode("overwrite")
             .options(sep="\t", header=True, emptyValue="",
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder))
        except Exception as err:
            failed, error = title, err
            # Without strict reading no value can fail a report, so the storage did.
            if raise_on_failure or not strict:
                raise
            break
        folders[title] = folder
    parts = []
    for index, (title, folder) in enumerate(folders.items()):
        columns = list(reports[title].columns)
        schema = StructType([StructField(c, StringType(), True) for c in columns])
        rows = (spark.read.schema(schema)
                .options(sep="\t", header=True, multiLine=True, emptyValue="").csv(folder))
        header = spark.createDataFrame([("\t".join(columns),)], "line string")
        body = rows.select(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in columns])
                           .alias("line"), F.col("_metadata.file_name").alias("_file"))
        parts.append(header.select(F.lit(index).alias("_r"), F.lit(-1).cast("long").alias("_n"),
                                   F.lit("").alias("_file"), F.lit(title).alias("report"), "line"))
        parts.append(body.select(F.lit(index).alias("_r"),
                                 F.monotonically_increasing_id().alias("_n"), "_file",
                                 F.lit(title).alias("report"), "line"))
    if parts:
        lines = parts[0]
        for p in parts[1:]:
            lines = lines.unionByName(p)
        lines = lines.orderBy("_r", "_file", "_n").select("report", "line")
    else:
        lines = spark.createDataFrame([], "report string, line string")
    return SuiteResult(folders=folders, lines=lines, failed_report=failed, error=error)
