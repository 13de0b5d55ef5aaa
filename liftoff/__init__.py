"""liftoff: keyed JSON launch ingestion and reporting on Spark.

The package reads launch documents (JSON objects keyed by ``id``) in batches or
as a stream, validates them, stamps an ingestion time and two repeatable
synthetic measures, stores every key exactly once beside its full document
(first write wins), keeps a summary view over the stored table and answers
four reports: success rate by year, heaviest payloads, delays by year and
launch-site use.

Everything runs as DataFrame / Spark SQL plans; see ``README.md``.
"""

from liftoff.schema import STORED_COLUMNS, STORED_SCHEMA
from liftoff.session import configure_session, work_dir

__all__ = ["STORED_COLUMNS", "STORED_SCHEMA", "configure_session", "work_dir"]
