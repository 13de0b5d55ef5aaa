"""Steps the text operators share: reading documents and landing intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from liftoff.session import work_dir


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two columns every text operator works on: ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from the written files instead of repeating the work before them.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Like ``landed``, as a table in buckets of ``key``: joins on it move only their other side.

    ``df`` should already be dealt out by ``key`` to as many partitions as a shuffle has.
    """
    spark = df.sparkSession
    table = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key).option(
        "path", work_dir(spark, purpose)).saveAsTable(table)
    return spark.table(table)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
