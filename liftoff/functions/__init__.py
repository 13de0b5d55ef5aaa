"""Column logic as Spark SQL expression text.

Every helper here takes SQL expression text for its inputs and returns SQL
expression text, so the same rules serve the DataFrame API (through
``pyspark.sql.functions.expr``), catalog views and ad-hoc ``spark.sql``.
``expr`` turns any of them into a ``Column``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expr(sql: str) -> Column:
    """The Column for one of this package's SQL expression texts."""
    return F.expr(sql)


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """``name`` as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
