"""Left joins on a column that many rows leave empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that rows without a key are spread over.
SPREAD = 64


def look_up(rows: DataFrame, table: DataFrame, column: str, spread_by: str) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``column``.

    Rows without a value match nothing, yet a plain join sends them all to one
    task.  Here a hash of ``spread_by`` deals them out.
    """
    salt = F.when(F.col(column).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)) + 1).otherwise(0)
    return (rows.withColumn("_salt", salt).join(table.withColumn("_salt", F.lit(0).cast("bigint")), [column, "_salt"], "left")
            .drop("_salt"))
