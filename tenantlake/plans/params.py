"""Filter parameters drawn from the data itself.

A filter job needs key lists to filter by.  They are drawn repeatably from
the snapshot with the hash sampler, as a DataFrame that never passes through
the driver, and the same draw can be written in SQL for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.hashing import hash_rank_sql
from tenantlake.operators.sampling import sample_exact

SEED = 42
# The size of a "large" filter list in the benchmark workload.
LARGE_FILTER = 100


def draw_values(df: DataFrame, column: str, k: int = LARGE_FILTER, seed: int = SEED, salt: str = "param") -> DataFrame:
    """``k`` distinct non-null values of ``column``, drawn uniformly and repeatably."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return sample_exact(values, k, seed, column, salt)


def draw_values_sql(table: str, column: str, k: int = LARGE_FILTER, seed: int = SEED, salt: str = "param",
                    source: str | None = None) -> str:
    """The same draw as ``draw_values`` in SQL; ``source`` replaces the table with a subquery."""
    src = source or table
    return (f"(SELECT {column} FROM (SELECT DISTINCT {column} FROM {src} WHERE {column} IS NOT NULL) "
            f"ORDER BY {hash_rank_sql(seed, salt, column)}, {column} LIMIT {k})")
