"""A profile of the close inputs as read against their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.schemas import TABLES
from closekit.sources.loader import CloseSources


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (NULLs equal) and rows lacking the first column.

    One grouped pass over all columns gives all three: the group count is
    the number of distinct rows and the sum of group sizes the row count.
    Partial aggregation collapses repeated rows before the shuffle.
    """
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_first_column"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "null_first_column")


def source_profile(src: CloseSources, tables=TABLES) -> DataFrame:
    """One profile row per input. Reading an input checks its declared schema,
    so a missing or mistyped column fails here, naming table and column."""
    return reduce(DataFrame.unionByName, [profile_table(name, src[name]) for name in tables])
