"""Projection, deduplication, grouping without aggregates, and sorting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_report(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select ``columns`` in order, each renamed to its key."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Right-trim every string column, keeping its case and name."""
    return df.select(
        *[
            F.rtrim(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct tuple, NULLs equal, trailing spaces ignored.

    Text is returned right-trimmed with its case kept. Spark runs this as a
    partial aggregate before the shuffle and a final one after it, so
    repeated rows collapse on the map side.
    """
    return trim_text_columns(df).distinct()


def group_keys(df: DataFrame, keys, output) -> DataFrame:
    """Groups of ``keys`` with no aggregate, showing only ``output``.

    A group key that is not output still separates groups, so the output
    can repeat.
    """
    return df.select(*keys).distinct().select(*output)


def order_by_position(df: DataFrame, position: int = 2) -> DataFrame:
    """Sort ascending by the column at ``position`` (from 1), NULLs first.

    Ties are sorted by the other columns, so that the rows of one very frequent
    value can be spread over several tasks.
    """
    if not 1 <= position <= len(df.columns):
        raise IndexError(f"position {position} is outside the {len(df.columns)} columns")
    first = df.columns[position - 1]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in (first, *[c for c in df.columns if c != first])])
