"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores in front until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish
