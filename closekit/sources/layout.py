"""A co-located layout of the close inputs, for closes run again and again.

The monthly close, its reruns, backfills and refreshes all join the
certificates to their status history and allocations by certificate id.
Stored once with those three inputs bucketed and sorted by ``cert_id``, the
history and allocations are read already partitioned by certificate, so
those joins shuffle only the certificate side instead of the two largest
tables. Use as many buckets as ``spark.sql.shuffle.partitions``, sized so
that one bucket of the largest table fits a task.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from closekit.schemas import SCHEMAS, TABLES
from closekit.sources.loader import CloseSources

# Inputs stored bucketed, with their bucket column.
CERT_KEYED = {"payment_certificates": "cert_id", "line_allocations": "cert_id", "status_history": "cert_id"}


def _table(database: str, name: str) -> str:
    return f"{database}.{name}"


def write_close_layout(src: CloseSources, location: str, database: str, buckets: int) -> dict[str, str]:
    """Store every input as a catalog table under ``location``.

    The certificate-keyed inputs are bucketed and sorted by ``cert_id``,
    each bucket written by one task so that it is one file. Fails if a table
    exists already; nothing is overwritten. Returns the source mapping for
    ``load_sources``.
    """
    spark = src.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        df = src[name]
        path = os.path.join(location, name)
        if name in CERT_KEYED:
            column = CERT_KEYED[name]
            writer = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
        else:
            writer = df.write
        writer.format("parquet").option("path", path).saveAsTable(_table(database, name))
    return layout_sources(database)


def register_close_layout(spark: SparkSession, location: str, database: str, buckets: int) -> dict[str, str]:
    """Declare a stored layout's tables in the session catalog again.

    For a session whose catalog does not keep tables between sessions; the
    files already carry their bucket numbers.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        clustered = ""
        if name in CERT_KEYED:
            column = CERT_KEYED[name]
            clustered = f" CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS"
        path = os.path.join(location, name).replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table(database, name)} ({columns}) USING parquet{clustered} LOCATION '{path}'"
        )
    return layout_sources(database)


def layout_sources(database: str) -> dict[str, str]:
    """The ``load_sources`` mapping that reads every input from the layout's tables."""
    return {name: f"table:{_table(database, name)}" for name in TABLES}
