"""Stored runs of the close: the monthly close and the incremental accrual refresh.

The monthly close stores every report in a folder per close period and a rerun
writes that folder anew, also when the report has become empty. The refresh never
touches what readers see: it writes new versions of the periods that changed next to
the old ones and then publishes them with one small record.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit.config import CloseConfig
from closekit.functions import local_amount, period_key, timestamp_literal
from closekit.operators import distinct_rows
from closekit.plans import accruals, retentions
from closekit.sources import CloseSources, checkpointed, finished_writes, staged

DEFAULT = CloseConfig()

CLOSE_REPORTS = ("accrual_detail", "ledger_accruals", "ledger_retentions")


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its partition column typed as written."""
    return spark.read.schema(schema).parquet(path)


def monthly_close_run(src: CloseSources, output_root: str, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Run one month-end close and store its three reports under ``output_root``.

    Each report goes to its own table, partitioned by ``close_period``;
    a rerun for the same period replaces that period's rows, with none if
    there are none now. A run that was stopped is completed by its rerun. The
    close-period accrual rows are computed once and held for both accrual
    reports, and the open retentions likewise for the ledger join; both are
    released when the run ends, also on failure. The ledger accruals are
    stored unsorted: a table has no row order, and readers sort as they
    need. Returns one row per report with the rows stored for the period.
    """
    spark = src.spark
    period = F.lit(cfg.close_period).alias("close_period")
    counts = []
    with staged(accruals.accrual_rows(src, cfg, close_only=True)) as rows:
        detail = accruals.accrual_detail_from_rows(rows)
        amounts = accruals.accrual_amounts_from_rows(rows)
        ledger = accruals.join_close_ledger(src, cfg, amounts)
        with staged(retentions.open_retentions(src, cfg)) as open_now:
            ledger_ret = retentions.ledger_retentions(src, cfg, retentions=open_now)
            for name, df in (("accrual_detail", detail), ("ledger_accruals", ledger), ("ledger_retentions", ledger_ret)):
                path = os.path.join(output_root, name)
                out = df.select(*df.columns, period)
                df.write.mode("overwrite").parquet(os.path.join(path, f"close_period={cfg.close_period}"))
                stored = _read_partitioned(spark, path, out.schema)
                counts.append(
                    stored.where(F.col("close_period") == F.lit(cfg.close_period))
                    .agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("report"), period, "row_count")
                )
    return reduce(DataFrame.unionByName, counts)


def read_close_report(spark: SparkSession, output_root: str, report: str) -> DataFrame:
    """A stored close report, every period, with ``close_period`` as text."""
    path = os.path.join(output_root, report)
    schema = spark.read.parquet(path).schema
    fields = [f if f.name != "close_period" else T.StructField("close_period", T.StringType(), True) for f in schema.fields]
    return _read_partitioned(spark, path, T.StructType(fields))


# Stored support rows: which certificate gives which accrual amount row.
_SUPPORT = T.StructType(
    [
        T.StructField("cert_id", T.LongType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("project_code", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("amount_local", T.DecimalType(31, 6)),
        T.StructField("created_period", T.StringType()),
    ]
)
# One published state: the version that holds each period, and the latest update time processed.
_STATE = "created_period STRING, version STRING, processed TIMESTAMP_NTZ"


def _support_rows(src: CloseSources, cfg: CloseConfig, certs: DataFrame) -> DataFrame:
    """Distinct (certificate, amount row) pairs the given certificates qualify for."""
    rows = accruals.accrual_rows(src.replace(payment_certificates=certs), cfg)
    support = rows.select(
        "cert_id",
        "company_id",
        "project_code",
        "cost_center",
        local_amount("amount", "fx_rate").alias("amount_local"),
        period_key("created_at").alias("created_period"),
    )
    return distinct_rows(support)


def _published(spark: SparkSession, table_root: str) -> tuple[int, dict[str, str], dt.datetime | None]:
    """Number of the last published run, the version of each period, and the latest update time processed."""
    runs = finished_writes(spark, os.path.join(table_root, "published"))
    if not runs:
        return 0, {}, None
    rows = spark.read.schema(_STATE).parquet(os.path.join(table_root, "published", runs[-1])).collect()
    versions = {r["created_period"]: r["version"] for r in rows if r["created_period"] is not None}
    return int(runs[-1]), versions, rows[0]["processed"]


def _stored_support(spark: SparkSession, table_root: str, versions: dict[str, str]) -> DataFrame:
    """The support rows of the given versions of the periods, one folder each."""
    if not versions:
        return spark.createDataFrame([], _SUPPORT)
    root = os.path.join(table_root, "support")
    folders = [os.path.join(root, f"version={v}", f"created_period={p}") for p, v in sorted(versions.items())]
    stored = spark.read.schema(_SUPPORT).option("basePath", root)
    return stored.parquet(*folders).select(_SUPPORT.fieldNames())


def incremental_accrual_refresh(
    src: CloseSources, table_root: str, bound: dt.datetime | None, cfg: CloseConfig = DEFAULT
) -> DataFrame:
    """Merge the certificates updated up to ``bound`` into the stored accrual amounts.

    A run takes the certificates whose ``updated_at`` is after the latest one
    processed so far and at most ``bound``; ``bound=None`` takes all the rest.
    Undated certificates are taken by every run without a bound. The store keeps
    (certificate, amount row) pairs by creation period. The run drops the changed
    certificates' old pairs, adds their new ones and writes the periods that either
    touches as a new version. One record, written last, names the version of every
    period and the latest update time processed; until it is complete, readers and
    reruns see the state before. An older bound changes nothing.
    """
    spark = src.spark
    run, versions, processed = _published(spark, table_root)
    updated = F.col("updated_at")
    changed = F.lit(True) if processed is None else updated.isNull() | (updated > timestamp_literal(processed))
    if bound is not None:
        changed = changed & (updated <= timestamp_literal(bound))
    certs = src.payment_certificates.where(changed)
    fresh = checkpointed(_support_rows(src, cfg, certs).select(*_SUPPORT.fieldNames()))
    ids = certs.select("cert_id")
    old = _stored_support(spark, table_root, versions)
    # A few months at most, so they fit on the driver.
    touched = old.join(ids, "cert_id", "left_semi").select("created_period").union(fresh.select("created_period")).distinct()
    periods = sorted(r[0] for r in touched.collect())
    version = f"{run + 1:08d}"
    state = {p: v for p, v in versions.items() if p not in periods}
    if periods:
        kept = old.where(F.col("created_period").isin(periods)).join(ids, "cert_id", "left_anti")
        target = os.path.join(table_root, "support", f"version={version}")
        kept.unionByName(fresh).hint("rebalance", "created_period").write.mode("overwrite").partitionBy("created_period").parquet(target)
        filled = spark.read.schema(_SUPPORT).parquet(target).select("created_period").distinct()
        state |= {r[0]: version for r in filled.collect()}
    latest = certs.agg(F.max("updated_at")).first()[0]
    latest = max((t for t in (processed, latest) if t is not None), default=None)
    rows = [(p, v, latest) for p, v in sorted(state.items())] or [(None, None, latest)]
    record = os.path.join(table_root, "published", version)
    spark.createDataFrame(rows, _STATE).coalesce(1).write.mode("overwrite").parquet(record)
    return read_accrual_table(spark, table_root)


def read_accrual_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored accrual amounts as last published, in the report's column order."""
    _, versions, _ = _published(spark, table_root)
    return _stored_support(spark, table_root, versions).select(*accruals.ACCRUAL_AMOUNT_COLUMNS).distinct()
