"""The bucketed layout and held lookups give the same reports with fewer shuffles."""

from __future__ import annotations

import io
import os
import re
import uuid
from contextlib import redirect_stdout

import pytest

from closekit.config import CloseConfig
from closekit.plans import accruals, retentions
from closekit.sources import load_sources
from closekit.sources.layout import register_close_layout, write_close_layout
from tests.sql_check import as_bag

CFG = CloseConfig()
BUCKETS = 8


def exchanges_by_certificate(df) -> int:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return len(re.findall(r"Exchange hashpartitioning\(cert_id#\d+L, \d+\)", out.getvalue()))


@pytest.fixture()
def plain_joins(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    before = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(BUCKETS))
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_bucketed_layout_keeps_results_and_saves_shuffles(plain_joins, data_dir, scratch):
    spark = plain_joins
    files = load_sources(spark, os.path.join(data_dir, "sf0.001"))
    database = f"close_{uuid.uuid4().hex[:8]}"
    tables = load_sources(spark, write_close_layout(files, os.path.join(scratch, "layout"), database, BUCKETS))
    for report in (accruals.accrual_amounts, accruals.accrual_detail, retentions.open_retentions):
        assert as_bag(report(tables, CFG).collect()) == as_bag(report(files, CFG).collect())
    assert exchanges_by_certificate(accruals.accrual_amounts(files, CFG)) == 3
    assert exchanges_by_certificate(accruals.accrual_amounts(tables, CFG)) == 1

    again = f"{database}_again"
    registered = load_sources(spark, register_close_layout(spark, os.path.join(scratch, "layout"), again, BUCKETS))
    assert as_bag(accruals.accrual_amounts(registered, CFG).collect()) == as_bag(accruals.accrual_amounts(files, CFG).collect())
    assert exchanges_by_certificate(accruals.accrual_amounts(registered, CFG)) == 1


def test_layout_never_overwrites(plain_joins, data_dir, scratch):
    files = load_sources(plain_joins, os.path.join(data_dir, "sf0.001"))
    database = f"close_{uuid.uuid4().hex[:8]}"
    write_close_layout(files, os.path.join(scratch, "layout"), database, BUCKETS)
    with pytest.raises(Exception):
        write_close_layout(files, os.path.join(scratch, "other"), database, BUCKETS)


def test_held_lookups_keep_their_partitioning(plain_joins, data_dir):
    files = load_sources(plain_joins, os.path.join(data_dir, "sf0.001"))
    held = accruals.accrual_lookups(files, CFG).held()
    rows = accruals.qualifying_rows(files.payment_certificates, held, CFG)
    assert exchanges_by_certificate(rows) == 1
    assert as_bag(accruals.accrual_amounts_from_rows(rows).collect()) == as_bag(accruals.accrual_amounts(files, CFG).collect())
