"""Streams equal their batch reports whatever the arrival order, batch split or restart."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from closekit.config import CloseConfig
from closekit.plans import accruals, retentions, views
from closekit.sources import load_sources
from closekit.streaming import (
    accrual_amounts_stream_frame,
    certificate_register_frame,
    history_dedup_stream_frame,
    invoice_ap_match_stream_frame,
    open_retentions_stream_frame,
    read_register,
    read_sink,
    read_stream,
    run_stream,
)
from tests.sql_check import as_bag, duckdb_rows, same_rows, sql_text

CFG = CloseConfig()


def split_files(source: str, folder: str, parts: int, seed: int) -> list[str]:
    """Write the rows of ``source`` in a shuffled order as ``parts`` Parquet files."""
    table = pq.read_table(source)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def arrive(paths: list[str], folder: str) -> None:
    """Move files into the watched folder, one at a time."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.replace(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture()
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def run_in_two_goes(spark, scratch, small, name, build):
    """Stream ``name`` split in files; stop after the first two, restart for the rest."""
    staging, watched = os.path.join(scratch, "staging"), os.path.join(scratch, "in")
    os.makedirs(staging)
    paths = split_files(os.path.join(small, f"{name}.parquet"), staging, parts=5, seed=7)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    arrive(paths[:2], watched)
    result = build(read_stream(spark, watched, name, files_per_batch=1))
    run_stream(result, sink, checkpoint).awaitTermination()
    arrive(paths[2:], watched)
    result = build(read_stream(spark, watched, name, files_per_batch=2))
    run_stream(result, sink, checkpoint).awaitTermination()
    return read_sink(spark, sink, result)


def test_accrual_amounts_stream_equals_batch(spark, scratch, small):
    src = load_sources(spark, small)
    got = run_in_two_goes(spark, scratch, small, "payment_certificates", lambda s: accrual_amounts_stream_frame(src, s, CFG))
    want = accruals.accrual_amounts(src, CFG)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_open_retentions_stream_equals_batch(spark, scratch, small):
    src = load_sources(spark, small)
    got = run_in_two_goes(spark, scratch, small, "payment_certificates", lambda s: open_retentions_stream_frame(src, s, CFG))
    assert as_bag(got.collect()) == as_bag(retentions.open_retentions(src, CFG).collect())


def test_invoice_match_stream_equals_batch(spark, scratch, small):
    src = load_sources(spark, small)
    got = run_in_two_goes(spark, scratch, small, "ap_documents", lambda s: invoice_ap_match_stream_frame(src.invoices, s))
    assert as_bag(got.collect()) == as_bag(views.invoices_with_ap_match(src).collect())


def test_history_dedup_stream_keeps_late_rows_once(spark, scratch, small):
    src = load_sources(spark, small)
    got = run_in_two_goes(spark, scratch, small, "status_history", history_dedup_stream_frame)
    assert as_bag(got.collect()) == as_bag(views.distinct_history(src).collect())


def test_repeat_arriving_in_a_later_batch_adds_nothing(spark, scratch, small):
    staging, watched = os.path.join(scratch, "staging"), os.path.join(scratch, "in")
    os.makedirs(staging)
    first = split_files(os.path.join(small, "status_history.parquet"), staging, parts=1, seed=1)[0]
    again = os.path.join(staging, "again.parquet")
    pq.write_table(pq.read_table(first), again)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    arrive([first], watched)
    run_stream(history_dedup_stream_frame(read_stream(spark, watched, "status_history")), sink, checkpoint).awaitTermination()
    arrive([again], watched)
    result = history_dedup_stream_frame(read_stream(spark, watched, "status_history"))
    run_stream(result, sink, checkpoint).awaitTermination()
    got = read_sink(spark, sink, result)
    assert got.count() == views.distinct_history(load_sources(spark, small)).count()


@pytest.mark.parametrize("late", ["invoices", "payment_certificates"])
def test_register_follows_both_streams_in_either_order(spark, scratch, small, late):
    names = ("payment_certificates", "invoices")
    folders = {n: os.path.join(scratch, n) for n in names}
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    paths = {}
    for n in names:
        os.makedirs(os.path.join(scratch, "staging", n))
        paths[n] = split_files(os.path.join(small, f"{n}.parquet"), os.path.join(scratch, "staging", n), parts=3, seed=9)
        arrive(paths[n][: 0 if n == late else 2], folders[n])

    def go():
        frame = certificate_register_frame(*[read_stream(spark, folders[n], n, files_per_batch=1) for n in names])
        run_stream(frame, sink, checkpoint).awaitTermination()
        return read_register(spark, sink, frame)

    between = {r["state"] for r in go().collect()}
    assert between == ({"not invoiced", "awaiting invoice"} if late == "invoices" else set())
    for n in names:
        arrive([p for p in paths[n] if os.path.exists(p)], folders[n])
    ok, detail = same_rows(go(), duckdb_rows(small, sql_text("certificate_register_stream")))
    assert ok, detail
