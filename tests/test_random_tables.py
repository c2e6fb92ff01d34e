"""Random small tables: the reports equal their SQL on inputs full of odd rows.

Every value here is made up for the test. The generator draws keys from
small ranges so that joins hit, and mixes in NULLs, repeated rows, padded
and re-cased text, orphan references and month-end timestamps.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closekit import jobs
from closekit.schemas import SCHEMAS
from tests.sql_check import duckdb_rows, same_rows, sql_text

QUERIES = (
    "unmatched_invoices",
    "orphan_references",
    "uninvoiced_certificates",
    "certificates_missing_history",
    "subcontract_context",
    "invoice_lag_profile",
)

LABELS = [
    "EstadoPago Aprobado ",
    "ESTADOPAGO PORASOCIAR",
    "estadopago asociado factura   ",
    "EstadoPago Pagado",
    " EstadoPago Pagado",
    "En Proceso de Pago ",
    "EstadoPago Espera Aprobacion",
    "Subcontrato Vigente",
]


def _text(rng: random.Random, value: str) -> str | None:
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.2:
        return value + " " * rng.randint(1, 3)
    if roll < 0.3:
        return value.lower() if rng.random() < 0.5 else value.upper()
    return value


def _ts(rng: random.Random) -> dt.datetime:
    year, month = rng.choice([(2019, 11), (2019, 12), (2019, 12), (2020, 1), (2020, 2), (2020, 3), (2017, 5)])
    if rng.random() < 0.3:
        nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
        return nxt - dt.timedelta(microseconds=1) if rng.random() < 0.5 else nxt
    return dt.datetime(year, month, rng.randint(1, 28), rng.randint(0, 23))


def _amount(rng: random.Random) -> Decimal:
    return Decimal(rng.choice(["100.00", "250.50", "1000.00", str(rng.randint(1, 99999)) + ".25"]))


def _maybe(rng: random.Random, value, p: float = 0.1):
    return None if rng.random() < p else value


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    companies = ["0201", "0202", "0206", "0299"]
    projects = [(f"P{i}", f"Proyecto {i}", _text(rng, rng.choice(companies[:3] * 2 + companies)) or "0201", rng.randint(0, 1), dt.date(2015, 1, 1)) for i in range(6)]
    units = [(i, _text(rng, f"P{rng.randint(0, 5)}" if rng.random() < 0.9 else "X9") or f"P{i}", f"Unidad {i}") for i in range(8)]
    entities = [(f"T{i}", f"Empresa {i}", "CL") for i in range(3)]
    consolidated = [(i, _text(rng, f"Proveedor {i}"), f"V{i}") for i in range(5)]
    statuses = [(i + 1, label, f"desc {i}", "EP") for i, label in enumerate(LABELS)]
    subs = []
    for i in range(12):
        withheld = _maybe(rng, _amount(rng))
        returned = rng.choice([None, Decimal("0"), withheld, _amount(rng)])
        subs.append((
            i, rng.randint(0, 5), _text(rng, f"T{rng.randint(0, 2)}" if rng.random() < 0.9 else "T9"), _text(rng, f"V{i % 5}"), rng.randint(0, 8),
            _maybe(rng, rng.randint(1, 8)), f"SC-{i}", _text(rng, f"Contrato {i}"), i % 4, rng.choice(["0", "0 ", "1", None]),
            withheld, returned, "CLP", rng.choice([Decimal("1"), Decimal("2.5"), Decimal("0"), None]), dt.datetime(2018, 1, 1),
        ))
    invoices = []
    for i in range(60):
        folio = f"{rng.choice(companies)}-{1000 + i}"
        invoices.append((i, _text(rng, folio) or folio, _maybe(rng, _ts(rng)), "V", _amount(rng)))
    ap = []
    for inv in invoices:
        company, ref = inv[1].strip().split("-")
        for _ in range(rng.choice([0, 1, 1, 2])):
            ap.append((
                len(ap), _text(rng, company) or company, _maybe(rng, ref, 0.05),
                rng.choice(["D", "D", "d", "C"]), rng.choice(["201912", "202001", None]), _amount(rng), _ts(rng),
            ))
    certs = []
    history = []
    for i in range(400):
        status = rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 9])
        certs.append((
            i, i % 7, rng.randint(0, 13), _maybe(rng, rng.randint(0, 62), 0.1), status, _ts(rng), _maybe(rng, _ts(rng)),
            _amount(rng), "CLP", rng.choice([Decimal("1"), Decimal("28.3105"), Decimal("0"), None]), rng.choice([1, 1, 1, 0, None]), _ts(rng),
        ))
        for _ in range(rng.choice([0, 1, 1, 2])):
            recorded = status if rng.random() < 0.8 else rng.randint(1, 9)
            row = (i, recorded, _ts(rng), _ts(rng), _text(rng, f"usr{rng.randint(1, 3)}") or "usr1")
            history.extend([row] * rng.choice([1, 1, 2]))
    history.append((999, 1, _ts(rng), _ts(rng), "usr9"))
    allocations = []
    for i in range(700):
        row = (rng.randint(0, 402), rng.randint(1, 3), _text(rng, rng.choice(["05150", "05151", "05154", "02300"])), Decimal("50.0000"), _amount(rng))
        allocations.extend([row] * rng.choice([1, 1, 2]))
    ledger = []
    for i in range(60):
        period = rng.choice(["201911", "201912", "202001"])
        row = (_text(rng, rng.choice(companies)) or "0201", _text(rng, f"P{rng.randint(0, 6)}") or "P0", rng.choice(["05150", "05151", "02300"]),
               period, rng.choice([period, "201911"]), _maybe(rng, _amount(rng), 0.5), dt.datetime(2019, 12, 1))
        ledger.extend([row] * rng.choice([1, 1, 2]))
    return {
        "payment_certificates": certs,
        "line_allocations": allocations,
        "status_history": history,
        "invoices": invoices,
        "ap_documents": ap,
        "statuses": statuses,
        "subcontracts": subs,
        "consolidated_subcontracts": consolidated,
        "legal_entities": entities,
        "purchasing_units": units,
        "projects": projects,
        "provision_ledger": ledger,
    }


def _arrow_type(dtype):
    name = dtype.simpleString()
    if name.startswith("decimal"):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "timestamp_ntz": pa.timestamp("us"),
        "date": pa.date32(),
    }[name]


def write_tables(tables: dict[str, list[tuple]], folder: str) -> None:
    for name, rows in tables.items():
        fields = SCHEMAS[name].fields
        arrays = [pa.array([r[i] for r in rows], type=_arrow_type(f.dataType)) for i, f in enumerate(fields)]
        pq.write_table(pa.Table.from_arrays(arrays, names=[f.name for f in fields]), os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_reports_equal_their_sql_on_random_tables(spark, scratch, seed):
    write_tables(make_tables(seed), scratch)
    sizes = {}
    for name in QUERIES:
        df = getattr(jobs, name)(spark, scratch)
        expected = duckdb_rows(scratch, sql_text(name))
        sizes[name] = len(expected)
        ok, detail = same_rows(df, expected)
        assert ok, f"seed {seed}, {name}: {detail}"
    assert sizes["unmatched_invoices"] > 0, "the tables must exercise the joins"
