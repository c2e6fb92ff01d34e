"""A small, fully linked set of close inputs built in the test.

All names, codes and amounts here are made up for the tests. The base case
holds one row per input that links to every other: an approved certificate
with VAT for 100.00 at rate 2, created 2019-12-15, charged to cost center
05150; its invoice dated 2020-01-10 with one type-D payables document; its
subcontract in company 0201 with 10.00 withheld and 4.00 returned at rate 3;
and one ledger row for that project and cost item in 201912. Each report
then gives one row: an accrual of 200 and a retention of 30 withheld and 12
returned. A test changes one thing and checks what follows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from closekit.schemas import SCHEMAS
from closekit.sources import load_sources

TS = dt.datetime
D = Decimal


def base_rows() -> dict[str, list[tuple]]:
    return {
        "payment_certificates": [
            (1, 101, 10, 100, 1, TS(2019, 12, 15, 10), TS(2019, 12, 20), D("100.00"), "CLP", D("2.0000"), 1, TS(2019, 12, 16)),
        ],
        "line_allocations": [(1, 1, "05150", D("100.0000"), D("100.00"))],
        "status_history": [(1, 1, TS(2019, 12, 15, 10), TS(2019, 12, 15, 11), "usr01")],
        "invoices": [(100, "0201-5000", TS(2020, 1, 10), "V1", D("100.00"))],
        "ap_documents": [(1000, "0201", "5000", "D", "202001", D("100.00"), TS(2020, 1, 11))],
        "statuses": [
            (1, "EstadoPago Aprobado ", "Aprobado", "EP"),
            (2, "EstadoPago PorAsociar", "Por asociar", "EP"),
            (3, "ESTADOPAGO ASOCIADO FACTURA ", "Asociado", "EP"),
            (4, "EstadoPago Pagado  ", "Pagado", "EP"),
            (5, "EstadoPago Espera Aprobacion ", "En espera", "EP"),
            (6, "En Proceso de Pago", "En proceso", "EP"),
            (7, "EstadoPago Rechazado", "Rechazado", "EP"),
            (8, "Subcontrato Vigente", "Vigente", "SC"),
            (11, " EstadoPago Aprobado", "Aprobado", "EP"),
        ],
        "subcontracts": [
            (10, 20, "T1", "V1", 30, 8, "SC-10", "Obra gruesa", 7, "0", D("10.00"), D("4.00"), "CLP", D("3.0000"), TS(2018, 5, 1)),
        ],
        "consolidated_subcontracts": [(20, "Proveedor Uno", "V1")],
        "legal_entities": [("T1", "Empresa Uno", "CL")],
        "purchasing_units": [(30, "P1", "Unidad P1")],
        "projects": [("P1", "Proyecto Uno", "0201", 1, dt.date(2015, 1, 1))],
        "certificate_lines": [(1, 1, D("100.00"))],
        "invoice_lines": [(100, 1, "CLP", D("2.0000"), D("100.00"), D("19.00"))],
        "subcontract_terms": [(10, dt.date(2020, 6, 30))],
        "provision_ledger": [("0201", "P1", "05150", "201912", "201912", D("1000.00"), TS(2019, 12, 1))],
    }


def certificate(**changes) -> tuple:
    """The base certificate with some fields changed."""
    names = SCHEMAS["payment_certificates"].fieldNames()
    row = dict(zip(names, base_rows()["payment_certificates"][0]))
    row.update(changes)
    return tuple(row[n] for n in names)


def subcontract(**changes) -> tuple:
    """The base subcontract with some fields changed."""
    names = SCHEMAS["subcontracts"].fieldNames()
    row = dict(zip(names, base_rows()["subcontracts"][0]))
    row.update(changes)
    return tuple(row[n] for n in names)


def sources(spark: SparkSession, **tables):
    """Close sources from the base rows, with some tables replaced by other rows."""
    rows = base_rows()
    rows.update(tables)
    frames = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
    return load_sources(spark, frames)
