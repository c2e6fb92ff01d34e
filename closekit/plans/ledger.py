"""The provisions ledger: its three provision columns and how they are filled.

The ledger gains three amount columns, empty for existing rows. Filling
them for a close period takes, per ledger row:

- ``certificate_provision``: the total of the distinct accrual amounts
  matched to the row (the figure of the ledger accruals report), 0 without any;
- ``retention_provision``: the total open retention balance of the row's
  company, project and period, 0 without any;
- ``cost_provision``: the accrued cost of the row's cost item, with each
  accrued certificate's local amount split over its cost centers by the
  allocation shares, instead of repeated in full for each of them; NULL
  where no cost was accrued.

Amounts are rounded to whole units, half away from zero, as the columns
hold no decimals.

A stored ledger is a folder: ``loaded`` holds the ledger's rows, one dataset for
each time that new ones were added, and ``posted`` one dataset per posting of a
close period. Spark marks a dataset as finished in its last step, and readers take
each period's latest finished posting, so a posting shows whole or not at all.
Nothing is overwritten or deleted; every attempt writes to a name of its own.

A ledger can also be published in the catalogue, as a view over the datasets that
hold now. Replacing the view is one change of one entry: whoever reads the ledger
by its name sees a posting from that moment on, and the state before until then.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closekit.config import CloseConfig, check_period, previous_period
from closekit.functions import in_periods, key, local_amount, period_key, trimmed
from closekit.operators import exclude_cost_centers
from closekit.plans.accruals import accrual_rows
from closekit.plans.retentions import open_retentions
from closekit.schemas import PROVISION_COLUMNS, PROVISION_TYPE, TOTAL_TYPE
from closekit.sources import CloseSources, checkpointed, finished_writes

DEFAULT = CloseConfig()


class ColumnExists(ValueError):
    """A provision column is already present in the ledger."""


def _check_new(columns) -> None:
    present = {c.lower() for c in columns}
    clashes = [c for c in PROVISION_COLUMNS if c.lower() in present]
    if clashes:
        raise ColumnExists(f"the ledger already has {', '.join(clashes)}")


def extend_ledger(ledger: DataFrame | str, spark: SparkSession | None = None) -> DataFrame:
    """The ledger with the three provision columns appended, NULL in every row.

    Given a stored table's name instead of rows, the columns are added to
    the table itself. Fails, changing nothing, if any of them exists already.
    """
    if isinstance(ledger, str):
        return extend_ledger_table(spark or SparkSession.active(), ledger)
    _check_new(ledger.columns)
    return ledger.withColumns({c: F.lit(None).cast(PROVISION_TYPE) for c in PROVISION_COLUMNS})


def extend_ledger_table(spark: SparkSession, table: str) -> DataFrame:
    """Add the three provision columns to a stored ledger table in place."""
    _check_new(spark.table(table).columns)
    added = ", ".join(f"{c} {PROVISION_TYPE.simpleString().upper()}" for c in PROVISION_COLUMNS)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
    return spark.table(table)


def cost_provisions(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Accrued cost per company, project, cost item and creation period.

    Each accrued certificate's local amount is divided over its cost centers in
    proportion to their shares in all of its distinct allocation rows, excluded
    cost centers included. So the parts of a certificate add up to its amount,
    however many lines it has, less what falls to excluded cost centers.
    """
    parts = cost_parts(src, accrual_rows(src, cfg)).where(F.col("all_shares").isNotNull())
    return parts.groupBy("company_id", "project_code", "cost_item", "period").agg(
        F.count(F.lit(1)).alias("allocations"), F.sum("cost").cast(TOTAL_TYPE).alias("cost_provision")
    )


def cost_parts(src: CloseSources, rows: DataFrame) -> DataFrame:
    """Qualifying accrual rows with the certificate's full amount and the cost center's part of it.

    ``all_shares`` and ``cost`` are NULL where a certificate's shares add up to nothing.
    """
    certs = rows.select(
        "cert_id",
        trimmed("company_id").alias("company_id"),
        trimmed("project_code").alias("project_code"),
        trimmed("cost_center").alias("cost_item"),
        period_key("created_at").alias("period"),
        local_amount("amount", "fx_rate").alias("amount_local"),
    ).distinct()
    # Repeated allocation rows count once. Both aggregates combine on the map
    # side first, so a certificate with very many allocation rows is reduced
    # to one row per cost center before it meets the certificates.
    shares = (
        src.line_allocations.distinct()
        .groupBy("cert_id", trimmed("cost_center").alias("cost_item"))
        .agg(F.sum("share_pct").alias("share"))
        .withColumn("all_shares", F.sum("share").over(Window.partitionBy("cert_id")))
        .where(F.col("all_shares") != 0)
    )
    cost = (F.col("amount_local") * F.col("share") / F.col("all_shares")).cast(TOTAL_TYPE)
    return certs.join(shares, ["cert_id", "cost_item"], "left").withColumn("cost", cost)


def accrual_cost_allocation(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Every accrued certificate's amount split over its cost centers by the amounts of its lines.

    An allocation takes its share of its certificate line. What no cost center takes,
    because lines are missing or do not add up to the certificate, stands under a NULL
    cost center, also when it is negative. So a project's month adds up to the amounts of
    its certificates, less what falls to excluded cost centers, which get no row.
    """
    certs = accrual_rows(src, cfg).select(
        "cert_id",
        trimmed("company_id").alias("company_id"),
        trimmed("project_code").alias("project_code"),
        period_key("created_at").alias("created_period"),
        "amount",
        F.coalesce("fx_rate", F.lit(0)).cast("decimal(12,4)").alias("fx_rate"),
    ).distinct()
    lines = src.certificate_lines.distinct().groupBy("cert_id", "line_id").agg(F.sum("amount").cast("decimal(18,2)").alias("line"))
    # Shares are percentages, so parts are held in hundredths until the last rounding.
    part = (F.coalesce("line", F.lit(0)).cast("decimal(18,2)") * F.coalesce("share_pct", F.lit(0)).cast("decimal(7,4)")).cast("decimal(25,6)")
    parts = (
        src.line_allocations.where("cost_center IS NOT NULL").distinct()
        .join(lines, ["cert_id", "line_id"], "left")
        .groupBy("cert_id", trimmed("cost_center").alias("cost_center"))
        .agg(F.sum(part).cast("decimal(25,6)").alias("part"))
    )
    found = certs.join(parts, "cert_id").withColumn("hundredths", F.col("part") * F.col("fx_rate"))
    whole = (F.col("amount") * F.lit(100)).cast("decimal(25,6)") * F.col("fx_rate")
    keys = ["company_id", "project_code", "created_period"]
    left_over = certs.select(*keys, whole.alias("hundredths")).unionByName(found.select(*keys, (-F.col("hundredths")).alias("hundredths")))
    none = F.lit(None).cast("string").alias("cost_center")
    rows = exclude_cost_centers(found, cfg.excluded_cost_centers).select(*keys, "cost_center", "hundredths")
    return (
        rows.unionByName(left_over.select(*keys, none, "hundredths"))
        .groupBy("company_id", "project_code", "cost_center", "created_period")
        .agg((F.round(F.sum("hundredths"), 0).cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)").alias("amount_local"))
    )


def _whole(total: Column) -> Column:
    return F.round(total, 0).cast(PROVISION_TYPE)


@dataclass(frozen=True)
class Provisions:
    """The figures that ledger rows are filled with, one row per ledger key in key form.

    ``accrued``: the cost and certificate figures per company, project, cost item and
    posting period; ``retained``: the open retentions per company, project and period.
    """

    accrued: DataFrame
    retained: DataFrame

    def held(self) -> Provisions:
        """The figures computed once, for several postings."""
        return Provisions(checkpointed(self.accrued), checkpointed(self.retained))


def provisions_between(src: CloseSources, cfg: CloseConfig, first: str, last: str) -> Provisions:
    """The figures of ledger rows posted from period ``first`` to ``last``.

    The cost and certificate figures come from one pass over the certificates.
    """
    amount = ["company_id", "project_code", "cost_item", "period", "amount_local"]
    accrued = (
        cost_parts(src, accrual_rows(src, cfg).where(in_periods("created_at", first, last)))
        .groupBy(*amount)  # Equal amounts of different certificates count once.
        .agg(F.sum("cost").alias("cost"))
        .groupBy(
            key("company_id").alias("_company"),
            key("project_code").alias("_project"),
            key("cost_item").alias("_item"),
            F.col("period").alias("_posted"),
        )
        .agg(_whole(F.sum("cost")).alias("_cost"), _whole(F.sum("amount_local")).alias("_certificates"))
    )
    balance = F.col("withheld_local") - F.col("returned_local")
    retained = (
        open_retentions(src, cfg)
        .groupBy(key("company_id").alias("_company"), key("project_code").alias("_project"), F.col("period").alias("_period"))
        .agg(_whole(F.sum(balance)).alias("_retentions"))
    )
    return Provisions(accrued, retained)


def with_provisions(ledger: DataFrame, figures: Provisions) -> DataFrame:
    """Ledger rows with their three provisions.

    ``ledger`` may carry any further columns; provision columns it has already
    are replaced. Every figure is totalled per ledger key, so a row meets at most
    one figure per column and none is multiplied.
    """
    provisions = {c.lower() for c in PROVISION_COLUMNS}
    keyed = ledger.select(
        F.struct(*[c for c in ledger.columns if c.lower() not in provisions]).alias("_row"),
        key("company_id").alias("_company"),
        key("project_code").alias("_project"),
        key("cost_item").alias("_item"),
        F.col("posting_period").alias("_posted"),
        F.col("period").alias("_period"),
    )
    none = F.lit(0).cast(PROVISION_TYPE)
    return (
        keyed.join(figures.accrued, ["_company", "_project", "_item", "_posted"], "left")
        .join(figures.retained, ["_company", "_project", "_period"], "left")
        .select(
            "_row.*",
            F.col("_cost").alias("cost_provision"),
            F.coalesce("_certificates", none).alias("certificate_provision"),
            F.coalesce("_retentions", none).alias("retention_provision"),
        )
    )


def fill_ledger_provisions(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """The close period's ledger rows, with every column they are stored with, and their provisions."""
    stored = src.stored("provision_ledger")
    _check_new(stored.columns)
    period = cfg.close_period
    return with_provisions(stored.where(F.col("posting_period") == F.lit(period)), provisions_between(src, cfg, period, period))


@dataclass(frozen=True)
class _Dataset:
    """A finished part of a stored ledger, and the periods of it that later postings replace."""

    folder: str
    replaced: tuple[str, ...] = ()


@dataclass(frozen=True)
class _Posting:
    """A finished posting: its number among those of its period, and the last load it took in."""

    period: str
    number: int
    loads: int
    name: str

    @classmethod
    def named(cls, name: str) -> _Posting:
        period, number, loads, _ = name.split("-", 3)
        return cls(period, int(number), int(loads), name)


def _loads(spark: SparkSession, location: str) -> list[str]:
    return finished_writes(spark, os.path.join(location, "loaded"))


def _postings(spark: SparkSession, location: str) -> dict[str, _Posting]:
    """The latest finished posting of each posted period."""
    found = map(_Posting.named, finished_writes(spark, os.path.join(location, "posted")))
    return {p.period: p for p in sorted(found, key=lambda p: (p.number, p.name))}


def _datasets(spark: SparkSession, location: str) -> list[_Dataset]:
    """All datasets that make up the ledger now."""
    postings = _postings(spark, location)
    parts = [_Dataset(os.path.join(location, "posted", p.name)) for p in postings.values()]
    for number, name in enumerate(_loads(spark, location), start=1):
        replaced = tuple(sorted(p.period for p in postings.values() if p.loads >= number))
        parts.append(_Dataset(os.path.join(location, "loaded", name), replaced))
    return parts


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The whole stored ledger, every period with its latest provisions."""
    shape = spark.read.parquet(os.path.join(location, "loaded", _loads(spark, location)[0])).schema
    parts = []
    for part in _datasets(spark, location):
        rows = spark.read.schema(shape).parquet(part.folder)
        parts.append(rows.where(~F.col("posting_period").isin(*part.replaced)) if part.replaced else rows)
    return reduce(DataFrame.unionByName, parts)


def add_ledger_rows(ledger: DataFrame, location: str, through: str | None = None) -> None:
    """Store the rows of ``ledger`` that the ledger at ``location`` does not hold yet.

    With ``through``, only rows posted in that period or before. Provision columns that
    are missing are empty in new rows. A row is held if an equal one is, provisions aside;
    of repeated rows as many are stored as ``ledger`` has. The new rows are one dataset,
    so after a stop either all of them are there or none, and a rerun adds what is missing.
    """
    spark = ledger.sparkSession
    present = {c.lower() for c in ledger.columns}
    ledger = ledger.withColumns({c: F.lit(None).cast(PROVISION_TYPE) for c in PROVISION_COLUMNS if c not in present})
    if through is not None:
        ledger = ledger.where(F.col("posting_period") <= F.lit(through))
    loads = _loads(spark, location)
    if loads:
        stored = read_ledger(spark, location)
        given = [c for c in stored.columns if c.lower() not in PROVISION_COLUMNS]
        # Equal rows are numbered on both sides, so each stored one stands for one given one.
        nth = F.row_number().over(Window.partitionBy(*given).orderBy(F.lit(0))).alias("_nth")
        held = stored.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(given)], nth)
        numbered = ledger.select(*stored.columns, nth)
        same = [numbered[c].eqNullSafe(held[f"_{i}"]) for i, c in enumerate(given)]
        ledger = checkpointed(numbered.join(held, [*same, numbered["_nth"] == held["_nth"]], "left_anti").drop("_nth"))
        if ledger.isEmpty():
            return
    ledger.write.parquet(os.path.join(location, "loaded", f"{len(loads) + 1:08d}-{uuid.uuid4().hex}"))


def publish_ledger(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Let the catalogue entry ``table`` show the ledger stored at ``location`` as it is now."""
    first = spark.read.parquet(os.path.join(location, "loaded", _loads(spark, location)[0]))
    columns = ", ".join(f"`{c}`" for c in first.columns)
    parts = []
    for part in _datasets(spark, location):
        rows = f"SELECT {columns} FROM parquet.`{part.folder}`"
        periods = ", ".join(f"'{check_period(p)}'" for p in part.replaced)
        parts.append(f"{rows} WHERE posting_period NOT IN ({periods})" if periods else rows)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {' UNION ALL '.join(parts)}")
    return spark.table(table)


def _post(spark: SparkSession, location: str, period: str, figures: Provisions) -> None:
    """Write the provisions of one close period beside the stored ledger's present ones."""
    loads = len(_loads(spark, location))
    ledger = read_ledger(spark, location)
    filled = with_provisions(ledger.where(F.col("posting_period") == F.lit(period)), figures)
    before = _postings(spark, location).get(period)
    name = f"{period}-{before.number + 1 if before else 1:08d}-{loads:08d}-{uuid.uuid4().hex}"
    filled.select(*ledger.columns).write.parquet(os.path.join(location, "posted", name))


def post_ledger_provisions(src: CloseSources, location: str, cfg: CloseConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """Write the close period's provisions into the ledger stored at ``location``.

    Rows of the source ledger that are not stored yet are added first. Only rows posted in
    the close period get provisions. They are written beside the present ones and count
    once they are complete, so a rerun, also after a stop, gives the same ledger. With
    ``table``, the new state is then published under that name. Returns the whole stored
    ledger. Run one posting at a time.
    """
    add_ledger_rows(src.stored("provision_ledger"), location)
    period = cfg.close_period
    _post(src.spark, location, period, provisions_between(src, cfg, period, period))
    return publish_ledger(src.spark, location, table) if table else read_ledger(src.spark, location)


def publish_monthly_closes(
    src: CloseSources, location: str, table: str, closes: tuple[str, ...], cfg: CloseConfig = DEFAULT
) -> DataFrame:
    """Post several closes one after another into one published ledger.

    Each close first adds the ledger rows posted up to its month, as they would have been
    there at the time, and is published when it is complete. Rows of later months are
    added at the end. Run again, or after a stop at any step, it leaves the same ledger.
    The figures of all closes come from one pass over the sources.
    """
    for period in closes:
        check_period(period)
    rows = src.stored("provision_ledger")
    figures = provisions_between(src, cfg, min(closes), max(closes)).held() if closes else None
    for period in closes:
        add_ledger_rows(rows, location, through=period)
        if _loads(src.spark, location):
            _post(src.spark, location, period, figures)
            publish_ledger(src.spark, location, table)
    add_ledger_rows(rows, location)
    return publish_ledger(src.spark, location, table)


def provision_variance(src: CloseSources, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """The close period's provisions against the budget and the month before.

    A ledger row's previous provisions are those of the row with the same
    company, project and cost item posted a month earlier, the one with the
    highest period if there are several. Both months are filled in one pass and
    held, since each row is needed as itself and as another's predecessor.
    """
    before, now = previous_period(cfg.close_period), cfg.close_period
    ledger = src.provision_ledger
    both = checkpointed(with_provisions(ledger.where(F.col("posting_period").isin(before, now)), provisions_between(src, cfg, before, now)))
    keys = {"_company": key("company_id"), "_project": key("project_code"), "_item": key("cost_item")}
    previous = (
        both.where(F.col("posting_period") == F.lit(before))
        .groupBy(*[c.alias(name) for name, c in keys.items()])
        .agg(F.max(F.struct("period", *PROVISION_COLUMNS)).alias("_previous"))
    )
    kinds = [c.removesuffix("_provision") for c in PROVISION_COLUMNS]
    return (
        both.where(F.col("posting_period") == F.lit(now))
        .withColumns(keys)
        .join(previous, list(keys), "left")
        .select(
            *[c for c in ledger.columns if c != "loaded_at"],
            *PROVISION_COLUMNS,
            *[(F.col(f"{k}_provision") - F.col("budget_amount")).alias(f"{k}_over_budget") for k in kinds],
            *[(F.col(f"{k}_provision") - F.col(f"_previous.{k}_provision")).alias(f"{k}_change") for k in kinds],
        )
    )
