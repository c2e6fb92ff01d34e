"""Structured Streaming versions of the close reports.

One input arrives as a stream of Parquet files; the others are read whole
as reference tables and joined to each micro-batch (stream-static joins).
What the stream looks up is prepared once when the stream is defined and
held in the checkpoint folder, so a micro-batch neither recomputes nor
reshuffles the reference side.
Each stream ends in a streaming deduplication whose state lives in the
checkpoint, and writes to a Parquet file sink whose commit log makes the
output exactly-once: after a stop, a restart from the same checkpoint
neither loses nor repeats rows. Results do not depend on arrival order or
batch split, because every input row contributes its output rows on its
own and the deduplication merges them.

No watermark bounds the state: late rows must still count, so every key
seen is kept. The state is partitioned across the shuffle partitions; on a
cluster set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so that it lives on disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closekit.config import CloseConfig
from closekit.functions import key, local_amount, on_or_before, period_key
from closekit.operators import ap_references, distinct_rows, status_ids
from closekit.plans.accruals import accrual_amounts_from_rows, accrual_lookups, qualifying_rows
from closekit.plans.retentions import open_subcontracts, retention_projection
from closekit.schemas import SCHEMAS
from closekit.sources import CloseSources, checkpointed, conform

DEFAULT = CloseConfig()


def read_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one input arriving in ``folder``.

    The files already there must hold the declared columns; otherwise the stream
    fails here, naming table and column, instead of reading NULLs.
    """
    present = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "false")
    try:
        found = (present.option("pathGlobFilter", glob) if glob else present).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
    else:
        conform(found, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(folder), name)


def run_stream(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing a streaming result to a Parquet sink with a checkpoint.

    With ``available_now`` the query processes what has arrived and stops.
    """
    writer = (
        result.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accrual_amounts_stream_frame(src: CloseSources, certificates: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Distinct accrual amounts of a stream of certificates.

    The lookups are computed once when the stream is defined and held in
    the checkpoint folder, so each micro-batch only scans them and shuffles
    its own certificates.
    """
    lookups = accrual_lookups(src, cfg).held()
    return accrual_amounts_from_rows(qualifying_rows(conform(certificates, "payment_certificates"), lookups, cfg))


def open_retentions_stream_frame(src: CloseSources, certificates: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Distinct open-retention rows of a stream of certificates.

    The open subcontracts with their context are computed once and held in
    the checkpoint folder. Each micro-batch first keeps only (subcontract,
    period) pairs not seen before, so a subcontract with very many
    certificates sends one row per period to the join; adaptive execution,
    which splits skewed joins in batch jobs, does not run in streams.
    """
    certs = (
        certificates.select("subcontract_id", "status_id", "created_at")
        .where(on_or_before("created_at", cfg.retention_cutoff))
        .join(status_ids(src.statuses, cfg.retention_statuses).select("status_id"), "status_id")
        .select("subcontract_id", period_key("created_at").alias("period"))
        .dropDuplicates(["subcontract_id", "period"])
    )
    open_now = checkpointed(open_subcontracts(src, cfg))
    rows = certs.join(open_now, "subcontract_id")
    return distinct_rows(retention_projection(rows))


def invoice_ap_match_stream_frame(invoices: DataFrame, ap_documents: DataFrame) -> DataFrame:
    """Invoices matched by a stream of AP documents, each invoice once.

    The invoices are held partitioned by their folio's key, so each micro-batch
    shuffles its own documents only.
    """
    refs = ap_references(ap_documents).select("ref_key")
    inv = invoices.select("invoice_id", "folio", "issued_at", key("folio").alias("ref_key"))
    inv = checkpointed(inv.where("ref_key IS NOT NULL").repartition("ref_key"))
    return refs.join(inv, "ref_key").select("invoice_id", "folio", "issued_at").dropDuplicates(["invoice_id"])


def history_dedup_stream_frame(history: DataFrame) -> DataFrame:
    """A stream of status-history rows without repeats."""
    return distinct_rows(history)


def certificate_register_frame(certificates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Register entries from a stream of certificates and a stream of invoices.

    A certificate gives one entry when it arrives, and one more when both it and its
    invoice have arrived, whichever comes first and however long the other takes. So the
    join keeps every certificate with an invoice id, and every invoice, in its state.
    Certificates without an invoice id never enter the join, where they would share a key.
    """
    entry = certificates.select(
        "cert_id", "invoice_id", period_key("created_at").alias("created_period"), local_amount("amount", "fx_rate").alias("amount_local")
    )
    arrived = entry.withColumns({"invoiced": F.lit(False), "invoice_period": F.lit(None).cast("string")})
    issued = invoices.select("invoice_id", period_key("issued_at").alias("invoice_period"))
    both = entry.where("invoice_id IS NOT NULL").join(issued, "invoice_id").withColumn("invoiced", F.lit(True))
    return arrived.unionByName(both)


def read_register(spark: SparkSession, sink: str, like: DataFrame) -> DataFrame:
    """The register as of the last finished batch: one row per certificate, from its latest entry."""
    entries = read_sink(spark, sink, like)
    latest = F.max(F.struct("invoiced", "invoice_period", "invoice_id", "created_period", "amount_local")).alias("e")
    state = (
        F.when(F.col("e.invoice_id").isNull(), "not invoiced")
        .when(~F.col("e.invoiced"), "awaiting invoice")
        .when(F.col("e.invoice_period").isNull(), "undated")
        .when(F.col("e.invoice_period") == F.col("e.created_period"), "same month")
        .otherwise("other month")
    )
    return entries.groupBy("cert_id").agg(latest).select(
        "cert_id", "e.invoice_id", "e.created_period", "e.invoice_period", state.alias("state"), "e.amount_local"
    )


def read_sink(spark: SparkSession, sink: str, like: DataFrame) -> DataFrame:
    """The rows committed to a stream's Parquet sink."""
    return spark.read.schema(like.schema).parquet(sink)
