"""Streaming versions of the loads, the claims totals and the request-log views.

Each function starts a streaming query over a landing folder and returns it.
Sources are file streams (Parquet files in the layout of the stored table,
or of the binary-file listing for deliveries), so progress is tracked per
file in the checkpoint and a restart resumes after the last committed batch.
``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``;
``availableNow=True`` processes what has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import clock_hour
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.balances import claims_rows
from ledgerlens.operators.ledger import opening_minus_closing, with_quarter
from ledgerlens.operators.search import normalized_term
from ledgerlens.streaming import versions

LEDGER_TEXT_SCHEMA = (
    "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
    "vl_saldo_final string, source_file string, row_no long"
)
REQUEST_SCHEMA = "request_id long, requested_at timestamp_ntz, filtro string"
DELIVERY_SCHEMA = "path string, modification_time timestamp_ntz, length long, content binary"


def _source(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _deliveries(spark: SparkSession, landing: str, source_format: str, files_per_batch: int | None,
                suffix: str) -> DataFrame:
    """Arriving deliveries in the binary-file listing layout.

    ``source_format`` is ``"parquet"`` (files holding listing rows) or
    ``"binaryFile"`` (the delivered files themselves, matched by suffix;
    Spark's binary-file source skips zero-byte files).
    """
    if source_format == "parquet":
        return _source(spark, landing, DELIVERY_SCHEMA, files_per_batch)
    if source_format != "binaryFile":
        raise ValueError(f"unknown delivery source format {source_format!r}")
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", f"*{suffix}")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing)
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def _plan_as(batch: DataFrame, spark: SparkSession) -> SparkSession:
    """The session of a micro-batch, with adaptive execution as in ``spark``.

    A stream's own session has it off, and then every shuffle of a load has
    all its partitions, however few rows a batch brings.
    """
    key = "spark.sql.adaptive.enabled"
    batch.sparkSession.conf.set(key, spark.conf.get(key))
    return batch.sparkSession


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Request log -------------------------------------------------------------------


def dedupe_search_requests(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           trigger: dict | None = None, files_per_batch: int | None = None,
                           watermark: str | None = None) -> StreamingQuery:
    """Append each request once to ``table``, dropping repeated request ids.

    Without ``watermark`` every seen id stays in the checkpointed state, so a
    copy is dropped however late it comes.  With a watermark delay (such as
    ``"3 days"``) ids older than the watermark leave the state, bounding it.
    The file sink commits each batch once, so a restart emits nothing twice.
    """
    rows = _source(spark, landing, REQUEST_SCHEMA, files_per_batch)
    if watermark:
        rows = rows.withColumn("_event", _utc_instant("requested_at")).withWatermark("_event", watermark)
        deduped = rows.dropDuplicatesWithinWatermark(["request_id"]).drop("_event")
    else:
        deduped = rows.dropDuplicates(["request_id"])
    writer = deduped.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _start(writer.outputMode("append"), trigger)


def _utc_instant(col: str):
    """A wall-clock TIMESTAMP_NTZ read as UTC, as a TIMESTAMP (for watermarks)."""
    c = F.col(col)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def search_hourly(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  trigger: dict | None = None, files_per_batch: int | None = None,
                  lateness: str = "3 days 1 hour") -> StreamingQuery:
    """Hourly request counts kept current in ``table``.

    Rows are grouped by the hour of ``requested_at``; the watermark trails the
    start of the latest hour seen by ``lateness``, which is an hour more than
    the three days that requests may be late; older state is evicted.  Repeated request
    ids are dropped first, with state keyed by request id (spread over the
    state partitions, evicted by the watermark); each hour then keeps only
    its counts and its distinct terms, so a busy hour does not hold its
    request ids.  Each batch appends the hours it changed to the change log
    ``table`` (one folder per epoch, replaced if the epoch runs again);
    :func:`current_hours` reads the latest value per hour.  Hours older than
    the watermark can no longer change.
    """
    rows = _source(spark, landing, REQUEST_SCHEMA, files_per_batch)
    hour = clock_hour("requested_at")
    rows = rows.withColumn("hour_start", hour).withColumn("_hour", _utc_instant("hour_start"))
    unique = rows.withWatermark("_hour", lateness).dropDuplicatesWithinWatermark(["request_id"])
    blank = normalized_term().isNull()
    counts = (
        unique.groupBy("_hour", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.when(blank, 1).otherwise(0)).cast("long").alias("blank"),
            F.collect_set(F.when(~blank, F.col("filtro"))).alias("_terms"),
        )
        .select("hour_start", "requests", "blank", F.size("_terms").cast("long").alias("terms"))
    )

    def write(batch: DataFrame, epoch: int) -> None:
        versions.write_version(batch, table, epoch)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def current_hours(spark: SparkSession, table: str) -> DataFrame | None:
    """Hourly counts as of the last committed batch of :func:`search_hourly`."""
    return versions.read_latest(spark, table, ["hour_start"])


# Ledger ---------------------------------------------------------------------------


def claims_by_quarter(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Per-insurer quarterly claims totals kept current as ledger lines arrive.

    Running sums and line counts live in the checkpointed aggregation state,
    with no watermark: a restatement of any past quarter updates that
    quarter's total whenever it arrives.  Each batch appends only the totals
    it changed to the change log ``table`` (one folder per epoch, replaced if
    the epoch runs again); :func:`current_claims` reads the latest total per
    insurer and quarter.
    """
    rows = with_quarter(claims_rows(_source(spark, landing, LEDGER_TEXT_SCHEMA, files_per_batch)))
    totals = rows.groupBy(F.col("_key").alias("reg_ans"), "year", "quarter").agg(
        F.sum(opening_minus_closing()).alias("_claims"), F.count(F.lit(1)).alias("lines")
    )
    out = totals.select("reg_ans", "year", "quarter", F.col("_claims").cast("double").alias("claims"), "lines")

    def write(batch: DataFrame, epoch: int) -> None:
        versions.write_version(batch, table, epoch)

    writer = out.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def current_claims(spark: SparkSession, table: str) -> DataFrame | None:
    """Claims totals as of the last committed batch of :func:`claims_by_quarter`."""
    out = versions.read_latest(spark, table, ["reg_ans", "year", "quarter"])
    return None if out is None else out.select("reg_ans", "year", "quarter", "claims", "lines")


def load_ledger(spark: SparkSession, landing: str, stored_ledger: DataFrame, loaded_table: str, rejects: str,
                checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None,
                source_format: str = "parquet") -> StreamingQuery:
    """Load statement archives as they land, with every rule of the batch load.

    Each batch's archives go through the batch ledger load.  Accepted rows
    of an epoch are written to their own run folder (overwritten if the epoch
    runs again) and archives already in the stored or loaded ledger are
    skipped, so a restart neither repeats nor skips an archive.
    """
    from ledgerlens.plans.ingest import run_ledger_load

    deliveries = _deliveries(spark, landing, source_format, files_per_batch, ".zip")
    def load(batch: DataFrame, epoch: int) -> None:
        result = run_ledger_load(
            _plan_as(batch, spark), batch, stored_ledger, loaded_table, rejects, run_id=f"epoch-{epoch}"
        )
        result.inventory.unpersist()
        result.records.unpersist()

    writer = deliveries.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def upsert_registry(spark: SparkSession, landing: str, initial_registry: DataFrame, table: str, rejects: str,
                    checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None,
                    source_format: str = "parquet") -> StreamingQuery:
    """Apply registry batch files as they land, one upsert per micro-batch.

    Files of a micro-batch are applied in path order on top of the previous
    version of ``table`` (the initial registry before the first batch).  The
    epoch's result is written as its own version, so a re-run epoch rebuilds
    the same version from the same input and never applies a file twice.
    """
    from ledgerlens.plans.ingest import append_new_rejects, read_registry_batch
    from ledgerlens.operators import upsert

    deliveries = _deliveries(spark, landing, source_format, files_per_batch, ".csv")

    def apply(batch: DataFrame, epoch: int) -> None:
        session = _plan_as(batch, spark)
        previous = versions.latest_before(session, table, epoch)
        current = session.read.parquet(previous) if previous else initial_registry
        parsed = read_registry_batch(batch)
        merged, joined = upsert.upsert_plan(current, parsed.rows, parsed.columns, keep_join=True)
        versions.write_version(merged, table, epoch)
        joined.unpersist()
        append_new_rejects(parsed.rejects, rejects)
        parsed.inventory.unpersist()

    writer = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)
