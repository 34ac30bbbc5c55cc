"""Structured Streaming over the shipment feed: current status, daily departures, open shipments.

One streaming query reads the shipment files in arrival order and keeps the
current record of every shipment in Spark's state store, as a streaming
``max`` over a struct of (updated_at, then every column in declared order).
Struct order is field by field with nulls lowest, which is exactly the
current-record rule, and the state lives in the JVM, so no row passes
through Python. Each micro-batch publishes the records it changed, and these are
merged into one table with one row per shipment (``haulage.sources.batches``).
Progress and state live in ``<target>/checkpoint``: a stopped query restarts
where it left off, with no row lost or counted twice.

Rows may arrive long after their ``updated_at`` (45 days in the feed). The
state keeps every shipment's record, so a late row still counts, and a row
older than the kept one never wins the ``max``.

The views are computed from the current records, so a newer record that moves
or removes a departure moves or removes it in the views.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.current import CURRENT_SHIPMENTS_CTE_SQL
from haulage.schema import OPERATIONAL_SCHEMAS, SHIPMENT_COLUMNS
from haulage.session import scratch_path
from haulage.sources import batches


def shipment_stream(spark: SparkSession, folder: str, pattern: str = "shipments*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """The shipment files in ``folder`` as a stream, oldest file first.

    Each path that matches ``pattern`` may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(OPERATIONAL_SCHEMAS["shipments"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def current_changes(stream: DataFrame) -> DataFrame:
    """Per micro-batch, the current record of every shipment that had new rows."""
    rest = [c for c in SHIPMENT_COLUMNS if c not in ("shipment_id", "updated_at")]
    return (stream.groupBy("shipment_id").agg(F.max(F.struct("updated_at", *rest)).alias("_r"))
            .select("shipment_id", *[F.col(f"_r.{c}").alias(c) for c in SHIPMENT_COLUMNS if c != "shipment_id"]))


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Batches that a running feed publishes before it merges them.
MERGE_EVERY = 50


def start_feed(spark: SparkSession, folder: str, target: str, files_per_batch: int | None = None,
               available_now: bool = True, derive: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None,
               names: Iterable[str] = (batches.RECORDS,), fixed: Iterable[str] = ()):
    """Start (or resume) the feed query that keeps the tables under ``target`` current; returns the query.

    ``derive`` makes further tables from a batch's changed records; ``names`` are all tables that batches write, and
    ``fixed`` those stored beside them.

    The state holds one record per shipment ever seen, so unless the session
    names a state store it is kept in RocksDB, which spills to local disk and
    checkpoints incrementally instead of holding every record on the heap.
    """
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        batches.publish_batch(own, target, batch_id + 1, batch, derive)
        if (batch_id + 1) % MERGE_EVERY == 0:
            batches.merge(own, target, names, fixed)

    writer = (current_changes(shipment_stream(spark, folder, files_per_batch=files_per_batch))
              .writeStream.outputMode("update")
              .option("checkpointLocation", f"{target.rstrip('/')}/checkpoint")
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_feed(spark: SparkSession, folder: str, target: str, files_per_batch: int | None = None,
             derive: Callable[[DataFrame, int], dict[str, DataFrame]] | None = None,
             names: Iterable[str] = (batches.RECORDS,), fixed: Iterable[str] = ()) -> None:
    """Process every file that has arrived, merge the result, then stop."""
    query = start_feed(spark, folder, target, files_per_batch, derive=derive, names=names, fixed=fixed)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    batches.merge(spark, target, names, fixed)


def read_shipments(spark: SparkSession, target: str) -> DataFrame:
    """The current record of every shipment."""
    return batches.read_current(spark, target)[batches.RECORDS].select(*SHIPMENT_COLUMNS)


def current_status(current: DataFrame) -> DataFrame:
    """One row per shipment: status and times of its current record."""
    return current.select("shipment_id", "status", "departed_at", "arrived_at", "updated_at")


def daily_departures(current: DataFrame) -> DataFrame:
    """Shipments and tons per departure day among the current records."""
    return (current.where(F.col("departed_at").isNotNull())
            .groupBy(F.to_date("departed_at").alias("day"))
            .agg(F.count("*").alias("departures"),
                 F.coalesce(F.sum("weight_tons"), F.lit(0)).cast("decimal(20,2)").alias("tons")))


def open_shipments(current: DataFrame) -> DataFrame:
    """Shipments whose current record has departed and has no arrival."""
    return (current.where(F.col("departed_at").isNotNull() & F.col("arrived_at").isNull())
            .select("shipment_id", "client_id", "plate", "departed_at"))


def _run(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_path(spark, "shipment-feed")
    run_feed(spark, root, target)
    return read_shipments(spark, target)


def run_stream_shipment_status(spark: SparkSession, root: str) -> DataFrame:
    return current_status(_run(spark, root))


def run_stream_daily_departures(spark: SparkSession, root: str) -> DataFrame:
    return daily_departures(_run(spark, root))


def run_stream_open_shipments(spark: SparkSession, root: str) -> DataFrame:
    return open_shipments(_run(spark, root))


# DuckDB references: the final views equal these reductions of the whole feed.
STREAM_SHIPMENT_STATUS_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL}
SELECT shipment_id, status, departed_at, arrived_at, updated_at FROM cur"""
STREAM_DAILY_DEPARTURES_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL}
SELECT CAST(departed_at AS DATE) AS day, COUNT(*) AS departures,
       CAST(coalesce(SUM(weight_tons), 0) AS DECIMAL(20,2)) AS tons
FROM cur WHERE departed_at IS NOT NULL GROUP BY 1"""
STREAM_OPEN_SHIPMENTS_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL}
SELECT shipment_id, client_id, plate, departed_at FROM cur WHERE departed_at IS NOT NULL AND arrived_at IS NULL"""
