"""Alert dispatchers once to each shipment that is under way and overdue, from the streaming shipment feed.

**When a shipment is overdue.** Each version of a shipment holds from its ``updated_at`` until the next later one. A version that has
departed but not arrived falls overdue an hour after the planned arrival, or when it is captured, if that is later. It doesn't
if the next version comes first. So a shipment's first overdue moment follows from its versions alone, and an alert is due once the feed's
latest ``updated_at`` reaches that moment, whether or not a row of that shipment comes then.

**State.** One streaming aggregation keeps the versions of every shipment in the state store, so a row counts however late it comes. A
batch publishes the overdue moment of each shipment that it changed (``haulage.sources.batches``), together with the notices
that follow from it:

- ``alert``: a shipment has fallen overdue, by its own rows or because the feed's time has passed its moment;
- ``moved``: a late row shows that it was overdue from another moment, or under another client, vehicle or plan;
- ``withdrawn``: a late row shows that it never was.

A batch that is repeated after a failure finds its marker and publishes nothing, so no notice is lost or sent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.schema import SHIPMENT_COLUMNS
from haulage.session import scratch_path
from haulage.sources import batches, snapshots
from haulage.streaming.feed import ROCKSDB_PROVIDER, STATE_PROVIDER_KEY, shipment_stream

OVERDUE_MINUTES = 60
ALERT_COLUMNS = ("client_id", "plate", "planned_arrival", "alert_at")
NOTICES = "notices"


def first_overdue(rows: DataFrame) -> DataFrame:
    """Per shipment its first overdue moment (``alert_at``) with that version's client, vehicle and plan, and the latest ``updated_at``.

    The four columns are null for a shipment that never falls overdue. Works on a stream and on a table.
    """
    rest = [c for c in SHIPMENT_COLUMNS if c not in ("shipment_id", "updated_at")]
    # Sorted, the greatest of versions with one time comes last, and the next element ends it.
    versions = rows.groupBy("shipment_id").agg(F.sort_array(F.collect_set(F.struct("updated_at", *rest))).alias("v"))
    due = f"greatest(x.planned_arrival + INTERVAL {OVERDUE_MINUTES} MINUTES, x.updated_at)"
    states = versions.withColumn("moments", F.expr(f"""filter(transform(v, (x, i) -> struct(
        CASE WHEN x.departed_at IS NOT NULL AND x.planned_arrival IS NOT NULL AND x.arrived_at IS NULL
              AND (i + 1 = size(v) OR {due} < v[i + 1].updated_at) THEN {due} END AS alert_at,
        x.client_id AS client_id, x.plate AS plate, x.planned_arrival AS planned_arrival)), x -> x.alert_at IS NOT NULL)"""))
    return (states.withColumn("first", F.array_min("moments"))
            .select("shipment_id", *[F.col(f"first.{c}").alias(c) for c in ALERT_COLUMNS], F.element_at("v", -1)["updated_at"].alias("seen_upto")))


def _notices(before: DataFrame | None, changed: DataFrame) -> DataFrame:
    """What dispatchers must be told after a batch: ``changed`` shipments, and others whose moment the feed's time has passed."""
    alert = F.struct(*ALERT_COLUMNS)
    now = changed.agg(F.max("feed_time").alias("now"))
    new = changed.select("shipment_id", F.when(F.col("alert_at") <= F.col("feed_time"), alert).alias("new"), F.lit(True).alias("changed"))
    if before is None:
        both = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    else:
        then = before.agg(F.max("feed_time").alias("then"))
        # Only shipments with a moment can need a notice. One row holds both times.
        old = before.where("alert_at IS NOT NULL").join(F.broadcast(then)).join(F.broadcast(now)).where("alert_at <= now").select(
            "shipment_id", alert.alias("due"), (F.col("alert_at") <= F.col("then")).alias("told"))
        both = old.join(new, "shipment_id", "full").select(
            "shipment_id", F.when(F.col("told"), F.col("due")).alias("old"),
            F.when(F.col("changed"), F.col("new")).otherwise(F.col("due")).alias("new"))
    kind = (F.when(F.col("old").isNull() & F.col("new").isNotNull(), "alert").when(F.col("old").isNotNull() & F.col("new").isNull(), "withdrawn")
            .when(F.col("old") != F.col("new"), "moved"))
    return both.select("shipment_id", F.coalesce("new", "old").alias("alert"), kind.alias("notice")).where("notice IS NOT NULL").select(
        "shipment_id", "alert.*", "notice")


def run_alerts(spark: SparkSession, folder: str, target: str, files_per_batch: int | None = None) -> None:
    """Process every shipment file that has arrived in ``folder``, then stop. A later call goes on where this one stopped."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        before = batches.read_current(own, target)[batches.RECORDS] if batches.batch_numbers(own, target) else None
        batch = batch.persist()  # its versions come from the state store, which a batch may update only once
        times = [batch.agg(F.max("seen_upto")).first()[0], before and before.agg(F.max("feed_time")).first()[0]]
        latest = max((x for x in times if x), default=None)
        changed = batch.drop("seen_upto").withColumn("feed_time", F.lit(latest).cast("timestamp_ntz"))
        batches.publish_batch(own, target, batch_id + 1, changed, lambda stored, number: {NOTICES: _notices(before, stored)})
        batch.unpersist()

    query = (first_overdue(shipment_stream(spark, folder, files_per_batch=files_per_batch)).writeStream.outputMode("update")
             .option("checkpointLocation", f"{target.rstrip('/')}/checkpoint").foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    batches.merge(spark, target)


def read_notices(spark: SparkSession, target: str) -> DataFrame:
    """Every notice with its batch number, in the order in which dispatchers get them."""
    runs = [r for r in snapshots.published_runs(spark, target) if "-batch-" in r]
    return spark.read.parquet(*[f"{snapshots.snapshot_dir(target, r)}/{NOTICES}.parquet" for r in runs])


def overdue(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand: one row for each shipment that ever fell overdue."""
    dues = batches.read_current(spark, target)[batches.RECORDS]
    now = dues.agg(F.max("feed_time").alias("now"))
    return dues.join(F.broadcast(now)).where("alert_at <= now").select("shipment_id", *ALERT_COLUMNS)


def run_overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_path(spark, "overdue-alerts")
    run_alerts(spark, root, target)
    return overdue(spark, target)


_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in SHIPMENT_COLUMNS if c not in ("shipment_id", "updated_at"))
OVERDUE_ALERTS_SQL = f"""
WITH one AS (
    SELECT * FROM shipments
    QUALIFY row_number() OVER (PARTITION BY shipment_id, updated_at ORDER BY {_GREATEST}) = 1),
states AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at) AS until,
           greatest(planned_arrival + INTERVAL {OVERDUE_MINUTES} MINUTE, updated_at) AS due
    FROM one)
SELECT shipment_id, client_id, plate, planned_arrival, due AS alert_at
FROM states
WHERE departed_at IS NOT NULL AND planned_arrival IS NOT NULL AND arrived_at IS NULL
  AND (until IS NULL OR due < until) AND due <= (SELECT max(updated_at) FROM shipments)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY due) = 1"""
