"""The daily job fed by the source exports as streams.

Each of the seven source tables is read as a file stream; only ``snapshot_at``
is read from the stream itself. A streaming aggregation counts the rows that
have arrived per export and table, beside the rows that the export's manifest
announces. Every complete export is applied as one run, oldest first, with the
batch sync's own run code.

An export with a manifest is complete once every table holds the rows announced,
so a table may be empty and a table's files may come one by one. An export
without one is complete once all seven tables have delivered rows, or once a
newer export is complete: exports come in order, so its missing tables are empty.

Progress lives in two places that survive restarts: the stream's checkpoint
(which files were seen, and the counts) and the warehouse's commit log (which
runs were applied). So a replayed micro-batch, a restart or an export delivered
twice applies nothing twice, and an export older than the last applied run is
refused and recorded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursetrail import schemas
from coursetrail.plans.sync import SyncOptions, run_daily_sync, run_export
from coursetrail.sources.exports import MANIFEST, MANIFEST_TABLE, ExportSource, table_path
from coursetrail.sources.fs import is_folder, path_exists
from coursetrail.sources.warehouse import Warehouse

REFUSED = T.StructType([
    T.StructField("snapshot_at", T.TimestampNTZType(), False),
    T.StructField("last_applied", T.TimestampNTZType(), False),
    T.StructField("batch_id", T.LongType(), False),
])


def arrivals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """(snapshot_at, table_name, arrived, announced): row counts of every export's tables so far; announced may be NULL."""
    def stream(table: str, schema: T.StructType) -> DataFrame:
        path = table_path(source_dir, table)
        reader = spark.readStream.schema(schema)
        if is_folder(spark, path):
            reader = reader.option("basePath", path)  # it may be partitioned by snapshot_at
        return reader.parquet(path + "*")

    # The checkpoint wants the same nullability of the key, whichever of the streams has new files.
    name = F.coalesce("table_name", F.lit("")).alias("table_name")
    out = stream(MANIFEST_TABLE, MANIFEST).select("snapshot_at", name, F.lit(0).alias("arrived"), F.col("rows").alias("announced"))
    for table, schema in schemas.SOURCE_SCHEMAS.items():
        out = out.unionByName(stream(table, schema).select(
            "snapshot_at", F.lit(table).alias("table_name"), F.lit(1).alias("arrived"), F.lit(None).cast("long").alias("announced")))
    return (out.where(F.col("snapshot_at").isNotNull()).groupBy("snapshot_at", "table_name")
            .agg(F.sum("arrived").alias("arrived"), F.max("announced").alias("announced")))


def ready_exports(counts: dict[_dt.datetime, dict[str, tuple[int, int | None]]], after: _dt.datetime | None) -> list[_dt.datetime]:
    """The exports after ``after`` that can be applied now, oldest first.

    ``counts`` holds the arrived and announced rows by export and table. An announced export that is still
    incomplete holds back all newer ones, which would otherwise shut it out.
    """
    def announced(ts: _dt.datetime) -> bool:
        return any(n is not None for _, n in counts[ts].values())

    def complete(ts: _dt.datetime) -> bool:
        if announced(ts):
            return all(have >= (want or 0) for have, want in counts[ts].values())
        return all(counts[ts].get(t, (0, None))[0] > 0 for t in schemas.SOURCE_TABLES)

    newest = max((ts for ts in counts if complete(ts)), default=None)
    ready = []
    for ts in sorted(ts for ts in counts if after is None or ts > after):
        if newest is None or ts > newest or (announced(ts) and not complete(ts)):
            break
        ready.append(ts)
    return ready


class ExportApplier:
    """The foreachBatch function: apply the exports that have become complete, in order."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse_dir: str, options: SyncOptions):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse_dir = warehouse_dir
        self.options = options

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # One row per table and export: a handful a day.
        counts: dict[_dt.datetime, dict[str, tuple[int, int | None]]] = {}
        for r in batch.collect():
            counts.setdefault(r.snapshot_at, {})[r.table_name] = (r.arrived, r.announced)
        wh = Warehouse(self.spark, self.warehouse_dir).init()
        last = wh.last_run_ts()
        self._refuse({ts for ts in counts if last is not None and ts < last} - {ts for _, ts in wh.reported_runs()}, last, batch_id)
        source = ExportSource(self.spark, self.source_dir)
        for ts in ready_exports(counts, last):
            run_export(self.spark, wh, source, ts, self.options)

    def _refuse(self, late: set[_dt.datetime], last: _dt.datetime | None, batch_id: int) -> None:
        """Record exports that came too late, each once."""
        if late:
            late -= {r.snapshot_at for r in refused_exports(self.spark, self.warehouse_dir).collect()}
        if late:
            (self.spark.createDataFrame([(ts, last, batch_id) for ts in sorted(late)], REFUSED).coalesce(1)
             .write.mode("append").parquet(f"{self.warehouse_dir.rstrip('/')}/refused"))


def run_sync_stream(spark: SparkSession, source_dir: str, warehouse_dir: str, checkpoint_dir: str,
                    options: SyncOptions = SyncOptions(), processing_time: str | None = None,
                    all_arrived: bool = False) -> Warehouse:
    """Start the stream and return the warehouse.

    By default the stream processes what has arrived and stops (``availableNow``);
    with ``processing_time`` (e.g. ``'24 hours'``) it keeps running and this
    call blocks until the query ends. ``all_arrived`` says that no more files will come:
    exports still waiting for a table when the stream stops are then applied as they are.
    """
    applier = ExportApplier(spark, source_dir, warehouse_dir, options)
    # The counts are a few rows a day, so one task keeps them.
    counting = spark.newSession()
    counting.conf.set("spark.sql.shuffle.partitions", "1")
    writer = (arrivals_stream(counting, source_dir).writeStream
              .outputMode("complete")
              .foreachBatch(applier)
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/stream"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if all_arrived:
        return run_daily_sync(spark, source_dir, warehouse_dir, options)
    return Warehouse(spark, warehouse_dir).init()


def refused_exports(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Exports the stream refused because a newer one was already applied."""
    path = f"{warehouse_dir.rstrip('/')}/refused"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REFUSED)
    return spark.read.schema(REFUSED).parquet(path)
