"""Latest known attributes of each title, maintained from a stream of title deliveries.

The stream is a folder of Parquet files holding title snapshot rows
(``title_basics`` columns plus ``snapshot_ts`` and ``received_ts``), read in
arrival order.  A micro-batch takes files up to a total size, so a delivery in
many small files costs no more batches than the same rows in one.  Rows are cleaned by the silver
title rules, and a streaming aggregation keeps, per title,
``min(struct(-snapshot_ts, survivor order...))``: the row with the newest
snapshot time, ties broken by the dimension's survivor order.  The order of
arrival therefore cannot change the result: a late row with an older
snapshot never wins, a repeated row changes nothing.

Each micro-batch writes the keys it touched to ``<changes>/batch_id=<n>``,
overwriting that folder if the batch is replayed after a failure, and the
state store and offsets live in the checkpoint folder, so a stopped query
restarts where it stopped without loss or duplicates.  The current state is
the per-title minimum over the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinestar.plans import silver as S
from cinestar.plans.gold import TITLE_SURVIVOR_ORDER
from cinestar.plans.model import SOURCES

SNAPSHOT_SCHEMA = ", ".join([f"{c} string" for c in SOURCES["title_basics"]]
                            + ["snapshot_ts timestamp", "received_ts timestamp"])
BYTES_PER_BATCH = 256 * 1024 * 1024
STATE_COLUMNS = ["tconst", *TITLE_SURVIVOR_ORDER, "snapshot_ts"]


def _best(df: DataFrame) -> DataFrame:
    """Per tconst, the newest snapshot row, then the first in survivor order."""
    packed = F.struct((-F.unix_micros("snapshot_ts")).alias("neg_ts"),
                      *[F.col(c) for c in TITLE_SURVIVOR_ORDER], F.col("snapshot_ts"))
    return df.groupBy("tconst").agg(F.min(packed).alias("s"))


def start_title_state(spark: SparkSession, snapshot_dir: str, changes_dir: str, checkpoint_dir: str,
                      bytes_per_batch: int = BYTES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the stateful query over ``snapshot_dir``; returns the running query."""
    stream = (spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(snapshot_dir))
    clean = S.clean_snapshot(stream, "title_basics", ["snapshot_ts"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")

    writer = (_best(clean).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_title_state(spark: SparkSession, changes_dir: str) -> DataFrame:
    """One row per title: its latest attributes and the snapshot time they come from."""
    changes = spark.read.parquet(changes_dir)
    best = changes.groupBy("tconst").agg(F.min("s").alias("s"))
    return best.select("tconst", *[F.col(f"s.{c}").alias(c) for c in TITLE_SURVIVOR_ORDER],
                       F.col("s.snapshot_ts").alias("snapshot_ts"))


def run_title_state(spark: SparkSession, snapshot_dir: str, work_dir: str) -> DataFrame:
    """Process every file now in ``snapshot_dir`` (resuming from ``work_dir``) and return the state."""
    q = start_title_state(spark, snapshot_dir, f"{work_dir}/changes", f"{work_dir}/checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_title_state(spark, f"{work_dir}/changes")
