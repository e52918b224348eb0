"""Keeping the parsed messages table current while archive members arrive.

Each micro-batch is parsed as an ordinary table and written to its own folder
named by the batch id, and a replayed batch overwrites its folder, so every batch lands exactly once even
when the query stops and restarts.  Progress and deduplication state live in
the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailpulse.operators.messages import Parsed, structure_messages
from mailpulse.operators.participants import RosterMatcher
from mailpulse.schemas import PARSED
from mailpulse.streaming.sources import trigger_of, unique_raw_stream


def start_ingest(
    members: DataFrame,
    archives: DataFrame,
    matcher: RosterMatcher,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending parsed messages and rejects under ``table_dir/parsed``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        structure_messages(batch, matcher).write.mode("overwrite").partitionBy("outcome").parquet(f"{table_dir}/parsed/batch={batch_id}")

    return (
        unique_raw_stream(members, archives)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(available_now))
        .start()
    )


def ingested(spark: SparkSession, table_dir: str) -> Parsed:
    """The parsed table built so far, without the batch folder column."""
    return Parsed(spark.read.schema(PARSED).parquet(f"{table_dir}/parsed"))


def run_ingest(members, archives, matcher, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything available, then return the messages table."""
    query = start_ingest(members, archives, matcher, table_dir, checkpoint_dir)
    query.awaitTermination()
    return ingested(members.sparkSession, table_dir).messages
