"""The overall daily sentiment and price series, maintained over a member stream.

Each micro-batch is parsed and scored as an ordinary table and added to the
sums of the batches before it: one row per calendar day.  Batch N writes its
own folder from that of batch N - 1, so a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailpulse.operators.messages import Parsed, structure_messages
from mailpulse.operators.participants import RosterMatcher
from mailpulse.operators.sentiment import Lexicon, score_messages
from mailpulse.operators.series import daily_price_join, dated
from mailpulse.streaming.sources import trigger_of, unique_raw_stream


def start_daily_series(
    members: DataFrame,
    archives: DataFrame,
    matcher: RosterMatcher,
    lexicon: Lexicon,
    prices: DataFrame,
    series_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the series table under ``series_dir`` and the daily sums beside it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        messages = Parsed(structure_messages(batch, matcher), computed=True).messages
        scored = F.col("sentiment").isNotNull().cast("long").alias("n")
        daily = dated(score_messages(messages, lexicon)).select("date", F.col("sentiment").alias("total"), scored)
        sums = f"{series_dir}_sums/batch="
        if batch_id > 0:
            daily = daily.union(batch.sparkSession.read.parquet(f"{sums}{batch_id - 1}"))
        daily = daily.groupBy("date").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        daily.write.mode("overwrite").parquet(f"{sums}{batch_id}")
        means = batch.sparkSession.read.parquet(f"{sums}{batch_id}")
        means = means.select("date", F.try_divide("total", "n").alias("sentiment"))
        daily_price_join(means, prices).write.mode("overwrite").parquet(series_dir)

    return (
        unique_raw_stream(members, archives)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(available_now))
        .start()
    )
