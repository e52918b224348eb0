"""Spam filtering of parsed messages as members arrive, with a fixed model.

Each micro-batch is parsed as an ordinary table, written, and scored by a join
with the model's term table and a sum per message.  Ham rows of batch N go to folder ``batch=N``, overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailpulse.config import SPAM_THRESHOLD
from mailpulse.operators.messages import Parsed, structure_messages
from mailpulse.operators.participants import RosterMatcher
from mailpulse.operators.spam import SpamModel, spam_filter
from mailpulse.streaming.sources import trigger_of, unique_raw_stream


def start_spam_filter(
    members: DataFrame,
    archives: DataFrame,
    matcher: RosterMatcher,
    stop_words: DataFrame,
    model: SpamModel,
    ham_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    threshold: float = SPAM_THRESHOLD,
) -> StreamingQuery:
    """Start writing ham under ``ham_dir``, and the parsed messages it is chosen from beside it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the messages more than once; a written table is parsed once.
        path = f"{ham_dir}_parsed/batch={batch_id}"
        Parsed(structure_messages(batch, matcher), computed=True).messages.write.mode("overwrite").parquet(path)
        ham = spam_filter(batch.sparkSession.read.parquet(path), stop_words, model, threshold)
        ham.write.mode("overwrite").parquet(f"{ham_dir}/batch={batch_id}")

    return (
        unique_raw_stream(members, archives)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(available_now))
        .start()
    )
