"""Reading mailboxes from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.operators.ranking import global_rank

PAGE_SIZE = 100


def mailbox_pages(messages: DataFrame, mailboxes: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """(mailbox, page, messages): each mailbox's messages by time, then message_id, in pages of ``size``.

    Places come from one ordering of all messages over all tasks, so no task
    or row ever holds a whole mailbox.  Bodies are left out of that ordering.
    A mailbox without messages has an empty page 1.
    """
    order = ["mailbox", "sent_at", "message_id"]
    places = global_rank(messages.select(*order), [F.col(c) for c in order], "place", kind="long")
    first = places.groupBy("mailbox").agg(F.min("place").alias("first"))
    page = (F.floor((F.col("place") - F.col("first")) / size) + 1).cast("int").alias("page")
    pages = places.join(first, "mailbox").select("message_id", page)
    held = F.sort_array(F.collect_list(F.struct("sent_at", "message_id", *(c for c in messages.columns if c not in order))))
    filled = messages.join(pages, "message_id").groupBy("mailbox", "page").agg(held.alias("messages"))
    empty = mailboxes.select("mailbox").join(messages.select("mailbox").distinct(), "mailbox", "left_anti")
    nothing = F.array().cast(filled.schema["messages"].dataType).alias("messages")
    return filled.unionByName(empty.select("mailbox", F.lit(1).alias("page"), nothing))
