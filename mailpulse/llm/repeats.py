"""Removal of passages that stand earlier in the corpus.

Every window of ``WINDOW`` consecutive words is known by names built in rounds:
a name for each pair of words, then for each pair of neighbouring names, and so
on.  Names depend on the words alone, so equal passages get equal names inside,
wherever they stand.  Of the names of eight words inside a window the least
is its symbol.  Windows meet by symbol, which also keeps neighbours together:
one entry carries a run of windows.  Windows of very frequent symbols meet by
the name of the whole window instead, so that no phrase fills a bucket.  Windows
of equal symbol and name are equal; the first in reading order stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.tokens import SPACE_SEPARATED, mix, words

WINDOW = 20  # words; at least 16
SYMBOL = 8
CHUNK = 1_500_000  # windows compared inside one task before they are sent on
BUCKET_CHARS = 6_000_000  # about a million words meet in one bucket
SLOTS = 16  # for each bucket; symbols are counted by slot
FREQUENT = 250_000  # windows in a slot, above which they are dealt out by name
_LAST = 2**63 - 1

_RUN = np.dtype([("symbol", "<u8"), ("doc", "<i8"), ("digest", "<i8"), ("start", "<i4"), ("n", "<u2")])


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(held: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(b, np.uint8).reshape(kind.itemsize, -1).T for b in held]
    return np.concatenate([np.zeros((0, kind.itemsize), np.uint8), *parts]).reshape(-1).view(kind)


def _windows(text: pa.Array, window: int):
    """``symbol, name, row, start`` and the symbol's place, for every window of a column of texts."""
    for block in words(text, SPACE_SEPARATED):
        one = block.hashes()
        n = len(one) - window + 1
        if n <= 0:
            continue
        two = _pair(one[:-1], one[1:])
        four = _pair(two[:-2], two[2:])
        eight = _pair(four[:-4], four[4:])
        whole = _pair(_pair(eight[:n], eight[8 : 8 + n]), eight[window - SYMBOL : window - SYMBOL + n])
        span = window - SYMBOL + 1  # names of eight words in a window
        least, wide = np.arange(len(eight)), 1
        while wide < span:
            step = min(wide, span - wide)
            a, b = least[: len(least) - step], least[step:]
            least, wide = np.where(eight[b] < eight[a], b, a), wide + step
        start = np.arange(n) - block.bounds[block.row[:n]]
        inside = np.arange(n) + window <= block.bounds[block.row[:n] + 1]
        at = least[:n][inside]
        yield eight[at], whole[inside], block.first_row + block.row[:n][inside], start[inside], at


def _earlier(symbol: np.ndarray, name: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Whether an equal window stands at an earlier ``doc, digest, start``."""
    order = np.lexsort((*place[::-1], name, symbol))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(symbol[order]) != 0) | (np.diff(name[order]) != 0)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), dtype=bool)
    later[order] = np.any([x[order] != x[head] for x in place], axis=0)
    return later


def _runs(doc: np.ndarray, digest: np.ndarray, start: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows that agree in ``same`` begin."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = np.diff(start) != 1
    for x in (doc, digest, *same):
        new[1:] |= np.diff(x) != 0
    return np.flatnonzero(new)


def _removable(doc: np.ndarray, digest: np.ndarray, start: np.ndarray) -> dict[str, pa.Array]:
    order = np.lexsort((start, digest, doc))
    doc, digest, start = doc[order], digest[order], start[order]
    first = _runs(doc, digest, start)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return {
        "doc": pa.array(doc[first]), "digest": pa.array(digest[first]),
        "first": pa.array(start[first], pa.int32()), "last": pa.array(start[last], pa.int32()),
    }


def _placed(docs: DataFrame) -> DataFrame:
    """Add ``doc``, the id or a number after all ids, and ``digest``, which tells texts of one id apart."""
    return docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("digest")
    )


def _frequent_slots(docs: DataFrame, slots: int, window: int) -> np.ndarray:
    """For each slot of symbols, whether more than ``FREQUENT`` windows fall into it."""

    def count(batches):
        total = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            for symbol, *_ in _windows(batch.column("text"), window):
                total += np.bincount((symbol % np.uint64(slots)).astype(np.int64), minlength=slots)
        slot = np.flatnonzero(total)
        yield pa.record_batch({"slot": pa.array(slot), "n": pa.array(total[slot])})

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    frequent = np.zeros(slots, dtype=bool)
    frequent[[r.slot for r in counted.where(F.col("n") > FREQUENT).collect()]] = True
    return frequent


def dealt_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window in the ``bucket`` where it meets its equals, packed in ``runs`` and ``names``.

    Copies met inside one task are settled there, so that a passage common to
    many documents reaches its bucket once per task and not once per document.
    Rows without ``runs`` hold the windows found to be copies.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + chars // BUCKET_CHARS
    slots = buckets * SLOTS
    # Fewer characters than this cannot fill a slot.
    frequent = _frequent_slots(docs, slots, window) if chars > FREQUENT else np.zeros(slots, dtype=bool)
    kept = "bucket long, runs binary, names binary, doc long, digest long, first int, last int"

    def settle(held):
        symbol, name, doc, digest, start, at = (np.concatenate(x) for x in zip(*held, strict=True))
        later = _earlier(symbol, name, doc, digest, start)
        found = _removable(doc[later], digest[later], start[later])
        none = pa.nulls(len(found["doc"]), pa.binary())
        spread = pa.array(found["digest"].to_numpy() % buckets)
        yield pa.record_batch({"bucket": spread, "runs": none, "names": none} | found)
        symbol, name, doc, digest, start, at = (x[~later] for x in (symbol, name, doc, digest, start, at))
        by_name = frequent[(symbol % np.uint64(slots)).astype(np.int64)]
        to = (np.where(by_name, name, symbol) % np.uint64(buckets)).astype(np.int64)
        first = _runs(doc, digest, start, at, to)
        run = np.zeros(len(first), dtype=_RUN)
        run["symbol"], run["doc"], run["digest"], run["start"] = (x[first] for x in (symbol, doc, digest, start))
        run["n"] = np.diff(np.append(first, len(doc)))
        bucket = to[first]
        order = np.argsort(bucket, kind="stable")
        length = run["n"][order].astype(np.int64)
        begins = np.cumsum(length) - length
        name = name[np.repeat(first[order] - begins, length) + np.arange(len(doc))]
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        ends = np.append(cuts[1:], len(order))
        run, begins = run[order], np.append(begins, len(doc))
        none = pa.nulls(len(cuts))
        yield pa.record_batch(
            {
                "bucket": pa.array(bucket[order][cuts]),
                "runs": pa.array([_packed(run[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary()),
                "names": pa.array(
                    [name[begins[a] : begins[b]].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()
                ),
                "doc": none.cast(pa.int64()), "digest": none.cast(pa.int64()),
                "first": none.cast(pa.int32()), "last": none.cast(pa.int32()),
            }
        )

    def send(batches):
        held, n = [], 0
        for batch in batches:
            doc, digest = (batch.column(c).to_numpy() for c in ("doc", "digest"))
            for symbol, name, row, start, at in _windows(batch.column("text"), window):
                held.append((symbol, name, doc[row], digest[row], start, at))
                n += len(symbol)
                if n >= CHUNK:
                    yield from settle(held)
                    held, n = [], 0
        if held:
            yield from settle(held)

    return _placed(docs).select("doc", "digest", "text").mapInArrow(send, kept)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, digest, first, last``: windows starting at words first to last also start earlier.

    Earlier means a smaller id, under one id a smaller digest of the text, or
    the same text and an earlier word.
    """

    def meet(bucket: pa.Table) -> pa.Table:
        known = bucket.filter(bucket.column("runs").is_valid())
        run = _unpacked(known.column("runs").to_pylist(), _RUN)
        name = np.frombuffer(b"".join(known.column("names").to_pylist()), dtype="<u8")
        n = run["n"].astype(np.int64)
        symbol, doc, digest = (np.repeat(run[c], n) for c in ("symbol", "doc", "digest"))
        start = np.repeat(run["start"] - (np.cumsum(n) - n), n) + np.arange(len(name))
        later = _earlier(symbol, name, doc, digest, start)
        settled = bucket.filter(bucket.column("runs").is_null()).select(["doc", "digest", "first", "last"])
        return pa.concat_tables([settled, pa.table(_removable(doc[later], digest[later], start[later]))])

    return dealt_windows(docs, window).groupBy("bucket").applyInArrow(meet, "doc long, digest long, first int, last int")


def _without(text: Column, spans: Column, window: int) -> Column:
    """A struct of the text without the words of the windows in ``spans``, and word counts."""

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.cast(pa.binary()), spans, strict=True):
            all_words = (text.as_py() or b"").split()
            kept, at = [], 0
            for span in sorted(found.as_py() or [], key=lambda s: s["first"]):
                if span["first"] > at:
                    kept += all_words[at : span["first"]]
                at = max(at, span["last"] + window)
            kept += all_words[at:]
            rows.append((b" ".join(kept).decode(), len(all_words), len(all_words) - len(kept)))
        kept, n, removed = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
            ["kept", "n_words", "n_removed"],
        )

    return cut(text, spans)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each text without words that repeat an earlier passage.

    Words are runs of non-white-space; the kept ones are joined by one space.
    A word goes if any window over it also starts earlier; windows are judged
    on the input.  Texts shorter than a window stay; null texts come back
    empty.  Rows without an id come after all others.  Different texts under one
    id, or without one, are documents of their own; rows equal in both are one.
    """
    found = (
        repeated_windows(docs, window)
        .groupBy("doc", "digest")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    return (
        _placed(docs)
        .join(found, ["doc", "digest"], "left")
        .select("doc_id", _without(F.col("text"), F.col("spans"), window).alias("cut"))
        .select("doc_id", F.col("cut.kept").alias("text"), "cut.n_words", "cut.n_removed")
    )
