"""Where the tokens of two tokenizers meet, and how their ids go together in a corpus.

Both tokenizers cut the same bytes.  The alignment of a text is a walk over the
places where tokens end: each step ends a token of the first tokenizer, of the
second, or one of both.  Most tokens pair off one to one, so the walk compares
whole stretches of both lists of ends at the current index shift, doubling
them while they agree.  Where they disagree it goes token by token until both
lists meet, which gives the next shift.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailpulse.session import fresh_dir

FIRST, SECOND, BOTH = 1, 2, 3  # whose token ends at a step
TEXT_BYTES = 1 << 19  # aligned at a time, if no text is longer
PROBE = 16  # equal ends in a row before longer stretches are compared at once
LINKS = 1 << 19  # counted at a time, if no text has more
ID_BITS = 20  # of a token id

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = re.compile(r"\s{10000}")


def _byte_of_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """What both kinds of tokenizer share: ``pieces``, the bytes of each id, and where they end in a text."""

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces])

    def ends(self, ids: np.ndarray) -> list[int]:
        return np.cumsum(self._lengths[ids]).tolist()


@dataclass(frozen=True)
class ByteLevelTokenizer(Vocabulary):
    """A byte-level BPE vocabulary whose ids follow the order of its merges, as a JSON file holds it."""

    definition: str

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        letters = _byte_of_letter()
        held = json.loads(self.definition)
        special = {t["id"] for t in held.get("added_tokens", [])}
        return {bytes(map(letters.get, t)): i for t, i in held["model"]["vocab"].items() if i not in special}

    @cached_property
    def pieces(self) -> list[bytes]:
        table = [b""] * (1 + max(self._ranks.values()))
        for piece, i in self._ranks.items():
            table[i] = piece
        return table

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _any(self) -> Tokenizer:
        made = Tokenizer.from_str(self.definition)
        made.encode_special_tokens = True
        return made

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            if LONG_GAP.search(text):  # would overflow the stack of the faster library
                yield self._any.encode(text, add_special_tokens=False).ids
            else:
                yield self._fast.encode_ordinary(text)


@dataclass(frozen=True)
class PieceTokenizer(Vocabulary):
    """A sentencepiece model with byte fallback, which puts a space before a text itself."""

    model: bytes

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def pieces(self) -> list[bytes]:
        names = [self._processor.id_to_piece(i) for i in range(self._processor.get_piece_size())]
        return [
            bytes([int(n[3:5], 16)]) if self._processor.is_byte(i) else n.replace("▁", " ").encode()
            for i, n in enumerate(names)
        ]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        return iter(self._processor.encode(texts, num_threads=1))


def load_tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """Read both vocabulary files, each of a few megabytes; they travel with the tasks that use them."""
    with open(byte_level, encoding="utf-8") as definition, open(pieces, "rb") as model:
        return ByteLevelTokenizer(definition.read()), PieceTokenizer(model.read())


def walk(first: list[int], second: list[int]) -> bytes:
    """The steps over two ascending lists of token ends that finish at the same place.

    Short stretches are passed token by token; probing pays from ``PROBE`` on.
    """
    steps = bytearray()
    add, n = steps.append, len(first)
    at = other = run = 0
    while at < n:
        a, b = first[at], second[other]
        if a < b:
            add(FIRST)
            at += 1
            run = 0
        elif a > b:
            add(SECOND)
            other += 1
            run = 0
        else:
            add(BOTH)
            at += 1
            other += 1
            run += 1
            if run == PROBE:
                skipped = _one_to_one(first, second, at, other - at)
                steps += b"\x03" * skipped
                at += skipped
                other += skipped
                run = 0
    return bytes(steps)


def _one_to_one(first: list[int], second: list[int], start: int, shift: int) -> int:
    """How many ends from ``start`` on are equal at this index shift, by stretches of doubling size."""
    at, size, growing = start, PROBE, True
    while size:
        ahead = first[at : at + size]
        if ahead and ahead == second[at + shift : at + shift + size]:
            at += len(ahead)
            size = 2 * size if growing else size // 2
        else:
            size, growing = size // 2, False
    return at - start


def _parts(ends: np.ndarray, most: int) -> Iterator[slice]:
    """Rows in runs of at most ``most`` bytes or values, or of one row, given where rows end (0 first)."""
    start = 0
    while start < len(ends) - 1:
        stop = int(np.searchsorted(ends, ends[start] + most, side="right")) - 1
        yield slice(start, max(stop, start + 1))
        start = max(stop, start + 1)


def groups_text(
    first: np.ndarray, second: np.ndarray, steps: np.ndarray, bounds: np.ndarray, digits: np.ndarray
) -> pa.Array:
    """Groups of tokens between common ends, as ``1,2|3;4|5,6``: ids of both tokenizers.

    Texts stand one after another; ``bounds`` says where their steps start.
    All ids are written at once, by the table ``digits`` of ``number_words``.
    """
    both = np.flatnonzero(steps == BOTH)
    a_end, b_end = np.cumsum(steps & FIRST, dtype=np.int64)[both], np.cumsum(steps >> 1, dtype=np.int64)[both]
    a_size, b_size = np.diff(a_end, prepend=0), np.diff(b_end, prepend=0)
    ids, mark = np.zeros(len(first) + len(second), np.int32), np.full(len(first) + len(second), ord(","), np.uint8)
    ids[np.arange(len(first)) + np.repeat(b_end - b_size, a_size)] = first
    ids[np.arange(len(second)) + np.repeat(a_end, b_size)] = second
    mark[a_end + b_end - b_size - 1] = ord("|")
    mark[a_end + b_end - 1] = ord(";")
    groups = np.searchsorted(both, bounds)  # before each text
    tokens = np.concatenate([[0], a_end + b_end])[groups]
    mark[tokens[1:][np.diff(tokens) > 0] - 1] = 0
    written = digits[ids].view(np.uint8).reshape(-1, 8)
    sizes = np.concatenate([[0], np.cumsum(np.count_nonzero(written, axis=1) + (mark > 0))])
    written[:, 7] = mark
    offsets = sizes[tokens].astype(np.int32)
    data = written.tobytes().translate(None, b"\0")
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def number_words(n: int) -> np.ndarray:
    """Every number below ``n`` as seven digits and an empty byte, zero bytes in front, in eight bytes."""
    words, numbers = np.zeros((n, 8), np.uint8), np.arange(n)
    for place in range(7):
        left = numbers // 10 ** (6 - place)
        words[:, place] = np.where((left > 0) | (place == 6), left % 10 + ord("0"), 0)
    return words.view(np.uint64).ravel()


def align_tokenizers(docs: DataFrame, first: ByteLevelTokenizer, second: PieceTokenizer) -> DataFrame:
    """How both tokenizers cut every document: ``doc_id, first, second, steps, groups``.

    ``first`` and ``second`` are lists of token ids, ``steps`` is the walk over
    them, and ``groups`` writes the tokens between common ends as text.  A space
    is put before each text, and the strings of special tokens are ordinary
    text.  Null and empty texts have no tokens, and neither have those that a
    tokenizer does not give back byte by byte.
    """

    def encoded(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        for text, a, b in zip(texts, first.encode([" " + t for t in texts]), second.encode(texts), strict=True):
            whole = b" " + text.encode()
            joined = (b"".join(map(t.pieces.__getitem__, ids)) for t, ids in ((first, a), (second, b)))
            if text and all(j == whole for j in joined):
                a, b = np.array(a, np.int32), np.array(b, np.int32)
                yield a, b, walk(first.ends(a), second.ends(b))
            else:
                yield np.zeros(0, np.int32), np.zeros(0, np.int32), b""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = number_words(max(len(first.pieces), len(second.pieces)))
        for batch in batches:
            ends = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()])
            for rows in _parts(ends, TEXT_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                a, b, steps = zip(*encoded(pc.fill_null(part.column("text"), "").to_pylist()), strict=True)
                flat = np.concatenate(a), np.concatenate(b), np.frombuffer(b"".join(steps), np.int8)
                bounds = [np.cumsum([0, *map(len, lists)], dtype=np.int32) for lists in (a, b, steps)]
                lists = (pa.ListArray.from_arrays(pa.array(x), pa.array(y)) for x, y in zip(bounds, flat, strict=True))
                columns = [part.column("doc_id"), *lists, groups_text(*flat, bounds[2], digits)]
                yield pa.record_batch(columns, ["doc_id", "first", "second", "steps", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, first array<int>, second array<int>, steps array<tinyint>, groups string"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _flat(column: pa.ListArray) -> np.ndarray:
    """All values of a list column."""
    ends = column.offsets.to_numpy()
    return column.values.to_numpy()[ends[0] : ends[-1]]


def count_links(aligned: DataFrame) -> DataFrame:
    """Add how each document's links stand in the corpus: ``best_links`` and ``link_counts``.

    Two overlapping tokens are linked.  The count of a pair of ids is the
    number of rows that hold it linked.  ``link_counts`` sums it over a row's
    links; ``best_links`` are those whose count is the highest of their first
    id, ties included.  The columns ``first``, ``second`` and ``steps`` are
    dropped, all others stay.  Ids must be below 2^20.

    Rows are packed, each pack with a list of its distinct pairs, so that only
    those lists are shuffled and joined with the counts, not every link.
    """
    spark = aligned.sparkSession
    kept = [c for c in aligned.columns if c not in ("first", "second", "steps")]
    row_type = F.struct(*kept)
    row_schema = aligned.select(row_type.alias("row")).schema["row"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _parts(batch.column("steps").offsets.to_numpy(), LINKS):
                yield packed(batch.slice(rows.start, rows.stop - rows.start))

    def packed(part: pa.RecordBatch) -> pa.RecordBatch:
        first, second, steps = (_flat(part.column(c)) for c in ("first", "second", "steps"))
        # Every text ends with a common end, so the tokens of all rows can be counted through.
        a, b = steps & FIRST, steps >> 1
        pair = first[np.cumsum(a) - a].astype(np.int64) << ID_BITS | second[np.cumsum(b) - b]
        row = np.repeat(np.arange(len(part)), np.diff(part.column("steps").offsets.to_numpy()))
        held, times = np.unique(row << 2 * ID_BITS | pair, return_counts=True)
        row = held >> 2 * ID_BITS
        pairs, link = np.unique(held & (1 << 2 * ID_BITS) - 1, return_inverse=True)
        lists = {
            "rows": part.column("row"),
            "bounds": np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32),
            "link": link.astype(np.int32),
            "times": times.astype(np.int32),
            "pairs": pairs,
            "docs": np.bincount(link, minlength=len(pairs)),
        }
        one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x) if isinstance(x, np.ndarray) else x)
        return pa.record_batch({name: one(values) for name, values in lists.items()})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bounds, link, times, best, count = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("bounds", "link", "times", "best", "count")
                )
                sums = []
                for value in (times * best[link], times * count[link]):
                    running = np.concatenate([[0], np.cumsum(value, dtype=np.int64)])
                    sums.append(pa.array(running[bounds[1:]] - running[bounds[:-1]]))
                yield pa.record_batch({"row": batch.column("rows")[i].values, "best_links": sums[0], "link_counts": sums[1]})

    path = fresh_dir(spark, "token_links")
    lists = f"rows array<{row_schema}>, bounds array<int>, link array<int>, times array<int>, pairs array<long>, docs array<long>"
    packs = aligned.select(row_type.alias("row"), "first", "second", "steps").mapInArrow(pack, lists)
    packs.withColumn("pack", F.monotonically_increasing_id()).write.parquet(path)
    packs = spark.read.parquet(path)
    pairs = packs.select("pack", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "held"))
    pairs = pairs.select("pack", "place", "held.pairs", "held.docs")
    counts = pairs.groupBy("pairs").agg(F.sum("docs").alias("count"))
    first_id = F.shiftright("pairs", ID_BITS).alias("first_id")
    # One row for each id of the first vocabulary, whatever the corpus.
    highest = F.broadcast(counts.groupBy(first_id).agg(F.max("count").alias("highest")))
    rated = counts.withColumn("first_id", first_id).join(highest, "first_id")
    rated = rated.select("pairs", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    back = F.sort_array(F.collect_list(F.struct("place", "best", "count")))
    back = pairs.select("pack", "place", "pairs").join(rated, "pairs").groupBy("pack").agg(back.alias("rated"))
    empty = F.array().cast("array<long>")
    joined = packs.join(back, "pack", "left").select(
        "rows", "bounds", "link", "times", *(F.coalesce(F.col("rated")[c], empty).alias(c) for c in ("best", "count"))
    )
    result = joined.mapInArrow(unpack, f"row {row_schema}, best_links long, link_counts long")
    return result.select("row.*", "best_links", "link_counts")
