"""Fill-in-the-middle training texts: a text's middle is moved to its end.

Texts are cut between whole lines.  A text is laid out in blocks of fixed size,
and two Fenwick trees hold how many lines end, and how many characters start,
in each.  A descent by halving steps finds the block in which a given line
ends, so only that block is searched for the exact place, however long the
text is.  Python finds the cuts alone; Spark assembles the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BLOCK = 4096  # bytes
NEWLINE = 0x0A


@dataclass(frozen=True)
class Layout:
    """How texts are transformed: markers, and the percentage of texts for each form.

    ``salt`` goes into the hash that draws cuts and forms, so another salt
    gives another draw.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    percent_moved: int = 100
    percent_suffix_first: int = 50
    salt: str = "7"


class FenwickTree:
    """Sums over the first blocks of a text, found and searched in logarithmic time."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        sums = np.concatenate([[0], np.cumsum(counts)])
        ends = np.arange(1, self.size + 1)
        self.tree = np.concatenate([[0], sums[ends] - sums[ends - (ends & -ends)]]).tolist()

    def before(self, block: int) -> int:
        """Sum over all blocks before ``block``."""
        total = 0
        while block > 0:
            total += self.tree[block]
            block &= block - 1
        return total

    def find(self, target: int) -> tuple[int, int]:
        """The block in which the running sum reaches ``target`` (1 or more), and the sum before it."""
        block, before = 0, 0
        step = 1 << self.size.bit_length()
        while step:
            ahead = block + step
            if ahead <= self.size and before + self.tree[ahead] < target:
                block, before = ahead, before + self.tree[ahead]
            step >>= 1
        return block, before


class LineIndex:
    """Where lines end in one UTF-8 text, counted in characters.

    A line runs up to and including its line feed; what follows the last line
    feed is a line too.
    """

    def __init__(self, data: np.ndarray):
        self.data = data
        starts = np.arange(0, len(data), BLOCK)
        self.line_ends = data == NEWLINE
        self.char_starts = (data & 0xC0) != 0x80
        closed = int(np.count_nonzero(self.line_ends))
        self.closed = closed
        self.lines = closed + int(len(data) > 0 and not self.line_ends[-1])
        self.ends_by_block = FenwickTree(self._by_block(self.line_ends, starts))
        self.chars_by_block = FenwickTree(self._by_block(self.char_starts, starts))

    @staticmethod
    def _by_block(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, starts, dtype=np.int64) if len(marks) else np.zeros(0, np.int64)

    def chars_through(self, line: int) -> int:
        """Characters in the first ``line`` lines."""
        if line == 0:
            return 0
        if line > self.closed:
            return self.chars_by_block.before(self.chars_by_block.size)
        block, before = self.ends_by_block.find(line)
        first = block * BLOCK
        within = np.flatnonzero(self.line_ends[first : first + BLOCK])[line - before - 1]
        return self.chars_by_block.before(block) + int(np.count_nonzero(self.char_starts[first : first + within + 1]))


CUTS = StructType([StructField(name, LongType()) for name in ("lines", "prefix_chars", "middle_chars")])


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and the lengths of its first two parts when cut by two drawn numbers."""
    found = []
    draws = zip(one.to_pylist(), other.to_pylist(), strict=True)
    for value, (a, b) in zip(text.cast(pa.large_binary()), draws, strict=True):
        held = value.as_buffer()
        index = LineIndex(np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8))
        first, last = sorted((a % (index.lines + 1), b % (index.lines + 1)))
        start = index.chars_through(first)
        found.append((index.lines, start, index.chars_through(last) - start))
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], CUTS.names)


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th (from 0) 32-bit number that the hash of a key gives."""
    return F.conv(F.substring(key, 1 + 8 * number, 8), 16, 10).cast("long")


def move_middles(docs: DataFrame, how: Layout = Layout()) -> DataFrame:
    """``doc_id, lines, form, prefix_chars, middle_chars, output`` of every document.

    Both cuts are drawn from a hash of the document's id, so every run draws
    the same ones, and repeated rows give repeated rows.  ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), or ``plain``
    for texts left as they are: those not drawn, empty and null texts, and
    texts that hold a marker themselves, which could not be restored.  Part
    lengths are in characters and null for plain texts.  A null id draws as an
    empty one.
    """
    key = F.sha2(F.concat(F.lit(f"{how.salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    marked = [F.contains("text", F.lit(m)) for m in (how.prefix, how.suffix, how.middle)]
    kept = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (_draw(F.col("key"), 2) % 100 >= how.percent_moved)
    drawn = docs.select("doc_id", text.alias("text"), key.alias("key"))
    cut = drawn.withColumn("cut", _cuts("text", _draw(F.col("key"), 0), _draw(F.col("key"), 1)))
    form = F.when(kept, "plain").when(_draw(F.col("key"), 3) % 100 < how.percent_suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    length = F.length("text")
    prefix = F.substring(F.col("text"), F.lit(1), first.cast("int"))
    middle = F.substring(F.col("text"), (first + 1).cast("int"), second.cast("int"))
    suffix = F.substring(F.col("text"), (first + second + 1).cast("int"), length)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(how.prefix), prefix, F.lit(how.suffix), suffix, F.lit(how.middle), middle))
        .otherwise(F.concat(F.lit(how.suffix), suffix, F.lit(how.prefix), prefix, F.lit(how.middle), middle))
    )
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id",
        F.col("cut.lines").alias("lines"),
        "form",
        F.when(moved, first).alias("prefix_chars"),
        F.when(moved, second).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column, how: Layout = Layout()) -> Column:
    """The original text of a transformed one."""

    def parts(opening: str, inner: str) -> tuple[Column, Column, Column]:
        """What stands after each of the three markers of a text that starts with ``opening``."""
        rest = F.substring(output, F.lit(len(opening) + 1), F.length(output))
        one = F.substring_index(rest, inner, 1)
        rest = F.substring(rest, F.length(one) + len(inner) + 1, F.length(rest))
        two = F.substring_index(rest, how.middle, 1)
        return one, two, F.substring(rest, F.length(two) + len(how.middle) + 1, F.length(rest))

    prefix, suffix, middle = parts(how.prefix, how.suffix)
    from_psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(how.suffix, how.prefix)
    from_spm = F.concat(prefix, middle, suffix)
    return F.when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)
