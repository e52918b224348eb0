"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits.

Distinct fingerprints are laid out in tiles by the population counts of their
four quarters.  Each bit that differs changes one of those counts by one, so
two tiles whose counts are further apart than the radius hold no link and are
never compared.  All other tile pairs are compared exactly, with exclusive-or
and bit counts over whole arrays.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.components import connected_components, spanning_links
from mailpulse.session import work_root

TILE = 2048  # fingerprints in a tile, on average at most
_SEED = 42


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a : a + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    A bit is set if it is set in over half of the shingles' hashes.  A text of
    fewer words is one shingle; null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.binary())
        return pa.array([_fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return of(text)


def _quarters(value: Column) -> Column:
    """Population counts of the four quarters, packed into one number with room between them."""
    counts = [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    return sum((c.cast("int") * 32**i for i, c in enumerate(counts)), F.lit(0))


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``a, b`` links that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Links inside a pair of tiles are thinned to a spanning forest, so even a
    large group of near copies gives no more links than it has members.
    """
    placed = prints.select("fingerprint", _quarters(F.col("fingerprint")).alias("cell"))
    # At most 17 ** 4 cells exist, whatever the corpus size.
    parts = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts")))
    tiles = (
        placed.join(parts, "cell")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
        .groupBy("cell", "part")
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    steps = range(-radius, radius + 1)
    apart = [d for d in product(steps, repeat=4) if sum(map(abs, d)) <= radius]
    apart = sorted({sum(x * 32**i for i, x in enumerate(d)) for d in apart})
    ahead = F.array(*(F.lit(x) for x in apart if x >= 0))
    left = tiles.select(
        F.explode(ahead).alias("step"), "cell", F.col("part").alias("left_part"), F.col("tile").alias("left")
    ).select((F.col("cell") + F.col("step")).alias("cell"), "step", "left_part", "left")
    pairs = left.join(tiles, "cell").where("step > 0 or left_part <= part").select("left", "tile")

    def compare(batches):
        for batch in batches:
            found = [np.zeros((2, 0), dtype=np.int64)]
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
                apart = a[i] != b[j]
                if not apart.any():
                    continue
                i, j = i[apart], j[apart]
                nodes, place = np.unique(np.concatenate([a[i], b[j]]).view(np.int64), return_inverse=True)
                linked, root = spanning_links(len(nodes), place[: len(i)], place[len(i) :])
                found.append(nodes[np.stack([linked, root])])
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits; a document alike to none has its own.
    Repeated rows give repeated rows.  A null id never names a component that
    has another.  Blank texts are linked like any other, by fingerprint 0.
    """
    work_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, radius))
    classes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(named, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The document of the smallest id of every group, in all its rows; rows without an id stay."""
    others = near_duplicates(docs, shingle, radius).where("doc_id != component_id")
    return docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
