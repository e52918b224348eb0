"""Licence notices in texts, found by a positional index of rare licence words.

Every notice has a key phrase that must be there word for word.  The phrase is
looked up by its word of highest inverse document frequency in the corpus; the
next rarest must stand at the right distance, then the whole phrase is
verified, and the share of the notice's other words that stand where the
notice has them is its score.  Each place of a phrase holds its rarest word,
so none is missed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a notice; the key phrase stands in brackets."""

    label: str
    text: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.replace("[", "").replace("]", "").split()

    @property
    def key(self) -> range:
        before, phrase, *_ = self.text.replace("]", "[").split("[")
        return range(len(before.split()), len(before.split()) + len(phrase.split()))


# Labels and the wording by which their notices are known.
NOTICES = (
    Notice("cc-by", "[cc by]", base=True),
    Notice("gpl", "[general public license]", base=True),
    Notice("reserved", "[all rights reserved]", base=True),
    Notice("apache-2.0", "licensed under the [apache license version 2 0]"),
    Notice("apache-2.0", "[spdx license identifier apache 2 0]"),
    Notice("mit", "released under the [mit license]"),
    Notice("mit", "[spdx license identifier mit]"),
    Notice(
        "mit",
        "[permission is hereby granted free of charge] to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Notice("bsd", "[redistribution and use in source and binary forms] with or without modification"),
    Notice("gpl-2.0", "the gnu [general public license version 2]"),
    Notice("gpl-3.0", "the gnu [general public license version 3]"),
    Notice("lgpl", "the gnu [lesser general public license]"),
    Notice("agpl", "the gnu [affero general public license]"),
    Notice("mpl-2.0", "subject to the terms of the [mozilla public license]"),
    Notice("cc-by", "licensed under a [creative commons attribution]"),
    Notice("cc-by-nc", "licensed under [cc by nc]"),
    Notice("cc-by-sa", "licensed under [cc by sa]"),
    Notice("cc-by-nd", "licensed under [cc by nd]"),
    Notice("cc0", "[cc0 1 0 universal]"),
    Notice("public-domain", "released into the [public domain]"),
)


def license_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; null gives no words."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _document_frequencies(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """In how many documents each word of the key phrases occurs; one row a word reaches the driver."""
    vocabulary = sorted({n.words[i] for n in notices for i in n.key})
    found = F.array_intersect(license_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counted = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted}


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, notices`` with one entry for each place of a key phrase.

    An entry has the ``label``, whether it is a ``base`` notice, the word
    number ``start`` of the key phrase, and the ``score``.  Null and empty
    texts have no words and no entries; repeated rows give repeated rows.
    """
    docs_with = _document_frequencies(docs, notices)
    index = []
    for n in notices:
        rare = sorted(n.key, key=lambda i: (docs_with[n.words[i]], i))
        first, second = rare[0], rare[min(1, len(rare) - 1)]
        index.append(
            {
                "label": n.label, "base": n.base, "words": n.words, "key_at": n.key.start,
                "key": [n.words[i] for i in n.key], "rare": n.words[first], "rare_at": first,
                "next": n.words[second], "next_at": second,
            }
        )
    postings = F.from_json(
        F.lit(json.dumps(index)),
        "array<struct<label string, base boolean, words array<string>, key_at int, key array<string>,"
        " rare string, rare_at int, next string, next_at int>>",
    )
    rare = sorted({n["rare"] for n in index})
    words = F.col("words")

    def at(position: Column) -> Column:
        """Notices whose two rarest words stand around ``position``, with where they would begin."""
        near = F.filter(
            postings,
            lambda n: (n.rare == F.get(words, position))
            & (n.next == F.get(words, position - n.rare_at + n.next_at)),
        )
        return F.transform(near, lambda n: F.struct(n.alias("n"), (position - n.rare_at).alias("begin")))

    def verified(c: Column) -> Column:
        start = c.begin + c.n.key_at
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(c.n.key)) == c.n.key)

    def entry(c: Column) -> Column:
        agree = F.filter(c.n.words, lambda w, i: F.get(words, c.begin + i) == w)
        return F.struct(
            c.n.label.alias("label"),
            c.n.base.alias("base"),
            (c.begin + c.n.key_at).cast("long").alias("start"),
            (F.size(agree) / F.size(c.n.words)).alias("score"),
        )

    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    return (
        docs.select("doc_id", license_words(F.col("text")).alias("words"))
        .select("doc_id", "words", places.alias("places"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.transform(F.filter(F.flatten(F.transform("places", at)), verified), entry).alias("notices"),
        )
    )


def summarise_notices(scanned: DataFrame) -> DataFrame:
    """One flat row per document: labels, and how many base notices there are and where."""
    notices = F.col("notices")
    starts = F.transform(F.filter(notices, lambda n: n.base), lambda n: n.start)
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.transform(F.filter(notices, lambda n: n.base), lambda n: n.label)).alias("base_labels"),
        joined(F.transform(notices, lambda n: n.label)).alias("labels"),
        F.coalesce(F.array_max(F.transform(notices, lambda n: n.score)), F.lit(0.0)).alias("score"),
    )
