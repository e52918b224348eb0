"""Matching header values to roster persons.

A header value matches a person when its lower-cased letters-and-@ form
contains the person's first name and their second or third name.  The roster
is a small fixed table, so by default it is inlined as a literal array and
each header is matched row by row: no shuffle at all.  A roster too large to
inline takes an exact equi-join on name prefixes instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailpulse.config import MAX_INLINE_ROWS
from mailpulse.schemas import PEOPLE

_CANDIDATE = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("p1", T.StringType()),
        T.StructField("p2", T.StringType()),
        T.StructField("p3", T.StringType()),
    ]
)

HEADER_LISTS = {"senders": "from_value", "to": "to_value", "cc": "cc_value", "bcc": "bcc_value"}


def normalized(value: Column) -> Column:
    """Lower-case and keep only a-z and @."""
    return F.regexp_replace(F.lower(value), "[^a-z@]", "")


def name_parts(roster: DataFrame) -> DataFrame:
    """Matchable persons with their lower-cased name parts p1, p2, p3."""
    parts = F.split(F.lower(F.col("full_name")), " ")
    return roster.where("matchable").select(
        "person_id",
        "full_name",
        "role",
        parts.getItem(0).alias("p1"),
        parts.getItem(1).alias("p2"),
        F.try_element_at(parts, F.lit(3)).alias("p3"),
    )


def _matches(n: Column, p1: Column, p2: Column, p3: Column) -> Column:
    return n.contains(p1) & (n.contains(p2) | (p3.isNotNull() & n.contains(p3)))


@dataclass(frozen=True)
class RosterMatcher:
    """Resolves header values to sorted lists of roster persons."""

    roster: DataFrame | None  # not read when persons are inlined
    inline: list | None  # persons as Rows when the roster is small enough

    @classmethod
    def build(cls, roster: DataFrame, max_inline: int = MAX_INLINE_ROWS) -> "RosterMatcher":
        persons = sorted(name_parts(roster).limit(max_inline + 1).collect(), key=lambda p: p["person_id"])
        return cls(roster, persons if len(persons) <= max_inline else None)

    def _literal(self) -> Column:
        """The inlined persons as one constant array (folded at planning)."""
        items = [{f: p[f] for f in _CANDIDATE.fieldNames()} for p in self.inline]
        return F.from_json(F.lit(json.dumps(items)), T.ArrayType(_CANDIDATE))

    def people(self, value: Column) -> Column:
        """Persons matching one header value, ordered by person_id; [] if none."""
        roster = self._literal()

        def per_value(n: Column) -> Column:
            hits = F.filter(roster, lambda p: _matches(n, p["p1"], p["p2"], p["p3"]))
            return F.transform(
                hits,
                lambda p: F.struct(
                    p["person_id"].alias("person_id"), p["full_name"].alias("full_name"), p["role"].alias("role")
                ),
            )

        # Wrapping the normalised value in a one-element array makes it a
        # lambda variable, so it is computed once per row, not per person.
        return F.transform(F.array(normalized(value)), per_value).getItem(0).cast(PEOPLE)

    def resolve(self, df: DataFrame, lists: dict[str, str] = HEADER_LISTS) -> DataFrame:
        """Add one person list per header column (``lists`` maps output to input)."""
        if self.inline is not None:
            return df.withColumns({out: self.people(F.col(src)) for out, src in lists.items()})
        return resolve_by_join(df, self.roster, lists)


def resolve_by_join(df: DataFrame, roster: DataFrame, lists: dict[str, str] = HEADER_LISTS) -> DataFrame:
    """Exact matching for rosters too large to inline; ``df`` needs a unique ``message_id``.

    Every match contains the person's first name (or, when that is empty, the
    second or third), so candidate pairs come from an equi-join of the
    persons' three-letter name prefixes with the substrings of each distinct
    header value; the full rule then checks each candidate.  Values are named
    by a digest, so their text is not repeated.  Missing headers take no part,
    and all lists reach their message in one join.
    """
    persons = name_parts(roster)
    anchor = F.when(F.col("p1") != "", F.array("p1")).otherwise(F.array_compact(F.array("p2", "p3")))
    keys = persons.select("person_id", F.explode(anchor).alias("anchor")).select(
        "person_id", F.substring("anchor", 1, 3).alias("gram")
    )
    headers = F.array(*[F.struct(F.lit(out).alias("list"), normalized(F.col(src)).alias("norm")) for out, src in lists.items()])
    found = df.select("message_id", F.inline(headers)).where(F.col("norm").isNotNull()).withColumn("value", F.md5("norm"))
    values = found.select("value", "norm").dropDuplicates(["value"])
    starts = F.sequence(F.lit(1), F.greatest(F.length("norm"), F.lit(1)))
    grams = F.flatten(F.transform(starts, lambda i: F.array(*[F.substr("norm", i, F.lit(k)) for k in range(4)])))
    candidates = values.select("value", F.explode(F.array_distinct(grams)).alias("gram")).join(keys, "gram")
    people = (
        candidates.select("value", "person_id")
        .distinct()
        .join(values, "value")
        .join(persons, "person_id")
        .where(_matches(F.col("norm"), F.col("p1"), F.col("p2"), F.col("p3")))
        .groupBy("value")
        .agg(F.sort_array(F.collect_list(F.struct("person_id", "full_name", "role"))).alias("people"))
    )
    named = found.select("message_id", "list", "value").join(people, "value").groupBy("message_id")
    matched = named.agg(*[F.first(F.when(F.col("list") == out, F.col("people")), True).alias(out) for out in lists])
    filled = {out: F.coalesce(F.col(out), F.array().cast(PEOPLE)) for out in lists}
    return df.join(matched, "message_id", "left").withColumns(filled)
