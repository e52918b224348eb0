"""The roster of mailbox owners ("custodians")."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def roster_load(custodians: DataFrame) -> DataFrame:
    """(person_id, full_name, role, matchable), one row per person.

    Unknown roles (NULL, empty or containing ``N/A``) become NULL.  A name is
    matchable when it splits on single spaces into two or three parts.
    """
    role = F.col("role")
    unknown = role.isNull() | (role == "") | role.contains("N/A")
    parts = F.split(F.col("full_name"), " ")
    return custodians.dropDuplicates(["person_id"]).select(
        "person_id",
        "full_name",
        F.when(unknown, F.lit(None).cast("string")).otherwise(role).alias("role"),
        F.size(parts).isin(2, 3).alias("matchable"),
    )


def unmatchable(roster: DataFrame) -> DataFrame:
    """Roster persons whose names the participant matcher cannot use."""
    return roster.where(~F.col("matchable")).select("person_id", "full_name")


def report_unmatchable(roster: DataFrame) -> int:
    """Log every person with an unusable name; returns how many there are."""
    n = 0
    for n, person in enumerate(unmatchable(roster).orderBy("person_id").toLocalIterator(), 1):
        log.warning("%s (%r) is not a name of two or three words and never matches", *person)
    return n


# The roster load restated in DuckDB SQL; rows equal in person_id are copies.
ROSTER_LOAD_SQL = """
SELECT DISTINCT
    person_id,
    full_name,
    CASE WHEN role IS NULL OR role = '' OR contains(role, 'N/A') THEN NULL ELSE role END AS role,
    len(string_split(full_name, ' ')) IN (2, 3) AS matchable
FROM custodians
"""
