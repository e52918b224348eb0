"""Personal data in texts, by weak supervision.

Patterns propose spans.  Several labelers vote on each: its shape, a gazetteer
of telling words around it, and its context.  Expectation-maximisation over
the counts of vote patterns estimates how far each labeler can be trusted, and
a logistic classifier learns from the resulting probabilities which further
spans to report.  Spans of the strict kinds are always reported.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A pattern, and a literal without which a text cannot hold it.

    A match may begin only where the previous one ended or a new run of
    ``run`` characters begins; earlier places would match at the start of the
    run.  Possessive repeats keep long runs from being read again and again.
    """

    name: str
    pattern: str
    run: str = ""
    needs: str = "[0-9]"
    strict: bool = True

    @property
    def regex(self) -> str:
        return (rf"(?:\G|(?<![{self.run}]))" if self.run else "") + self.pattern


_LOCAL = "A-Za-z0-9._%+-"
KINDS = (
    Kind("email", rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _LOCAL, "@"),
    Kind("ip", r"[0-9]++(?:\.[0-9]++){3}", "0-9", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", needs=r"\+[0-9]"),
    Kind("secret", r"[A-Za-z0-9_]{16,}+", "A-Za-z0-9_", strict=False),
    # Six characters or more, from the first digit of a run to its last, whatever follows.
    Kind(
        "number",
        r"[0-9](?=[0-9\x20().-]{4}[\x20().-]*+[0-9])(?:[\x20().-]*+[0-9])++",
        r"0-9+.-",
        strict=False,
    ),
)

# Words that announce personal data or secrets.
TELLING_WORDS = (
    "account", "call", "card", "contact", "email", "fax", "key", "login", "mail", "mobile",
    "passport", "password", "phone", "secret", "ssn", "tel", "token", "user",
)

_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
CONTEXT = 24  # characters before a span that labelers look at
# Long texts are searched in parts of about 2,000 characters.  A part ends where no
# pattern can go on: before a character outside all of them, between a letter
# and a space, or between a space and a plus sign.
_PART = (
    r"(?s).{2000}.*?(?:(?=[^A-Za-z0-9._%+@\x20()-])|(?<=[A-Za-z])(?=\x20)|(?<=\x20)(?=\+)|\z)|.+"
)
LABELERS = ("shape", "gazetteer", "context", "mixed")


def _valid(kind: Column, value: Column) -> Column:
    """The checks a match of a strict kind must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    doubled = lambda d, i: F.when((n - i) % 2 == 0, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    luhn = F.aggregate(
        F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i)),
        F.lit(0), lambda total, d: total + d,
    )
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", n.between(16, 19) & (luhn % 10 == 0))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(True)
    )


def _parts(text: Column) -> Column:
    """The text in parts: ``text``, where it begins (``at``) and the characters before it (``lead``)."""
    part = "struct<text:string,at:int,lead:string>"
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_PART), F.lit(0)),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("lead"), F.array().cast(f"array<{part}>").alias("parts")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t)).alias("at"),
            F.substring(t, -CONTEXT, CONTEXT).alias("lead"),
            F.concat(
                done["parts"], F.array(F.struct(t.alias("text"), done["at"].alias("at"), done["lead"].alias("lead")))
            ).alias("parts"),
        ),
        lambda done: done["parts"],
    )


def _matches(part: Column, kind: Kind) -> Column:
    """All non-overlapping matches from the left, with code point offsets in the part."""
    text = part["text"]
    found = F.regexp_extract_all(text, F.lit(kind.regex), F.lit(0))
    last = lambda *pieces: F.substring(F.concat(*pieces), -CONTEXT, CONTEXT)

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        span = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), m["value"].alias("value"),
            last(done["tail"], m["gap"]).alias("before"),
        )
        return F.struct(
            end.alias("at"),
            last(done["tail"], m["gap"], m["value"]).alias("tail"),
            F.concat(done["spans"], F.array(span)).alias("spans"),
        )

    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(F.split(text, kind.regex, -1), 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), part["lead"].alias("tail"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
        place,
        lambda done: done["spans"],
    )
    placed = F.filter(placed, lambda s: _valid(s.kind, s.value)) if kind.strict else placed
    return F.coalesce(F.when(text.rlike(kind.needs), placed), F.array().cast(f"array<{_SPAN}>"))


def _votes(span: Column) -> Column:
    """One vote per labeler: 1 for personal data, -1 against, 0 for neither."""
    before = F.lower(span.before)
    digits = F.length(F.regexp_replace(span.value, "[^0-9]", ""))
    length = F.length(span.value)
    strict = span.kind.isin([k.name for k in KINDS if k.strict])
    vote = lambda good, bad: F.when(good, 1).when(bad, -1).otherwise(0)
    return F.struct(
        vote(
            strict | span.value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"),
            (digits == 0) | ((span.kind == "number") & (digits < 7)),
        ).alias("shape"),
        vote(before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(TELLING_WORDS)})[^a-z]"), F.lit(False)).alias("gazetteer"),
        vote(before.rlike("[:=][\"'\\x20]*$"), (span.kind == "number") & before.rlike("[0-9]\\x20*$")).alias("context"),
        vote((digits > 0) & (digits < length) | (digits >= 9), digits * 8 < length).alias("mixed"),
    )


def candidate_spans(docs: DataFrame, *keep: str) -> DataFrame:
    """Add ``parts`` of each text with their spans and votes.

    A part has its ``text``, where it begins (``at``), ``base``, the spans of
    strict kinds, and ``loose``, others that touch none of them.  Offsets of
    spans count from the beginning of the part.
    """
    of = lambda part, strict: F.concat(*(_matches(part, k) for k in KINDS if k.strict == strict))
    voted = lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), _votes(s).alias("vote")))

    def apart(part: Column) -> Column:
        touches = lambda a: F.exists(part["base"], lambda b: (a.start < b.end) & (b.start < a.end))
        return F.filter(part["loose"], lambda s: ~touches(s))

    searched = F.transform(
        _parts(F.coalesce("text", F.lit(""))),
        lambda p: F.struct(p["text"].alias("text"), p["at"].alias("at"), of(p, True).alias("base"), of(p, False).alias("loose")),
    )
    judged = F.transform(
        searched,
        lambda p: F.struct(
            p["text"].alias("text"), p["at"].alias("at"), voted(p["base"]).alias("base"), voted(apart(p)).alias("loose")
        ),
    )
    return docs.select(*keep, "text", judged.alias("parts"))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50):
    """Probability that a span is personal data, for each vote pattern, by expectation-maximisation.

    Labelers are taken to err independently.  Starts from the balance of votes.
    """
    truth = [1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        share = (1 + sum(p * n for p, (_, n) in zip(truth, patterns, strict=True))) / (2 + total)
        says = {}
        for j in range(len(LABELERS)):
            for real in (True, False):
                count = dict.fromkeys((-1, 0, 1), 1.0)
                for p, (votes, n) in zip(truth, patterns, strict=True):
                    count[votes[j]] += n * (p if real else 1 - p)
                for vote, c in count.items():
                    says[j, real, vote] = math.log(c / sum(count.values()))
        odds = [
            math.log(share / (1 - share))
            + sum(says[j, True, v] - says[j, False, v] for j, v in enumerate(votes))
            for votes, _ in patterns
        ]
        truth = [1 / (1 + math.exp(-max(-35.0, min(35.0, x)))) for x in odds]
    return truth


def train_span_classifier(candidates: DataFrame, steps: int = 400) -> list[float]:
    """Weights of the votes and a bias; the driver receives one row per vote pattern, 81 at most."""
    parts = candidates.select(F.explode("parts").alias("p"))
    spans = parts.select(F.explode(F.concat("p.base", "p.loose")).alias("s")).select("s.vote.*")
    counted = spans.groupBy(*LABELERS).count().orderBy(*LABELERS).collect()
    patterns = [(tuple(r[:-1]), r[-1]) for r in counted]
    truth = estimate_reliability(patterns)
    weights, total = [0.0] * (len(LABELERS) + 1), sum(n for _, n in patterns) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for (votes, n), p in zip(patterns, truth, strict=True):
            x = (*votes, 1)
            guess = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True))))
            slope = [s + n / total * (guess - p) * v for s, v in zip(slope, x, strict=True)]
        weights = [w - 1.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def _accepted(docs: DataFrame, *keep: str) -> DataFrame:
    """``parts`` with the ``spans`` that count as personal data, and ``base``, the strict ones among them."""
    found = candidate_spans(docs, *keep)
    *weights, bias = train_span_classifier(found)
    accepted = lambda s: sum((s.vote[n] * w for n, w in zip(LABELERS, weights, strict=True)), F.lit(bias)) >= 0
    plain = lambda spans: F.transform(spans, lambda s: s.span)
    judged = lambda p: F.struct(
        p["text"].alias("text"), p["at"].alias("at"), plain(p["base"]).alias("base"),
        F.concat(plain(p["base"]), plain(F.filter(p["loose"], accepted))).alias("spans"),
    )
    return found.select(*keep, "text", F.transform("parts", judged).alias("parts"))


def find_personal_data(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns, ``text``, ``base`` and ``spans`` of every row.

    ``base`` holds the spans of strict kinds; ``spans`` adds those the
    classifier accepts.  A span has a ``kind``, code point offsets ``start``
    and ``end`` (exclusive) and its ``value``.  Null and empty texts have none.
    """

    def placed(field: str) -> Column:
        moved = lambda s, at: F.struct(
            s.kind.alias("kind"), (s.start + at).alias("start"), (s.end + at).alias("end"), s.value.alias("value")
        )
        return F.flatten(F.transform("parts", lambda p: F.transform(p[field], lambda s: moved(s, p["at"])))).alias(field)

    return _accepted(docs, *keep).select(*keep, "text", placed("base"), placed("spans"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind and then start, joined by commas."""
    order = F.transform(
        spans,
        lambda s: F.struct(F.array_position(F.array(*(F.lit(k.name) for k in KINDS)), s.kind), s.start, s.end, s.kind),
    )
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(order), text), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def put(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        put = F.struct(
            s["end"].alias("at"),
            F.concat(done["parts"], F.array(between, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("parts"),
        )
        return F.when(s["start"] >= done["at"], put).otherwise(done)

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end, s.kind)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, put, rest)).otherwise(text)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data replaced in ``text``, and ``n_chars`` to match."""
    found = _accepted(docs.select(F.struct("*").alias("doc"), "text"), "doc")
    clean = F.array_join(F.transform("parts", lambda p: redact(p["text"], p["spans"])), "")
    text = F.when(F.col("doc.text").isNotNull(), clean)
    found = found.select("doc", text.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
