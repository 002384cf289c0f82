r"""Personal data in texts: found by patterns, confirmed by checksums and context, and masked.

Everything is a column expression, so Spark runs it without Python.  Patterns propose spans:
e-mail addresses, IPv4 addresses, payment cards, phone numbers, bank accounts (IBAN) and national
id numbers.  Numbers that carry a checksum must pass it: cards Luhn's, accounts the remainder 1 of
97.  Each span has a score; words that name its kind shortly before it raise the score, and kinds
that are ambiguous by themselves need that to be reported.

A pattern's matches are the leftmost ones that do not overlap.  The patterns use possessive
repetition and start only where a run of characters starts (``\G`` is the end of the match before),
which changes no match but keeps the time linear, whatever the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans with a lower score are not reported.
LEAST_SCORE = 0.5
#: Words count as context if they begin within so many characters before a span.
CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


def _octets(value: Column) -> Column:
    """Every part is at most 255; leading zeros do not count."""
    return ~F.exists(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        r"^(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])$"))


def _luhn(value: Column) -> Column:
    """From the right, every second digit doubled: the digits' sum ends in 0."""
    digits = F.split(F.reverse(_digits(value)), "(?<=.)(?=.)")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                        .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _remainder_97(value: Column) -> Column:
    """The account number, its first four characters last and letters as 10 to 35, is 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "(?<=.)(?=.)")
    number = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda rest, c: (
        rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + number(c)) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it looks, what confirms it and which words announce it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    #: A text without this, or without a match of ``core``, cannot hold a match.  A core has no condition before its
    #: first character, so the search passes over all other text quickly.
    needs: str = ""
    core: str = ""


_LOCAL = "[A-Za-z0-9._%+-]"

#: The plain kinds, in the order in which spans that begin together are listed.
PLAIN = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True),
         0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, "ip|address|host|server",
         core=r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    # A run of digits, each after at most one space or hyphen, counts as a whole: 12 to 19 of them.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", _luhn,
         0.8, "card|visa|credit|payment", core="[0-9](?:[ -]?[0-9]){11}"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(9, 15), 0.7, "phone|call|tel|mobile|fax", "+"),
)
#: Kinds that need a checksum or context: a card right beside other digits, an account, a national id.
FURTHER = (
    Kind("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", _luhn, 0.6, "card|visa|credit|payment", core="[0-9]{13}"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         _remainder_97, 0.9, "iban|account|konto|compte|cuenta", core="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
         0.4, "ssn|social|security|tax|id", core="[0-9]{3}-[0-9]{2}-[0-9]{4}"),
)


def _matches(text: Column, kind: Kind) -> Column:
    """The text cut at the pattern's matches: (gap, value, score); the last value is null.

    ``score`` is null where the match is not confirmed.
    """
    gaps, values = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    near = rf"(?i)\b(?:{kind.context})"

    def describe(gap: Column, value: Column) -> Column:
        score = kind.score + F.when(F.right(gap, F.lit(CONTEXT_CHARS)).rlike(near), 0.2).otherwise(0.0)
        sure = value.isNotNull() & kind.valid(value) & (score >= LEAST_SCORE)
        return F.struct(gap.alias("gap"), value.alias("value"), F.when(sure, F.least(score, F.lit(1.0))).alias("score"))

    possible = text.contains(kind.needs) if kind.needs else text.rlike(kind.core)
    return F.when(possible, F.zip_with(gaps, values, describe))


#: Matches placed one after the other at a time.
BLOCK = 64
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans(matches: Column, kind: Kind, rank: int) -> Column:
    """Positions of the confirmed matches, counted in characters from 0.

    Spark copies what an aggregation has gathered at each step.  So matches are placed within short blocks,
    and blocks by their lengths alone; the work stays in proportion to the number of matches.
    """
    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), part["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(part["score"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"), s["kind"].alias("kind"), s["score"].alias("score")))

    def placed(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
        blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda i: F.aggregate(F.slice(found, i, BLOCK), start, step))
        return _bound(blocks, lambda own: F.flatten(F.zip_with(own, F.aggregate(
            own, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + block["at"])),
            lambda ends: F.slice(ends, 1, F.size(own))), moved)))

    return F.coalesce(_bound(matches, lambda found: F.when(found.isNotNull(), placed(found))), F.array().cast(_SPAN))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``plain_spans`` and ``further_spans``, both in order of position.

    A span is (start, rank, end, kind, score); positions count characters, ``end`` is exclusive.
    Further spans never overlap a plain one of their kind.  A null text counts as empty and has no
    spans.  Rows are kept as they are, repeated ones and those without an id included.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = [_spans(_matches(whole, kind), kind, i) for i, kind in enumerate(PLAIN)]
    found = documents.withColumn("plain_spans", F.array_sort(F.concat(*plain)))
    further = F.concat(*[_spans(_matches(whole, kind), kind, i) for i, kind in enumerate(FURTHER, len(PLAIN))])
    return found.withColumn("further_spans", F.array_sort(F.filter(further, lambda s: ~F.exists(
        "plain_spans", lambda p: (p["kind"] == s["kind"]) & (p["start"] < s["end"]) & (s["start"] < p["end"])))))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with each confirmed span of ``text`` replaced by its kind in angle brackets.

    A null text stays null, and all else stays as it is.
    """
    def part(kind: Kind) -> Callable[[Column], Column]:
        return lambda m: F.concat(m["gap"], F.when(m["score"].isNotNull(), f"<{kind.name.upper()}>").otherwise(
            F.coalesce(m["value"], F.lit(""))))

    for kind in (*FURTHER[1:], PLAIN[0], *PLAIN[2:], FURTHER[0], PLAIN[1]):  # one column after another: short plans
        documents = documents.withColumn(text, F.coalesce(
            F.array_join(F.transform(_matches(F.col(text), kind), part(kind)), ""), F.col(text)))
    return documents


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): counts and a digest of the plain spans, and all spans.

    ``spans`` lists ``kind:start:end`` in order of start; ``scores`` has the scores in that order.
    """
    found = find_personal_data(documents.select("doc_id", "text"))
    count = lambda name: F.size(F.filter("plain_spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    every = F.array_sort(F.concat("plain_spans", "further_spans"))
    return found.select("doc_id", *[count(kind.name) for kind in PLAIN],
                        F.sha2(_listed(F.col("plain_spans")).cast("binary"), 256).alias("base_sha256"),
                        _listed(every).alias("spans"), F.transform(every, lambda s: s["score"]).alias("scores"))
