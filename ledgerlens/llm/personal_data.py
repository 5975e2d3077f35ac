"""Finding personal data: patterns propose spans, checksums confirm them, context scores them.

Kinds and their checks:

* email: no further check;
* ip: four numbers of at most 255;
* card: 14 to 19 digits that pass the Luhn check;
* phone: a leading plus and 10 to 15 digits;
* iban: a bank account number of its country's length that passes the mod-97 check.

Every confirmed span has a score. A word nearby that names the kind ("card",
"Telefon") raises it; words that point elsewhere ("version", "order") lower it.
Spans are always reported whatever their score, so a caller can filter.

The patterns consume each run of characters once (possessive quantifiers, and a
start only where a run starts), so a very long text takes time in proportion to
its length. All work is done by Spark's own expressions.

Defined results for odd input: NULL and empty texts have no spans; repeated rows
each get their row; positions count code points from 0, the end excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole

#: Countries by the length of their bank account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "GI IL IQ OM SO TL", 24: "AD AE CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Each country's numbers in one piece or in groups of four; what follows a number is not taken with it."""

    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return rf"(?:[A-Z0-9]{{{length - 4}}}|(?: [A-Z0-9]{{4}}){{{fours}}}" + (rf" [A-Z0-9]{{{left}}})" if left else ")")

    numbers = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _iban_pattern(),
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: A text without this character or digit has no span of the kind.
NEEDS = {"email": "@", "phone": "+"}

SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8}
NAMED_BY = {
    "email": "e-?mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|adresse|host|server|login",
    "card": "card|visa|mastercard|karte|carte|tarjeta|payment",
    "phone": "phone|call|tel|telefon|mobile|fax|llamar|appel",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
POINTS_ELSEWHERE = "version|order|invoice|serial|isbn|release"
CONTEXT = 40

#: Texts are cut into pieces of this many code points, so that a place deep inside is found without walking there.
PIECE = 1024
#: Matches placed at once: adding to an array copies it, so arrays are kept short and joined at the end.
RUN = 256

_SPAN = "array<struct<start:int,end:int,match:string>>"


def _located(text: Column, pattern: str) -> Column:
    """Every match with its code-point positions, from the lengths of the matches and the gaps between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    runs = F.transform(F.array(parts), lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(RUN)), lambda first: F.slice(all_, first, RUN)))[0]

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        nothing = F.struct(state["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(run, nothing, add, lambda placed: F.struct(placed["at"].alias("at"), F.concat(state["runs"], F.array(placed["spans"])).alias("runs")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("runs"))
    spans = F.flatten(F.aggregate(runs, nothing, add_run, lambda state: state["runs"]))
    return F.filter(spans, lambda span: span["match"].isNotNull())


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """The remainder of the rearranged account number, letters counting from A = 10."""
    bare = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(bare, F.lit(5)), F.substr(bare, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        letter = char >= F.lit("A")
        value = F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step)


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _part(pieces: Column, start: Column, length: Column) -> Column:
    """``length`` code points, at most a piece, from ``start`` of a text cut into pieces."""
    piece = F.floor(start / PIECE).cast("int")
    return F.substr(F.concat_ws("", F.get(pieces, piece), F.get(pieces, piece + 1)), start % PIECE + 1, length)


def _score(kind: str, pieces: Column, span: Column) -> Column:
    before = F.greatest(span["start"] - CONTEXT, F.lit(0))
    near = F.lower(F.concat_ws(" ", _part(pieces, before, span["start"] - before), _part(pieces, span["end"], F.lit(CONTEXT))))
    named = F.when(near.rlike(rf"\b(?:{NAMED_BY[kind]})\b"), 0.1).otherwise(0.0)
    elsewhere = F.when(near.rlike(rf"\b(?:{POINTS_ELSEWHERE})\b"), 0.4).otherwise(0.0)
    return F.round(F.lit(SCORE[kind]) + named - elsewhere, 2)


def _spans_of(kind: str, rank: int, text: Column) -> Column:
    present = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]")
    proposed = F.when(present & text.rlike(PATTERNS[kind]), _located(text, PATTERNS[kind])).otherwise(F.array().cast(_SPAN))

    def scored(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), span["match"].alias("match"), _score(kind, F.col("pieces"), span).alias("score"),
        )

    return F.transform(F.filter(proposed, lambda span: _confirmed(kind, span["match"])), scored)


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``: its spans as (start, rank, end, kind, match, score), in order of start."""
    spans = [_spans_of(kind, rank, F.col("text")) for rank, kind in enumerate(PATTERNS)]
    texts = docs.select("doc_id", whole().alias("text"))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return texts.withColumn("pieces", cut).select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each base kind, a digest of the base spans, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = F.col("found")
    base = F.filter(found, lambda s: s["rank"] < len(BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_spans(docs).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"),
        F.transform(found, lambda s: s["score"]).alias("scores"),
    )
