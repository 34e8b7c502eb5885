"""Personal data in text: patterns propose spans, checksums confirm them and
words nearby adjust their score. Only built-in functions, row by row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A local part starts where its run of characters starts, or where the last
# match ended; possessive repeats keep the search linear in long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Characters of an account number by country, so that words after it stay out.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
IBAN_FORMS = [rf"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()]
IBAN_LISTED = "|".join(IBAN_COUNTRIES.values())
# Other countries: as long as it gets, but not on into a number of a listed one.
IBAN_OTHER = rf"(?!{IBAN_LISTED})[A-Z]{{2}}[0-9]{{2}}(?:(?: (?!(?:{IBAN_LISTED})[0-9]{{2}}))?[A-Z0-9]){{11,30}}"
IBAN = rf"(?<![A-Za-z0-9])(?:{'|'.join([*IBAN_FORMS, IBAN_OTHER])})(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

CONTEXT_CHARS = 40  # code points before a span in which context words count
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5
SLICE = 200  # matches whose spans are gathered at a time, as each one copies those before it


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _mod97(match: Column) -> Column:
    """The account number moved behind its check digits, letters as 10 to 35,
    leaves 1 when divided by 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    step = lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` holds for a confirmed match without
    context words; below LEAST_SCORE, a match needs such a word before it."""

    name: str
    pattern: str
    hint: str  # a cheap test that a text must pass to hold a match
    confirmed: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", EMAIL, "@", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", IP, r"[0-9]\.[0-9]", lambda m: m.rlike(IP_PARTS), 0.6, "ip|address|host|server"),
    Kind("card", CARD, "[0-9][ -]?[0-9]", _card, 0.7, "card|visa|credit|payment"),
    Kind("phone", PHONE, r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", IBAN, "[A-Z]{2}[0-9]{2}", _mod97, 0.7, "iban|account|bank|konto"),
    Kind("national_id", NATIONAL_ID, "[0-9]-[0-9]{2}-[0-9]", lambda m: F.lit(True), 0.3, "ssn|social security|national id"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: the text between matches and the matches
    alternate, so adding up their lengths gives every offset."""
    context = rf"(?i)\b(?:{kind.context})"
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.coalesce(F.length(match), F.lit(0)).alias("length"),
            F.coalesce(kind.confirmed(match) & match.isNotNull(), F.lit(False)).alias("confirmed"),
            (kind.score + F.when(F.right(gap, F.lit(CONTEXT_CHARS)).rlike(context), CONTEXT_GAIN).otherwise(0.0)).alias("score"),
        ),
    )
    span = "struct<kind:string,start:int,end:int,score:double>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["length"]
        found = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), piece["score"].alias("score"))
        keep = piece["confirmed"] & (piece["score"] >= LEAST_SCORE)
        spans = F.when(keep, F.concat(state["spans"], F.array(found.cast(span)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{span}>")

    def gathered(pieces: Column) -> Column:
        def next_slice(state: Column, number: Column) -> Column:
            part = F.aggregate(F.slice(pieces, number * SLICE + 1, F.lit(SLICE)), F.struct(state["at"].alias("at"), none.alias("spans")), step)
            return _bound(part, lambda p: F.struct(p["at"].alias("at"), F.concat(state["slices"], F.array(p["spans"])).alias("slices")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("slices"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / SLICE).cast("int"))
        return F.flatten(F.aggregate(numbers, start, next_slice, lambda s: s["slices"]))

    return F.when(text.rlike(kind.hint), _bound(pieces, gathered)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and one array of spans (kind, start, end, score) per kind; offsets
    count code points, ends are exclusive.

    One output row per input row, repeated rows included; a null or empty text
    has no spans. No shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *[_spans(text, kind).alias(kind.name) for kind in KINDS])


def span_list(kinds: tuple[str, ...]) -> Column:
    """The spans of ``kinds`` as text: kind:start:end, comma-joined."""
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(F.concat(*kinds), label), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and span lists per document."""
    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(BASE_KINDS), 256).alias("base_sha256"),
        span_list(tuple(k.name for k in KINDS)).alias("spans"),
    )
