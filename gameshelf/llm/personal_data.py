"""Detect and redact personal data (PII) using only Spark's built-in functions.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and context
words raise or lower their scores. Each row is processed independently, so there is no shuffle. Runtime is roughly
linear in text length, regardless of the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from gameshelf.llm.columns import let, prefix_scan, to_valid_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 32
CONTEXT_WEIGHT = 0.3


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one kind of PII.

    ``hint`` is a cheap prefilter regex that every match of ``pattern`` contains; texts without it are skipped.
    ``supporting`` and ``opposing`` are context words, separated by ``|``. A ``tentative`` recogniser's spans are
    reported only if they meet the minimum score and no earlier span covers them.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    supporting: str = ""
    opposing: str = ""
    tentative: bool = False


def passes_luhn(number: Column) -> Column:
    """Check that a payment card number has 14 to 19 digits and a valid Luhn check digit."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(
        F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0), to_luhn_value
    )
    return _digit_count(number).between(14, 19) & (
        F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check that an IBAN has 15 to 34 characters and valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_extract_all(
        F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))),
        F.lit(r"\S"),
        0,
    )
    return F.size(rotated).between(15, 34) & (
        F.aggregate(rotated, F.lit(0), update_remainder) == 1
    )


def _digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(number: Column) -> Column:
    return _digit_count(number).between(10, 15)


_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
_REFERENCE_NUMBER_WORDS = "order|invoice|serial|tracking|isbn|sku|part"

# Possessive quantifiers avoid recursion in Java's regex engine, and lookbehinds avoid rescanning long runs.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.85,
        supporting="email|mail|mailto|contact|courriel|correo",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        score=0.6,
        confirms=_has_valid_octets,
        supporting="ip|address|host|server|client|login",
        opposing="version|release|build|section|chapter",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9](?:[ -]?[0-9]){13}",
        score=0.8,
        confirms=passes_luhn,
        supporting=_CARD_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.8,
        confirms=_has_phone_length,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.8,
        confirms=passes_mod_97,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
        tentative=True,
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="-[0-9]{2}-[0-9]{4}",
        score=0.3,
        confirms=lambda number: ~number.rlike("^(?:000|666|9)|-00-|-0000"),
        supporting="ssn|social security|taxpayer",
        opposing=_REFERENCE_NUMBER_WORDS,
        tentative=True,
    ),
    # A card number in a standard format that is adjacent to other digits, such as its expiry date.
    Recogniser(
        "bankcard",
        r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        hint="[0-9](?:[ -]?[0-9]){14}",
        score=0.6,
        confirms=passes_luhn,
        supporting=_CARD_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
        tentative=True,
    ),
    # A phone number with its area code in parentheses and an optional country code.
    Recogniser(
        "telephone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        hint=r"[0-9]\) ?[0-9]",
        score=0.6,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
        tentative=True,
    ),
    # Plain digit groups count as a phone number only with supporting context words.
    Recogniser(
        "telephone",
        r"(?<![0-9])[0-9]{3,5}[ ./-][0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        hint="[0-9]{4}",
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
        tentative=True,
    ),
)


def find_pii_spans(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans in a text as an array of structs with ``kind``, ``start``, ``end`` and ``score``.

    Positions are zero-based code point offsets and ends are exclusive. Spans are sorted by start, then by recogniser
    order. Spans from the same recogniser never overlap, but spans from different ones may. A match that fails
    validation is dropped entirely. A null or empty text has no spans. The result depends only on the text, so
    duplicate rows get identical spans and other columns have no effect.
    """
    return let(
        to_valid_text(text),
        lambda valid_text: _collect_spans(valid_text, recognisers, min_score),
    )


def redact(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each span scoring at least ``min_score`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans merge into the first span's placeholder. Nulls and texts without such spans are unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            _with_substring_reader(
                to_valid_text(text), lambda substring: _replace_spans(spans, substring)
            ),
        )

    confident_spans = F.filter(
        find_pii_spans(text, recognisers, min_score),
        lambda span: span["score"] >= min_score,
    )
    return F.coalesce(let(confident_spans, redact_spans), text)


SubstringFn = Callable[[Column, Column | None], Column]


def _with_substring_reader(
    text: Column, body: Callable[[SubstringFn], Column]
) -> Column:
    """Call ``body`` with a substring function. Fixed-width UTF-32 avoids scanning from the start on every read."""

    def make_reader(utf32_bytes: Column) -> SubstringFn:
        def substring(start: Column, end: Column | None) -> Column:
            n_bytes = F.octet_length(utf32_bytes) if end is None else 4 * (end - start)
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE),
                    F.substring(utf32_bytes, 4 * start + 1, n_bytes),
                ),
                "UTF-32",
            )

        return substring

    return let(
        F.encode(text, "UTF-32"), lambda utf32_bytes: body(make_reader(utf32_bytes))
    )


def _collect_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    def filter_spans(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return ~span["tentative"] | (
                (span["score"] >= min_score)
                & (span["end"] > F.zeroifnull(prev_max_end))
            )

        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, index: should_keep(span, F.get(max_ends, index - 1))
            ),
        )

    candidates = F.sort_array(
        F.concat(
            *(
                _apply_recogniser(text, recogniser, rank)
                for rank, recogniser in enumerate(recognisers)
            )
        )
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        let(candidates, filter_spans),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _apply_recogniser(text: Column, recogniser: Recogniser, rank: int) -> Column:
    def build_span(match: Column, substring: SubstringFn) -> Column:
        start = match["end"] - F.length(match["value"])
        end = match["end"]
        before = substring(F.greatest(start - CONTEXT_CHARS, F.lit(0)), start)
        after = substring(end, end + CONTEXT_CHARS)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(recogniser.kind).alias("kind"),
            F.lit(recogniser.tentative).alias("tentative"),
            _score_match(recogniser, F.concat_ws(" ", before, after)).alias("score"),
        )

    matches = _find_matches(text, recogniser.pattern)
    if recogniser.confirms:
        matches = F.filter(matches, lambda match: recogniser.confirms(match["value"]))
    spans = _with_substring_reader(
        text,
        lambda substring: F.transform(
            matches, lambda match: build_span(match, substring)
        ),
    )
    return F.when(text.rlike(recogniser.hint), spans).otherwise(F.array())


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end``. Spark reports no offsets, so match and gap lengths are summed."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _score_match(recogniser: Recogniser, context: Column) -> Column:
    score = F.lit(recogniser.score)
    for words, weight in (
        (recogniser.supporting, CONTEXT_WEIGHT),
        (recogniser.opposing, -CONTEXT_WEIGHT),
    ):
        if words:
            score += F.when(
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})"), weight
            ).otherwise(0.0)
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` over the sorted spans."""
    return prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def _replace_spans(spans: Column, substring: SubstringFn) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_max_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_max_end,
                F.concat(substring(prev_max_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            substring(F.array_max(max_ends), None),
        )

    return let(_running_max_end(spans), build_redacted_text)
