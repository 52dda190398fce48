"""Finding personal data with SQL functions alone: patterns propose, checksums confirm, context words score.

Everything happens inside the row, so nothing is shuffled. The patterns are possessive and start only where
a run starts. That keeps their matches as they are, but their time linear and Java's stack flat.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import prevent_inlining
from tallyhouse.llm.documents import sanitize_text

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_PREFIX_SUM_BLOCK_SIZE = 256

# Words before a number that suggest that it identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "example",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "test",
    "tracking",
    "version",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the body and the lambdas inside it use it."""
    return F.transform(F.array(value), body)[0]


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(match: Column, term: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``term(digit, place)``, with places counted from the right and from 0."""
    return _array_sum(
        F.transform(
            F.split(F.reverse(_extract_digits(match)), "").cast("array<int>"), term
        )
    )


def _is_card(match: Column) -> Column:
    luhn = _digit_sum(
        match,
        lambda digit, place: F.when(digit == 9, 9).otherwise(
            digit * (1 + place % 2) % 9
        ),
    )
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), luhn % 10 == 0
    ).otherwise(False)


def _is_routing_number(match: Column) -> Column:
    return (
        _digit_sum(match, lambda digit, place: digit * F.lit([1, 7, 3])[place % 3]) % 10
        == 0
    )


def _is_iban(match: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1
    )


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data.

    ``pattern`` proposes leftmost, non-overlapping matches and ``confirms`` drops the false ones, without retries.
    The rest start at ``score``; one of the ``cues`` nearby raises it. Every match contains the ``anchor`` pattern,
    so texts without it are not searched.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: Sequence[str]
    anchor: str = "[0-9]"


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# These four are reported whatever stands around them.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        ("contact", "e-mail", "email", "mail"),
        anchor="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.65,
        ("address", "host", "ip", "server"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.75,
        ("card", "credit", "debit", "mastercard", "visa"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
)

# The bank account has a strong checksum. The other three look like many numbers, and need a cue to be reported.
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        0.8,
        ("account", "bank", "iban", "transfer"),
    ),
    Recogniser(
        "routing_number",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        _is_routing_number,
        0.3,
        ("aba", "bank", "routing", "transit"),
    ),
    Recogniser(
        "social_security_number",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        "local_phone",
        r"[(2-9](?<![\w+(-].)(?<![0-9)][ .].)(?:[2-9][0-9]{2}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda match: match.startswith("(") == match.contains(")"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _exclusive_prefix_sums(numbers: Column) -> Column:
    """For each number, the sum of those before it. Summing in blocks keeps long lists far from quadratic."""

    def in_blocks(values: Column) -> Column:
        def before(block_totals: Column, place: Column) -> Column:
            whole_blocks = F.slice(
                block_totals, 1, F.floor(place / _PREFIX_SUM_BLOCK_SIZE).cast("int")
            )
            return _array_sum(whole_blocks) + _array_sum(
                F.slice(
                    values,
                    place - place % _PREFIX_SUM_BLOCK_SIZE + 1,
                    place % _PREFIX_SUM_BLOCK_SIZE,
                )
            )

        firsts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        totals = F.transform(
            firsts,
            lambda first: _array_sum(F.slice(values, first, _PREFIX_SUM_BLOCK_SIZE)),
        )
        return _let(
            totals,
            lambda block_totals: F.transform(
                values, lambda _, place: before(block_totals, place)
            ),
        )

    return _let(numbers, in_blocks)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")


def _find_spans(text: Column, recogniser: Recogniser) -> Column:
    """The confirmed matches with their places, which follow from the lengths of the matches and the gaps between."""

    def span(
        match: Column, earlier: Column, gap_before: Column, gap_after: Column
    ) -> Column:
        before = F.right(gap_before, F.lit(_CHARACTERS_BEFORE))
        after = F.left(gap_after, F.lit(_CHARACTERS_AFTER))
        cued = _contains_any_word(F.concat_ws(" ", before, after), recogniser.cues)
        score = (
            recogniser.score
            + CONTEXT_BONUS * cued
            - NEGATIVE_CONTEXT_PENALTY
            * _contains_any_word(before, NEGATIVE_CONTEXT_WORDS)
        )
        start = earlier + F.length(gap_before)
        found = F.struct(
            F.lit(recogniser.kind).alias("kind"),
            start.alias("start"),
            (start + F.length(match)).alias("end"),
            F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        )
        return F.when(recogniser.confirms(match), found)

    def located(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return _let(
            _exclusive_prefix_sums(strides),
            lambda earlier: F.transform(
                matches, lambda match, i: span(match, earlier[i], gaps[i], gaps[i + 1])
            ),
        )

    def confirmed(matches: Column) -> Column:
        spans = _let(
            F.split(text, recogniser.pattern), lambda gaps: located(matches, gaps)
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans))

    return _let(F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), confirmed)


def pii_spans(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The list of ``(kind, start, end, score)``, by recogniser and then by start.

    Places count code points from 0, the end being exclusive. Spans of different kinds may overlap. Context
    reaches 40 characters back and 20 ahead, but not past another match of the same pattern.
    """
    anchors = list(dict.fromkeys(recogniser.anchor for recogniser in recognisers))

    def search(whole: Column, has_anchor: Column) -> Column:
        by_kind = [
            F.when(has_anchor[anchors.index(each.anchor)], _find_spans(whole, each))
            for each in recognisers
        ]
        return F.filter(
            F.flatten(F.array_compact(F.array(*by_kind))),
            lambda span: span["score"] >= min_score,
        )

    def anchored(whole: Column) -> Column:
        return _let(
            F.array(*map(whole.rlike, anchors)),
            lambda has_anchor: search(whole, has_anchor),
        )

    return _let(sanitize_text(text), anchored)


def find_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id`` and the ``spans`` of every row, as ``personal_spans`` lists them.

    Null and empty texts have an empty list, and long ones are searched whole. Rows with null or repeated ids
    are searched like any other, other columns are ignored, and an empty table gives no rows.
    """
    return documents.select(
        "doc_id",
        prevent_inlining(pii_spans("text", recognisers, min_score)).alias("spans"),
    )
