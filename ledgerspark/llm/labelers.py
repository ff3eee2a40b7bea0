"""PII candidate patterns and the weak labelers that vote on each span: +1 for PII, -1 for not PII, 0 to abstain.

Quantifiers are possessive and match only from the start of a run, to avoid catastrophic backtracking.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.llm.spans import let

# Gazetteers: common given names and surnames; location and organization terms; street types; placeholder values.
_GIVEN_NAMES = (
    "ahmed alice ana anna antonio carlos carmen charles daniel david elena elizabeth emma fatima george hans ivan "
    "james jane jean jennifer john jose juan julia klaus laura linda luis maria marie mary michael mohammed olga "
    "paul peter pierre richard robert sarah sophie susan thomas wei william"
).split()
_SURNAMES = (
    "anderson bernard brown chen davis dubois dupont fernandez fischer garcia gonzalez ivanov johnson jones khan kim "
    "lee lopez martin martinez meyer miller müller nguyen patel petrov rodriguez schmidt schneider singh smith "
    "taylor wang weber williams wilson zhang"
).split()
_NON_PERSON_WORDS = (
    "avenue bank city college company county foundation general hospital hotel inc institute international lake "
    "license ltd national new north public river road school south states street the united university"
).split()
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
_PLACEHOLDER_PATTERN = r"(?i)^(?:changeme|default|example|password|redacted|undefined|your.*|[<{$].*|127\.0\.0\.1|0\.0\.0\.0)$"
_TITLES = "Contact|Dear|Dr|Frau|Hello|Herr|Hi|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: F.when(
                i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
            ).otherwise(digit),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


class EntityType(NamedTuple):
    """A PII type whose candidates match ``pattern``, in texts containing at least one character from ``needs``.

    ``cues`` are context keywords that precede a span, and ``is_valid`` validates its value. For ``is_base`` types,
    validation alone determines whether a value is PII, regardless of labeler votes.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    is_base: bool = False


_DIGITS = "0123456789"

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "e-?mail|mailto|contact|write to",
        lambda value: F.lit(True),
        is_base=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGITS,
        "ip|host|client|server|address",
        _is_ip,
        is_base=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _DIGITS,
        "card|visa|mastercard|amex",
        _is_card,
        is_base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        "phone|tel|call|mobile|fax",
        lambda value: F.length(_digits(value)).between(10, 15),
        is_base=True,
    ),
    EntityType(
        "local_phone",
        r"(?=[(0-9])(?<![\w(+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _DIGITS,
        "phone|tel|call|mobile|fax",
        lambda value: value.rlike(r"^\(?[2-9][0-9]{2}\D+[2-9]"),
    ),
    EntityType(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGITS,
        "ssn|social security|taxpayer",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    EntityType(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _DIGITS,
        "iban|account|konto|compte|cuenta",
        _is_iban,
    ),
    EntityType(
        "birth_date",
        r"(?=[0-9])(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        _DIGITS,
        "born|birth|birthday|dob|geboren",
    ),
    EntityType(
        "address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        _DIGITS,
        "address|lives? at|living at|ship to",
    ),
    EntityType(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'/][^\s"']{5,}+|(?<!\w)(?:AKIA|gh[pos]_|sk_live_|xox[bp]-)[\w-]{16,}+""",
        "=:_" + _DIGITS,
        "password|passwd|pwd|token|secret|api.?key|access.?key",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}(?!\p{{L}})",
        " ",
        f"{_TITLES}|name|signed|regards|sincerely",
    ),
)


def by_entity_type(span: Column, rule: Callable[[EntityType], Column | None]) -> Column:
    """Evaluate ``rule`` for the span's entity type, or return null if ``rule`` returns ``None`` for that type."""
    return F.coalesce(
        *(
            F.when(span["kind"] == entity_type.name, expr)
            for entity_type in ENTITY_TYPES
            if (expr := rule(entity_type)) is not None
        )
    )


def _checksum_vote(span: Column) -> Column:
    is_valid = by_entity_type(
        span,
        lambda entity_type: entity_type.is_valid
        and entity_type.is_valid(span["value"]),
    )
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def _has_context_cue(span: Column) -> Column:
    return by_entity_type(
        span,
        lambda entity_type: span["before"].rlike(
            rf"(?iu)(?<!\p{{L}})(?:{entity_type.cues})\b\.?[^.\n]{{0,16}}$"
        ),
    )


def _value_matches(pattern: str, *entity_types: str) -> Callable[[Column], Column]:
    return lambda span: (
        span["kind"].isin(*entity_types) if entity_types else F.lit(True)
    ) & span["value"].rlike(pattern)


def _name_contains_any(words: list[str]) -> Callable[[Column], Column]:
    return _value_matches(rf"(?iu)(?:^| )(?:{'|'.join(words)})(?: |$)", "name")


class Labeler(NamedTuple):
    """A weak labeling function. ``trust`` is its prior accuracy."""

    name: str
    trust: float
    vote: Callable[[Column], Column]


def _positive_labeler(
    name: str, prior_accuracy: float, predicate: Callable[[Column], Column]
) -> Labeler:
    return Labeler(name, prior_accuracy, lambda span: predicate(span).cast("int"))


def _negative_labeler(
    name: str, prior_accuracy: float, predicate: Callable[[Column], Column]
) -> Labeler:
    return Labeler(name, prior_accuracy, lambda span: -predicate(span).cast("int"))


LABELERS = (
    Labeler("checksum", 0.85, _checksum_vote),
    _positive_labeler(
        "issued_key",
        0.95,
        _value_matches("^(?:AKIA|gh[pos]_|sk_live_|xox[bp]-)", "secret"),
    ),
    _negative_labeler(
        "repetition",
        0.9,
        _value_matches(r"^(?:(\p{L}++) \1(?: |$)|\W*+(\w)(?:\2|\W)*+$)"),
    ),
    _positive_labeler("given_name", 0.85, _name_contains_any(_GIVEN_NAMES)),
    _positive_labeler("surname", 0.8, _name_contains_any(_SURNAMES)),
    _positive_labeler(
        "street_type",
        0.9,
        _value_matches(rf" (?:{'|'.join(_STREET_TYPES)})(?: |$)", "address"),
    ),
    _negative_labeler("impersonal_word", 0.95, _name_contains_any(_NON_PERSON_WORDS)),
    _negative_labeler("stand_in", 0.98, _value_matches(_PLACEHOLDER_PATTERN)),
    _positive_labeler("cue_before", 0.9, _has_context_cue),
    _negative_labeler(
        "technical_before",
        0.95,
        lambda span: span["before"].rlike(
            r"(?i)\b(?:build|invoice|isbn|model|order|part|serial|sku|version)\W{0,3}$"
        ),
    ),
    _negative_labeler(
        "unit_after",
        0.9,
        lambda span: span["after"].rlike(r"(?i)^ ?(?:bytes|eur|gb|kg|km|mb|ms|usd)\b"),
    ),
)

# Span features that no labeler votes on. The final classifier learns their weights.
SPAN_FEATURES = {
    "long": _value_matches("^.{16}"),
    "letters_and_digits": _value_matches(r"\p{L}[0-9]|[0-9]\p{L}"),
    "quoted": lambda span: span["before"].rlike("""["']$"""),
    "assigned": lambda span: span["before"].rlike("""[=:] ?["']?$"""),
    "opens_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?]\s+)$"),
}
