"""SQL expressions that extract candidate PII spans and their features from a text.

Offsets are in code points, and `stop` is exclusive. Patterns use possessive quantifiers and only
match from the start of a character run, so they take linear time and constant stack on any input.
"""

from typing import NamedTuple

from cartcast.functions.arrays import let, prefix_scan
from cartcast.functions.sql import struct, text

PII_TYPES = ("email", "ip", "card", "phone")

# Lookup table from a digit d to the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"


def luhn_remainder(digits: str) -> str:
    digit = f"ascii(substring({digits}, -place, 1)) - 48"
    term = f"if(place % 2 = 1, {digit}, {_LUHN_DOUBLED_DIGITS}[{digit}])"
    return f"aggregate(sequence(1, length({digits})), 0, (total, place) -> total + {term}) % 10"


def _passes_luhn(min_digits: int) -> str:
    return f"if(length(digits) BETWEEN {min_digits} AND 19, {luhn_remainder('digits')} = 0, false)"


class CandidateGenerator(NamedTuple):
    """Generates candidates from `pattern` in texts that pass the much cheaper `trigger` prefilter.

    `proof` is an optional SQL validation predicate over `hit.value` and its `digits`. Matches that
    pass are marked certain and the rest are dropped. Without it, the classifier scores each match.
    """

    kind: str
    trigger: str
    pattern: str
    proof: str | None = None


_AT_SIGN = "contains(whole, '@')"
_DIGIT = "whole RLIKE '[0-9]'"
_OBFUSCATED_EMAIL_TRIGGER = r"whole RLIKE '[ \\[({](?:dot |at[\\])}]|@)'"
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_ANY_LOCAL = r"[\p{L}\p{N}._%+-]"
_ANY_LABEL = r"[\p{L}\p{N}-]"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT_SIGN,
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(hit.value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _passes_luhn(16)),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 8 AND 15"
    ),
    # Emails with non-ASCII letters, and obfuscated emails such as "name [at] host [dot] org".
    CandidateGenerator(
        "email",
        _AT_SIGN,
        rf"(?<!{_ANY_LOCAL}){_ANY_LOCAL}++@{_ANY_LABEL}++(?:\.{_ANY_LABEL}++)++",
    ),
    CandidateGenerator(
        "email",
        _OBFUSCATED_EMAIL_TRIGGER,
        rf"(?<!{_LOCAL}){_LOCAL}++(?: ?[\[({{](?:at|@)[\])}}] ?| at | @ ){_LABEL}++"
        rf"(?:(?: ?[\[({{]dot[\])}}] ?| dot |\.){_LABEL}++)++",
    ),
    # IPv6 addresses, and defanged IPv4 addresses such as "10[.]0[.]0[.]1".
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"[0-9](?<![\w.].)[0-9]{0,2}+(?:(?:\[\.\]|\.)[0-9]{1,3}+){3}(?!\w)",
    ),
    # Card-length digit sequences, even when adjacent to other numbers.
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?<!\w.)(?:[0-9]{12,18}+|[0-9]{3}(?:[ .-][0-9]{4}){3}"
        r"|[0-9]{3}[ .-][0-9]{6}[ .-][0-9]{4,5}+)(?!\w)",
    ),
    # National phone numbers, and international ones followed by other numbers.
    CandidateGenerator(
        "phone", _DIGIT, r"[(0-9](?<![\w+.-].)[0-9][ ()./0-9-]{5,16}[0-9](?!\w)"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?!\.?\w)",
    ),
)

# English, German, French and Spanish keywords that precede each PII type or a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("mail", "write", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "adresse", "dirección"),
    "card": ("card", "visa", "amex", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "ref",
        "version",
        "rechnung",
        "factura",
    ),
}

_CONTEXT_CHARS = 24


def _has_context_keyword(kind: str) -> str:
    return "lower(hit.before) RLIKE " + text(
        rf"(?<!\p{{L}})(?:{'|'.join(CONTEXT_KEYWORDS[kind])})(?!\p{{L}})"
    )


def _count(characters: str) -> str:
    return f"length(hit.value) - length(translate(hit.value, {text(characters)}, ''))"


_DIGIT_GROUPS = "regexp_extract_all(hit.value, '[0-9]+', 0)"

# SQL expressions over `hit` (kind, generator, value, before, after) and the `digits` of its value.
FEATURES = {
    "kind": "hit.kind",
    "generator": "hit.generator",
    "length": "length(hit.value)",
    "digits": "length(digits)",
    "first_digit": "ascii(digits)",
    "groups": f"size({_DIGIT_GROUPS})",
    "first_group": f"length(get({_DIGIT_GROUPS}, 0))",
    "second_group": f"length(get({_DIGIT_GROUPS}, 1))",
    "last_group": f"length(try_element_at({_DIGIT_GROUPS}, -1))",
    "years": f"size(filter({_DIGIT_GROUPS}, part -> part RLIKE '^(19|20)..$'))",
    "above_a_byte": f"exists({_DIGIT_GROUPS}, part -> double(part) > 255)",
    "dots": _count("."),
    "dashes": _count("-"),
    "spaces": _count(" "),
    "slashes": _count("/"),
    "colons": _count(":"),
    "brackets": _count("([{"),
    "elided": "contains(hit.value, '::')",
    "spelled_dot": "contains(hit.value, 'dot')",
    "luhn": _passes_luhn(13),
    "own_cue": f"array({', '.join(_has_context_keyword(kind) for kind in PII_TYPES)})[hit.kind]",
    "harmless_cue": _has_context_keyword("harmless"),
    "amount": "hit.before RLIKE '[$€£#] ?$' OR hit.after RLIKE '^ ?[$€£%]|^,[0-9]'",
}


def _extract_matches(generator_id: int, generator: CandidateGenerator) -> str:
    """Build SQL for the matches in `whole`. Offsets are prefix sums of match and gap lengths."""
    hit = struct(
        start="stops[i] - length(value)",
        stop="stops[i]",
        kind=str(PII_TYPES.index(generator.kind)),
        generator=str(generator_id),
        value="value",
        before=f"right(gaps[i], {_CONTEXT_CHARS})",
        after=f"left(gaps[i + 1], {_CONTEXT_CHARS})",
    )
    end_offsets = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    )
    hits = let("stops", end_offsets, f"transform(found, (value, i) -> {hit})")
    hits = let("gaps", f"split(whole, {text(generator.pattern)})", hits)
    matches = f"regexp_extract_all(whole, {text(generator.pattern)}, 0)"
    return let("found", matches, f"if(size(found) = 0, array(), {hits})")


def candidates(text_sql: str) -> str:
    """Build SQL for an array of candidate spans (start, stop, kind, features).

    Spans may overlap. `features` is null for spans that validation has marked certain.
    """
    by_trigger: dict[str, list[str]] = {}
    for generator_id, generator in enumerate(CANDIDATE_GENERATORS):
        by_trigger.setdefault(generator.trigger, []).append(
            _extract_matches(generator_id, generator)
        )
    guarded = (
        f"if({trigger}, concat({', '.join(hits)}), array())"
        for trigger, hits in by_trigger.items()
    )
    hits = let("whole", f"coalesce({text_sql}, '')", f"concat({', '.join(guarded)})")

    validation_cases = " ".join(
        f"WHEN {i} THEN {g.proof}"
        for i, g in enumerate(CANDIDATE_GENERATORS)
        if g.proof
    )
    features = ", ".join(
        f"coalesce(int({feature}), 0)" for feature in FEATURES.values()
    )
    candidate = struct(
        start="hit.start",
        stop="hit.stop",
        kind="hit.kind",
        features=f"if(proven, NULL, array({features}))",
    )
    validated = let(
        "proven",
        f"CASE hit.generator {validation_cases} END",
        f"if(NOT proven, NULL, {candidate})",
    )
    validated = let("digits", "regexp_replace(hit.value, '[^0-9]+', '')", validated)
    return f"filter(transform({hits}, hit -> {validated}), candidate -> candidate IS NOT NULL)"
