"""Synthetic training data for the PII span classifier, for use when no labelled data is available.

Real PII cannot be distributed, so each sentence contains either one synthetic value in a publicly
documented format or a similar-looking non-PII number (a hard negative).
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.arrays import let
from cartcast.functions.sql import array, struct, text
from cartcast.llm.pii_candidates import CONTEXT_KEYWORDS, luhn_remainder

# Placeholders: # is any digit, N a digit 2-9, H a hex digit, W a word and L the Luhn check digit.
PII_FORMATS = {
    "email": (
        "W [at] W [dot] org",
        "W.W(at)W.com",
        "W##{at}W{dot}net",
        "W at W dot com",
        "W[@]W.de",
        "Wé.W@W.fr",
        "W@WüW.de",
    ),
    "ip": (
        "2HHH:HHHH:HHH:HHHH:HH:HHHH:HHHH:HHHH",
        "2HHH:HHH:HHHH::HHHH:H",
        "2HHH:HHH::HH",
        "fe80::HHHH:HHHH:HHHH:HHHH",
        "1##[.]##[.]#[.]1##",
        "N#.1##.##[.]##",
    ),
    "card": (
        "4##############L",
        "5### #### #### ###L",
        "4###-####-####-###L",
        "6###.####.####.###L",
        "37############L",
        "34## ###### ####L",
        "36## ###### ###L",
        "4###########L",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "0N##/#######",
        "00N# ### #######",
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "+N##########",
    ),
}

# These formats are PII only when preceded by a context keyword for their type.
AMBIGUOUS_FORMATS = {
    "email": ("W at W.com", "W @ W.org"),
    "card": ("################", "#### #### #### ####"),
    "phone": ("N#########", "0N########", "N## ### ###", "N##-####"),
}

NON_PII_FORMATS = (
    "20##-0N-1#",
    "1#.0N.20##",
    "0N/1#/19##",
    "20##-0N-2# 1#:3#",
    "19##-20##",
    "(19##-20##)",
    "19## 19## 20##",
    "1#:3#:0#",
    "HH:HH:HH:HH:HH:HH",
    "std::cafe H#::add",
    "1#########",
    "1############",
    "20##0N1#1#3#0#",
    "978-#-###-#####-#",
    "978##########",
    "#.########",
    "N#.######",
    "N.###.###",
    "$N ### ###",
    "N## ### ### €",
    "N.#.1##.N#N#",
    "N#.9##.##.N##",
    "1## 2## 3## 4##",
    "1# 2# 3# 4# 5#",
    "#####-####",
    "N##-N##",
    "########",
    "##################",
)

# Adjacent dates, years and small numbers that could be mistaken for a single value.
_SEQUENCE_PART_FORMATS = ("20##-0N-1#", "1#.0N.20##", "19##-20##", "20##", "N#", "N.#")
NON_PII_SEQUENCE_FORMATS = tuple(
    template.format(*pair)
    for pair in product(_SEQUENCE_PART_FORMATS, repeat=2)
    for template in ("{} {}", "{} ({})", "{}. {}")
)

_FILLER_WORDS = (
    "amber",
    "birch",
    "cedar",
    "delta",
    "ember",
    "fjord",
    "grove",
    "heron",
    "the",
    "und",
)
_SEPARATORS = (" ", ": ", " is ", " no. ")
_SUFFIXES = ("", ".", ", W", " W W.", ")", "\nW")


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 8000) -> DataFrame:
    """Generate `n_rows` deterministic rows of (text, spans). Each span is (start, stop, kind)."""

    def choose_by_hash(options: str, *seeds: str) -> str:
        return (
            f"{options}[int(pmod(xxhash64(id, {', '.join(seeds)}), size({options})))]"
        )

    def literal_array(values: tuple[str, ...] | str) -> str:
        return array(map(text, values))

    def fill_template(template: str) -> str:
        choices = {
            "#": "0123456789",
            "N": "23456789",
            "H": "0123456789abcdef",
            "W": _FILLER_WORDS,
        }
        cases = (
            f"WHEN '{c}' THEN {choose_by_hash(literal_array(v), template, 'i')}"
            for c, v in choices.items()
        )
        substitute_char = f"(c, i) -> CASE c {' '.join(cases)} ELSE c END"
        return f"array_join(transform(split({template}, ''), {substitute_char}), '')"

    cases = []
    neutral_cues = ("W", "W W")
    non_pii_cues = CONTEXT_KEYWORDS["harmless"]
    for kind, formats in PII_FORMATS.items():
        cases += [
            (fmt, cues, kind)
            for fmt in formats
            for cues in (neutral_cues, CONTEXT_KEYWORDS[kind])
        ]
    for kind, formats in AMBIGUOUS_FORMATS.items():
        for fmt in formats:
            cases += [
                (fmt, CONTEXT_KEYWORDS[kind], kind),
                (fmt, neutral_cues, ""),
                (fmt, non_pii_cues, ""),
            ]
    cases += [
        (fmt, cues, "")
        for fmt in NON_PII_FORMATS
        for cues in (neutral_cues, non_pii_cues)
    ]
    cases += [(fmt, neutral_cues, "") for fmt in NON_PII_SEQUENCE_FORMATS]
    options = array(
        struct(form=text(f), cues=literal_array(c), kind=text(k)) for f, c, k in cases
    )

    digits = "regexp_replace(replace(value, 'L', '0'), '[^0-9]', '')"
    check_digit = let(
        "digits", digits, f"string((10 - {luhn_remainder('digits')}) % 10)"
    )
    span = struct(start="length(before)", stop="length(before || value)", kind="kind")
    return (
        spark.range(n_rows)
        .selectExpr("id", f"inline(array({options}[int(id % {len(cases)})]))")
        .selectExpr(
            "*",
            f"'W ' || {choose_by_hash('cues', '1')} || {choose_by_hash(literal_array(_SEPARATORS), '2')} AS opening",
            f"{choose_by_hash(literal_array(_SUFFIXES), '3')} AS ending",
        )
        .selectExpr(
            "kind",
            f"{fill_template('opening')} AS before",
            f"{fill_template('form')} AS value",
            f"{fill_template('ending')} AS after",
        )
        .selectExpr(
            f"before || if(contains(value, 'L'), replace(value, 'L', {check_digit}), value)"
            " || after AS text",
            f"filter(array({span}), span -> span.kind != '') AS spans",
        )
    )
