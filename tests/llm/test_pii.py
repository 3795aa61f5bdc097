"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from cartcast.llm.corpus import fit_pii_detector
from cartcast.llm.pii import PiiDetector
from cartcast.llm.pii_examples import generate_synthetic_examples
from cartcast.llm.queries import personal_data_spans
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

CARD_NUMBER = "4111111111111111"


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


STRICT_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(spark)


def test_strict_spans_match_python_regex_search(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a@b.co",
        "@",
        ".",
        "_",
        "x",
        "1.2.3.4",
        "256",
        "007",
        "+1 (555) 010-9999",
        "+",
        "-",
    ]
    parts += [CARD_NUMBER, "4111-1111 1111-1111", " ", " ", "\n", "😀", "é", "9" * 30]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(1500)] + ["", None]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "0L AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in personal_data_spans(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in STRICT_PII_PATTERNS.items()
        ]
        expected = [span for spans in spans_by_kind for span in spans]
        assert row[1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert set(expected) <= set(row.spans.split(","))


def test_high_recall_and_low_false_positive_rate_on_unseen_examples(spark, detector):
    unseen = generate_synthetic_examples(spark, 11_000).subtract(
        generate_synthetic_examples(spark)
    )
    rows = detector.find(unseen).collect()
    positive_flags = [bool(row.pii_spans) for row in rows if row.spans]
    non_strict_rows = [
        row for row in rows if not any(span.certain for span in row.pii_spans)
    ]
    negative_flags = [bool(row.pii_spans) for row in non_strict_rows if not row.spans]
    assert sum(positive_flags) / len(positive_flags) > 0.97
    assert sum(negative_flags) / len(negative_flags) < 0.02


def test_redacts_based_on_format_and_context(spark, detector):
    cases = {
        "Call 2025550143 today": "Call <PHONE> today",
        "Order 2025550143 today": "Order 2025550143 today",
        "ann [at] mail [dot] org, zoë@mail.fr": "<EMAIL>, <EMAIL>",
        "from 2001:db8::8a2e:370 at 12:30:45": "from <IP> at 12:30:45",
        f"{CARD_NUMBER} {CARD_NUMBER} and 378282246310005": "<CARD> <CARD> and <CARD>",
        "😀\ufeff+1 (202) 555-0143\ufeff😀 a@b.co😀": "😀\ufeff<PHONE>\ufeff😀 <EMAIL>😀",
        f"x{CARD_NUMBER}@mail.org!": "<EMAIL>!",
    }
    non_pii = [
        "On 2021-03-04 (1999-2004), pi was 3.14159265.",
        "Version 2.0, ISBN 978-3-16-148410-0",
    ]
    cases |= {text: text for text in non_pii}
    docs = spark.createDataFrame(
        [(text, text) for text in cases], "original string, text string"
    )
    assert dict(detector.redact(docs).collect()) == cases


def test_redacts_edge_case_rows_without_python_udf_or_shuffle(spark, detector, capsys):
    adversarial_text = (
        "1" * 100_000
        + " "
        + "a" * 100_000
        + "@ x"
        + ".y" * 50_000
        + generate_text(20_000, 0)
    )
    unchanged = [(1, None), (None, ""), (2, adversarial_text)]
    docs = documents(spark, [*unchanged, *[(3, "é a@b.co " * 10_000)] * 2])
    redacted = detector.redact(with_conflicting_columns(docs))
    expected = documents(spark, [*unchanged, *[(3, "é <EMAIL> " * 10_000)] * 2])
    assert_same_rows(redacted, with_conflicting_columns(expected))
    assert detector.redact(documents(spark, [])).isEmpty()
    redacted.explain()
    assert not re.search("EvalPython|Exchange", capsys.readouterr().out)


def test_untrained_detector_redacts_only_strict_matches(spark):
    untrained = PiiDetector.fit(generate_synthetic_examples(spark, 0))
    redacted = untrained.redact(documents(spark, [(1, "call 202-555-0143 or a@b.co")]))
    assert redacted.first().text == "call 202-555-0143 or <EMAIL>"
