"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Candidate generators produce spans that may overlap. Spans that match a strict format and pass
validation are marked certain. The rest are scored by boosted trees on format and context features,
and are selected if the calibrated probability meets the threshold for their PII type. The trees are
compiled to SQL, so each document is processed within its own row, in the JVM and without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arrays import let, prefix_scan
from cartcast.functions.sql import array, number, struct, text
from cartcast.llm.boosted_trees import BoostedTrees, fit_trees, sigmoid
from cartcast.llm.pii_candidates import FEATURES, PII_TYPES, candidates

MAX_TRAINING_CANDIDATES = 20_000
TARGET_PRECISION = 0.98

_PII_TYPE_NAMES = array(map(text, PII_TYPES))

# Greater than any probability, so every scored candidate is rejected.
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A PII span classifier with calibrated probability `sigmoid(slope * margin + intercept)`."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        target_precision: float = TARGET_PRECISION,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> "PiiDetector":
        """Train on `examples` (text, spans), such as the output of `generate_synthetic_examples`.

        Each span is (start, stop, kind). At most `max_candidates` candidates are sampled by hash.
        Candidates from a quarter of the texts are held out to calibrate the margins and to select,
        per PII type, the lowest threshold of at least 0.5 that meets `target_precision`. If a type
        never meets it or has no examples, only its certain spans are detected.
        """
        is_annotated = (
            f"exists(spans, s -> s.kind = {_PII_TYPE_NAMES}[c.kind] AND 5 * (least(s.stop, c.stop)"
            " - greatest(s.start, c.start)) >= 4 * greatest(s.stop - s.start, c.stop - c.start))"
        )
        sample = (
            examples.selectExpr("spans", "text", "xxhash64(text) AS draw")
            .withColumn("c", F.expr(f"explode({candidates('text')})"))
            .filter("c.features IS NOT NULL")
            .selectExpr(
                "draw",
                "c.kind",
                "c.features",
                f"coalesce({is_annotated}, false) AS label",
            )
            .orderBy("draw", "features", "label")
            .take(max_candidates)
        )
        features = np.array([row.features for row in sample], float).reshape(
            -1, len(FEATURES)
        )
        text_hashes, kinds, labels = (
            np.array([row[name] for row in sample], np.int64)
            for name in ("draw", "kind", "label")
        )
        is_holdout = text_hashes % 4 == 0
        trees = fit_trees(features[~is_holdout], labels[~is_holdout])

        margins, kinds, labels = (
            trees.margins(features[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        slope, intercept = _fit_platt_scaling(margins, labels)
        probabilities = sigmoid(slope * margins + intercept)
        thresholds = tuple(
            _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in range(len(PII_TYPES))
        )
        return cls(trees, slope, intercept, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace `pii_spans`: (start, stop, kind, certain, chance), sorted by start.

        Certain spans are always kept, even if they overlap. Any other span is dropped if a
        selected span contains it; for identical offsets, the higher probability is kept. Null or
        empty text has no spans, and long text is not truncated. Rows are processed independently,
        so duplicate rows, nulls in other columns and empty input need no special handling.
        """
        return docs.withColumn("pii_spans", F.expr(self._spans()))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace the spans that `find` detects in `text` with placeholders such as `<EMAIL>`.

        Overlapping spans are merged and use the first span's placeholder. Text without spans,
        including null, is unchanged, as are all other columns.
        """

        # UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start. The
        # leading space prevents a U+FEFF in the text from being read as a byte-order mark.
        def substring_sql(start: str, stop: str) -> str:
            byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))"
            return f"substring(decode(X'00000020' || {byte_slice}, 'UTF-32'), 2)"

        prev_stop = "coalesce(get(reach, i - 1), 0)"
        placeholder = "'<' || upper(s.kind) || '>'"
        segment = f"if(s.start < {prev_stop}, '', {substring_sql(prev_stop, 's.start')} || {placeholder})"
        suffix = "substring(text, element_at(reach, -1) + 1)"
        rebuilt = f"array_join(transform(spans, (s, i) -> {segment}), '') || {suffix}"
        rebuilt = let("reach", prefix_scan("spans.stop", "greatest({}, {})"), rebuilt)
        rebuilt = let("wide", "encode(text, 'UTF-32')", rebuilt)
        redacted = let("spans", self._spans(), f"if(size(spans) = 0, text, {rebuilt})")
        return docs.withColumn("text", F.expr(redacted))

    def _spans(self) -> str:
        margin = self.trees.margin_sql(
            [f"c.features[{i}]" for i in range(len(FEATURES))]
        )
        probability = f"1 / (1 + exp(-{number(self.slope)} * {margin} - {number(self.intercept)}))"
        # Field order defines the sort order: a span sorts before every span it contains.
        scored = struct(
            start="c.start",
            back="-c.stop",
            judged="c.features IS NOT NULL",
            doubt=f"if(c.features IS NULL, 0D, 1 - {probability})",
            kind="c.kind",
        )
        selected = (
            f"sort_array(filter(transform({candidates('text')}, c -> {scored}),"
            f" s -> NOT s.judged OR 1 - s.doubt >= {array(map(number, self.thresholds))}[s.kind]))"
        )
        outermost = (
            "filter(selected, (s, i) -> NOT s.judged OR i = 0 OR s.back < reach[i - 1])"
        )
        outermost = let(
            "reach", prefix_scan("selected.back", "least({}, {})"), outermost
        )
        span = struct(
            start="s.start",
            stop="-s.back",
            kind=f"{_PII_TYPE_NAMES}[s.kind]",
            certain="NOT s.judged",
            chance="1 - s.doubt",
        )
        return f"transform({let('selected', selected, outermost)}, s -> {span})"


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins, regularised towards slope 1, intercept 0."""
    design = np.column_stack((margins, np.ones(len(margins))))
    weights = prior = np.array([1.0, 0.0])
    for _ in range(50):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) + weights - prior
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(2)
        weights = weights - 0.5 * np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= target_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD
