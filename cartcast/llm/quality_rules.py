"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones, and a programming forum has more symbols than a
newspaper, so no fixed cutoff suits both. Instead, each metric gets a quantile sketch per (language,
source), and a document fails a rule when it is an outlier relative to its group's quartiles.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import (
    array,
    columns,
    names_where,
    number,
    safe_divide,
    struct,
    text,
)
from cartcast.llm import quantile_sketch
from cartcast.llm.staging import (
    PassthroughColumns,
    join_summary_lookup,
    row_key,
    materialize,
)
from cartcast.llm.text_statistics import RATIOS, text_counts_column


@dataclass(frozen=True)
class Rule:
    """Outlier detection settings for one metric.

    `least_spread` is a floor on the interquartile range, which collapses for mostly-zero metrics
    and heavily duplicated groups. Low outliers also fail if `two_sided` is set.
    """

    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": Rule(0.6, two_sided=True),
    "symbols_per_word": Rule(0.03),
    "punctuation_share": Rule(0.03),
    "capital_share": Rule(0.08),
    "digit_share": Rule(0.08),
    "repeat_word_share": Rule(0.12),
    "dup_line_share": Rule(0.12),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _row_key() -> Column:
    """Build a row key from all columns that a verdict depends on."""
    return row_key(F.to_json(F.struct("doc_id", "lang", "source")), "text").alias(
        "row_key"
    )


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Compute each document's text counts, its `peers` grouping key (language and source), and a
    `base_failed` flag for text that is too short to measure or mostly repetition."""
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        docs.select(
            "doc_id",
            _row_key(),
            F.struct("lang", "source").alias("peers"),
            text_counts_column(F.col("text")).alias("counts"),
        )
        .select("doc_id", "row_key", "peers", "counts.*")
        .withColumn("base_failed", F.expr(base_failed))
    )


def build_metric_sketches(
    metrics: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Build a quantile sketch per (peers, measure) from documents that pass the base rules."""
    values = array(
        struct(measure=text(name), value=safe_divide(*RATIOS[name])) for name in rules
    )
    unpivoted = metrics.filter("NOT base_failed").selectExpr(
        "peers", f"inline({values})"
    )
    return quantile_sketch.build_sketches(unpivoted, ["peers", "measure"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Compute the `low` and `high` outlier thresholds per (peers, measure).

    Thresholds lie `reach` interquartile ranges outside the quartiles, so unlike a percentile
    cutoff they drop nothing from a clean group. Groups with fewer than `min_docs` documents fall
    back to the merged sketches of their language, then of the corpus; `basis` records the level
    used. `sketches` may be a union of sketches from several corpora.
    """
    sketches = sketches.selectExpr("*", "struct(peers.lang) AS language")
    groups = sketches.select("peers", "language", "measure").distinct()
    for basis, keys in (
        ("source", ["peers"]),
        ("language", ["language"]),
        ("corpus", []),
    ):
        keys = [*keys, "measure"]
        quartiles = quantile_sketch.quantiles(sketches, keys, q1=0.25, q3=0.75)
        eligible = quartiles.filter(f"n >= {0 if basis == 'corpus' else min_docs:d}")
        fields = struct(basis=text(basis), q1="q1", q3="q3")
        groups = groups.join(
            eligible.selectExpr(*keys, f"{fields} AS by_{basis}"), keys, "left"
        )

    settings = ", ".join(
        f"{text(name)}, {struct(least=number(rule.least_spread), two_sided=str(rule.two_sided))}"
        for name, rule in rules.items()
    )
    margin = f"{number(reach)} * greatest(found.q3 - found.q1, rule.least)"
    return groups.selectExpr(
        "peers",
        "measure",
        "coalesce(by_source, by_language, by_corpus) AS found",
        f"map({settings})[measure] AS rule",
    ).selectExpr(
        "peers",
        "measure",
        "found.basis",
        f"if(rule.two_sided, found.q1 - {margin}, 0D) AS low",
        f"found.q3 + {margin} AS high",
    )


def _compute_verdicts(
    docs: DataFrame, rules: Mapping[str, Rule], reach: float, min_docs: int
) -> DataFrame:
    metrics = materialize(compute_document_metrics(docs), "measures")
    sketches = materialize(build_metric_sketches(metrics, rules), "sketches")
    thresholds = (
        compute_adaptive_thresholds(sketches, rules, reach, min_docs)
        .groupBy("peers")
        .agg(*columns(limits="map_from_entries(collect_list((measure, (low, high))))"))
    )
    outlier_conditions = {
        name: f"{safe_divide(*RATIOS[name])} NOT BETWEEN limits.{name}.low AND limits.{name}.high"
        for name in rules
    }
    return (
        join_summary_lookup(
            metrics, materialize(thresholds, "thresholds"), "peers", ["row_key"], "left"
        )
        .withColumn("failed_rules", F.expr(names_where(outlier_conditions)))
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Evaluate the quality rules on `docs` (doc_id, text, lang, source).

    Returns text counts, `base_failed`, `kept` and `failed_rules` for every input row, including
    duplicates and rows with a null id. Empty input produces empty output. Null or empty text has
    no words and fails; long text is not truncated. A null language or source forms its own group.
    Values equal to a threshold pass. Other columns are ignored.
    """
    verdicts = _compute_verdicts(docs, rules, reach, min_docs)
    return verdicts.select(
        "doc_id", *_REPORTED_COUNTS, "base_failed", "kept", "failed_rules"
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality_rules`, with all columns unchanged."""
    failed_keys = (
        _compute_verdicts(docs, rules, reach, min_docs)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    passthrough = PassthroughColumns(docs)
    keyed_docs = docs.select(_row_key(), *passthrough.renamed())
    return keyed_docs.join(
        materialize(failed_keys, "failed"), "row_key", "left_anti"
    ).select(*passthrough.restored())
