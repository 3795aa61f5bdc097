"""Mix data sources to target weights using Poisson resampling.

A source that should contribute twice its size gets a sampling rate of 2, and one that should
contribute half gets 0.5. Each document's copy count is drawn from a Poisson distribution with that
mean, seeded by a hash of the document so that task retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import CartcastError
from cartcast.functions.arrays import let, prefix_scan
from cartcast.functions.sql import columns, number, safe_divide
from cartcast.llm.staging import (
    PassthroughColumns,
    join_summary_lookup,
    row_key,
    materialize,
)
from cartcast.session import get_parallelism
from cartcast.sources.formats import from_records

# Counts more than this many standard deviations from the mean have a probability below the
# resolution of a 53-bit uniform random number.
_POISSON_TAIL_STDDEVS = 10

# Copies of a document are generated in chunks of this size so that no row holds an unbounded array.
_COPIES_PER_CHUNK = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each source's `size` in characters, target `share` of the mix, and sampling `rate`.

    `weights` need not sum to 1, and omitted sources get zero weight. Without `weights`, each
    source is weighted by size ** (1 / `temperature`), which upsamples small sources relative to
    large ones. The expected size of the mix is `epochs` times that of the corpus. A null or empty
    text counts as one character.
    """
    settings = [epochs, temperature, *(weights or {}).values()]
    if temperature == 0 or not all(0 <= value < math.inf for value in settings):
        raise CartcastError(
            "weights and epochs must be finite and not negative, temperature > 0"
        )
    sizes = docs.groupBy("source").agg(*columns(size="sum(greatest(length(text), 1))"))
    if weights is None:
        weighted = sizes.selectExpr(
            "*", f"pow(size, {number(1 / temperature)}) AS weight"
        )
    else:
        records = [
            {"named": source, "weight": weight} for source, weight in weights.items()
        ]
        weight_lookup = from_records(
            docs.sparkSession, records, {"named": "string", "weight": "double"}
        )
        weighted = sizes.join(
            F.broadcast(weight_lookup), F.expr("source <=> named"), "left"
        ).selectExpr("source", "size", "coalesce(weight, 0D) AS weight")
    weighted = materialize(weighted, "source-sizes")
    total_size, total_weight = weighted.selectExpr("sum(size)", "sum(weight)").first()
    share = safe_divide("weight", number(total_weight or 0))
    rate = f"{share} * {number(epochs * (total_size or 0))} / size"
    return weighted.selectExpr("source", "size", f"{share} AS share", f"{rate} AS rate")


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return each source's minimum copy count (`fewest`) and the Poisson CDF starting there.

    Probabilities are built from ratios of consecutive terms because exp(-rate) underflows.
    """
    tail_width = f"{_POISSON_TAIL_STDDEVS} * (sqrt(rate) + 1)"
    log_ratios = (
        "transform(sequence(fewest, most), k -> if(k = fewest, 0D, ln(rate / k)))"
    )
    prefix_sums = prefix_scan(
        f"transform({prefix_scan(log_ratios)}, log_mass -> exp(log_mass))"
    )
    cdf = let(
        "sums", prefix_sums, "transform(sums, part -> part / element_at(sums, -1))"
    )
    return (
        rates.filter("rate > 0")
        .selectExpr(
            "struct(source) AS origin",
            "rate",
            f"greatest(floor(rate - {tail_width}), 0) AS fewest",
            f"ceil(rate + {tail_width}) AS most",
        )
        .selectExpr("origin", "fewest", f"{cdf} AS cumulative")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` (doc_id, text, source) per `compute_sampling_rates` and shuffle the result.

    Returns all columns, plus a zero-based `copy_no` and the `shuffle_key` the result is sorted
    by; input columns with those names are replaced. Texts are never truncated. A null source is
    treated like any other source. Rows with the same id and text, including nulls, get the same
    copy count and shuffle keys. Empty input returns no rows.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs)
    cdf_tables = materialize(_build_poisson_cdf_tables(rates), "poisson-tables")
    new_columns = ("copy_no", "shuffle_key")
    passthrough = PassthroughColumns(docs, without=new_columns)
    keys = (
        F.struct("source").alias("origin"),
        row_key("doc_id", "text").alias("row_key"),
    )
    uniform = f"shiftrightunsigned(xxhash64({seed:d}L, row_key), 11) / {2**53}D"
    inverse_cdf = "fewest + size(filter(cumulative, share -> share <= draw))"
    chunk_start_expr = (
        f"explode(if(copies > 0, sequence(0, copies - 1, {_COPIES_PER_CHUNK}), NULL))"
    )
    chunks = (
        join_summary_lookup(
            docs.select(*keys, *passthrough.renamed()),
            cdf_tables,
            "origin",
            ["row_key"],
        )
        .withColumn("copies", F.expr(let("draw", uniform, inverse_cdf)))
        .withColumn("lot", F.expr(chunk_start_expr))
    )
    if not rates.filter(f"rate > {_COPIES_PER_CHUNK}").isEmpty():
        # Avoid skew: a tiny source with a large weight would otherwise be exploded in one task.
        chunks = chunks.repartition(
            get_parallelism(docs.sparkSession), "row_key", "lot"
        )
    copy_no_expr = (
        f"explode(sequence(lot, least(lot + {_COPIES_PER_CHUNK}, copies) - 1))"
    )
    return (
        chunks.withColumn("copy_no", F.expr(copy_no_expr))
        .withColumn("shuffle_key", F.expr(f"xxhash64(copy_no, {seed:d}L, row_key)"))
        .select(*passthrough.restored(), *new_columns)
        .orderBy("shuffle_key")
    )
