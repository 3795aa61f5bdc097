"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column and variable names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key doc row_key origin salt salts copies lot count node parent component_id bucket tile digest"
    " spans gaps data whole found hit c s i value word ids rare peers counts kept score host path"
    " vector space nodes n a.b"
).split()

_SYLLABLES = "ka lo mi ru te sa no vi de pu an er".split()


def words(num_words: int, seed: object, syllables: int = 3) -> list[str]:
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, syllables)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, syllables: int = 3) -> str:
    return " ".join(words(num_words, seed, syllables))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def find_connected_components(node_ids, edges) -> dict:
    """Map each node to the smallest ID in its connected component using label propagation."""
    component_ids = {node: node for node in node_ids}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
