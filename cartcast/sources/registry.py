"""Read registered models from the `model_versions` table and save them as artifacts."""

import json
from collections.abc import Collection, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import ModelError
from cartcast.functions.sql import array, is_finite, struct, text
from cartcast.model import APPROVED, ModelVersion
from cartcast.schemas import FEATURES, MODEL_VERSIONS, to_ddl
from cartcast.sources.formats import from_records
from cartcast.sources.storage import Location

ARTIFACT_FILE = "model.json"
CARD_FILE = "model_card.json"

_CARD_METADATA = {
    "model_name": "purchase_propensity",
    "model_type": "logistic regression on standardised features",
    "output": "the probability of a purchase, used to rank products",
}
_FEATURE_DESCRIPTIONS = {
    "interactions": "how many events the user has on the product",
    "price": "the product's price in the catalog",
    "avg_rating": "the product's mean rating, 0 to 5",
    "popularity_score": "the product's overall popularity, 0 to 1",
    "user_affinity_match": "1 if the product is in the category the user engages with most, else 0",
}

_TO_JSON_EXPR = """to_json(struct(*), map(
    'timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSXXX'))"""

_IS_COMPLETE = f"""{" AND ".join(f"{name} IS NOT NULL" for name in MODEL_VERSIONS)}
    AND {is_finite("intercept")}
    AND sort_array(features.feature) = {array(map(text, sorted(FEATURES)))}
    AND forall(features, w -> w.std > 0 AND {is_finite("greatest(abs(w.mean), w.std, abs(w.coef))")}
                              AND w.mean IS NOT NULL AND w.coef IS NOT NULL)"""


def collect_model_versions(model_versions: DataFrame) -> list[ModelVersion]:
    """Collect all versions in ascending order. The table has one small row per training run."""
    records = [
        json.loads(row[0]) for row in model_versions.selectExpr(_TO_JSON_EXPR).collect()
    ]
    return sorted(map(ModelVersion.from_record, records), key=lambda v: v.model_version)


def served_model(model_versions: DataFrame, version: int | None = None) -> ModelVersion:
    """Return the model for scoring: `version` if given, otherwise the lowest (the baseline)."""
    if version is not None:
        model_versions = model_versions.filter(f"model_version = {version:d}")
    matches = collect_model_versions(model_versions.orderBy("model_version").limit(1))
    if not matches:
        raise ModelError(
            "no model is registered" + (f" as version {version}" if version else "")
        )
    return matches[0]


class ModelRegistry:
    """File-based registry with one artifact and one model card per immutable version.

    Later approvals and the served version are recorded in `decisions/` as small, sequentially
    numbered files. The latest file holds the current state.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def versions(self) -> list[int]:
        entries = self.folder.children("version-*")
        return sorted(int(entry.name.removeprefix("version-")) for entry in entries)

    def register(
        self, version: ModelVersion, metrics: Mapping[str, Any] | None = None
    ) -> None:
        """Save the scaler, weights and feature order, along with the model card."""
        features = [weight.feature for weight in version.model.features]
        card = {
            **_CARD_METADATA,
            "version": version.model_version,
            "release_tag": version.release_tag,
            "input_features": features,
            "feature_descriptions": _FEATURE_DESCRIPTIONS,
            "training_metrics": dict(metrics or {}),
        }
        with self._entry(version.model_version).publishing() as staging:
            (staging / ARTIFACT_FILE).write_json(version.to_record())
            (staging / CARD_FILE).write_json(card)

    def register_all(self, model_versions: DataFrame) -> None:
        """Save all unregistered versions from the table in a single Spark job."""
        card_expr = struct(
            **{name: text(value) for name, value in _CARD_METADATA.items()},
            version="model_version",
            release_tag="release_tag",
            input_features="features.feature",
            feature_descriptions=struct(
                **{n: text(d) for n, d in _FEATURE_DESCRIPTIONS.items()}
            ),
            training_metrics="named_struct()",
        )
        unpivot_expr = f"stack(2, {text(ARTIFACT_FILE)}, artifact, {text(CARD_FILE)}, card) AS (file, json)"
        staging = self.folder.staging_area()
        (
            model_versions.filter(~model_versions.model_version.isin(self.versions()))
            .selectExpr(
                "model_version",
                f"{_TO_JSON_EXPR} AS artifact",
                f"to_json({card_expr}) AS card",
            )
            .selectExpr("model_version", unpivot_expr)
            .write.partitionBy("model_version", "file")
            .text(staging.path)
        )
        for version_dir in staging.children():
            with self._entry(
                int(version_dir.name.partition("=")[2])
            ).publishing() as entry:
                entry.make_folder()
                for name in (ARTIFACT_FILE, CARD_FILE):
                    (version_dir / f"file={name}").children()[0].move_to(entry / name)

    def load(self, version: int) -> ModelVersion:
        """Load a version, raising if its artifact is missing or incomplete."""
        saved = ModelVersion.from_record(self._read(version, ARTIFACT_FILE))
        is_approved = version in self._decisions()["approved"]
        return replace(saved, approval_status=APPROVED) if is_approved else saved

    def card(self, version: int) -> dict[str, Any]:
        return self._read(version, CARD_FILE)

    def as_table(self) -> DataFrame:
        """Read all artifacts as a `model_versions` table; raise if any is missing or incomplete."""
        versions = self.versions()
        if not versions:
            return from_records(self.folder.spark, [], MODEL_VERSIONS)
        paths = [self._entry(version).path for version in versions]
        reader = self.folder.spark.read.schema(to_ddl(MODEL_VERSIONS))
        df = reader.json(paths, pathGlobFilter=ARTIFACT_FILE)
        if (
            df.selectExpr("count(*)", f"count_if({_IS_COMPLETE})").first()
            != (len(versions),) * 2
        ):
            raise ModelError(f"an artifact in {self.folder} is missing or incomplete")
        is_approved = df.model_version.isin(self._decisions()["approved"])
        status = F.when(is_approved, APPROVED).otherwise(df.approval_status)
        return df.withColumn("approval_status", status)

    def approve(self, versions: Collection[int]) -> None:
        """Approve the given versions. If any is unregistered, raise and approve none."""
        self._require_known(versions)
        self._decide(approved=sorted({*self._decisions()["approved"], *versions}))

    def serve(self, version: int) -> None:
        """Set the default model version for scoring."""
        self._require_known([version])
        self._decide(served=version)

    def served_version(self) -> int | None:
        return self._decisions()["served"]

    def _require_known(self, versions: Collection[int]) -> None:
        if unknown := sorted(set(versions) - set(self.versions())):
            raise ModelError(
                f"no model is registered as version {', '.join(map(str, unknown))}"
            )

    def _decisions(self) -> dict[str, Any]:
        latest = (self.folder / "decisions").children(last=1)
        return (
            latest[0].read_json()
            if latest
            else {"number": 0, "approved": [], "served": None}
        )

    def _decide(self, **updates: Any) -> None:
        state = self._decisions()
        if state | updates != state:
            revision = state["number"] + 1
            with (
                self.folder / "decisions" / f"{revision:09d}.json"
            ).publishing() as staging:
                staging.write_json(state | updates | {"number": revision})

    def _entry(self, version: int) -> Location:
        return self.folder / f"version-{version}"

    def _read(self, version: int, file_name: str) -> dict[str, Any]:
        file = self._entry(version) / file_name
        if not file.exists():
            raise ModelError(f"{file} is missing")
        try:
            return file.read_json()
        except ValueError as error:
            raise ModelError(f"{file} is damaged: {error}") from error
