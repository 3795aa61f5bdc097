"""The purchase model: a standard scaler followed by a logistic regression."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from cartcast.errors import ModelError
from cartcast.functions.sql import number
from cartcast.functions.statistics import logistic_score
from cartcast.schemas import FEATURES

APPROVED = "Approved"
PENDING_APPROVAL = "PendingManualApproval"


@dataclass(frozen=True)
class FeatureWeight:
    """Scaling parameters and regression coefficient for one feature."""

    feature: str
    mean: float
    std: float
    coef: float


@dataclass(frozen=True)
class PurchaseModel:
    """The model's 16 parameters, inlined into SQL so that scoring needs no broadcast or join."""

    intercept: float
    features: tuple[FeatureWeight, ...]

    def __post_init__(self) -> None:
        names = [weight.feature for weight in self.features]
        if sorted(names) != sorted(FEATURES):
            raise ModelError(f"a model must name each of {FEATURES} once, not {names}")
        params = [
            self.intercept,
            *(p for w in self.features for p in (w.mean, w.std, w.coef)),
        ]
        if not all(map(math.isfinite, params)) or any(
            w.std <= 0 for w in self.features
        ):
            raise ModelError(
                "a model needs finite parameters and positive standard deviations"
            )

    def weight(self, feature: str) -> FeatureWeight:
        return next(weight for weight in self.features if weight.feature == feature)

    @property
    def score(self) -> str:
        """SQL expression that computes the purchase probability from the five feature columns."""
        terms = {
            w.feature: (number(w.mean), number(w.std), number(w.coef))
            for w in map(self.weight, FEATURES)
        }
        return logistic_score(number(self.intercept), terms)


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. `registered_at` is an ISO 8601 timestamp."""

    model_version: int
    release_tag: str
    approval_status: str
    registered_at: str
    model: PurchaseModel

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "ModelVersion":
        """Build a model version from a record with the `model_versions` schema."""
        try:
            weights = tuple(FeatureWeight(**weight) for weight in record["features"])
            return cls(
                record["model_version"],
                record["release_tag"],
                record["approval_status"],
                record["registered_at"],
                PurchaseModel(record["intercept"], weights),
            )
        except (KeyError, TypeError) as error:
            raise ModelError(f"the model is incomplete: {error}") from error

    def to_record(self) -> dict[str, Any]:
        record = asdict(self)
        model = record.pop("model")
        return {**record, **model}
