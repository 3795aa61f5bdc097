"""Completeness checks for a scoring run, with expected coverage derived only from its inputs."""

from pyspark.sql import DataFrame

from cartcast.errors import InvalidDataError, PublishError
from cartcast.functions.sql import columns, struct
from cartcast.operators.catalog import Catalog
from cartcast.sources.scratch import materialize_with_metrics


def _id_set_checksum(id_col: str) -> str:
    """Return a SQL aggregate that checksums a set of ids by row count and XOR of their hashes."""
    return struct(n="count(*)", digest=f"bit_xor(xxhash64({id_col}))")


class FullGrid:
    """The expected cross product of users in `pairs` and valid products. Raises if it is empty."""

    def __init__(self, pairs: DataFrame, catalog: Catalog) -> None:
        self.catalog = catalog
        users = pairs.select("user_id").distinct()
        self.users, metrics = materialize_with_metrics(
            users, census=_id_set_checksum("user_id")
        )
        self._users = metrics["census"]
        self._products = catalog.valid.selectExpr(
            _id_set_checksum("product_id")
        ).first()[0]
        if not self._users.n * self._products.n:
            raise InvalidDataError(
                "there is no user with usable events, or no valid product"
            )

    @property
    def id_count(self) -> int:
        """The number of users plus the number of products."""
        return self._users.n + self._products.n

    def require_covered(self, predictions: DataFrame) -> int:
        """Raise unless `predictions` covers exactly the expected user-product pairs.

        Returns the number of predictions, which the check has already counted.
        """
        is_complete = f"products.n = {self._products.n} AND products.digest = {self._products.digest}L"
        actual = (
            predictions.groupBy("user_id")
            .agg(*columns(products=_id_set_checksum("product_id")))
            .agg(
                *columns(
                    users=_id_set_checksum("user_id"), whole=f"count_if({is_complete})"
                )
            )
            .first()
        )
        if actual.users != self._users or actual.whole != self._users.n:
            raise PublishError(
                f"predictions do not cover {self._users.n} users times {self._products.n} products:"
                f" they have {actual.users.n} users, {actual.whole} of them with all products"
            )
        return actual.whole * self._products.n
