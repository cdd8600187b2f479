"""Mean imputation and feature vector assembly for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def feature_columns(df: DataFrame, *exclude_cols: str | None) -> list[str]:
    """Return all column names except the excluded ones, such as the case ID and the target."""
    return [name for name in df.columns if name not in exclude_cols]


def feature_means(feature_cols: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions for a :class:`Preparation`, so they can share a scan with other aggregates."""
    return [
        F.expr(f"coalesce(avg({_finite_or_null_sql(name)}), 0D)")
        for name in feature_cols
    ]


@dataclass(frozen=True)
class Preparation:
    """Replaces null, NaN and infinite values with each feature's training mean."""

    means: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> Preparation:
        """Compute the means from the training data only. A feature with no finite values is imputed with 0."""
        return cls(
            dict(zip(feature_cols, train_df.agg(*feature_means(feature_cols)).first()))
        )

    def values(self) -> Column:
        """Return the imputed features as an array of doubles."""
        imputed = (
            f"coalesce({_finite_or_null_sql(name)}, double('{mean!r}'))"
            for name, mean in self.means.items()
        )
        return F.expr(f"array({', '.join(imputed)})")

    def vector(self) -> Column:
        """Return the imputed features as an MLlib vector."""
        return array_to_vector(self.values())

    def n_filled(self) -> Column:
        """Return the number of imputed features in each row."""
        return F.expr(
            " + ".join(
                f"int({_finite_or_null_sql(name)} is null)" for name in self.means
            )
        )

    def write(self, path: str) -> dict[str, Any]:
        return {"means": self.means}

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> Preparation:
        return cls(metadata["means"])


def _finite_or_null_sql(col_name: str) -> str:
    """Build SQL that returns the column's value if finite, otherwise null. Spark orders NaN above infinity."""
    return f"if(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), null)"
