"""Gradient-boosted trees that forecast daily series from calendar features only, one model per series.

Spark aggregates each series into (year, month, weekday) cells, at most 84 rows per year regardless of
the size of the sales tables, and distributes the series across the cluster. This makes it practical to train
a thousand trees for each of many series: MLlib would launch several cluster-wide jobs per tree.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from types import SimpleNamespace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandtide.functions.dates import WEEKDAY_NUMBERINGS
from demandtide.kernels.boosting import CELLS_PER_YEAR, fit_cells, init_base_model
from demandtide.models.settings import CALENDAR_TRAINER, FORECAST_SETTINGS, TreeSettings
from demandtide.operators.joins import null_safe_join
from demandtide.operators.metrics import to_scoring_schema
from demandtide.runtime import checkpointed, repartition_per_core

logger = logging.getLogger(__name__)

ENCODINGS = ("plain", "cyclical")

# A batch of this many series amortizes NumPy's call overhead and still fits in the CPU cache.
SERIES_BATCH_SIZE = 32

_FIT_SCHEMA = (
    "round_no int, is_best boolean, year_cuts array<double>, scores array<double>, "
    "gains array<struct<feature: string, gain: double>>"
)


@dataclass(frozen=True)
class Recipe:
    """Training configuration for a calendar model.

    The features are weekday (in ``numbering``), quarter, month and year. The ``cyclical`` encoding
    replaces weekday and month with their sine and cosine. ``patience`` only applies with validation data.
    """

    settings: TreeSettings = FORECAST_SETTINGS
    numbering: str = "sun1"
    encoding: str = "plain"
    patience: int = 50

    def __post_init__(self) -> None:
        CALENDAR_TRAINER.require(self.settings)
        if self.numbering not in WEEKDAY_NUMBERINGS:
            raise ValueError(
                f"weekday numbering {self.numbering!r} is none of {list(WEEKDAY_NUMBERINGS)}"
            )
        if self.encoding not in ENCODINGS:
            raise ValueError(f"encoding {self.encoding!r} is none of {list(ENCODINGS)}")
        if self.patience < 1:
            raise ValueError("patience must be at least 1")


@dataclass(frozen=True)
class CalendarModel:
    """Fitted models, with one row in ``fits`` for each series that had training data.

    A single-series model (empty ``by``) always has a row: without training data, it has zero trees.

    Trees on calendar features are constant within a cell and outside the training years. A model
    is therefore stored as one score per cell, and scoring any date is an array lookup.
    """

    by: tuple[str, ...]
    fits: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        config: Recipe | Mapping[tuple, Recipe] = Recipe(),
        by: Sequence[str] = (),
        validation: DataFrame | None = None,
        keep_history: bool = False,
    ) -> CalendarModel:
        """Train on ``quantity`` by ``order_date``. Pass a mapping as ``config`` to configure each series separately.

        With ``validation`` data, boosting stops early on the settings' ``eval_metric`` and keeps the
        best round. ``keep_history`` also keeps all other rounds, for :meth:`score_each_round`.
        """
        daily_df = train_df.select(
            *by, "order_date", "quantity", F.lit(False).alias("held_out")
        )
        if validation is not None:
            daily_df = daily_df.union(
                validation.select(*by, "order_date", "quantity", F.lit(True))
            )
        cell_cols = [
            F.year("order_date").alias("year"),
            F.expr(_slot_sql("order_date")).alias("slot"),
        ]
        series_df = (
            daily_df.where("order_date is not null and quantity is not null")
            # Absolute error can't be derived from sums, so validation rows are also grouped by quantity.
            .groupBy(
                *by,
                "held_out",
                *cell_cols,
                F.when(F.col("held_out"), F.col("quantity")),
            )
            .agg(
                F.count("*").alias("n_days"),
                F.sum("quantity").cast("double").alias("total"),
            )
            .groupBy(*by)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(year, slot, held_out, n_days, total))) as cells"
                )
            )
            .withColumn("has_training", F.array_contains("cells.held_out", False))
        )
        if by:
            series_df = repartition_per_core(series_df.where("has_training"), *by)
        schema = StructType(
            [
                *train_df.select(*by).schema.toNullable(),
                *StructType.fromDDL(_FIT_SCHEMA),
            ]
        )
        fit_series = _make_series_fitter(config, keep_history, to_arrow_schema(schema))
        return cls(tuple(by), checkpointed(series_df.mapInArrow(fit_series, schema)))

    def score(self, df: DataFrame, date_col: str = "order_date") -> DataFrame:
        """Add the ``prediction`` for each row's ``date_col``; null for a series without a model."""
        scored_df = self._with_fit(df).withColumn(
            "prediction", F.expr(f"get(scores, {cell_index_sql(date_col)})")
        )
        return scored_df.select(*df.columns, "prediction")

    def score_cases(self, daily_df: DataFrame) -> DataFrame:
        """Score daily totals and return the series key, ``case_id``, ``actual`` and ``prediction``."""
        return to_scoring_schema(
            self.score(daily_df.select(*self.by, "order_date", "quantity"))
        )

    def score_each_round(
        self, df: DataFrame, date_col: str = "order_date"
    ) -> DataFrame:
        """Return each row once per stored round, with ``round_no``, ``is_best`` and that round's ``prediction``."""
        scores = F.posexplode("scores").alias("cell", "prediction")
        cell_scores_df = self.fits.where("round_no > 0").select(
            *self.by, "round_no", "is_best", scores
        )
        indexed_df = self._with_fit(df).select(
            *df.columns, F.expr(cell_index_sql(date_col)).alias("cell")
        )
        return null_safe_join(
            cell_scores_df, indexed_df, [*self.by, "cell"], "inner"
        ).drop("cell")

    def of_series(self, *key: object) -> CalendarModel:
        """Extract one trained series as a single-series model that can score any rows with a date."""
        fits_df = self.fits
        for name, value in zip(self.by, key, strict=True):
            fits_df = fits_df.where(F.col(name).eqNullSafe(value)).drop(name)
        return CalendarModel((), fits_df)

    def best_rounds(self) -> DataFrame:
        """Return the number of trees, ``round_no``, in each series' model."""
        return self._best().select(*self.by, "round_no")

    def importance(self) -> DataFrame:
        """Return each ``feature``'s share of the total gain (squared error reduction) and its rank, ``position``.

        If there are no splits, all importances are 0. Ties are ranked alphabetically.
        """
        total_sql = "aggregate(gains.gain, 0D, (sum, gain) -> sum + gain) as total"
        ranked_sql = "posexplode(sort_array(transform(gains, one -> struct(-one.gain, one.feature, one.gain))))"
        importance_sql = "coalesce(try_divide(col.gain, total), 0D) as importance"
        features_df = self._best().selectExpr(*self.by, total_sql, ranked_sql)
        return features_df.selectExpr(
            *self.by, "col.feature", importance_sql, "pos + 1 as position"
        )

    def write(self, path: str) -> dict[str, Any]:
        self._best().write.parquet(f"{path}/fits")
        return {"by": self.by, "schema": self.fits.schema.jsonValue()}

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> CalendarModel:
        schema = StructType.fromJson(metadata["schema"])
        return cls(
            tuple(metadata["by"]), spark.read.schema(schema).parquet(f"{path}/fits")
        )

    def _best(self) -> DataFrame:
        return self.fits.where("is_best")

    def _with_fit(self, df: DataFrame) -> DataFrame:
        fit_cols = ("year_cuts", "scores")
        if self.by:
            return null_safe_join(
                df, self._best().select(*self.by, *fit_cols), self.by, "left"
            )
        # A single-series model is one row of a few hundred values, so inline them in the plan as literals.
        fit = self._best().first()
        if not fit.round_no:
            logger.warning(
                "the model had no training days, so it predicts its base score"
            )
        return df.withColumns({name: _array_literal(fit[name]) for name in fit_cols})


def cell_index_sql(date_col: str, year_cuts_col: str = "year_cuts") -> str:
    """Build SQL for a date's index into a fit's ``scores``. An unseen year maps to the nearest training year."""
    return f"size(filter({year_cuts_col}, cut -> cut <= year({date_col}))) * {CELLS_PER_YEAR} + {_slot_sql(date_col)}"


def _make_series_fitter(
    config: Recipe | Mapping[tuple, Recipe], keep_history: bool, schema: pa.Schema
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It captures only plain values, so executors needn't import the library."""

    def to_params(model_config: Recipe) -> SimpleNamespace:
        return SimpleNamespace(
            **asdict(model_config.settings),
            weekday_numbers=WEEKDAY_NUMBERINGS[model_config.numbering],
            encoding=model_config.encoding,
            patience=model_config.patience,
            keep_history=keep_history,
        )

    shared_params = to_params(config) if isinstance(config, Recipe) else None
    params_by_key = (
        {}
        if shared_params
        else {key: to_params(model_config) for key, model_config in config.items()}
    )
    chunk_size = SERIES_BATCH_SIZE if shared_params else 1

    def fit_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                keys = chunk.drop_columns(["cells", "has_training"]).to_pylist()
                params = shared_params or params_by_key[tuple(keys[0].values())]
                fits = (
                    fit_cells(chunk["cells"], params)
                    if chunk["has_training"][0].as_py()
                    else [[init_base_model(params)]]
                )
                rows = [
                    key | fit
                    for key, series_fits in zip(keys, fits, strict=True)
                    for fit in series_fits
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return fit_series


def _slot_sql(date_col: str) -> str:
    return f"(month({date_col}) - 1) * 7 + weekday({date_col})"


def _array_literal(values: Sequence[float]) -> Column:
    return F.expr(
        f"cast(array({', '.join(f'{value!r}D' for value in values)}) as array<double>)"
    )
