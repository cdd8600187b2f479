"""SQL UDFs that score dates with a saved calendar model, looked up by name.

    select order_date, models.predict('sales', order_date) from days
    select store_id, models.predict_series('stores', string(store_id), order_date) from store_days

The functions read the ``calendar_models`` table at query time, so a view that calls them picks up a retrained
model without being redefined. They are pure SQL and don't start a Python worker or train anything.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from demandtide.models.calendar_trees import CalendarModel, cell_index_sql
from demandtide.sources.database import Database
from demandtide.sources.model_store import ModelStore

MODELS_TABLE = "calendar_models"
_SCHEMA = "is_lone boolean, series string, year_cuts array<double>, scores array<double>, model_name string"
_FIT_SCHEMA = "struct<year_cuts: array<double>, scores: array<double>>"


class SqlModels:
    """Exposes calendar models from a model store through two SQL scoring functions registered in a database.

    ``predict(model, day)`` takes a single-series model. ``predict_series(model, series, day)`` takes a multi-series
    model and the series key as a string (a JSON object for composite keys). A null date or a series without a model
    returns null. The query fails if no model of the matching kind is published under the name.
    """

    def __init__(self, store: ModelStore, database: Database) -> None:
        self._store, self._database = store, database
        database.declare(MODELS_TABLE, _SCHEMA, ["model_name"])
        table = database.qualified(MODELS_TABLE)
        score_udf = database.qualified("score_calendar_fit")
        error_sql = "raise_error(concat('no such model is published as ', coalesce(model, 'null')))"
        lookup_sql = f"get(fit.scores, {cell_index_sql('day', 'fit.year_cuts')})"
        database.define_function(
            "score_calendar_fit", f"fit {_FIT_SCHEMA}, day date", "double", lookup_sql
        )

        # Single-series models (about 3 KB each) are read once per query, so the scored rows aren't shuffled.
        map_entry_sql = "struct(model_name, struct(year_cuts, scores))"
        fit_map_sql = f"(select map_from_entries(collect_list({map_entry_sql})) from {table} where is_lone)"
        body = f"if({fit_map_sql}[model] is null, {error_sql}, {score_udf}({fit_map_sql}[model], day))"
        database.define_function("predict", "model string, day date", "double", body)

        is_published_sql = f"array_contains((select collect_set(model_name) from {table} where not is_lone), model)"
        fit_sql = f"(select max(struct(year_cuts, scores)) from {table} where model_name = model and series <=> series_key)"
        body = f"if({is_published_sql}, {score_udf}({fit_sql}, day), {error_sql})"
        database.define_function(
            "predict_series",
            "model string, series_key string, day date",
            "double",
            body,
        )

    def save(self, name: str, model: CalendarModel) -> None:
        """Save a model to the store and publish it, overwriting any existing model with the same name."""
        self._store.save(name, model)
        self.publish(name)

    def publish(self, name: str) -> None:
        """Publish the model currently stored under ``name`` for SQL scoring. Raise ``LookupError`` if there is none."""
        model = self._store.load(name, CalendarModel)
        series_key = (
            F.to_json(F.struct(*model.by))
            if len(model.by) != 1
            else F.col(*model.by).cast("string")
        )
        fits_df = model.fits.withColumns(
            {"is_lone": F.lit(not model.by), "series": series_key}
        )
        self._database.refresh(MODELS_TABLE, fits_df, model_name=name)

    def drop(self, name: str) -> None:
        """Unpublish a model and delete it from the store. This is a no-op if the model doesn't exist."""
        self._database.drop_partition(MODELS_TABLE, model_name=name)
        self._store.drop(name)

    def names(self) -> list[str]:
        """Return the sorted names of the published models."""
        return sorted(
            row[0]
            for row in self._database.read(MODELS_TABLE)
            .select("model_name")
            .distinct()
            .collect()
        )
