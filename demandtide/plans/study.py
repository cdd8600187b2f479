"""End-to-end seasonal study pipeline, from history generation to forecast evaluation."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED
from demandtide.models.calendar_trees import CalendarModel, Recipe
from demandtide.models.settings import FORECAST_SETTINGS, TreeSettings
from demandtide.operators.demand import DemandShape, build_date_spine, build_order_plan
from demandtide.operators.features import DEFAULT_CUTOFF, time_split
from demandtide.operators.metrics import accuracy, summarize_target
from demandtide.operators.sales import weighted_daily_totals
from demandtide.operators.weekday import weekday_report
from demandtide.plans.history import FIRST_YEAR, LAST_YEAR, START_ID, write_history
from demandtide.plans.reports import publish_report
from demandtide.runtime import run_concurrently, create_small_df
from demandtide.sources import csv_files
from demandtide.sources.inputs import Inputs
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_NAME = "seasonal_study"
RESULT_SCHEMA = (
    "n_train bigint, n_test bigint, n_report_months bigint, train_mean double, train_stddev double, "
    "mae double, rmse double, r2 double, regr_r2 double"
)


def seasonal_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    cutoff: date = DEFAULT_CUTOFF,
    seed: int = DEFAULT_SEED,
    settings: TreeSettings = FORECAST_SETTINGS,
    shape: DemandShape = DemandShape(),
) -> DataFrame:
    """Run history generation, aggregation, reporting, forecasting and export, and return a one-row summary.

    A rerun with the same ``output_dir`` and arguments resumes after the last completed stage.
    If the arguments or the client, agent or product keys have changed, all stages run again.
    """
    years = range(first_year, last_year + 1)
    fingerprints = _compute_key_fingerprints(Inputs(spark, data_dir))
    parameters = StudyParameters(
        str(data_dir), fingerprints, years, cutoff, seed, settings, shape
    )
    study = Study(Warehouse(spark, output_dir), parameters)
    study.run([study.generate, study.roll_up, study.report_and_train, study.export])
    return study.results()


@dataclass(frozen=True)
class StudyParameters:
    """All inputs that determine the stage outputs."""

    data_dir: str
    key_fingerprints: list[tuple]
    years: range
    cutoff: date
    seed: int
    settings: TreeSettings
    shape: DemandShape


@dataclass(frozen=True)
class Study:
    """A resumable study pipeline. Each stage reads stored upstream outputs and overwrites its own."""

    warehouse: Warehouse
    parameters: StudyParameters

    def run(self, stages: list[Callable[[], None]]) -> None:
        """Run the stages not yet completed with these parameters, saving progress after each one."""
        files = self.warehouse.files
        path = self.warehouse.path("study_progress.json")
        progress = files.read_record(path)
        if progress.get("parameters") != repr(self.parameters):
            progress = {"parameters": repr(self.parameters), "finished": []}
            files.write_text(path, json.dumps(progress))
        for stage in stages:
            if stage.__name__ not in progress["finished"]:
                logger.info("running stage %s", stage.__name__)
                stage()
                progress["finished"].append(stage.__name__)
                files.write_text(path, json.dumps(progress))

    def generate(self) -> None:
        spark = self.warehouse.spark
        params = self.parameters
        plan = build_order_plan(
            build_date_spine(spark, params.years), params.seed, params.shape
        )
        write_history(
            Inputs(spark, params.data_dir), self.warehouse, plan, START_ID, params.seed
        )

    def roll_up(self) -> None:
        history = Inputs(self.warehouse.spark, self.warehouse.root).sales()
        self.warehouse.table("daily_sales").replace(weighted_daily_totals(*history))

    def report_and_train(self) -> None:
        train, _ = time_split(self._daily(), self.parameters.cutoff)
        store = ModelStore(self.warehouse)
        config = Recipe(self.parameters.settings)
        run_concurrently(
            self.warehouse.spark,
            lambda: publish_report(self.warehouse, weekday_report(self._daily())),
            lambda: store.save(MODEL_NAME, CalendarModel.fit(train, config)),
        )

    def export(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: csv_files.export_daily(self.warehouse, self._daily()),
            lambda: csv_files.export_report(self.warehouse, self._report()),
            lambda: csv_files.export_predictions(self.warehouse, self._scored),
        )

    def results(self) -> DataFrame:
        """Return output row counts, the training target's mean and standard deviation, and the test metrics."""
        spark = self.warehouse.spark
        train, _ = time_split(self._daily(), self.parameters.cutoff)
        target, n_months, test_metrics = run_concurrently(
            spark,
            lambda: summarize_target(train).first(),
            lambda: self._report().count(),
            lambda: accuracy(self._scored).first(),
        )
        counts = (target.n_days, test_metrics.n, n_months)
        target_stats = (target.mean_quantity, target.stddev_quantity)
        scores = (
            test_metrics.mae,
            test_metrics.rmse,
            test_metrics.r2,
            test_metrics.regr_r2,
        )
        return create_small_df(
            spark, [(*counts, *target_stats, *scores)], RESULT_SCHEMA
        )

    def _daily(self) -> DataFrame:
        return self.warehouse.table("daily_sales").read()

    def _report(self) -> DataFrame:
        return self.warehouse.table("weekday_report").read()

    @cached_property
    def _scored(self) -> DataFrame:
        _, test = time_split(self._daily(), self.parameters.cutoff)
        return (
            ModelStore(self.warehouse).load(MODEL_NAME, CalendarModel).score_cases(test)
        )


def _compute_key_fingerprints(inputs: Inputs) -> list[tuple]:
    """Return the key count and checksum of each dimension table that the generator samples from."""
    key_hashes = (
        inputs.read(table).select(
            F.lit(table).alias("table"), F.xxhash64(key).alias("hash")
        )
        for table, key in (
            ("shop_clients", "client_id"),
            ("sales_agents", "agent_id"),
            ("products", "product_id"),
        )
    )
    fingerprints = (
        reduce(DataFrame.union, key_hashes)
        .groupBy("table")
        .agg(F.count("*"), F.bit_xor("hash"))
    )
    return sorted(map(tuple, fingerprints.collect()))
