"""Training settings, stored as name/value rows and parsed into typed hyperparameters."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.text import matches

logger = logging.getLogger(__name__)

MAX_NAME_LENGTH, MAX_VALUE_LENGTH = 30, 4000

_POSITIVE_INT_PATTERN = "(?=0*[1-9])[0-9]{1,9}"
_FRACTION_PATTERN = "0*[.]0*[1-9][0-9]*|0*1([.]0*)?"
_NUMBER_PATTERN = "[0-9]{1,18}([.][0-9]*)?|[.][0-9]+"

# Settings that affect the model, as name -> (TreeSettings field, type, regex for valid values).
TUNABLE_SETTINGS = {
    "num_round": ("num_round", int, _POSITIVE_INT_PATTERN),
    "max_depth": ("max_depth", int, _POSITIVE_INT_PATTERN),
    "eta": ("eta", float, _FRACTION_PATTERN),
    "base_score": ("base_score", float, f"-?({_NUMBER_PATTERN})"),
    "eval_metric": ("eval_metric", str, "mae|rmse"),
    "subsample": ("subsample", float, _FRACTION_PATTERN),
    "min_child_weight": ("min_child_weight", float, _NUMBER_PATTERN),
    "gamma": ("gamma", float, _NUMBER_PATTERN),
    "lambda": ("l2_penalty", float, _NUMBER_PATTERN),
}

# Settings that are accepted only when their value matches the trainers' built-in behaviour.
FIXED_SETTINGS = {
    "ALGO_NAME": "ALGO_[A-Z_]*BOOST[A-Z_]*",
    "PREP_AUTO": "ON",
    "booster": "gbtree",
    "objective": "reg:squarederror|reg:linear|multi:softprob",
    "alpha": "0",
    "max_delta_step": "0",
    "max_leaves": "0",
    "num_parallel_tree": "1",
    "scale_pos_weight": "1",
    "tree_method": "auto",
}

KNOWN_SETTINGS = (*TUNABLE_SETTINGS, *FIXED_SETTINGS)


class SettingsError(ValueError):
    """Raised when a setting has an unknown name, conflicting values, or an invalid or unsupported value."""


@dataclass(frozen=True)
class TrainerCapabilities:
    """A trainer's supported ``objective``, maximum tree depth (``deepest``) and unsupported settings (``lacking``)."""

    name: str
    objective: str
    lacking: tuple[str, ...]
    deepest: float = math.inf

    def honours(self, name: str, value: object) -> bool:
        """Return whether a known setting's typed value is supported. Those in ``lacking`` must equal their default."""
        if name in self.lacking:
            return value == getattr(TreeSettings(), TUNABLE_SETTINGS[name][0])
        if name == "objective":
            return bool(re.fullmatch(self.objective, value))
        return name != "max_depth" or value <= self.deepest

    def require(self, settings: TreeSettings) -> None:
        """Raise :class:`SettingsError` for unsupported ``settings`` so that they aren't silently ignored."""
        for name, (field, _, _) in TUNABLE_SETTINGS.items():
            if not self.honours(name, getattr(settings, field)):
                raise SettingsError(
                    f"{self.name} can't honour {name!r} = {getattr(settings, field)}"
                )


CALENDAR_TRAINER = TrainerCapabilities("a calendar model", "reg:.*", ("subsample",))
REGRESSION_TRAINER = TrainerCapabilities(
    "MLlib's regressor", "reg:.*", ("lambda", "base_score"), deepest=30
)
CLASSIFICATION_TRAINER = TrainerCapabilities(
    "MLlib's classifier",
    "multi:.*",
    ("lambda", "base_score", "eval_metric"),
    deepest=30,
)


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters: ``num_round`` trees of ``max_depth``, with learning rate ``eta``.

    ``base_score`` is the training mean if None, and ``eval_metric`` is the early stopping metric on
    validation data. Not every trainer supports every parameter; see :class:`TrainerCapabilities`.
    """

    num_round: int = 10
    max_depth: int = 6
    eta: float = 0.3
    base_score: float | None = None
    eval_metric: str = "rmse"
    subsample: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    l2_penalty: float = 1.0

    def __post_init__(self) -> None:
        if self.num_round < 1 or self.max_depth < 1 or not 0 < self.eta <= 1:
            raise SettingsError(
                f"num_round and max_depth must be at least 1, and eta in (0, 1]: {self}"
            )

    def updated(
        self,
        pairs: Iterable[tuple[str, str]],
        strict: bool = True,
        trainer: TrainerCapabilities = CALENDAR_TRAINER,
    ) -> TreeSettings:
        """Return a copy of these settings with the name/value ``pairs`` applied as overrides.

        Pairs that are invalid for ``trainer`` raise :class:`SettingsError`, or are logged and skipped if not ``strict``.
        """
        pairs, overrides = list(pairs), {}
        errors = find_invalid_settings(pairs, trainer)
        for error in errors.values():
            if strict:
                raise SettingsError(error)
            logger.warning("%s; keeping the default", error)
        for name, value in pairs:
            if name in TUNABLE_SETTINGS and name not in errors:
                field, convert, _ = TUNABLE_SETTINGS[name]
                overrides[field] = convert(value.strip(" "))
        return replace(self, **overrides)


# Presets for the standard daily forecast, and a cheaper fit for jobs that train many models.
FORECAST_SETTINGS = TreeSettings(num_round=1000, max_depth=3, eta=0.01, base_score=0.5)
QUICK_SETTINGS = TreeSettings(num_round=100, max_depth=3, eta=0.05)


def load_tree_settings(
    settings_df: DataFrame,
    set_name: str,
    defaults: TreeSettings = TreeSettings(),
    strict: bool = False,
    trainer: TrainerCapabilities = CALENDAR_TRAINER,
) -> TreeSettings:
    """Load a named set from a settings table, using ``defaults`` for values missing or invalid for ``trainer``."""
    pairs = collect_setting_pairs(
        settings_df.filter(F.col("set_name") == set_name)
    ).get(set_name, [])
    return defaults.updated(pairs, strict, trainer)


def collect_setting_pairs(settings_df: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Collect the name/value pairs of each set to the driver.

    Each set is first aggregated to one row per known name, plus one row for all unknown names.
    """
    name_col = F.col("setting_name")
    value_col = F.trim("setting_value")
    grouped = settings_df.groupBy(
        "set_name", F.when(name_col.isin(*KNOWN_SETTINGS), name_col)
    )
    pairs_by_set: dict[str, list[tuple[str, str]]] = {}
    for set_name, _, name, *values in grouped.agg(
        F.min(name_col), F.min(value_col), F.max(value_col)
    ).collect():
        pairs_by_set.setdefault(set_name, []).extend((name, value) for value in values)
    return pairs_by_set


def find_invalid_settings(
    pairs: Iterable[tuple[str, str]], trainer: TrainerCapabilities
) -> dict[str, str]:
    """Return an error message, keyed by name, for each setting in ``pairs`` that is invalid for ``trainer``."""
    values_by_name: dict[str, set[str]] = {}
    for name, value in pairs:
        values_by_name.setdefault(name, set()).add(value.strip(" "))
    return {
        name: error
        for name, values in values_by_name.items()
        if (error := _get_setting_error(name, values, trainer))
    }


def validate_settings(
    settings_df: DataFrame, defaults: TreeSettings = TreeSettings()
) -> DataFrame:
    """Validate each set and return its ``problem`` or, if valid, its typed ``num_round``, ``max_depth`` and ``eta``.

    ``problem`` is the first error code that applies: ``unknown_name``, ``conflict`` (multiple values for one name)
    or ``bad_value`` (checked only for those three settings).
    """
    core_types = {"num_round": "int", "max_depth": "int", "eta": "double"}
    name_col = F.col("setting_name")
    value_col = F.trim("setting_value")
    is_invalid = F.coalesce(
        *(
            F.when(name_col == key, ~matches(F.col("value"), TUNABLE_SETTINGS[key][2]))
            for key in core_types
        )
    )
    error_code = (
        F.when(F.bool_or(~name_col.isin(*KNOWN_SETTINGS)), "unknown_name")
        .when(F.bool_or("conflict"), "conflict")
        .when(F.bool_or(is_invalid), "bad_value")
    )

    def parse_setting(key: str) -> Column:
        parsed_value = F.max(
            F.when(name_col == key, F.col("value").try_cast(core_types[key]))
        )
        return F.when(
            error_code.isNull(), F.coalesce(parsed_value, F.lit(getattr(defaults, key)))
        ).alias(key)

    return (
        settings_df.groupBy("set_name", "setting_name")
        .agg(
            F.min(value_col).alias("value"),
            (F.min(value_col) != F.max(value_col)).alias("conflict"),
        )
        .groupBy("set_name")
        .agg(error_code.alias("problem"), *map(parse_setting, core_types))
    )


def _get_setting_error(
    name: str, values: set[str], trainer: TrainerCapabilities
) -> str | None:
    if name not in KNOWN_SETTINGS:
        return f"unknown setting {name!r}"
    if len(values) > 1:
        return f"setting {name!r} has conflicting values {sorted(values)}"
    (value,) = values
    if not re.fullmatch(FIXED_SETTINGS.get(name) or TUNABLE_SETTINGS[name][2], value):
        return f"setting {name!r} can't be {value!r}"
    if not trainer.honours(
        name, TUNABLE_SETTINGS[name][1](value) if name in TUNABLE_SETTINGS else value
    ):
        return f"{trainer.name} can't honour {name!r} = {value}"
    return None
