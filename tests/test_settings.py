"""Tests for parsing and validating name/value model settings."""

import pytest

from demandtide.models.settings import (
    CALENDAR_TRAINER,
    CLASSIFICATION_TRAINER,
    FORECAST_SETTINGS,
    REGRESSION_TRAINER,
    SettingsError,
    TreeSettings,
    load_tree_settings,
)
from demandtide.sources.inputs import Inputs


def test_values_are_trimmed_cast_and_deduplicated():
    pairs = [
        ("num_round", " 25"),
        ("num_round", "25"),
        ("eta", ".4"),
        ("lambda", "0"),
        ("booster", "gbtree"),
    ]
    assert TreeSettings().updated(pairs) == TreeSettings(
        num_round=25, eta=0.4, l2_penalty=0.0
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [("NUM_ROUND", "5")],
        [("eta", "0.1"), ("eta", "0.2")],
        [("eta", "0,3")],
        [("eta", "1.5")],
        [("max_depth", "0")],
        [("booster", "dart")],
        [("alpha", "0.5")],
    ],
)
def test_invalid_settings_raise_or_fall_back_to_defaults(pairs, caplog):
    with pytest.raises(SettingsError):
        TreeSettings().updated(pairs)
    assert TreeSettings().updated(pairs, strict=False) == TreeSettings()
    assert pairs[0][0] in caplog.text


@pytest.mark.parametrize(
    "values", [{"num_round": 0}, {"max_depth": -1}, {"eta": 0}, {"eta": 1.1}]
)
def test_constructor_rejects_invalid_values(values):
    with pytest.raises(SettingsError):
        TreeSettings(**values)


def test_standard_settings_sets_load_in_strict_mode(spark, small_dir):
    settings_df = Inputs(spark, small_dir).read("model_settings")
    forecast_settings = load_tree_settings(settings_df, "forecast", strict=True)
    assert forecast_settings == TreeSettings(
        1000, 3, 0.01, base_score=0.5, eval_metric="mae"
    )
    assert load_tree_settings(settings_df, "classifier", strict=True) == TreeSettings(
        10, 6, 0.3
    )
    assert (
        load_tree_settings(settings_df, "no such set", FORECAST_SETTINGS)
        == FORECAST_SETTINGS
    )


@pytest.mark.parametrize(
    ("pair", "refusing"),
    [
        (("max_depth", "40"), [REGRESSION_TRAINER, CLASSIFICATION_TRAINER]),
        (("lambda", "50"), [REGRESSION_TRAINER, CLASSIFICATION_TRAINER]),
        (("lambda", "1"), []),
        (("subsample", "0.1"), [CALENDAR_TRAINER]),
        (("eval_metric", "mae"), [CLASSIFICATION_TRAINER]),
        (("objective", "multi:softprob"), [CALENDAR_TRAINER, REGRESSION_TRAINER]),
        (("objective", "reg:linear"), [CLASSIFICATION_TRAINER]),
    ],
)
def test_trainer_reports_unsupported_settings(pair, refusing, caplog):
    for trainer in (CALENDAR_TRAINER, REGRESSION_TRAINER, CLASSIFICATION_TRAINER):
        trainer.require(TreeSettings().updated([pair], strict=False, trainer=trainer))
        assert (trainer.name in caplog.text) == (trainer in refusing)
    for trainer in refusing:
        with pytest.raises(SettingsError):
            TreeSettings().updated([pair], trainer=trainer)
