"""Seasonality curves for expected demand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandtide.functions.dates import CYCLE_DAYS
from demandtide.functions.numeric import angle

# Demand increases linearly from January to June and decreases from July to December.
WINTER_SCALE, SUMMER_SCALE = 1.0, 1.3

# Amplitude of the weekly sinusoid.
WEEKDAY_AMPLITUDE = 0.3

# Parameters of the two-harmonic level: intercept, yearly amplitude, half-yearly amplitude and
# half-yearly phase in radians.
HARMONIC_LEVEL = 3.0
HARMONIC_YEARLY = 4.0
HARMONIC_HALF_YEARLY = 3.0
HARMONIC_PHASE = 182.5


def year_angle(day_index: Column) -> Column:
    """Convert a day index to its angle in the yearly cycle, in radians."""
    return angle(day_index, CYCLE_DAYS)


def month_scale(month: Column) -> Column:
    """Return the monthly demand multiplier: 1 in January and December, 1.3 in June and July."""
    months_from_winter = F.least(month - 1, 12 - month)
    return months_from_winter * ((SUMMER_SCALE - WINTER_SCALE) / 5) + WINTER_SCALE


def weekday_scale(
    days_from_monday: Column, amplitude: float = WEEKDAY_AMPLITUDE
) -> Column:
    """Return the day-of-week demand multiplier, lowest on Wednesday and highest on Saturday."""
    return (1 - F.sin(angle(days_from_monday, 7))) * amplitude + 1


def two_harmonic_level(day_index: Column) -> Column:
    """Return a base level with yearly and half-yearly harmonics, as an alternative to a constant level."""
    theta = year_angle(day_index)
    yearly = F.sin(theta) * HARMONIC_YEARLY
    half_yearly = F.sin(theta * 2 + HARMONIC_PHASE) * HARMONIC_HALF_YEARLY
    return yearly + half_yearly + HARMONIC_LEVEL
