"""Small-craft sailing rule and model features as column expressions.

An hour is unsuitable when any measurement breaches its limit or the weather
code is severe.  A value equal to its limit passes.  A missing (null or NaN)
measurement passes its test and a missing code is not severe.  Values are
compared raw, in the provider's units, without conversion.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather codes treated as severe for small craft: fog (45, 48), freezing
# drizzle and rain (56, 57, 66, 67), snow (71, 73, 75, 77), violent showers
# (82), snow showers (85, 86) and thunderstorms (95, 96, 99).
SEVERE_WEATHER_CODES = (45, 48, 56, 57, 66, 67, 71, 73, 75, 77, 82, 85, 86, 95, 96, 99)

# Model features, in model order.
FEATURES = (
    "wave_height", "wind_speed_10m", "wind_gusts_10m", "visibility",
    "precipitation", "temperature_2m", "weather_code", "is_day",
)


@dataclass(frozen=True)
class SuitabilityRule:
    """Limits of the sailing rule; defaults are the small-craft limits."""

    max_wave_height: float = 0.6
    max_wind_speed: float = 10.0
    max_wind_gusts: float = 15.0
    min_visibility: float = 5000.0
    max_precipitation: float = 0.1
    severe_codes: tuple[int, ...] = field(default=SEVERE_WEATHER_CODES)

    def as_metadata(self) -> dict:
        return {
            "max_wave_height": float(self.max_wave_height),
            "max_wind_speed": float(self.max_wind_speed),
            "max_wind_gusts": float(self.max_wind_gusts),
            "min_visibility": float(self.min_visibility),
            "max_precipitation": float(self.max_precipitation),
            "severe_codes": sorted(int(c) for c in self.severe_codes),
        }


DEFAULT_RULE = SuitabilityRule()


def present(c: Column) -> Column:
    """A measurement as a double with NaN turned into null."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def breaches(rule: SuitabilityRule = DEFAULT_RULE) -> Column:
    """True when any limit is breached; missing values never breach."""
    tests = [
        present(F.col("wave_height")) > F.lit(rule.max_wave_height),
        present(F.col("wind_speed_10m")) > F.lit(rule.max_wind_speed),
        present(F.col("wind_gusts_10m")) > F.lit(rule.max_wind_gusts),
        present(F.col("visibility")) < F.lit(rule.min_visibility),
        present(F.col("precipitation")) > F.lit(rule.max_precipitation),
        F.col("weather_code").isin(*[int(c) for c in rule.severe_codes]),
    ]
    out = F.lit(False)
    for t in tests:
        out = out | F.coalesce(t, F.lit(False))
    return out


def rule_suitable(rule: SuitabilityRule = DEFAULT_RULE) -> Column:
    """1 when the hour passes every test of the rule, else 0."""
    return F.when(breaches(rule), F.lit(0)).otherwise(F.lit(1))


def feature_vector(rule: SuitabilityRule = DEFAULT_RULE) -> Column:
    """The eight model features as ``array<double>`` with no null or NaN.

    A missing visibility becomes twice its limit and any other missing value
    0.0, both of which pass the rule.  ``is_day`` is 1.0 only for ``day``.
    """
    fills = {"visibility": 2.0 * rule.min_visibility}
    items = []
    for name in FEATURES:
        if name == "is_day":
            items.append(F.when(F.col("day_or_night") == "day", F.lit(1.0)).otherwise(F.lit(0.0)))
        else:
            items.append(F.coalesce(present(F.col(name)), F.lit(float(fills.get(name, 0.0)))))
    return F.array(*items)
