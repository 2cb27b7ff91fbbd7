"""Business labels for lifts, ratios, days, hours and game phases."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.numbers import at_least, at_most

SUNDAY, FRIDAY, SATURDAY = 1, 6, 7
PRE_EVENT = "Pre-event"
DURING_EVENT = "During-event"
POST_EVENT = "Post-event"
SNOW = "Snow"
RAIN = "Rain"
COLD = "Cold"
HOT = "Hot"
CLEAR = "Clear/Other"
WET_CONDITIONS = (SNOW, RAIN)

# Inclusive hour range for each part of the day. All other hours are late night.
DAY_PARTS = {"Morning": (5, 10), "Midday": (11, 15), "Evening": (16, 20)}

# Mean temperature thresholds in Fahrenheit for classifying a dry day as cold or hot.
COLD_BELOW_F, HOT_FROM_F = 32, 85


def first_matching_label(cases: Iterable[tuple[str, Column]], otherwise: str) -> Column:
    """Return the label of the first case whose condition is true."""
    case_expr = F
    for label, condition in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


@dataclass(frozen=True)
class ThresholdBands:
    """Bands around a normal range: lower bounds for those above, upper bounds for those below."""

    above: Mapping[str, float]
    below: Mapping[str, float]
    unknown: str = "Normal"

    def label(self, value: Column) -> Column:
        """Return the label of the most extreme band whose threshold ``value`` meets."""
        lower_bounds = sorted(self.above.items(), key=lambda band: -band[1])
        upper_bounds = sorted(self.below.items(), key=lambda band: band[1])
        return first_matching_label(
            [
                (self.unknown, value.isNull()),
                *(
                    (label, at_least(value, lower_bound))
                    for label, lower_bound in lower_bounds
                ),
                *(
                    (label, at_most(value, upper_bound))
                    for label, upper_bound in upper_bounds
                ),
            ],
            otherwise="Normal",
        )


# Thresholds in percent over the baseline.
WEATHER_LIFT_BANDS = ThresholdBands(
    above={"High Increase": 50, "Moderate Increase": 15},
    below={"Large Decrease": -30},
)
GAME_LIFT_BANDS = ThresholdBands(
    above={"Very High Increase": 100, "High Increase": 50, "Moderate Increase": 20},
    below={"Decrease": -30},
)

# Thresholds as multiples of the baseline. Every band above normal is a surge.
LIVE_RATIO_BANDS = ThresholdBands(
    above={"Critical": 2.0, "High": 1.5, "Elevated": 1.2},
    below={"Low": 0.5},
    unknown="No Baseline",
)
SURGE_BANDS = tuple(LIVE_RATIO_BANDS.above)


def day_type(day_of_week: Column) -> Column:
    """Classify a day of the week as ``Weekend`` or ``Weekday``."""
    return first_matching_label(
        [("Weekend", day_of_week.isin(SATURDAY, SUNDAY))], otherwise="Weekday"
    )


def time_of_day(hour: Column) -> Column:
    """Return the time-of-day label for an hour."""
    cases = (
        (name, hour.between(*hour_range)) for name, hour_range in DAY_PARTS.items()
    )
    return first_matching_label(cases, otherwise="Late Night")


def weather_condition(
    has_snow: Column, has_rain: Column, mean_fahrenheit: Column
) -> Column:
    """Classify a day's weather. Snow takes precedence, then rain, then temperature."""
    return first_matching_label(
        [
            (SNOW, has_snow),
            (RAIN, has_rain),
            (COLD, mean_fahrenheit < COLD_BELOW_F),
            (HOT, mean_fahrenheit >= HOT_FROM_F),
        ],
        otherwise=CLEAR,
    )


def event_phase(period_start: str, period_end: str) -> Column:
    """Classify a period as before, during or after the row's game. Any overlap counts as during."""
    return first_matching_label(
        [
            (PRE_EVENT, F.col(period_end) <= F.col("event_start_ts_local")),
            (POST_EVENT, F.col(period_start) >= F.col("estimated_event_end_ts_local")),
        ],
        otherwise=DURING_EVENT,
    )
