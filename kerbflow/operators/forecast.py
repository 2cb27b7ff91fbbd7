"""Zone-hour demand forecasting from calendar, weather and game features.

The data only contains hours with at least one trip, so the target is the distinct trip count minus
one. The model is a multiplicative Poisson model whose factors (`FACTOR_KEYS`) are fitted in
sequence, each to the residual of the previous ones. Each factor takes a single aggregation to fit
and remains a distributed table.

Duplicates are modelled separately, as the median daily ratio of rows to distinct trips. Real peaks
therefore count in full, while a trip duplicated thousands of times does not bias any factor.

Factors are shrunk towards 1 according to how many trips support them. Busy slots end up close to
their own history, and sparse ones close to the estimate for their zone, day and hour.

The forecast is the average of this model and the plain baseline. The two make different errors,
so their average is more robust, especially when the history is short (Bates and Granger, 1969).
"""

from dataclasses import dataclass, replace
from datetime import date
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.demand import SLOT_KEY, ZONE_HOUR_KEY
from kerbflow.session import checkpoint_dataframe, run_concurrently

# Maps each factor to its key columns.
FACTOR_KEYS = {
    "zone_factor": ["pickup_location_id"],
    "day_factor": ["pickup_month", "pickup_day_of_week"],
    "hour_factor": ["pickup_day_of_week", "pickup_hour"],
    "zone_hour_factor": ["pickup_location_id", "pickup_hour"],
    "weather_factor": ["weather"],
    "game_factor": ["game"],
    "slot_factor": list(SLOT_KEY),
}

_CALENDAR_FACTORS = ("zone_factor", "day_factor", "hour_factor", "zone_hour_factor")
_CONDITION_FACTORS = ("weather_factor", "game_factor")


@dataclass(frozen=True)
class ModelConfig:
    """Factor fitting order, and the weight in days of the no-effect prior on weather and games."""

    order: tuple[str, ...]
    prior_days: int


# Hyperparameter grid that `select_model_config` evaluates using only the training history.
CANDIDATE_CONFIGS = [
    ModelConfig((*first, *second, "slot_factor"), prior_days)
    for first, second in permutations((_CALENDAR_FACTORS, _CONDITION_FACTORS))
    for prior_days in (10, 1)
]

# About 10 MB at a few numeric columns per row. Larger factor tables use a shuffle join.
MAX_BROADCAST_ROWS = 200_000


def with_conditions(
    zone_hours: DataFrame, weather: DataFrame, buckets: DataFrame, catchment: DataFrame
) -> DataFrame:
    """Add ``weather`` (daily mode across stations) and ``game`` (catchment type and event phase)."""
    daily_weather = weather.groupBy(F.col("weather_date").alias("pickup_date")).agg(
        F.mode("weather_condition", deterministic=True).alias("weather")
    )
    game_hours = (
        buckets.join(catchment, "venue_name")
        .groupBy("bucket_date", "bucket_hour", "location_id")
        .agg(F.max(F.concat_ws(" ", "catchment_type", "event_phase")))
        .toDF(*ZONE_HOUR_KEY, "game")
    )
    return (
        zone_hours.join(daily_weather, "pickup_date", "left")
        .join(game_hours, list(ZONE_HOUR_KEY), "left")
        .fillna({"weather": "unknown", "game": "none"})
    )


@dataclass(frozen=True)
class DemandModel:
    """A fitted model: global demand levels and a lookup table per factor in `FACTOR_KEYS`."""

    mean_count: float | None
    mean_further_trips: float
    rows_per_trip: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, history: DataFrame, config: ModelConfig) -> "DemandModel":
        """Fit the model on the output of `with_conditions`, scanning it once per factor."""
        history = history.withColumn(
            "observed", (F.col("distinct_trip_count") - 1).cast("double")
        )
        mean_count, mean_further_trips, rows_per_trip, daily_trips = _estimate_levels(
            history
        )
        model = cls(mean_count, mean_further_trips or 0.0, rows_per_trip or 1.0, {})
        for name in config.order:
            # Condition priors are sized in days, not trips: one busy snow day is weak evidence.
            prior_trips = (
                config.prior_days * (daily_trips or 0)
                if name in _CONDITION_FACTORS
                else None
            )
            fitted = _fit_factor(
                model._with_expected(history), FACTOR_KEYS[name], name, prior_trips
            )
            model = replace(model, factors=model.factors | {name: fitted})
        return model

    def predict(self, zone_hours: DataFrame) -> DataFrame:
        """Add baseline and predicted trip counts to the output of `with_conditions`.

        The baseline is the slot mean, falling back to the global mean for unseen slots.
        """
        baseline = F.coalesce("slot_mean", F.lit(self.mean_count))
        prediction = (1 + F.col("expected")) * self.rows_per_trip
        return self._with_expected(zone_hours).select(
            *zone_hours.columns,
            baseline.alias("baseline_trip_count"),
            ((prediction + F.coalesce(baseline, prediction)) / 2).alias(
                "predicted_trip_count"
            ),
        )

    def _with_expected(self, zone_hours: DataFrame) -> DataFrame:
        """Add the expected distinct trip count minus one, using the factors fitted so far."""
        expected = F.lit(self.mean_further_trips)
        for name, factor in self.factors.items():
            zone_hours = zone_hours.join(factor, FACTOR_KEYS[name], "left")
            expected *= F.coalesce(name, F.lit(1.0))
        return zone_hours.withColumn("expected", expected)


def backtest(
    zone_hours: DataFrame, holdout_start: date, config: ModelConfig | None = None
) -> DataFrame:
    """Train on the `with_conditions` rows before ``holdout_start`` and forecast the rest.

    If ``config`` is omitted, it is selected using only the training rows.
    """
    zone_hours = checkpoint_dataframe(zone_hours)
    is_holdout = F.col("pickup_date") >= holdout_start
    history = zone_hours.filter(~is_holdout)
    model = DemandModel.fit(history, config or select_model_config(history))
    forecast = model.predict(zone_hours.filter(is_holdout))
    return forecast.select(
        *ZONE_HOUR_KEY, "trip_count", "baseline_trip_count", "predicted_trip_count"
    )


def select_model_config(history: DataFrame) -> ModelConfig:
    """Return the first of `CANDIDATE_CONFIGS` with the lowest RMSE, holding out every fourth day."""
    is_validation = F.pmod(F.unix_date("pickup_date"), F.lit(4)) == 0

    def compute_validation_rmse(config: ModelConfig) -> float:
        model = DemandModel.fit(history.filter(~is_validation), config)
        errors = compute_forecast_errors(
            model.predict(history.filter(is_validation))
        ).first()
        return round(errors.model_rmse or 0.0, 9)

    errors = run_concurrently(
        history.sparkSession, compute_validation_rmse, CANDIDATE_CONFIGS
    )
    return CANDIDATE_CONFIGS[errors.index(min(errors))]


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return a single row with the RMSE and MAE of the model and the baseline."""
    errors = {
        "model": F.col("predicted_trip_count") - F.col("trip_count"),
        "baseline": F.col("baseline_trip_count") - F.col("trip_count"),
    }
    return forecast.agg(
        F.count("*").alias("zone_hours"),
        *(
            F.sqrt(F.avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
        *(F.avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()),
    )


def _estimate_levels(history: DataFrame) -> tuple[float | None, ...]:
    """Estimate the global levels of `DemandModel` and the trip-weighted mean daily volume."""
    daily_totals = history.groupBy("pickup_date").agg(
        F.count("*").alias("hours"),
        F.sum("trip_count").alias("rows"),
        F.sum("observed").alias("observed"),
    )
    observed = F.col("observed")
    return daily_totals.agg(
        F.sum("rows") / F.sum("hours"),
        F.sum(observed) / F.sum("hours"),
        F.median(F.col("rows") / (F.col("hours") + observed)),
        F.try_divide(F.sum(observed**2), F.sum(observed)),
    ).first()


def _fit_factor(
    training_df: DataFrame, key_columns: list[str], name: str, prior_trips: float | None
) -> DataFrame:
    """Estimate the ratio of ``observed`` to ``expected`` trips, grouped by ``key_columns``.

    This is the posterior mean for Poisson counts with a gamma prior on the factor. The prior has
    the weight of ``prior_trips`` trips. Without that, its variance is estimated from the
    overdispersion in the data (empirical Bayes).
    """
    observed = F.col("observed")
    expected = F.col("expected")
    aggregations = [
        F.sum(observed).alias("observed"),
        F.sum(expected).alias("expected"),
    ]
    if name == "slot_factor":
        aggregations.append(F.avg("trip_count").alias("slot_mean"))
    totals = checkpoint_dataframe(training_df.groupBy(key_columns).agg(*aggregations))
    overdispersion = F.try_divide(
        F.sum((observed - expected) ** 2 - expected), F.sum(expected**2)
    )
    row_count, estimated_variance = totals.agg(
        F.count("*"), F.greatest(overdispersion, F.lit(0.0))
    ).first()
    prior_variance = 1 / prior_trips if prior_trips else estimated_variance
    factor = (1 + prior_variance * observed) / (1 + prior_variance * expected)
    factors = totals.withColumn(name, factor).drop("observed", "expected")
    return F.broadcast(factors) if row_count <= MAX_BROADCAST_ROWS else factors
