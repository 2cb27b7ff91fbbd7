"""Per-borough least-squares regression of demand lift on rain, snow and temperature.

The fit needs only means and covariances, which are partially aggregated before the shuffle.
All boroughs are fitted in a single pass, without moving a borough's rows into one task.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_COLUMN = "demand_lift_pct"
SLOPE_COLUMNS = {
    "precipitation_inches": "precipitation_slope",
    "snowfall_inches": "snowfall_slope",
    "temp_avg_f": "temperature_slope",
}

# Predictors are treated as collinear if their correlation matrix's determinant is below this.
COLLINEARITY_TOLERANCE = 1e-11


def fit_weather_regression(impact: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress demand lift on daily weather per borough, weighting all zone-hours equally.

    Coefficients are null if there are fewer than ``min_days`` distinct dates or the fit has no
    unique solution, for example when snowfall is always zero.
    """
    predictors = list(SLOPE_COLUMNS)
    variables = [*predictors, TARGET_COLUMN]
    moments = (
        impact.filter(F.col("temp_avg_f").isNotNull())
        .groupBy("pickup_borough")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("pickup_date").alias("day_count"),
            reduce(and_, (F.min(x) < F.max(x) for x in predictors)).alias("all_vary"),
            *(F.avg(x).alias(f"mean_{x}") for x in variables),
            *(
                F.covar_pop(x, y).alias(_covariance_name(x, y))
                for x, y in combinations_with_replacement(variables, 2)
            ),
        )
    )

    def build_covariance_matrix(columns: Sequence[str]) -> list[list[Column]]:
        return [[F.col(_covariance_name(x, y)) for y in columns] for x in predictors]

    determinant = _determinant(build_covariance_matrix(predictors))
    variance_product = reduce(mul, (F.col(_covariance_name(x, x)) for x in predictors))
    is_solvable = (
        (F.col("day_count") >= min_days)
        & F.col("all_vary")
        & (determinant > COLLINEARITY_TOLERANCE * variance_product)
    )

    def compute_slope(predictor: str) -> Column:
        """Solve the normal equations for one predictor's slope using Cramer's rule."""
        numerator_cols = [TARGET_COLUMN if x == predictor else x for x in predictors]
        return F.when(
            is_solvable,
            F.try_divide(
                _determinant(build_covariance_matrix(numerator_cols)), determinant
            ),
        )

    mean_effect = sum(
        F.col(name) * F.col(f"mean_{x}") for x, name in SLOPE_COLUMNS.items()
    )
    return moments.withColumns(
        {name: compute_slope(x) for x, name in SLOPE_COLUMNS.items()}
    ).select(
        "pickup_borough",
        "row_count",
        "day_count",
        (F.col(f"mean_{TARGET_COLUMN}") - mean_effect).alias("intercept"),
        *SLOPE_COLUMNS.values(),
    )


def _covariance_name(x: str, y: str) -> str:
    return "cov_" + "_".join(sorted((x, y)))


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
