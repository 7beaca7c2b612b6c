"""Least-squares regressions per series and per ticker, computed from aggregated moments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.functions.statistics import has_variation
from riskvane.operators.signals import series_window
from riskvane.rules import DEFAULT_RULES, Rules

# Regressors are treated as collinear if the determinant of their correlation matrix is below this value.
_SINGULARITY_TOLERANCE = 1e-12
_BETA_COLUMNS = ("unemployment_beta", "inflation_beta", "spread_beta")


def series_forecasts(
    means: DataFrame, horizons: int = 3, min_pairs: int = 24
) -> DataFrame:
    """Fit an AR(1) model per series on consecutive calendar months, and forecast from its last value."""
    window = series_window()
    value = F.col("current_value")
    is_consecutive = F.add_months(F.lag("month").over(window), 1) == F.col("month")
    # Subtract the series' first value for numerical stability on nearly constant series.
    x = F.col("previous") - F.col("origin")
    y = value - F.col("origin")
    fits = (
        means.withColumns(
            {
                "previous": F.when(is_consecutive, F.lag(value).over(window)),
                "origin": F.first(value).over(window),
            }
        )
        .groupBy("indicator_id")
        .agg(
            (F.regr_intercept(y, x) + F.max("origin") * (1 - F.regr_slope(y, x))).alias(
                "intercept"
            ),
            F.regr_slope(y, x).alias("slope"),
            F.count("previous").alias("pair_count"),
            has_variation("previous").alias("varies"),
            F.max("month").alias("last_month"),
            F.max_by(value, "month").alias("last_value"),
        )
        .filter(F.col("varies") & (F.col("pair_count") >= min_pairs))
    )
    return fits.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons)))
    ).selectExpr(
        "indicator_id",
        "horizon",
        "add_months(last_month, horizon) AS month",
        "aggregate(sequence(1, horizon), last_value, (value, step) -> intercept + slope * value) AS forecast",
        "intercept",
        "slope",
        "pair_count",
    )


def _get_headline_changes(history: DataFrame, rules: Rules) -> DataFrame:
    """Pivot the headline series' monthly changes into `x0`, `x1` and `x2`, keeping months that have all three."""
    headline_ids = [
        rules.unemployment_id,
        rules.consumer_prices_id,
        rules.credit_spread_id,
    ]
    changes = [
        F.max(
            F.when(F.col("indicator_id") == indicator_id, F.col("mom_change_pct"))
        ).alias(f"x{index}")
        for index, indicator_id in enumerate(headline_ids)
    ]
    return (
        history.filter(F.col("indicator_id").isin(headline_ids))
        .groupBy("month")
        .agg(*changes)
        .dropna()
    )


def _dot(left: list[Column], right: list[Column]) -> Column:
    return sum(a * b for a, b in zip(left, right))


def ticker_indicator_betas(
    returns: DataFrame,
    history: DataFrame,
    min_months: int = 24,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Regress each ticker's monthly return on the monthly changes of the three headline series.

    The normal equations are built in a single aggregation and solved using cofactors. If they have no
    unique solution, all estimates are null.
    """
    indices = range(3)
    moments = (
        returns.filter("return_pct IS NOT NULL")
        # Safe to broadcast: there is one row per month, regardless of input size.
        .join(F.broadcast(_get_headline_changes(history, rules)), "month")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("month_count"),
            F.avg("return_pct").alias("mean_return"),
            F.when(has_variation("return_pct"), F.var_pop("return_pct")).alias(
                "return_variance"
            ),
            (has_variation("x0") & has_variation("x1") & has_variation("x2")).alias(
                "all_vary"
            ),
            *(F.avg(f"x{i}").alias(f"mean{i}") for i in indices),
            *(
                F.covar_pop(f"x{i}", "return_pct").alias(f"with_return{i}")
                for i in indices
            ),
            *(
                F.covar_pop(f"x{i}", f"x{j}").alias(f"cov{i}{j}")
                for i in indices
                for j in indices[i:]
            ),
        )
        .filter(F.col("month_count") >= min_months)
    )

    def cov(i: int, j: int) -> Column:
        return F.col("cov{}{}".format(*sorted((i % 3, j % 3))))

    def cofactors(i: int) -> list[Column]:
        return [
            cov(i + 1, j + 1) * cov(i + 2, j + 2)
            - cov(i + 1, j + 2) * cov(i + 2, j + 1)
            for j in indices
        ]

    determinant = _dot([cov(0, j) for j in indices], cofactors(0))
    is_full_rank = F.col("all_vary") & (
        determinant > _SINGULARITY_TOLERANCE * cov(0, 0) * cov(1, 1) * cov(2, 2)
    )
    return_covs = [F.col(f"with_return{i}") for i in indices]
    betas = [F.col(name) for name in _BETA_COLUMNS]
    return (
        moments.withColumn("determinant", F.when(is_full_rank, determinant))
        .withColumns(
            {
                _BETA_COLUMNS[i]: _dot(cofactors(i), return_covs) / F.col("determinant")
                for i in indices
            }
        )
        .select(
            "ticker",
            "month_count",
            (
                F.col("mean_return") - _dot(betas, [F.col(f"mean{i}") for i in indices])
            ).alias("intercept"),
            *betas,
            F.try_divide(_dot(betas, return_covs), "return_variance").alias(
                "r_squared"
            ),
        )
    )
