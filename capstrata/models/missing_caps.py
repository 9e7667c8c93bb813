"""Impute missing market caps for quotes that would otherwise be dropped."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, covar_pop, exp, lit

from capstrata.functions.labels import assign_tier
from capstrata.functions.numbers import log_if_positive, has_multiple_values
from capstrata.operators.cleaning import normalise_quotes
from capstrata.settings import HIGHCAP_THRESHOLD

# Log volume and log price are treated as collinear when 1 - r^2 is at or below this value.
_COLLINEARITY_TOLERANCE = 1e-12


class CapModel(NamedTuple):
    """ln(cap) = intercept + per_volume * ln(volume) + per_price * ln(price)."""

    intercept: float
    per_volume: float
    per_price: float


def fit_cap_model(quotes: DataFrame) -> CapModel | None:
    """Fit least squares on quotes with positive volume, price and cap; return None if the fit is not unique.

    Means and covariances are aggregated in a single pass, and the coefficients are solved in closed form.
    """
    source_columns = {"v": "total_volume", "p": "current_price", "c": "market_cap"}
    log_values = normalise_quotes(quotes).select(
        *(
            log_if_positive(col(column)).alias(name)
            for name, column in source_columns.items()
        )
    )
    moments = (
        log_values.dropna()
        .agg(
            (has_multiple_values(col("v")) & has_multiple_values(col("p"))).alias(
                "both_vary"
            ),
            *(avg(name).alias(name) for name in source_columns),
            *(covar_pop(a, b).alias(a + b) for a, b in ("vv", "vp", "pp", "vc", "pc")),
        )
        .first()
    )
    if not moments.both_vary:
        return None
    determinant = moments.vv * moments.pp - moments.vp**2
    if determinant <= _COLLINEARITY_TOLERANCE * moments.vv * moments.pp:
        return None
    volume_coef = (moments.vc * moments.pp - moments.pc * moments.vp) / determinant
    price_coef = (moments.pc * moments.vv - moments.vc * moments.vp) / determinant
    return CapModel(
        moments.c - volume_coef * moments.v - price_coef * moments.p,
        volume_coef,
        price_coef,
    )


def estimate_caps(
    quotes: DataFrame, model: CapModel | None, threshold: float = HIGHCAP_THRESHOLD
) -> DataFrame:
    """Estimate the cap and tier of each quote missing a cap. Both are null without a model or valid inputs."""
    estimate = lit(None).cast("double")
    if model is not None:
        estimate = exp(
            model.intercept
            + model.per_volume * log_if_positive(col("total_volume"))
            + model.per_price * log_if_positive(col("current_price"))
        )
    missing_caps = normalise_quotes(quotes).filter(col("market_cap").isNull())
    return missing_caps.select(
        "ds", "src_pos", "id", estimate.alias("estimated_cap")
    ).withColumn("estimated_tier", assign_tier(col("estimated_cap"), threshold))
