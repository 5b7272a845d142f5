"""Forecast each store's sales for the next year to identify underperforming stores."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    zeroifnull,
)

from tablevec.operators.joins import join_dimension
from tablevec.plans.features import get_region_demographics
from tablevec.plans.holdout import split_name
from tablevec.plans.stores.segments import compute_yearly_measures
from tablevec.sources.warehouse import Source, open_warehouse
from tablevec.storage import Journal, materialize, resolve_output_folder

log = logging.getLogger(__name__)

_RIDGE = 0.05

# Churn priors: the odds of churning after a purchase, and the days of history added to every
# store's tenure for smoothing.
_STOP_ODDS = 0.03
_PRIOR_DAYS = 30

# Cap exponents to prevent overflow.
_MAX_EXPONENT = 60.0


@dataclass(frozen=True)
class SalesModel:
    """Linear model of log sales growth from yearly measures and regional demographics."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, stores: DataFrame) -> SalesModel:
        """Fit a ridge regression on stores with `next_sales`; empty input gives zero growth."""
        feature_cols = _feature_columns()
        if stores.isEmpty():
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        training_data = stores.select(
            array_to_vector(array(*feature_cols.values())).alias("features"),
            (_clamped_log1p("next_sales") - _clamped_log1p("vac")).alias("label"),
        )
        model = LinearRegression(regParam=_RIDGE, solver="normal").fit(training_data)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def prediction(self) -> Column:
        """Return next year's predicted sales, clamped to be finite and non-negative."""
        growth = sum(
            value * self.weights[name] for name, value in _feature_columns().items()
        )
        log_sales = _clamped_log1p("vac") + growth + self.intercept
        return expm1(least(greatest(log_sales, lit(0.0)), lit(_MAX_EXPONENT)))


def predict_store_sales(
    spark: SparkSession, source: Source, output: str | None = None, year: int = 2023
) -> DataFrame:
    """Train a model to predict next year's sales from `year`, and evaluate it on held-out stores.

    The model is saved with its log-scale test RMSE and that of two baselines.
    """
    warehouse = open_warehouse(spark, source)
    transactions = warehouse.table("store_transactions")
    next_year = compute_yearly_measures(transactions, [year + 1])
    regions = warehouse.table("stores").select("store_id", "region_id")
    demographics = join_dimension(
        regions, get_region_demographics(warehouse), "region_id", "left"
    )
    stores = materialize(
        compute_yearly_measures(transactions, [year])
        .join(
            next_year.select("store_id", col("vac").alias("next_sales")),
            "store_id",
            "left",
        )
        .join(demographics, "store_id")
        .withColumn("split_name", split_name("store_id"))
    )
    model = SalesModel.fit(stores.filter(col("split_name") == "train"))
    predictions = stores.withColumn("predicted_sales", model.prediction())

    def rmsle(prediction_col: str) -> Column:
        return sqrt(
            avg((_clamped_log1p(prediction_col) - _clamped_log1p("next_sales")) ** 2)
        )

    test_errors = predictions.filter(col("split_name") == "test").agg(
        rmsle("predicted_sales").alias("model"),
        rmsle("vac").alias("same_as_last_year"),
        stddev_pop(_clamped_log1p("next_sales")).alias("best_constant"),
    )
    result = {"model": asdict(model), "test_errors": test_errors.first().asDict()}
    Journal(spark, resolve_output_folder(spark, output, "sales-model")).append(result)
    log.info("sales model: test errors %s", result["test_errors"])
    return predictions.select(
        "store_id",
        "split_name",
        zeroifnull("vac").alias(f"sales_{year}"),
        zeroifnull("next_sales").alias(f"sales_{year + 1}"),
        "predicted_sales",
    )


def _clamped_log1p(name: str) -> Column:
    """Return ln(1 + x), treating null and negative values as 0."""
    return log1p(greatest(col(name).cast("double"), lit(0.0)))


def _feature_columns() -> dict[str, Column]:
    # Most of the error comes from churned stores. Inactivity is a stronger churn signal for
    # frequent buyers; the odds follow the BG/NBD model (Fader, Hardie and Lee, 2005).
    tenure = col("ac") + _PRIOR_DAYS
    exponent = least(
        col("fc") * F.log(tenure / (tenure - col("ruc"))), lit(_MAX_EXPONENT)
    )
    churn_probability = 1 - 1 / (1 + _STOP_ODDS * exp(exponent))
    return {
        "sales": _clamped_log1p("vac"),
        "sales_unknown": isnull("vac").cast("double"),
        "purchase_days": _clamped_log1p("fc"),
        "tenure": _clamped_log1p("ac"),
        "has_stopped": churn_probability,
        "sales_at_risk": churn_probability * _clamped_log1p("vac"),
        "population_density": _clamped_log1p("population_density"),
    }
