"""Backtest a linear model with monthly retraining and report each month's forecast errors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    rank,
    sqrt,
    when,
)

from funnelmart.functions.dates import month_start
from funnelmart.session import add_library_to_worker_path

MIN_TRAINING_DAYS = 180

_FORECAST_SCHEMA = (
    "date date, prediction double, training_mean double, training_rows long"
)


def _forecast_month(days: pa.Table) -> pa.Table:
    """Fit on the days before ``test_month``, weighted by row count, and predict the test days."""
    features = np.array(days["features"].to_pylist(), float)
    is_train = days["is_train"].to_numpy()
    row_counts, labels = (
        days[name].to_numpy()[is_train] for name in ("rows", "mean_label")
    )
    train_features = np.ma.masked_invalid(features[is_train])
    has_variance = (train_features.min(axis=0) < train_features.max(axis=0)).filled(
        False
    )
    feature_means = np.ma.average(train_features, axis=0, weights=row_counts).filled(0)
    centred = np.nan_to_num(features - feature_means)[:, has_variance]
    scaled = centred / centred[is_train].std(axis=0)
    label_mean = np.average(labels, weights=row_counts)
    sqrt_weights = np.sqrt(row_counts)
    coefficients = np.linalg.lstsq(
        scaled[is_train] * sqrt_weights[:, None],
        (labels - label_mean) * sqrt_weights,
        1e-10,
    )[0]
    test_days = days.filter(~is_train)
    return pa.table(
        {
            "date": test_days["date"],
            "prediction": label_mean + scaled[~is_train] @ coefficients,
            "training_mean": np.full(len(test_days), label_mean),
            "training_rows": np.full(len(test_days), row_counts.sum()),
        }
    )


def backtest(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Return expanding-window error metrics for each month with at least ``min_days`` prior dates.

    The features must depend only on ``date``. Least squares over the rows is then equivalent to
    weighted least squares over the dates, so each month's fit needs only one row per date.
    ``naive_mae`` is the baseline error from always predicting the mean training label.
    """
    add_library_to_worker_path(df.sparkSession)
    month = col("month")
    is_test_month = rank().over(Window.orderBy(month)) > min_days
    forecasts_df = (
        df.groupBy("date")
        .agg(
            count("*").alias("rows"),
            avg(label_col).alias("mean_label"),
            array(*(F.max(name).cast("double") for name in feature_cols)).alias(
                "features"
            ),
        )
        .withColumn("month", month_start("date"))
        .withColumn("test_month", when(is_test_month, month))
        .withColumn(
            "test_months", collect_set("test_month").over(Window.orderBy(month.desc()))
        )
        .withColumn("test_month", explode("test_months"))
        .withColumn("is_train", month < col("test_month"))
        .drop("test_months")
        .groupBy("test_month")
        .applyInArrow(_forecast_month, _FORECAST_SCHEMA)
    )
    error = col(label_col) - col("prediction")
    # The forecasts have one row per date, so they are small enough to broadcast.
    return (
        df.join(broadcast(forecasts_df), "date")
        .groupBy(month_start("date").alias("test_month"), "training_rows")
        .agg(
            count("*").alias("test_rows"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(col(label_col) - col("training_mean"))).alias("naive_mae"),
        )
    )
