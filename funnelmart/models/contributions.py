"""Marketing-mix models that decompose daily revenue into a baseline and channel contributions.

    revenue = baseline + sum over channels of weight * hill(adstock(exposure))

Each series, such as a market, gets its own model, fitted in a single task on at most one row per
calendar day. Rolling validation within the training set selects whether to include the channels,
weekday effects, a trend and yearly seasonality, so the holdout period never affects model selection.
A model is stored as a table of terms, which Spark applies with window functions.
"""

import math
from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    dayofweek,
    greatest,
    inline,
    isnotnull,
    lit,
    nullifzero,
    sin,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig, MixChannel
from funnelmart.functions.columns import sum_columns, total
from funnelmart.functions.dates import DAYS_PER_WEEK
from funnelmart.functions.labels import matches_mix_channel
from funnelmart.functions.money import money_sum
from funnelmart.functions.response import hill
from funnelmart.models.curve_search import CARRY_OVER_WEEKS, ResponseCurve, fit_series
from funnelmart.models.training import REVENUE_LABEL, sequential_split
from funnelmart.operators.calendars import fill_gaps
from funnelmart.operators.mix import with_weekly_adstock
from funnelmart.operators.skew import repartition_by_row_count
from funnelmart.session import add_library_to_worker_path, get_shuffle_partitions

BASELINE = "baseline"
RESIDUAL = "residual"
SERIES = "series"

_WEEKDAY_DUMMIES = {f"weekday_{day}": day for day in range(2, DAYS_PER_WEEK + 1)}
_WEEKLY = ["intercept", *_WEEKDAY_DUMMIES]
_SEASON = ["season_sine", "season_cosine"]
# Candidate baselines, simplest first.
_BASELINE_CANDIDATES = [
    ["intercept"],
    _WEEKLY,
    [*_WEEKLY, "trend"],
    [*_WEEKLY, *_SEASON],
    [*_WEEKLY, *_SEASON, "trend"],
]
_NUMERIC_FIELDS = dict.fromkeys(["weight", *ResponseCurve._fields], pa.float64())
_TERMS_SCHEMA = pa.schema({SERIES: pa.int64(), "term": pa.string(), **_NUMERIC_FIELDS})


def _build_baseline_terms() -> dict[str, Column]:
    years = unix_date("date") / 365.25
    return {
        "intercept": lit(1.0),
        **{
            name: (dayofweek("date") == day).cast("double")
            for name, day in _WEEKDAY_DUMMIES.items()
        },
        "trend": years,
        "season_sine": sin(math.tau * years),
        "season_cosine": cos(math.tau * years),
    }


def build_company_series(
    performance: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the performance fact table into a single daily series.

    Exposure is spend, or sessions for zero-cost channels.
    """

    def sum_exposure(channel: MixChannel) -> Column:
        if channel.label in config.zero_cost_channels:
            return total(when(matches_mix_channel(channel), col("sessions")))
        return money_sum(when(matches_mix_channel(channel), col("spend")))

    exposures = (
        sum_exposure(channel).alias(channel.suffix) for channel in config.mix_channels
    )
    return (
        performance.where(isnotnull("date"))
        .groupBy("date")
        .agg(money_sum("attributed_revenue").alias(REVENUE_LABEL), *exposures)
        .withColumn(SERIES, lit(0).cast("long"))
    )


def build_model_calendar(
    daily_df: DataFrame, channels: Sequence[str], eval_fraction: float
) -> DataFrame:
    """Build one row per series and date, with revenue and each channel's exposure.

    Null and negative exposures are treated as 0. The latest days of each series are held out.
    Missing dates within the carryover window are filled in, with a null ``is_train``.
    """
    exposures = (greatest(name, lit(0.0)).alias(name) for name in channels)
    split_flag = when(col("is_train"), 1).otherwise(-1).alias("side")
    split_df = sequential_split(daily_df, eval_fraction, series=[SERIES])
    observed_df = split_df.select(SERIES, "date", REVENUE_LABEL, split_flag, *exposures)
    dense_df = fill_gaps(
        observed_df, [SERIES], "date", at_most=CARRY_OVER_WEEKS * DAYS_PER_WEEK
    )
    return dense_df.withColumn("is_train", nullifzero("side") > 0).drop("side")


def fit_mix_models(calendar: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Fit one model per series and return its terms, weights and selected channels' response curves.

    A series with no non-null revenue in its training set produces no rows.
    """
    add_library_to_worker_path(calendar.sparkSession)
    feature_names = [*_build_baseline_terms(), *channels]

    def fit_terms(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        train_mask = (
            table["is_train"].fill_null(False).to_numpy()
            & table[REVENUE_LABEL].is_valid()
        )
        columns = {name: table[name].to_numpy() for name in feature_names}
        terms = fit_series(
            table[REVENUE_LABEL].to_numpy(),
            train_mask,
            columns,
            _BASELINE_CANDIDATES,
            channels,
        )
        rows = [
            {
                SERIES: table[SERIES][0],
                "term": term,
                "weight": weight,
                **curve._asdict(),
            }
            for term, weight, curve in (terms if train_mask.any() else [])
        ]
        return pa.Table.from_pylist(rows, _TERMS_SCHEMA)

    partitioned_df = calendar.repartition(
        get_shuffle_partitions(calendar.sparkSession), SERIES
    )
    grouped = partitioned_df.withColumns(_build_baseline_terms()).groupBy(SERIES)
    return grouped.applyInArrow(fit_terms, from_arrow_schema(_TERMS_SCHEMA))


def _pivot_terms(terms: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Pivot to one row per series, with columns such as ``weight_trend`` and ``decay_google``."""
    field_term_pairs = [
        *product(["weight"], _build_baseline_terms()),
        *product(_NUMERIC_FIELDS, channels),
    ]
    return terms.groupBy(SERIES).agg(
        *(
            F.max(when(col("term") == term, col(field))).alias(f"{field}_{term}")
            for field, term in field_term_pairs
        )
    )


def compute_channel_contributions(
    calendar: DataFrame, terms: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Return one row per series, date and component (the baseline, each channel and the residual).

    Each date's contributions sum to its revenue. Channel rows also include the exposure and the
    response curve, which is null if the channel has no effect in the model. The data stays in wide
    format through the shuffle and the windows, and is only exploded into components at the end.
    """
    group_cols = [SERIES, "date", REVENUE_LABEL, "is_train"]
    detail_fields = ["spend", *ResponseCurve._fields]
    spend_df = calendar.select(
        *group_cols, *(col(name).alias(f"spend_{name}") for name in channels)
    )
    partitioned_df = repartition_by_row_count(spend_df, [SERIES], calendar.count())
    joined_df = partitioned_df.join(_pivot_terms(terms, channels), SERIES, "left")

    baseline = (
        col(f"weight_{name}") * value for name, value in _build_baseline_terms().items()
    )
    effects = {BASELINE: sum_columns(map(zeroifnull, baseline))}
    for name in channels:
        response = hill(
            f"adstock_{name}", f"half_saturation_{name}", col(f"shape_{name}")
        )
        effects[name] = col(f"weight_{name}") * response
    suffixes = [f"_{name}" for name in channels]
    total_effect = sum_columns(col(f"effect_{name}") for name in effects)
    effects_df = (
        with_weekly_adstock(
            joined_df, [SERIES], {"adstock": CARRY_OVER_WEEKS}, suffixes
        )
        .where(isnotnull("is_train"))
        .groupBy(*group_cols)
        .agg(
            *(
                total(effect).alias(f"effect_{name}")
                for name, effect in effects.items()
            ),
            *(
                F.max(name + suffix).alias(name + suffix)
                for name, suffix in product(detail_fields, suffixes)
            ),
        )
        .withColumn(
            "predicted", F.sum(total_effect).over(Window.partitionBy(SERIES, "date"))
        )
        .withColumn(f"effect_{RESIDUAL}", col(REVENUE_LABEL) - col("predicted"))
    )

    def build_component_struct(name: str) -> Column:
        details = (
            col(f"{field}_{name}") if name in channels else lit(None)
            for field in detail_fields
        )
        aliased_details = zip(details, ["exposure", *ResponseCurve._fields])
        return struct(
            lit(name).alias("component"),
            col(f"effect_{name}").alias("contribution"),
            *(detail.cast("double").alias(alias) for detail, alias in aliased_details),
        )

    components = array(*map(build_component_struct, [BASELINE, RESIDUAL, *channels]))
    return effects_df.select(*group_cols[:2], inline(components), *group_cols[2:])
