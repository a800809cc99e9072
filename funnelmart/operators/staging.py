"""Staging: typed, zero-filled views of the raw tables for ad-hoc analysis.

The marts read the raw tables instead, because they must distinguish "not reported" from zero.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null
from funnelmart.functions.labels import (
    crm_segment_columns,
    funnel_stage_columns,
    paid_channel_flag,
)
from funnelmart.sources.raw import (
    CONVERSIONS,
    CRM_EVENTS,
    SPEND_REPORTS,
    require_columns,
)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Does not deduplicate."""
    return df.filter(all_not_null(*keys))


def _strict_cast(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column, raising on invalid values whether or not ANSI mode is on.

    Also rejects fractional values for ``bigint``, and NaN or infinity for ``double``.
    """
    if source_type == target_type != "double":
        return col(column)
    cast_value = col(column).try_cast(target_type)
    if target_type == "double":
        cast_value = when(F.abs(cast_value) < math.inf, cast_value)
    elif target_type == "bigint" and source_type.startswith(
        ("float", "double", "decimal")
    ):
        cast_value = when(col(column) % 1 == 0, cast_value)
    error_message = concat(
        lit(f"Cannot read {column} as {target_type}: "), col(column).cast("string")
    )
    return when(isnotnull(column), coalesce(cast_value, raise_error(error_message)))


def cast_and_fill(
    df: DataFrame, column_types: Mapping[str, str], defaults: Mapping[str, object]
) -> DataFrame:
    """Select and strictly cast the columns in ``column_types``, filling nulls from ``defaults``."""
    require_columns(df, column_types, "The input")
    source_types = dict(df.dtypes)

    def cast_column(column: str, dtype: str) -> Column:
        value = _strict_cast(column, source_types[column], dtype)
        return coalesce(value, lit(defaults[column])) if column in defaults else value

    return df.select(
        *(
            cast_column(column, dtype).alias(column)
            for column, dtype in column_types.items()
        )
    )


def stage_spend_reports(
    reports: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage spend reports that have a date, zero-filling measures and flagging paid channels."""
    zero_defaults = dict.fromkeys(["impressions", "clicks", "spend", "sessions"], 0)
    typed_df = cast_and_fill(reports, SPEND_REPORTS.columns, zero_defaults)
    return drop_null_keys(typed_df, ["date"]).withColumn(
        "is_paid_channel", paid_channel_flag(config)
    )


def stage_conversions(
    conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage conversions with an id and a date, zero-filling revenue and adding the funnel stage."""
    typed_df = cast_and_fill(conversions, CONVERSIONS.columns, {"revenue": 0})
    valid_df = drop_null_keys(typed_df, ["conversion_id", "conversion_date"])
    return valid_df.withColumns(funnel_stage_columns(config))


def stage_crm_events(
    events: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage status changes with a user and a date, zero-filling revenue and adding the segment."""
    column_types = {**CRM_EVENTS.columns, "monthly_recurring_revenue": "double"}
    typed_df = cast_and_fill(events, column_types, {"monthly_recurring_revenue": 0})
    return drop_null_keys(typed_df, ["user_id", "status_change_date"]).withColumns(
        crm_segment_columns(config)
    )
