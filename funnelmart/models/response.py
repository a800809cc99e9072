"""Many small regressions at once, each computed as an aggregation over its own group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import case_when
from funnelmart.functions.dates import DAYS_PER_WEEK, calendar_day_window
from funnelmart.functions.labels import matches_mix_channel
from funnelmart.functions.money import pence, pence_to_pounds
from funnelmart.functions.response import decayed_sum
from funnelmart.models.training import REVENUE_LABEL, sequential_split
from funnelmart.operators.calendars import fill_gaps
from funnelmart.operators.mix import (
    SERIES_KEY,
    get_adstock_channel_spend,
    with_weekly_adstock,
)
from funnelmart.operators.performance import (
    aggregate_daily_funnel,
    attribute_last_touch,
)
from funnelmart.operators.skew import NO_HOT_KEYS
from funnelmart.session import materialize

DECAY_PERCENTAGES = tuple(range(0, 100, 10))

# Two features count as collinear when one leaves less than this share of the other unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_campaign_response(
    reports: DataFrame,
    conversions: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    min_days: int = 28,
) -> DataFrame:
    """Per campaign and channel, the least-squares line of daily conversions on adstocked spend."""
    calendar = calendar_day_window(*SERIES_KEY)
    recent = [
        zeroifnull(F.sum(pence("spend")).over(calendar.rangeBetween(-lag, -lag)))
        for lag in range(config.adstock_lags + 1)
    ]
    carried = case_when(
        (
            matches_mix_channel(channel),
            pence_to_pounds(decayed_sum(recent, channel.decay)),
        )
        for channel in config.adstocked_channels
    )
    days = attribute_last_touch(
        get_adstock_channel_spend(reports, config),
        aggregate_daily_funnel(conversions, config),
        NO_HOT_KEYS,
    )
    x, y = "adstock", "total_conversions"
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    slope = when(varies, try_divide(covar_pop(x, y), var_pop(x))).otherwise(0.0)
    return (
        days.withColumn(x, carried)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("days"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            when(varies, try_divide(slope * covar_pop(x, y), var_pop(y))).alias("r2"),
        )
        .filter(col("days") >= min_days)
    )


def compute_adstock_by_decay(
    days: DataFrame, signals: Mapping[str, str], percentages: Sequence[int], weeks: int
) -> DataFrame:
    """The ``adstock`` of each signal at each decay rate, for every calendar day of a daily table.

    ``signals`` maps a name, returned as ``channel``, to a column. Nulls and missing days are 0.
    """
    filled = (
        zeroifnull(column).cast("double").alias(name)
        for name, column in signals.items()
    )
    grid = (
        days.select("date", *filled)
        .unpivot("date", list(signals), "channel", "spend")
        .withColumn("decay_pct", explode(lit(list(percentages))))
    )
    series = ["channel", "decay_pct"]
    dense = fill_gaps(grid, series, "date", at_most=weeks * DAYS_PER_WEEK)
    decayed = dense.withColumn("decay", col("decay_pct") / 100)
    return with_weekly_adstock(decayed, series, {"adstock": weeks})


def _fit_two_features(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add each group's least-squares ``weight_a`` and ``weight_b``, and every row's ``error``.

    The fit is of ``y`` on ``a`` and ``b`` over the training rows. They are added up in date order,
    so that groups with equal inputs get exactly equal results.
    """
    whole_group = (
        Window.partitionBy(*group)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def in_training(aggregate, value: Column) -> Column:
        return aggregate(when(col("is_train"), value)).over(whole_group)

    def centred(value: Column) -> Column:
        return value - in_training(avg, value)

    def varying_part(value: Column) -> Column:
        varies = in_training(F.min, value) < in_training(F.max, value)
        return when(varies, centred(value)).otherwise(0.0)

    a, b, y = col("a"), col("b"), col("y")
    products = {"aa": a * a, "bb": b * b, "ab": a * b, "ay": a * y, "by": b * y}
    aa, bb, ab, ay, by = map(col, products)
    determinant = aa * bb - ab * ab
    independent = determinant > _COLLINEARITY_TOLERANCE * aa * bb

    def weight(solution: Column, own_product: Column) -> Column:
        # Otherwise the features span one direction at most, and the smallest weights are taken.
        smallest = zeroifnull(try_divide(own_product, aa + bb))
        return when(independent, try_divide(solution, determinant)).otherwise(smallest)

    return (
        rows.withColumns({"a": varying_part(a), "b": varying_part(b), "y": centred(y)})
        .withColumns(
            {name: in_training(F.sum, product) for name, product in products.items()}
        )
        .withColumn("weight_a", weight(ay * bb - by * ab, ay))
        .withColumn("weight_b", weight(by * aa - ay * ab, by))
        .withColumn("error", y - col("weight_a") * a - col("weight_b") * b)
    )


def calibrate_decays(
    mix: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
    percentages: Sequence[int] = DECAY_PERCENTAGES,
    weeks: int = 4,
) -> DataFrame:
    """Score every pair of decay rates for the two adstocked channels on held-out revenue."""
    if len(config.adstocked_channels) != 2:
        raise ValueError(
            "Decay calibration needs exactly two channels whose spend carries over"
        )
    first, second = (channel.suffix for channel in config.adstocked_channels)
    days = materialize(
        sequential_split(mix.filter(isnotnull("date")), config.eval_fraction)
    )
    signals = {"a": f"spend_{first}", "b": f"spend_{second}"}
    option = struct(col("decay_pct").cast("long"), "adstock")
    options = (
        compute_adstock_by_decay(days, signals, percentages, weeks)
        .groupBy("date")
        .agg(*(collect_list(when(col("channel") == name, option)) for name in signals))
        .toDF("date", "options_a", "options_b")
    )
    pair = [f"{first}_decay_pct", f"{second}_decay_pct"]
    grid = (
        days.select("date", "is_train", col(REVENUE_LABEL).alias("y"))
        .join(options, "date")
        .select("*", inline("options_a").alias(pair[0], "a"))
        .select("*", inline("options_b").alias(pair[1], "b"))
    )

    def rmse(side: Column) -> Column:
        return sqrt(avg(when(side, col("error") * col("error"))))

    return (
        _fit_two_features(grid, pair)
        .groupBy(*pair)
        .agg(
            F.first("weight_a").alias(f"{first}_weight"),
            F.first("weight_b").alias(f"{second}_weight"),
            rmse(col("is_train")).alias("train_rmse"),
            rmse(~col("is_train")).alias("eval_rmse"),
        )
        .withColumn(
            "is_best", row_number().over(Window.orderBy("eval_rmse", *pair)) == 1
        )
    )
