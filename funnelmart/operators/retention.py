"""Cohort views by channel: CAC payback, pooled LTV curves, retention and funnel velocity.

Unlike the cohort matrix, these exclude conversions with a null date.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import all_not_null, total
from funnelmart.functions.dates import (
    cohort_age_month,
    count_distinct_days_in_month,
    month_number,
    month_start,
)
from funnelmart.functions.money import money_sum
from funnelmart.operators.calendars import fill_gaps
from funnelmart.operators.campaigns import attach_channel
from funnelmart.operators.cohorts import (
    COHORT_KEY,
    compute_cohort_activity,
    compute_user_acquisition,
)
from funnelmart.session import write_scratch

CHANNEL_COHORT_KEY = ["cohort_month", "channel"]


def _filter_valid_conversions(conversions: DataFrame) -> DataFrame:
    return conversions.filter(all_not_null("user_id", "conversion_date"))


def _aggregate_channel_cohorts(
    conversions: DataFrame, campaigns: DataFrame, config: MarketingConfig
) -> DataFrame:
    """Sum active users, new customers and won revenue per acquisition month, channel and age."""
    cohort_activity = compute_cohort_activity(
        _filter_valid_conversions(conversions), config
    )
    return (
        attach_channel(cohort_activity, campaigns)
        .groupBy(*CHANNEL_COHORT_KEY, col("age").alias("age_month"))
        .agg(
            F.sum("active_users").alias("active_users"),
            F.sum("new_customers").alias("new_customers"),
            money_sum("won_revenue").alias("won_revenue"),
        )
    )


def _cohort_size_expr() -> Column:
    """Return an aggregate expression for cohort size. Every user in a cohort is active at age 0."""
    return F.max(when(col("age_month") == 0, col("active_users")))


def ltv_cac_payback(
    conversions: DataFrame,
    reports: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare each channel cohort's won revenue with the channel's spend in the acquisition month.

    ``payback_month`` is the first age at which cumulative revenue covers the spend.
    """
    campaign_spend = reports.groupBy(
        "campaign_id", month_start("date").alias("cohort_month")
    ).agg(money_sum("spend").alias("spend"))
    channel_spend = (
        attach_channel(campaign_spend, campaigns)
        .groupBy(*CHANNEL_COHORT_KEY)
        .agg(money_sum("spend").alias("acquisition_spend"))
    )
    spend = col("acquisition_spend")
    cumulative_window = Window.partitionBy(*CHANNEL_COHORT_KEY).orderBy("age_month")
    cohorts = (
        _aggregate_channel_cohorts(conversions, campaigns, config)
        .filter(isnotnull("channel"))
        .join(channel_spend, CHANNEL_COHORT_KEY, "left")
        .withColumn(
            "paid_back",
            (spend > 0) & (money_sum("won_revenue", over=cumulative_window) >= spend),
        )
        .groupBy(*CHANNEL_COHORT_KEY)
        .agg(
            _cohort_size_expr().alias("cohort_users"),
            F.sum("new_customers").alias("customers"),
            money_sum("won_revenue").alias("won_revenue"),
            zeroifnull(F.max(spend)).alias("acquisition_spend"),
            F.min(when(col("paid_back"), col("age_month"))).alias("payback_month"),
        )
    )
    return cohorts.select(
        *cohorts.drop("payback_month").columns,
        try_divide(spend, "customers").alias("cac"),
        try_divide("won_revenue", "customers").alias("ltv"),
        try_divide("won_revenue", spend).alias("ltv_cac_ratio"),
        "payback_month",
    )


def channel_ltv_curves(
    conversions: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute cumulative won revenue per user by channel and age.

    Only cohorts that have reached an age are pooled. Including younger cohorts would bias the tail
    of every curve downwards.
    """
    latest_date = (
        _filter_valid_conversions(conversions).agg(F.max("conversion_date")).scalar()
    )
    cohort_ages = fill_gaps(
        _aggregate_channel_cohorts(conversions, campaigns, config),
        CHANNEL_COHORT_KEY,
        "age_month",
        through=cohort_age_month(latest_date, "cohort_month"),
    )
    cumulative_window = Window.partitionBy(*CHANNEL_COHORT_KEY).orderBy("age_month")
    return (
        cohort_ages.withColumn(
            "cohort_users", _cohort_size_expr().over(cumulative_window)
        )
        .withColumn("won_so_far", money_sum("won_revenue", over=cumulative_window))
        .groupBy("channel", "age_month")
        .agg(
            F.sum("cohort_users").alias("eligible_users"),
            F.sum("active_users").alias("active_users"),
            money_sum("won_so_far").alias("cumulative_won_revenue"),
        )
        .withColumn(
            "ltv_per_user", col("cumulative_won_revenue") / col("eligible_users")
        )
    )


def forecast_ltv(
    conversions: DataFrame,
    campaigns: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Forecast each channel cohort's won revenue up to the age of the oldest cohort.

    The month of the latest conversion is treated as incomplete. From that month on, revenue per
    user is projected from the channel's older cohorts at the same age, or is zero if there are none.
    """
    cohort_activity = write_scratch(
        _aggregate_channel_cohorts(conversions, campaigns, config)
    )
    start_month = month_number("cohort_month")
    month = start_month + col("age_month")
    last_month, first_month = (
        cohort_activity.agg(bound).scalar()
        for bound in (F.max(month), F.min(start_month))
    )
    is_observed = col("is_observed")
    users = col("cohort_users")
    revenue = col("won_revenue")
    cumulative_window = Window.partitionBy(*CHANNEL_COHORT_KEY).orderBy("age_month")
    age_window = Window.partitionBy("channel", "age_month")
    revenue_per_user = money_sum(when(is_observed, revenue), age_window) / F.sum(
        when(is_observed, users)
    ).over(age_window)
    return (
        fill_gaps(
            cohort_activity,
            CHANNEL_COHORT_KEY,
            "age_month",
            through=last_month - first_month,
        )
        .select(
            *CHANNEL_COHORT_KEY,
            "age_month",
            _cohort_size_expr().over(cumulative_window).alias("cohort_users"),
            (month < last_month).alias("is_observed"),
            revenue,
        )
        .withColumn(
            "won_revenue",
            when(is_observed, revenue).otherwise(users * zeroifnull(revenue_per_user)),
        )
        .withColumn("ltv_per_user", F.sum(revenue).over(cumulative_window) / users)
    )


def compute_login_retention(
    conversions: DataFrame, logins: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute the share of each channel cohort that logged in, per month up to the latest login."""
    users = compute_user_acquisition(_filter_valid_conversions(conversions)).select(
        "user_id",
        col("acquisition_cohort_month").alias("cohort_month"),
        col("acquisition_campaign_id").alias("campaign_id"),
    )
    monthly_logins = logins.groupBy(
        "user_id", month_start("login_at").alias("month")
    ).agg(count_distinct_days_in_month("login_at").alias("login_days"))
    # A union and per-user window propagate the cohort to login rows and keep users with no logins.
    timeline = users.withColumn("month", col("cohort_month")).unionByName(
        monthly_logins, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id")
    cohort_activity = (
        timeline.withColumns(
            {column: F.max(column).over(user_window) for column in COHORT_KEY}
        )
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            *COHORT_KEY, cohort_age_month("month", "cohort_month").alias("age_month")
        )
        .agg(
            count_if(isnull("login_days")).alias("acquired"),
            count("login_days").alias("active_users"),
            F.sum("login_days").alias("login_days"),
        )
    )
    by_channel = (
        attach_channel(cohort_activity, campaigns)
        .groupBy(*CHANNEL_COHORT_KEY, "age_month")
        .agg(
            *(
                total(name).alias(name)
                for name in ("acquired", "active_users", "login_days")
            )
        )
    )
    max_age = cohort_age_month(logins.agg(F.max("login_at")).scalar(), "cohort_month")
    cohort_users = F.sum("acquired").over(Window.partitionBy(*CHANNEL_COHORT_KEY))
    return fill_gaps(
        by_channel.filter(max_age >= 0), CHANNEL_COHORT_KEY, "age_month", max_age
    ).select(
        *CHANNEL_COHORT_KEY,
        "age_month",
        cohort_users.alias("cohort_users"),
        "active_users",
        "login_days",
        (100 * col("active_users") / cohort_users).alias("retention_pct"),
    )


def compute_monthly_retention(conversions: DataFrame) -> DataFrame:
    """Compute conversions, active users and retention per acquisition month and age.

    Cohort assignment already yields one row per user and month, so counting those rows is both
    exact and cheaper than an approximate distinct count.
    """
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_users = _cohort_size_expr().over(Window.partitionBy("cohort_month"))
    return (
        _filter_valid_conversions(conversions)
        .groupBy("user_id", month_start("conversion_date").alias("month"))
        .count()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month", cohort_age_month("month", "cohort_month").alias("age_month")
        )
        .agg(F.sum("count").alias("conversions"), count("*").alias("active_users"))
        .select(
            "cohort_month",
            "age_month",
            "conversions",
            cohort_users.alias("cohort_users"),
            "active_users",
            (100 * col("active_users") / cohort_users).alias("retention_pct"),
        )
    )


def funnel_velocity(
    conversions: DataFrame, config: MarketingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute user counts and days to convert from each stage to each later one, per cohort."""
    conversion_type = col("conversion_type")
    conversion_date = col("conversion_date")
    stages = config.funnel._asdict()
    user_stage_dates = (
        _filter_valid_conversions(conversions)
        .filter(conversion_type.isin(*config.funnel))
        .groupBy("user_id")
        .agg(
            month_start(F.min(conversion_date)).alias("cohort_month"),
            *(
                F.min(when(conversion_type == label, conversion_date)).alias(name)
                for name, label in stages.items()
            ),
        )
    )
    transitions = (
        struct(
            lit(stages[from_stage]).alias("from_stage"),
            lit(stages[to_stage]).alias("to_stage"),
            col(from_stage).alias("entered"),
            col(to_stage).alias("reached"),
        )
        for from_stage, to_stage in combinations(stages, 2)
    )
    days_to_convert = when(
        col("reached") >= col("entered"), datediff("reached", "entered")
    )
    # Pre-aggregate users by duration so that the exact median is computed over a small histogram.
    histogram = (
        user_stage_dates.select("cohort_month", inline(array(*transitions)))
        .filter(isnotnull("entered"))
        .groupBy(
            "cohort_month", "from_stage", "to_stage", days_to_convert.alias("days")
        )
        .count()
    )
    users_entered = F.sum("count")
    users_advanced = total(when(isnotnull("days"), col("count")))
    return histogram.groupBy("cohort_month", "from_stage", "to_stage").agg(
        users_entered.alias("users_entered"),
        users_advanced.alias("users_advanced"),
        (users_advanced / users_entered).alias("advance_rate"),
        try_divide(F.sum(col("days") * col("count")), users_advanced).alias(
            "mean_days"
        ),
        percentile("days", 0.5, col("count")).alias("median_days"),
    )
