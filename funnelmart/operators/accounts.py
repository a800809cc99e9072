"""Account-level overview combining marketing, sales, billing and product usage data."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    struct,
    when,
)

from funnelmart.config import DEFAULT_CONFIG, MarketingConfig
from funnelmart.functions.columns import total
from funnelmart.functions.labels import has_status, won_revenue
from funnelmart.functions.money import money_sum
from funnelmart.operators.attribution import map_users_to_accounts
from funnelmart.operators.journeys import TOUCH_ORDER
from funnelmart.operators.staging import stage_conversions
from funnelmart.operators.subscriptions import MRR, customer_status

ACTIVE_DAYS = 30


def _aggregate_by_user(df: DataFrame, **measures: Column) -> DataFrame:
    return df.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def account_overview(
    contacts: DataFrame,
    touches: DataFrame,
    conversions: DataFrame,
    opportunities: DataFrame,
    crm_events: DataFrame,
    logins: DataFrame,
    config: MarketingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Summarize touches, funnel progress, open deals, MRR and active users per account.

    Each source is pre-aggregated to one row per user to avoid skew from high-volume users or large
    accounts. A user is active if they logged in during the 30 days ending on the latest login date
    in the dataset.
    """
    campaign_touch = when(isnotnull("campaign_id"), struct(*TOUCH_ORDER, "campaign_id"))
    active_mrr = when((col(MRR) > 0) & ~has_status(config.statuses.churned), col(MRR))
    login_date = col("login_at").cast("date")
    user_summaries = [
        _aggregate_by_user(
            touches.select("user_id", *TOUCH_ORDER, "campaign_id").distinct(),
            touches=count("*"),
            first_touch=F.min(campaign_touch),
        ),
        _aggregate_by_user(
            stage_conversions(conversions, config),
            furthest_stage=F.max("funnel_stage_order"),
            won_revenue=money_sum(won_revenue(config)),
        ),
        _aggregate_by_user(
            opportunities.filter(~col("stage").isin(*config.closed_stages)),
            open_deals=count("*"),
            open_value=money_sum("deal_size"),
        ),
        customer_status(crm_events, config).select(
            "user_id",
            active_mrr.alias("mrr"),
            when(has_status(config.statuses.at_risk), active_mrr).alias("at_risk_mrr"),
        ),
        _aggregate_by_user(logins, last_login=F.max(login_date)),
    ]
    user_activity = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), user_summaries
    )
    user_accounts = map_users_to_accounts(contacts)
    account_members = user_accounts.select("account", lit(1).alias("users"))
    days_since_login = datediff(logins.agg(F.max(login_date)).scalar(), "last_login")
    return (
        user_activity.join(user_accounts, "user_id")
        .withColumn("is_active", days_since_login < ACTIVE_DAYS)
        .unionByName(account_members, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            total("users").alias("users"),
            total("touches").alias("touches"),
            F.min("first_touch")["campaign_id"].alias("first_touch_campaign_id"),
            F.max("furthest_stage").alias("furthest_stage"),
            money_sum("won_revenue").alias("won_revenue"),
            total("open_deals").alias("open_deals"),
            money_sum("open_value").alias("open_value"),
            total("mrr").alias("mrr"),
            total("at_risk_mrr").alias("at_risk_mrr"),
            count_if("is_active").alias(f"active_users_{ACTIVE_DAYS}d"),
        )
    )
