"""Deterministic sampling jobs: test group assignment and null injection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from funnelmart.functions.draws import DEFAULT_SEED
from funnelmart.operators import sampling
from funnelmart.sources.raw import CONVERSIONS, SPEND_REPORTS

# Fraction of users assigned to each test group. The last group is the holdout.
_GROUP_WEIGHTS = {"a": 0.35, "b": 0.30, "c": 0.25, "d": 0.10}
_HOLDOUT_GROUP = "d"

# Fraction of campaign-days on which each metric is set to null.
NULL_RATES = {"clicks": 0.03, "sessions": 0.02}


def weighted_category(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically assign each user with a conversion to a weighted test group."""
    users = (
        CONVERSIONS.read(spark, input_dir)
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("conversions"))
    )
    assignments = sampling.assign_weighted_category(
        users, ["user_id"], _GROUP_WEIGHTS, seed
    )
    return assignments.withColumn("is_holdout", col("category") == _HOLDOUT_GROUP)


def inject_nulls(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return clicks and sessions alongside randomly nulled copies, to test reports' null handling."""
    key_cols = ["date", "campaign_id"]
    traffic = SPEND_REPORTS.read(spark, input_dir).select(*key_cols, *NULL_RATES)
    return sampling.inject_nulls(traffic, key_cols, NULL_RATES, seed, prefix="masked_")
