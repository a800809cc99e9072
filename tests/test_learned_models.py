"""Test models with no exact reference output: holdout accuracy, parameter recovery and leakage."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from funnelmart.models import contributions
from funnelmart.models.propensity import score_churn_risk, score_opportunities
from funnelmart.plans import crm, mix
from funnelmart.session import write_scratch
from funnelmart.sources.raw import (
    CRM_EVENTS,
    LOGINS,
    OPPORTUNITIES,
    build_market_days_table,
)
from tests.support import (
    assert_tables_equal,
    to_multiset,
    day,
    compute_expected_pdf,
    make_df,
    run_sql,
)

CUTOFF = day("2025-03-01")
PAYING_CUSTOMERS = """
    SELECT user_id, customer_status, monthly_recurring_revenue AS mrr,
           EXISTS (FROM crm_events_raw later
                   WHERE later.user_id = state.user_id AND later.customer_status = 'Churned'
                         AND later.status_change_date BETWEEN '2025-03-01' AND '2025-05-29') churned
    FROM (FROM crm_events_raw WHERE user_id IS NOT NULL AND status_change_date < '2025-03-01'
          QUALIFY 1 = row_number() OVER (
              PARTITION BY user_id ORDER BY status_change_date DESC, loaded_at DESC,
                                            customer_status DESC, monthly_recurring_revenue DESC)
         ) state
    WHERE mrr > 0 AND customer_status IS DISTINCT FROM 'Churned'"""


def roc_auc(scores, labels):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_win_model_generalizes_to_holdout_deals(spark, request, tables):
    scored_pdf = crm.opportunity_win_model(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    deals_pdf = run_sql(
        "FROM crm_opportunities_raw", request.getfixturevalue(tables)
    ).to_pandas()
    eval_pdf = scored_pdf.merge(deals_pdf, validate="1:1").query("split == 'eval'")
    assert len(scored_pdf) == len(deals_pdf) and len(eval_pdf) > 1000
    baseline_auc = roc_auc(eval_pdf.icp_score.fillna(50), eval_pdf.is_won)
    assert roc_auc(eval_pdf.win_probability, eval_pdf.is_won) >= baseline_auc
    assert eval_pdf.win_probability.mean() == pytest.approx(
        eval_pdf.is_won.mean(), abs=0.04
    )


def test_win_model_ignores_holdout_labels_and_row_order(spark, odd_tables):
    deals_df = OPPORTUNITIES.read(spark, odd_tables)
    split_date = day("2025-05-01")
    campaigns_df = make_df(spark, "campaign_id bigint, channel string", [(1, "Events")])
    altered_stage = when(col("close_date") < split_date, col("stage")).otherwise(
        "Closed Lost"
    )
    original_scores_df, altered_scores_df = (
        score_opportunities(df, campaigns_df, split_date).select(
            "opportunity_id", "win_probability"
        )
        for df in (deals_df, deals_df.withColumn("stage", altered_stage).repartition(5))
    )
    assert to_multiset(original_scores_df) == to_multiset(altered_scores_df)
    assert all(
        0 < probability < 1 for _, probability in to_multiset(original_scores_df)
    )


@pytest.mark.parametrize(
    ("stage", "probability"), [("Closed Won", 2 / 3), ("Proposal", 0.5)]
)
def test_win_model_scores_with_insufficient_training_data(spark, stage, probability):
    deal = {
        "opportunity_id": 1,
        "stage": stage,
        "close_date": "2024-01-01",
        "deal_size": 30,
    }
    campaigns_df = make_df(spark, "campaign_id bigint, channel string", [])
    row = score_opportunities(
        make_df(spark, OPPORTUNITIES, [deal]), campaigns_df, CUTOFF
    ).first()
    assert row.win_probability == pytest.approx(probability)
    assert row.expected_value == pytest.approx(30 * probability)
    assert (row.split, row.is_won) == (("open", None), ("train", True))[
        stage == "Closed Won"
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_churn_model_outperforms_at_risk_flag_baseline(spark, request, tables):
    scored_pdf = crm.churn_risk_model(spark, request.getfixturevalue(tables)).toPandas()
    baseline_auc = roc_auc(scored_pdf.customer_status == "At Risk", scored_pdf.churned)
    assert (
        roc_auc(scored_pdf.churn_probability, scored_pdf.churned) > baseline_auc + 0.02
    )
    assert scored_pdf.churn_probability.mean() == pytest.approx(
        scored_pdf.churned.mean(), abs=0.04
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_churn_model_scores_paying_customers_without_leakage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = crm.churn_risk_model(spark, data_dir)
    assert_tables_equal(
        scored_df.drop("churn_probability"), run_sql(PAYING_CUSTOMERS, data_dir)
    )
    events_df = CRM_EVENTS.with_load_time.read(spark, data_dir)
    past_events_df = events_df.where(col("status_change_date") < CUTOFF)
    past_logins_df = LOGINS.read(spark, data_dir).where(
        col("login_at").cast("date") < CUTOFF
    )
    point_in_time_df = score_churn_risk(past_events_df, past_logins_df, CUTOFF)
    assert to_multiset(point_in_time_df.drop("churned")) == to_multiset(
        scored_df.drop("churned")
    )
    assert all(0 <= row.churn_probability <= 1 for row in scored_df.collect())


def fit_and_compute_contributions(daily_df, channels):
    calendar_df = write_scratch(
        contributions.build_model_calendar(daily_df, channels, eval_fraction=0.2)
    )
    terms_df = write_scratch(contributions.fit_mix_models(calendar_df, channels))
    return terms_df, contributions.compute_channel_contributions(
        calendar_df, terms_df, channels
    )


def test_mix_model_recovers_known_response_curves(spark):
    rng, num_days = np.random.default_rng(0), 300
    true_params = {
        "Google Ads": ("google", 0.3, 2.0, 1.0, 9000),
        "Events": ("events", 0.8, 1.0, 2.0, 5000),
        "LinkedIn Ads": ("linkedin", 0.5, 1.0, 1.0, 0),
    }
    dates = [day("2024-01-01") + dt.timedelta(n) for n in range(num_days)]
    rows = []
    effects = {"baseline": 1000 + 200 * (np.arange(num_days) % 7)}
    for label, (suffix, decay, multiplier, shape, weight) in true_params.items():
        spend = rng.exponential(500, num_days).round(2)
        adstock = np.convolve(spend, decay ** np.arange(56))[:num_days]
        half_saturation = multiplier * adstock[: num_days * 4 // 5].mean()
        effects[suffix] = (
            weight * adstock**shape / (adstock**shape + half_saturation**shape)
        )
        rows += zip(dates, [label] * num_days, spend, effects[suffix].round(2))
    rows += zip(
        dates, [None] * num_days, [None] * num_days, effects["baseline"].tolist()
    )
    schema = "date date, channel string, spend double, attributed_revenue double, sessions bigint"

    daily_df = contributions.build_company_series(make_df(spark, schema, rows))
    result_pdf = fit_and_compute_contributions(
        daily_df, ["google", "events", "linkedin", "email"]
    )[1].toPandas()
    pivoted_pdf = result_pdf.pivot(
        index="date", columns="component", values="contribution"
    )
    for component in pivoted_pdf:
        np.testing.assert_allclose(
            pivoted_pdf[component], effects.get(component, 0), atol=0.1
        )
    curves_pdf = result_pdf.groupby("component")[["decay", "shape"]].first()
    assert curves_pdf.loc[["google", "events"]].values.tolist() == [
        [0.3, 1.0],
        [0.8, 2.0],
    ]


def test_components_are_exploded_after_all_shuffles_and_windows(spark, capsys):
    schema = "series bigint, date date, total_revenue double, google double"
    rows = [
        (market, f"2025-01-{n:02d}", 70.0, 5.0)
        for market in (1, 2)
        for n in range(1, 11)
    ]
    _, contributions_df = fit_and_compute_contributions(
        make_df(spark, schema, rows), ["google"]
    )
    contributions_df.explain()
    # explain() prints operators in reverse execution order.
    downstream, _, upstream = capsys.readouterr().out.partition("Generate")
    assert "Exchange" not in downstream and "Window" not in downstream
    assert "Expand" not in upstream and "Generate" not in upstream
    actual = to_multiset(
        contributions_df.select("component", F.round("contribution", 6), "exposure")
    )
    assert actual == to_multiset(
        [("baseline", 70, None), ("google", 0, 5), ("residual", 0, None)] * 20
    )


def test_mix_model_outperforms_training_mean_on_holdout(spark, large_tables):
    residuals_df = mix.mmm_channel_contributions(spark, large_tables).where(
        "component = 'residual'"
    )
    eval_pdf, train_pdf = (
        pdf for _, pdf in residuals_df.toPandas().groupby("is_train")
    )
    baseline_errors = eval_pdf.total_revenue - train_pdf.total_revenue.mean()
    assert (eval_pdf.contribution**2).sum() < (baseline_errors**2).sum()


def test_mix_model_fit_ignores_holdout_days(spark, small_tables):
    channels = ["google", "linkedin"]
    daily_df = build_market_days_table(channels).read(spark, small_tables)
    daily_df = daily_df.toDF(contributions.SERIES, "date", "total_revenue", *channels)
    terms_df, contributions_df = fit_and_compute_contributions(daily_df, channels)
    train_flags_df = contributions_df.select(
        contributions.SERIES, "date", "is_train"
    ).distinct()
    altered_df = daily_df.join(train_flags_df, train_flags_df.columns[:2]).withColumns(
        {
            name: when(col("is_train"), col(name)).otherwise(1e6)
            for name in daily_df.columns[2:]
        }
    )
    assert_tables_equal(
        fit_and_compute_contributions(altered_df, channels)[0], terms_df
    )


def test_market_models_explain_most_holdout_variance(spark, medium_tables):
    contributions_df = mix.market_mix_contributions(spark, medium_tables)
    by_market = (
        contributions_df.where("component = 'residual' AND NOT is_train")
        .toPandas()
        .groupby("market_id")
    )
    mse = by_market.contribution.agg(lambda errors: (errors**2).mean())
    assert (1 - mse / by_market.total_revenue.var()).median() > 0.8


def test_market_contributions_handle_gaps_nulls_and_single_day_series(
    spark, odd_tables
):
    contributions_df = mix.market_mix_contributions(spark, odd_tables).where(
        isnotnull("total_revenue")
    )
    totals_df = contributions_df.groupBy("market_id", "date").agg(
        F.sum("contribution").alias("total_revenue")
    )
    expected_sql = "SELECT market_id, date, total_revenue FROM market_mix_raw WHERE total_revenue NOT NULL"
    assert_tables_equal(totals_df, run_sql(expected_sql, odd_tables))


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_contributions_sum_to_daily_revenue(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_pdf = mix.mmm_channel_contributions(spark, data_dir).toPandas()
    revenue = (
        compute_expected_pdf("revenue_training_set", data_dir)
        .groupby("date")
        .total_revenue.sum()
    )
    daily_totals = result_pdf.groupby("date").contribution.sum()
    pd.testing.assert_series_equal(daily_totals, revenue, check_names=False, atol=1e-5)
    assert (
        result_pdf.query("component not in ('baseline', 'residual')").contribution >= 0
    ).all()
