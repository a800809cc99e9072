"""Test the least-squares models and their downstream jobs against a NumPy reference."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from funnelmart.config import DEFAULT_CONFIG
from funnelmart.jobs import load_expected_sql
from funnelmart.models import training
from funnelmart.models.backtest import backtest
from funnelmart.models.forecast import compare_scenarios
from funnelmart.models.linear import LinearModel, evaluate_model, fit_least_squares
from funnelmart.models.response import calibrate_decays
from funnelmart.plans import forecasting, mix
from funnelmart.sources.warehouse import Warehouse
from tests.support import to_multiset, day, compute_expected_pdf, make_df, run_sql

MODELS = {
    "revenue_model": (
        "revenue_training_set",
        DEFAULT_CONFIG.revenue_features,
        "total_revenue",
    ),
    "cac_model": ("cac_training_set", DEFAULT_CONFIG.cac_features, "cac"),
}


def close_to(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-7, nan_ok=True)


class NumpyFit:
    """Reference least-squares fit on the ``is_train`` rows of a pandas DataFrame, with mean imputation."""

    def __init__(self, pdf, features, label):
        self.rows = pdf
        self.features = list(features)
        self.label = label
        train_pdf = pdf[pdf.is_train]
        x = train_pdf[self.features].astype(float)
        self.means = x.mean()
        self.centre = train_pdf[label].mean()
        non_constant_cols = x.columns[x.nunique() > 1]
        x_scaled = ((x - self.means) / x.std())[non_constant_cols].fillna(0)
        coefficients = (
            np.linalg.lstsq(x_scaled, train_pdf[label] - self.centre)[0]
            / x.std()[non_constant_cols]
        )
        self.weights = coefficients.reindex(self.features, fill_value=0.0)
        self.terms = {
            **self.weights,
            "intercept": self.centre - (self.weights * self.means).sum(),
        }

    def effects(self, pdf):
        return ((pdf[self.features].astype(float) - self.means) * self.weights).fillna(
            0
        )

    def predict(self, pdf):
        return self.centre + self.effects(pdf).sum(axis=1)

    def errors(self, is_train):
        split_pdf = self.rows[self.rows.is_train == is_train]
        labels = split_pdf[self.label]
        residuals = labels - self.predict(split_pdf)
        r2 = 1 - (residuals**2).sum() / ((labels - labels.mean()) ** 2).sum()
        return residuals.abs().mean(), (residuals**2).mean() ** 0.5, r2


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fits(tables):
    return {
        name: NumpyFit(compute_expected_pdf(training_set, tables), features, label)
        for name, (training_set, features, label) in MODELS.items()
    }


@pytest.fixture(scope="module")
def stored(spark, tables, tmp_path_factory):
    """Return a warehouse containing the trained revenue and CAC models."""
    root = tmp_path_factory.mktemp("models")
    forecasting.revenue_model(spark, tables, root)
    forecasting.cac_model(spark, tables, root)
    return Warehouse(spark, root)


@pytest.mark.parametrize("name", MODELS)
def test_stored_weights_match_numpy(stored, fits, name):
    model = LinearModel.from_terms(stored.read(name))
    fit = fits[name]
    assert {**model.weights, "intercept": model.intercept} == close_to(fit.terms)
    assert model.means == close_to(dict(fit.means))
    assert model.training_rows == fit.rows.is_train.sum()


def test_evaluation_metrics_match_numpy(spark, tables, stored, fits):
    rows = forecasting.model_evaluation(spark, tables, stored.root).collect()
    assert len({(row.model, row.split) for row in rows}) == len(rows) == 4
    for row in rows:
        fit = fits[row.model]
        is_train = row.split == "train"
        dates = fit.rows.date[fit.rows.is_train == is_train]
        assert row.row_count == len(dates)
        assert (row.first_date, row.last_date) == (min(dates), max(dates))
        assert (row.mae, row.rmse, row.r2) == close_to(fit.errors(is_train))


def test_backtest_matches_numpy(spark, tables, fits):
    expected = {}
    for name, fit in fits.items():
        months = fit.rows.date.map(lambda date: date.replace(day=1))
        for month in set(months):
            if fit.rows.date[months < month].nunique() >= 180:
                fold_pdf = fit.rows.assign(is_train=months < month)[months <= month]
                fold_fit = NumpyFit(fold_pdf, fit.features, fit.label)
                test_pdf = fold_pdf[~fold_pdf.is_train]
                bias = (test_pdf[fit.label] - fold_fit.predict(test_pdf)).mean()
                baseline_mae = (test_pdf[fit.label] - fold_fit.centre).abs().mean()
                errors = bias, *fold_fit.errors(False)[:2], baseline_mae
                expected[name, month] = close_to(
                    (fold_pdf.is_train.sum(), len(test_pdf), *errors)
                )
    rows = forecasting.model_backtest(spark, tables).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_backtest_imputes_nulls_and_drops_constants_using_only_training_rows(spark):
    train_rows = [
        ("2025-01-01", 1, 5, 10),
        ("2025-01-02", 3, 5, 30),
        ("2025-01-03", None, 5, 20),
    ]
    test_rows = [("2025-02-01", 5, 9, 54), ("2025-02-02", None, 0, 18)]
    df = make_df(
        spark,
        "date date, x double, constant double, y double",
        train_rows * 2 + test_rows,
    )
    [row] = backtest(df, ["x", "constant"], "y", min_days=3).collect()
    assert row[1:] == close_to((6, 2, 1, 3, 10**0.5, 18))


def test_feature_attributions_match_numpy(spark, tables, stored, fits):
    fit = fits["cac_model"]
    expected = fit.effects(fit.rows[~fit.rows.is_train]).abs().mean()
    rows = (
        forecasting.cac_global_explain(spark, tables, stored.root)
        .orderBy("rank")
        .collect()
    )
    assert {row.feature: row.attribution for row in rows} == close_to(dict(expected))
    assert [row.feature for row in rows] == sorted(
        fit.features, key=lambda f: (-expected[f], f)
    )


def rounded_adstock(series, decay):
    def compute_adstock(index):
        window = series[max(index - 2, 0) : index + 1][::-1]
        weighted_sum = sum(
            Decimal(f"{x:.2f}") * Decimal(decay) ** lag for lag, x in enumerate(window)
        )
        return float(weighted_sum.quantize(Decimal("0.01"), ROUND_HALF_UP))

    return [compute_adstock(index) for index in range(len(series))]


def test_forecast_and_scenario_totals_match_numpy(spark, tables, stored, fits):
    channel_patterns = {
        "linkedin": "LinkedIn Ads",
        "google": "Google Ads",
        "email": "Email%",
    }
    channel_patterns |= {"organic": "Organic Search", "events": "Events"}
    channel_sums_sql = ", ".join(
        f"ifnull(sum(planned_{metric}) FILTER (channel LIKE '{pattern}'), 0)::DOUBLE AS {metric}_{name}"
        for name, pattern in channel_patterns.items()
        for metric in ("spend", "impressions")
    )
    daily_pdf = run_sql(
        f"""SELECT scenario, plan_date, ifnull(sum(planned_spend), 0) AS planned_spend, {channel_sums_sql},
                   dayofweek(plan_date) + 1 AS day_of_week, month(plan_date) AS month,
                   month(plan_date) AS month_of_year, quarter(plan_date) AS quarter
            FROM spend_plans_raw GROUP BY scenario, plan_date ORDER BY scenario, plan_date""",
        tables,
    ).to_pandas()
    history_pdf = (
        compute_expected_pdf("mmm_features", tables)
        .dropna(subset="date")
        .sort_values("date")
    )
    for _, plan_pdf in daily_pdf.groupby("scenario"):
        prior_pdf = history_pdf[history_pdf.date < plan_pdf.plan_date.min()]
        for column, decay in [("spend_linkedin", "0.7"), ("spend_google", "0.6")]:
            adstock = rounded_adstock([*prior_pdf[column], *plan_pdf[column]], decay)
            daily_pdf.loc[plan_pdf.index, f"adstock_{column}"] = adstock[
                len(prior_pdf) :
            ]
    daily_pdf["predicted_revenue"] = fits["revenue_model"].predict(daily_pdf)
    daily_pdf["predicted_cac"] = fits["cac_model"].predict(daily_pdf)

    forecast_df = forecasting.spend_plan_forecast(spark, tables, stored.root)
    actual_pdf = forecast_df.orderBy("scenario", "plan_date").toPandas()
    pd.testing.assert_frame_equal(actual_pdf, daily_pdf[actual_pdf.columns], rtol=1e-8)

    scenarios = forecasting.spend_scenario_comparison(
        spark, tables, stored.root
    ).collect()
    assert len(scenarios) == daily_pdf.scenario.nunique() and any(
        row.is_efficient for row in scenarios
    )
    for row in scenarios:
        plan_pdf = daily_pdf[daily_pdf.scenario == row.scenario]
        spend = plan_pdf.planned_spend.sum()
        revenue = plan_pdf.predicted_revenue.sum()
        expected = (
            len(plan_pdf),
            spend,
            revenue,
            plan_pdf.predicted_cac.mean(),
            revenue / spend,
        )
        assert tuple(row)[1:6] == close_to(expected)


def test_crm_features_are_point_in_time_correct(spark, tables):
    features_sql = f"""
        SELECT t.*, f.* FROM ({load_expected_sql("cac_training_set")}) t, LATERAL (
            SELECT avg(if(created_date < t.date, deal_size, NULL)) AS avg_deal_size,
                   avg(if(created_date < t.date, icp_score, NULL)) AS avg_icp_score,
                   avg(if(close_date < t.date AND close_date >= created_date,
                          close_date - created_date, NULL)) AS avg_cycle_days
            FROM crm_opportunities_raw o WHERE o.campaign_id = t.campaign_id) f"""
    features = [*DEFAULT_CONFIG.cac_features, *training.CRM_FEATURES]
    fit = NumpyFit(run_sql(features_sql, tables).to_pandas(), features, "cac")
    terms = forecasting.cac_model_crm(spark, tables).collect()
    assert {row.term: row.weight for row in terms} == close_to(fit.terms)
    assert [row.eval_r2 for row in terms] == close_to(
        [fit.errors(is_train=False)[2]] * len(terms)
    )


def test_decay_calibration_matches_numpy(spark, tables):
    daily_pdf = (
        compute_expected_pdf("mmm_features", tables)
        .dropna(subset="date")
        .sort_values("date")
    )
    daily_pdf["is_train"] = np.arange(len(daily_pdf)) < len(daily_pdf) * 4 // 5
    ordinals = np.array([date.toordinal() for date in daily_pdf.date])
    lags = ordinals[:, None] - ordinals

    rows = mix.adstock_decay_calibration(spark, tables).collect()
    assert len({tuple(row)[:2] for row in rows}) == len(rows) == 100
    for row in rows:
        for channel in ("linkedin", "google"):
            weights = (
                (row[f"{channel}_decay_pct"] / 100) ** lags.clip(0)
                * (lags >= 0)
                * (lags < 28)
            )
            daily_pdf[channel] = weights @ daily_pdf[f"spend_{channel}"].fillna(0)
        fit = NumpyFit(daily_pdf, ["linkedin", "google"], "total_revenue")
        assert [row.linkedin_weight, row.google_weight] == close_to(list(fit.weights))
        assert row.train_rmse == close_to(fit.errors(is_train=True)[1])
        assert row.eval_rmse == close_to(fit.errors(is_train=False)[1])
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.eval_rmse)
    ]


def test_decay_calibration_prefers_lowest_decay_for_unused_channel(spark):
    spend = [100.0 * (n % 5 == 0) + n % 3 for n in range(60)]
    revenue = [
        50 + sum(0.5**k * spend[n - k] for k in range(min(n + 1, 28)))
        for n in range(60)
    ]
    dates = [day("2025-01-01") + dt.timedelta(n) for n in range(60)]
    schema = (
        "date date, spend_linkedin double, total_revenue double, spend_google double"
    )
    grid_df = calibrate_decays(make_df(spark, schema, zip(dates, spend, revenue)))
    assert tuple(grid_df.where("is_best").first())[:6] == close_to((50, 0, 1, 0, 0, 0))


def test_stored_model_is_applied_without_retraining(spark, small_tables, tmp_path):
    stub_model = LinearModel(5.0, {"quarter": 2.0}, {"quarter": 0.0}, training_rows=1)
    Warehouse(spark, tmp_path).replace(
        forecasting.CAC_MODEL, stub_model.to_terms(spark)
    )
    attributions_df = forecasting.cac_global_explain(spark, small_tables, tmp_path)
    assert to_multiset(attributions_df.select("feature", "weight")) == to_multiset(
        [("quarter", 2.0)]
    )


def test_fit_recovers_known_weights_with_constant_and_all_null_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a",
        "id * id % 7 AS b",
        "if(id < 9, 3, NULL) AS constant",
        "double(NULL) AS empty",
    )
    model = fit_least_squares(
        df.withColumn("y", expr("10 + 2 * a - 3 * b")), df.columns, "y"
    )
    assert model.weights == close_to({"a": 2, "b": -3, "constant": 0, "empty": 0})
    assert (model.intercept, model.means["empty"]) == (close_to(10), None)
    assert LinearModel.from_terms(model.to_terms(spark)) == model


@pytest.mark.parametrize("size", [1, 2, 3, 5, 40])
def test_fit_handles_collinear_features(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        rng.normal(size=(size, 4)) * [1e5, 1, 30, 1e3], columns=[*"abcy"]
    )
    pdf = pdf.assign(twice=2 * pdf.a, mixed=pdf.b - pdf.c, is_train=True)
    features = ["a", "b", "c", "twice", "mixed"]
    df = spark.createDataFrame(pdf)
    predictions = df.select(fit_least_squares(df, features, "y").score()).collect()
    expected = NumpyFit(pdf, features, "y").predict(pdf)
    assert [row[0] for row in predictions] == close_to(list(expected))


def test_constant_label_gives_intercept_only_model_and_null_r2(spark):
    df = spark.range(9).selectExpr(
        "id AS a", "0.1D AS y", "true AS is_train", "DATE '2025-01-01' AS date"
    )
    model = fit_least_squares(df, ["a"], "y")
    assert (model.weights, model.intercept) == ({"a": 0}, close_to(0.1))
    assert evaluate_model(model, df, "y").first().r2 is None


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no training rows"):
        fit_least_squares(make_df(spark, "a double, y double", []), ["a"], "y")


def test_sequential_split_keeps_each_date_in_one_split(spark):
    daily_df = make_df(
        spark, "date date, rows bigint", [(f"2025-01-0{n}", n) for n in (1, 2, 3, 4)]
    )
    split_df = training.sequential_split(daily_df, 0.4, col("rows")).orderBy("date")
    assert [row.is_train for row in split_df.collect()] == [True, True, True, False]
    split_df = training.sequential_split(daily_df, 0.41, col("rows")).orderBy("date")
    assert [row.is_train for row in split_df.collect()] == [True, True, False, False]


def test_cac_outlier_threshold_is_exclusive(spark):
    rows = [("2025-01-01", 1, True, cac) for cac in (-1, 0, 49_999.99, 50_000, None)]
    schema = "date date, campaign_id bigint, is_paid_channel boolean, cac double"
    labels_df = training.build_cac_labels(make_df(spark, schema, rows))
    assert sorted(row.cac for row in labels_df.collect()) == [-1, 0, 49_999.99]


def test_only_pareto_optimal_scenarios_are_efficient(spark):
    expected = {
        "big": (100, 9, 1, True),
        "big twin": (100, 9, 1, True),
        "big but dearer": (100, 10, 1, False),
        "smaller at equal cost": (80, 9, 4, False),
        "lean": (-5, 2, 5, True),
    }
    schema = "scenario string, planned_spend double, predicted_revenue double, predicted_cac double"
    forecast_df = make_df(
        spark, schema, [(name, 0, *values[:2]) for name, values in expected.items()]
    )
    assert {
        row.scenario: (row.predicted_revenue, row.mean_predicted_cac, *tuple(row)[-2:])
        for row in compare_scenarios(forecast_df)
        .where("predicted_roas IS NULL")
        .collect()
    } == expected
