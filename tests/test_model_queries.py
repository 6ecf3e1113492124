"""Tests for the built-in model queries on sample data.

Results are compared with reference SQL where possible and checked against error bounds otherwise.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from wattloom.plans import models
from wattloom.plans.dashboard_sql import PERIODS
from wattloom.plans.features_sql import FOLD_ROLES, HISTORY_FEATURES, TEST_START
from wattloom.plans.forecasts_sql import PREDICTIONS_AFTER_FORECAST


@pytest.fixture(scope="module")
def result_of(spark, small_dir):
    """Run all model queries and return a function that looks up a query's result.

    The queries run concurrently because each spends most of its time waiting on small data.
    """
    functions = dict(inspect.getmembers(models, inspect.isfunction)).values()
    queries = [query for query in functions if inspect.getmodule(query) is models]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn=query: query_fn(spark, small_dir).toArrow()
            )
            for query in queries
        }
    return lambda query: futures[query].result().to_pandas()


@pytest.fixture(scope="module")
def features(small_dir) -> pd.DataFrame:
    return run_sql(
        f"SELECT *, ts < {TEST_START} AS trains FROM ({HISTORY_FEATURES})", small_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def test_rows(features) -> pd.DataFrame:
    return features[~features.trains]


@pytest.fixture(scope="module")
def bound(features, test_rows) -> float:
    """Return the MAE upper bound: half the test MAE of always predicting the training mean."""
    return (test_rows.value - features.value[features.trains].mean()).abs().mean() / 2


def test_baseline_predicts_every_test_row(result_of, test_rows, bound):
    predictions = result_of(models.train_baseline_trees)
    assert sorted(predictions.value) == sorted(test_rows.value)
    assert (predictions.predicted_value - predictions.value).abs().mean() < bound


@pytest.mark.parametrize(
    "query", [models.tune_depthwise_trees, models.tune_leafwise_trees]
)
def test_only_best_trial_is_evaluated_on_test_set(result_of, bound, query):
    trials = result_of(query).sort_values("cv_mae")
    assert trials.is_best.tolist() == trials.test_mae.notna().tolist() == [True, False]
    assert trials.test_mae.max() < bound


def test_comparison_report_has_exact_seasonal_naive_mae(result_of, test_rows, bound):
    report = result_of(models.model_comparison_report).set_index("model_name")
    assert report.test_rows.tolist() == [len(test_rows)] * 4
    assert report.mae["week_ago"] == pytest.approx(
        (test_rows.value - test_rows.lag_168).abs().mean()
    )
    assert report.mae.max() < bound
    np.testing.assert_allclose(report.gain, report.mae["baseline"] - report.mae)


def test_models_beat_base_prediction_with_enough_training_rows(spark, medium_dir):
    """A model whose trees contribute nothing would have the same MAE as its base prediction, the lag average."""
    mae_expr = "avg(abs(value - (lag_24 + lag_168) / 2))"
    base_mae = run_sql(
        f"SELECT {mae_expr} FROM ({HISTORY_FEATURES}) WHERE ts >= {TEST_START}",
        medium_dir,
    )[0][0].as_py()
    report = models.model_comparison_report(spark, medium_dir).where(
        "model_name != 'week_ago'"
    )
    assert [row.mae < 0.95 * base_mae for row in report.collect()] == [True] * 3


def test_three_saved_models_score_last_thirty_days(result_of, test_rows):
    recent_rows = test_rows[
        test_rows.groupby("series_id").ts.transform("max") - test_rows.ts
        <= pd.Timedelta(days=30)
    ]
    assert sorted(result_of(models.score_saved_models_recent).value) == sorted(
        3 * recent_rows.value.tolist()
    )


def test_cross_validation_uses_expanding_window_folds(result_of, small_dir):
    folds = result_of(models.cross_validate_trees).sort_values("fold_no")
    expected_sizes = (
        run_sql(FOLD_ROLES, small_dir)
        .to_pandas()
        .groupby(["fold_no", "fold_role"])
        .size()
    )
    assert (
        folds[["train_rows", "validate_rows"]].to_numpy().ravel().tolist()
        == expected_sizes.tolist()
    )


def test_walk_forward_reports_exact_row_counts_and_constant_mae(
    result_of, features, small_dir
):
    report = result_of(models.walk_forward_retraining).set_index("label")
    for label, start, end in (
        run_sql(PERIODS, small_dir).to_pandas().itertuples(index=False)
    ):
        train_values = features.value[features.ts < start]
        test_values = features.value[features.ts.between(start, end)]
        assert (label in report.index) == (
            not train_values.empty and not test_values.empty
        )
        if label in report.index:
            expected = [
                len(train_values),
                len(test_values),
                (test_values - train_values.mean()).abs().mean(),
            ]
            assert report.loc[
                label, ["train_rows", "test_rows", "constant_mae"]
            ].tolist() == pytest.approx(expected)


def test_feature_importance_masks_with_training_means(result_of, features):
    report = result_of(models.feature_importance)
    np.testing.assert_allclose(
        report.train_mean,
        features[features.trains][report.feature_name].mean(),
        atol=1e-9,
    )
    assert sorted(report.importance_rank) == list(range(1, 20))


def test_per_series_models_cover_eligible_series_and_beat_constant_baseline(
    result_of, features, test_rows
):
    report = result_of(models.train_per_series_models)
    assert set(report.series_id) == set(features.series_id[features.trains]) & set(
        test_rows.series_id
    )
    assert report.test_rows @ report.mae < report.test_rows @ report.constant_mae


def test_recursive_forecast_uses_first_day_predictions_as_lags(result_of):
    steps = result_of(models.recursive_tree_forecast).pivot(
        index="series_id", columns="step_no"
    )
    assert not steps.empty
    np.testing.assert_array_equal(
        steps.lag_24.iloc[:, 24:], steps.predicted_value.iloc[:, :24]
    )


def test_learned_forecasters_beat_hour_of_day_profile(result_of):
    quantiles = result_of(models.learned_quantile_forecast)
    assert (
        not quantiles.empty
        and quantiles.q50.between(quantiles.q10, quantiles.q90).all()
    )
    mae_by_model = result_of(models.compare_forecasters).set_index("model_name").mae
    assert (
        max(mae_by_model["quantile-network"], mae_by_model["recursive-trees"])
        < mae_by_model["hour-of-day"]
    )


def test_network_forecasts_same_hours_as_default_forecaster(result_of, small_dir):
    expected = run_sql(PREDICTIONS_AFTER_FORECAST, small_dir).to_pandas()
    actual = result_of(models.forecast_with_pretrained_model)
    expected_model_names = expected.model_name.replace(
        "seasonal-naive", "quantile-network"
    )
    assert sorted(zip(actual.series_id, actual.model_name)) == sorted(
        zip(expected.series_id, expected_model_names)
    )
