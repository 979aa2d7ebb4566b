"""Tests for the tip model, using NumPy least squares as the reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql, assert_rows, collect_rows, run_sql, table
from tripflow.ml import tips, training
from tripflow.ml.features import FeatureSpec, with_holdout, with_split
from tripflow.ml.linear_model import LinearModel
from tripflow.operators.ride_messages import JSON_FIELD_NAMES
from tripflow.plans import tips as plans
from tripflow.plans.ride_streams import stream_tip_predictions
from tripflow.plans.tips_sql import LABELLED_TRIPS
from tripflow.sources.dataset import Dataset

NUMERIC = list(tips.TIP_FEATURES.numeric)
CATEGORICAL = list(tips.TIP_FEATURES.categorical)
SMALL_FEATURES = FeatureSpec("y", ("x",), ("kind",))
SMALL_SCHEMA = "x double, kind string, y double"


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def compute_feature_contributions(
    weights: pd.DataFrame, pdf: pd.DataFrame
) -> pd.DataFrame:
    """Compute each feature's contribution to the prediction from the weight table."""
    contributions = {}
    for name, group in weights.groupby("feature"):
        if name in CATEGORICAL:
            lookup = dict(zip(group.category.fillna("none"), group.weight))
            contributions[name] = pdf[name].fillna("none").map(lookup).fillna(0.0)
        elif name in NUMERIC:
            contributions[name] = group.weight.item() * pdf[name].fillna(
                group.fill_value.item()
            )
        else:
            contributions[name] = group.weight.item()
    return pd.DataFrame(contributions)


@pytest.fixture(scope="module")
def labelled(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, f"FROM {LABELLED_TRIPS}").to_pandas()


@pytest.fixture(scope="module")
def least_rmse(labelled) -> float:
    imputed = labelled[NUMERIC].fillna(labelled[NUMERIC].mean())
    design = np.hstack(
        [imputed, pd.get_dummies(labelled[CATEGORICAL], dummy_na=True, dtype=float)]
    )
    coefficients, *_ = np.linalg.lstsq(design, labelled.tip_amount)
    return rmse(design @ coefficients - labelled.tip_amount)


@pytest.fixture(scope="module")
def weights(spark, data_dir) -> pd.DataFrame:
    return plans.tip_model_train(spark, data_dir).toPandas()


def test_predictions_are_consistent_with_weights(spark, data_dir, weights, least_rmse):
    predictions_df = plans.tip_model_predict(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_tip_amount"), data_dir, f"FROM {LABELLED_TRIPS}"
    )
    pdf = predictions_df.toPandas()
    expected = compute_feature_contributions(weights, pdf).sum(axis=1)
    np.testing.assert_allclose(pdf.predicted_tip_amount, expected, atol=1e-4)
    assert least_rmse <= rmse(expected - pdf.tip_amount) <= 1.02 * least_rmse


def test_evaluation_metrics_match_reference(spark, data_dir, weights, labelled):
    errors = (
        compute_feature_contributions(weights, labelled).sum(axis=1)
        - labelled.tip_amount
    )
    mse = rmse(errors) ** 2
    r2 = 1 - mse / np.var(labelled.tip_amount)
    expected = len(errors), errors.abs().mean(), mse, mse**0.5, r2
    assert tuple(plans.tip_model_evaluate(spark, data_dir).first()) == pytest.approx(
        expected
    )


def test_attributions_are_ranked_and_sum_to_prediction(spark, data_dir, weights):
    pdf = plans.tip_model_explain(spark, data_dir).toPandas()
    top_attributions = pdf[
        ["attribution_1", "attribution_2", "attribution_3"]
    ].to_numpy()
    assert (np.diff(np.abs(top_attributions)) <= 0).all()
    total = pdf.baseline + top_attributions.sum(axis=1) + pdf.other_attribution
    np.testing.assert_allclose(total, pdf.predicted_tip_amount, atol=1e-9)

    fare = weights[weights.feature == "fare_amount"]
    fare_ranked_first = pdf[pdf.feature_1 == "fare_amount"]
    expected = fare.weight.item() * (
        fare_ranked_first.fare_amount - fare.fill_value.item()
    )
    np.testing.assert_allclose(fare_ranked_first.attribution_1, expected, atol=1e-6)
    split_pdf = tips.split_trips(Dataset(spark, data_dir).trips("yellow")).toPandas()
    np.testing.assert_allclose(
        pdf.baseline, split_pdf[split_pdf.split_name == "train"].tip_amount.mean()
    )


def test_tuning_selects_trial_with_lowest_eval_rmse(spark, data_dir, least_rmse):
    trials = plans.tip_model_tune(spark, data_dir).toPandas()
    assert list(trials.trial_id) == [1, 2, 3, 4, 5]
    assert trials.l1_reg.between(0, 20).all() and trials.l1_reg.is_unique
    assert set(trials.l2_reg) == {0, 0.1, 1, 10}
    best_trial = trials[trials.is_best]
    assert best_trial.eval_rmse.item() == trials.eval_rmse.min()
    assert least_rmse <= best_trial.overall_rmse.item() <= 1.02 * least_rmse


def test_saved_model_matches_original_on_all_trips(spark, data_dir, weights):
    pdf = plans.tip_saved_model_scoring(spark, data_dir).toPandas()
    row_counts = {
        s: run_sql(data_dir, f"FROM {s}_trips").num_rows for s in ("yellow", "green")
    }
    assert pdf.service.value_counts().to_dict() == row_counts
    expected = compute_feature_contributions(weights, pdf).sum(axis=1)
    np.testing.assert_allclose(pdf.predicted_tip_amount, expected, atol=1e-4)


def test_streaming_predictions_match_batch(spark, data_dir, weights):
    fields = ", ".join(
        f"try_cast(body ->> '{JSON_FIELD_NAMES.get(name, name)}' AS {data_type}) AS {name}"
        for name, data_type in tips.FEATURE_COLUMNS.items()
    )
    rides_sql = f"""
        SELECT partition_no, offset_no, {fields}
        FROM (
            SELECT *, try(decode(msg_value)::json) AS body FROM ride_messages WHERE topic = 'rides'
        )
        WHERE json_type(body) = 'OBJECT'
    """
    predictions_df = stream_tip_predictions(spark, data_dir)
    assert_matches_sql(predictions_df.drop("predicted_tip_amount"), data_dir, rides_sql)
    pdf = predictions_df.toPandas()
    expected = compute_feature_contributions(weights, pdf).sum(axis=1)
    np.testing.assert_allclose(pdf.predicted_tip_amount, expected, atol=1e-4)


def test_predictions_are_finite_for_edge_case_trips(spark, awkward_dir):
    pdf = plans.tip_saved_model_scoring(spark, awkward_dir).toPandas()
    assert np.isfinite(pdf.predicted_tip_amount).all()


def test_split_holds_out_20_percent_of_keys_in_each_group(spark, data_dir):
    pdf = plans.tip_train_eval_split(spark, data_dir).toPandas()
    keys = pdf.drop_duplicates([*tips.TRIP_KEY, "split_name"])
    assert not keys.duplicated(list(tips.TRIP_KEY)).any()
    is_eval = keys.split_name == "eval"
    for grouping in (
        keys.vendorid,
        keys.tpep_pickup_datetime.dt.to_period("M"),
        keys.index * 0,
    ):
        group_stats = is_eval.groupby(grouping, dropna=False).agg(["mean", "size"])
        assert (
            (group_stats["mean"] - 0.2).abs() <= 2 / np.sqrt(group_stats["size"])
        ).all()


def test_holdout_excludes_hot_key(spark):
    uniform_df = spark.range(20_000)
    hot_key = with_split(uniform_df, ["id"]).where("split_name = 'eval'").first().id
    split_df = with_holdout(
        uniform_df.union(spark.range(10_000).select(lit(hot_key))), ["id"]
    )
    eval_df = split_df.where("split_name = 'eval'")
    assert eval_df.where(col("id") == hot_key).isEmpty()
    assert eval_df.count() == pytest.approx(0.2 * 30_000, rel=0.05)


@pytest.fixture(scope="module")
def exact_rows(spark):
    effects = {"a": 0.0, "": 1.0, "null": 2.0, None: 5.0}
    rows = [
        (x, category, 3 * x + effect)
        for x in (0.0, 1.0, 5.0)
        for category, effect in effects.items()
    ]
    return table(
        spark, SMALL_SCHEMA, rows + [(9.0, "a", None), (9.0, "a", float("nan"))]
    )


def test_model_fits_noiseless_data_and_round_trips(spark, exact_rows, tmp_path):
    model = training.TrainingSet(exact_rows, SMALL_FEATURES).fit()
    for _ in range(2):
        model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model
    (vocabulary_path,) = tmp_path.glob("vocabulary/feature=kind/*.txt")
    assert vocabulary_path.read_text() == "\na\nnull\n"

    new_rows = [
        (1.0, None),
        (1.0, "null"),
        (None, "a"),
        (float("inf"), ""),
        (0.0, "unseen"),
    ]
    predictions_df = model.predict(
        table(spark, "x double, kind string", new_rows).coalesce(1)
    )
    assert [row[-1] for row in collect_rows(predictions_df)] == pytest.approx(
        [8, 5, 6, 7, 2], abs=1e-4
    )


def test_strong_l1_penalty_yields_intercept_only_model(exact_rows):
    model = training.TrainingSet(exact_rows, SMALL_FEATURES).fit(
        training.Penalty(l1=1e6)
    )
    assert [weight.weight for weight in model.weights] == pytest.approx(
        [8, 0, 0, 0, 0, 0]
    )


def test_r2_is_null_for_constant_label(spark):
    df = table(spark, SMALL_SCHEMA, [(None, "a", 2.0), (None, "b", 2.0)])
    model = training.TrainingSet(df, SMALL_FEATURES).fit()
    assert_rows(model.evaluate(df), [(2, 0.0, 0.0, 0.0, None)])


def test_training_rejects_unlabelled_data_and_high_cardinality(spark, exact_rows):
    with pytest.raises(ValueError, match="no labelled rows"):
        training.TrainingSet(
            table(spark, SMALL_SCHEMA, [(1.0, "a", None)]), SMALL_FEATURES
        )
    with pytest.raises(ValueError, match="too many"):
        training.TrainingSet(
            exact_rows, SMALL_FEATURES, training.TrainingLimits(categories=3)
        )


def test_fit_raises_when_not_converged(exact_rows):
    with pytest.raises(RuntimeError, match="did not converge"):
        training.TrainingSet(
            exact_rows,
            SMALL_FEATURES,
            training.TrainingLimits(categories=4, iterations=1),
        ).fit()
