"""Tip model plans, from building the feature table to scoring with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from tripflow import storage
from tripflow.ml import features, tips
from tripflow.ml.linear_model import LinearModel
from tripflow.ml.tips import FEATURE_COLUMNS, TIP_FEATURES
from tripflow.operators.unions import union_services
from tripflow.sources import catalog
from tripflow.sources.dataset import Dataset


def _read_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).trips("yellow")


def _model_folder(spark: SparkSession, name: str = "tip_model") -> str:
    return f"{storage.create_scratch_dir(spark, 'models')}/{name}"


def _train_model(spark: SparkSession, data_dir: str) -> tuple[LinearModel, DataFrame]:
    """Train the tip model and return it with all labelled trips, including the holdout set."""
    yellow_df = _read_yellow_trips(spark, data_dir)
    return tips.train_tip_model(yellow_df), tips.get_labelled_trips(yellow_df).select(
        *FEATURE_COLUMNS
    )


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature table for tip prediction."""
    table = f"{catalog.create_scratch_namespace(spark, 'features')}.tip_features"
    return catalog.replace_table(
        tips.build_feature_table(_read_yellow_trips(spark, data_dir)), table
    )


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the model's seven features over all labelled trips."""
    return features.summarize_features(
        tips.get_labelled_trips(_read_yellow_trips(spark, data_dir)), TIP_FEATURES
    )


def tip_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature and write one vocabulary file per feature."""
    model_dir = _model_folder(spark)
    vocabulary_df = features.vocabulary(
        tips.get_labelled_trips(_read_yellow_trips(spark, data_dir)), TIP_FEATURES
    )
    vocabulary_df = storage.save(
        vocabulary_df, f"{storage.create_scratch_dir(spark, 'tips')}/categories"
    )
    features.write_vocabulary(vocabulary_df, f"{model_dir}/vocabulary")
    return vocabulary_df


def tip_train_eval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled trips into training and evaluation sets based only on the trip key."""
    split_df = features.with_split(
        tips.get_labelled_trips(_read_yellow_trips(spark, data_dir)), tips.TRIP_KEY
    )
    return split_df.select(
        *tips.TRIP_KEY, "fare_amount", "tip_amount", features.SPLIT_COLUMN
    )


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tip model, and return its weights."""
    model = tips.train_tip_model(_read_yellow_trips(spark, data_dir))
    model.save(spark, _model_folder(spark))
    return model.weight_table(spark)


def tip_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tip model's error metrics over all labelled trips."""
    model, labelled_df = _train_model(spark, data_dir)
    return model.evaluate(labelled_df)


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip for each labelled trip."""
    model, labelled_df = _train_model(spark, data_dir)
    return model.predict(labelled_df)


def tip_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feature attributions for each labelled trip's prediction."""
    model, labelled_df = _train_model(spark, data_dir)
    return model.explain(labelled_df, 3)


def tip_model_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization penalties over five trials, two at a time, and save the best model."""
    tuning_result = tips.tune_tip_model(
        _read_yellow_trips(spark, data_dir), trials=5, at_once=2
    )
    tuning_result.best.model.save(spark, _model_folder(spark, "tuned_tip_model"))
    return tuning_result.table(spark)


def tip_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the tip model, then use it to score all yellow and green trips."""
    trips_by_service = Dataset(spark, data_dir).trips_by_service("yellow", "green")
    model_dir = _model_folder(spark)
    tips.train_tip_model(trips_by_service["yellow"]).save(spark, model_dir)
    features_df = tips.prepare_features(union_services(trips_by_service)).select(
        "service", *FEATURE_COLUMNS
    )
    return LinearModel.load(spark, model_dir).predict(features_df)
