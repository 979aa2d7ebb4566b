"""Linear regression training and regularisation tuning with MLlib."""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, groupby

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    when,
)

from tripflow.functions.numbers import finite
from tripflow.functions.text import key_text
from tripflow.ml.features import EVAL, SPLIT_COLUMN, TRAIN, FeatureSpec, category_pairs
from tripflow.ml.linear_model import INTERCEPT, LinearModel, Weight
from tripflow.session import cached, map_concurrently

# Keeping every one-hot category alongside the intercept makes the features collinear, so the
# solution is not unique. A tiny L2 penalty selects the minimum-norm one without changing predictions.
_MIN_L2_PER_ROW = 1e-8


@dataclass(frozen=True)
class Penalty:
    """L1 and L2 penalties on standardised weights, relative to half the sum of squared errors."""

    l1: float = 0.0
    l2: float = 0.0


@dataclass(frozen=True)
class TrainingLimits:
    """Training limits. Exceeding one raises rather than truncating data or returning a partial fit.

    ``categories`` caps the total number of categorical values. The relative improvement per step
    must fall to ``tolerance`` within ``iterations`` passes over the data.
    """

    categories: int = 500_000
    iterations: int = 1000
    tolerance: float = 1e-6


NO_PENALTY = Penalty()
DEFAULT_LIMITS = TrainingLimits()


def _collect_feature_stats(
    rows: DataFrame, features: FeatureSpec, max_categories: int
) -> list[Row]:
    """Collect row counts and numeric feature means, first overall and then per feature category."""
    pairs = array_append(category_pairs(features), lit(None))
    means = [avg(finite(col(name))).alias(f"mean_{name}") for name in features.numeric]
    stats = (
        rows.select(inline(pairs), *features.numeric)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("rows"), *means)
        .withColumn("key", key_text(col("category")))
        .orderBy("feature", "key")
        .limit(max_categories + 2)
        .collect()
    )
    if not stats:
        raise ValueError("there are no labelled rows to train on")
    if len(stats) > max_categories + 1:
        raise ValueError(
            f"the features have over {max_categories} categories, too many to model"
        )
    return stats


def _one_hot_encode(
    rows: DataFrame, category_stats: Sequence[Row]
) -> tuple[DataFrame, list[str]]:
    """Add a one-hot vector column per categorical feature, preserving the given category order."""
    index_cols, vector_cols = [], []
    for name, categories in groupby(category_stats, lambda category: category.feature):
        index_cols.append(f"_{name}_index")
        vector_cols.append(f"_{name}_vector")
        indexer = StringIndexerModel.from_labels(
            [c.key for c in categories], "_key", index_cols[-1]
        )
        rows = indexer.transform(rows.withColumn("_key", key_text(col(name))))
    if vector_cols:
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=vector_cols, dropLast=False
        )
        rows = encoder.fit(rows).transform(rows)
    return rows, vector_cols


class TrainingSet:
    """Labelled rows encoded as feature ``vectors``. Feature statistics are computed once for all fits."""

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSpec,
        limits: TrainingLimits = DEFAULT_LIMITS,
    ):
        rows = rows.filter(finite(col(features.label)).isNotNull())
        overall_stats, *category_stats = _collect_feature_stats(
            rows, features, limits.categories
        )
        means = {
            name: float(overall_stats[f"mean_{name}"] or 0) for name in features.numeric
        }

        self._features = features
        self._limits = limits
        self._row_count = overall_stats.rows
        self._inputs = [
            *(Weight(name, None, 0.0, mean) for name, mean in means.items()),
            *(
                Weight(c.feature, c.category, 0.0, c.rows / overall_stats.rows)
                for c in category_stats
            ),
        ]

        imputed_cols = {
            name: coalesce(finite(col(name)), lit(m)) for name, m in means.items()
        }
        encoded_df, one_hot_cols = _one_hot_encode(
            rows.withColumns(imputed_cols), category_stats
        )
        assembler = VectorAssembler(
            inputCols=[*features.numeric, *one_hot_cols], outputCol="_inputs"
        )
        self.vectors = assembler.transform(encoded_df).select(features.label, "_inputs")

    def fit(self, penalty: Penalty = NO_PENALTY) -> LinearModel:
        """Fit a model with L-BFGS, whose memory use is linear in the number of weights."""
        l1 = penalty.l1 / self._row_count
        l2 = max(penalty.l2 / self._row_count, _MIN_L2_PER_ROW)
        lr_model = LinearRegression(
            featuresCol="_inputs",
            labelCol=self._features.label,
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2),
            solver="l-bfgs",
            maxIter=self._limits.iterations,
            tol=self._limits.tolerance,
        ).fit(self.vectors)
        if lr_model.summary.totalIterations >= self._limits.iterations:
            raise RuntimeError(
                f"the fit did not converge in {self._limits.iterations} iterations"
            )
        coefficients = lr_model.coefficients.toArray().tolist()
        weights = [
            replace(w, weight=c)
            for w, c in zip(self._inputs, coefficients, strict=True)
        ]
        intercept = Weight(INTERCEPT, None, lr_model.intercept, 1.0)
        return LinearModel(self._features, (intercept, *weights))


def train(
    rows: DataFrame,
    features: FeatureSpec,
    penalty: Penalty = NO_PENALTY,
    limits: TrainingLimits = DEFAULT_LIMITS,
) -> LinearModel:
    """Fit a model to the rows whose ``split_name`` is ``train``."""
    training_set = TrainingSet(
        rows.filter(col(SPLIT_COLUMN) == TRAIN), features, limits
    )
    with cached(training_set.vectors):
        return training_set.fit(penalty)


def sample_penalties(
    count: int,
    l1_range: tuple[float, float],
    l2_choices: Sequence[float],
    seed: int = 0,
) -> list[Penalty]:
    """Sample reproducible penalties: one L1 from each of ``count`` equal bins, cycling through L2 values."""
    rng = random.Random(seed)
    low, high = l1_range
    l2_values = rng.sample(list(l2_choices), len(l2_choices))
    l1_values = [low + (high - low) * (n + rng.random()) / count for n in range(count)]
    return [Penalty(l1, float(l2)) for l1, l2 in zip(l1_values, cycle(l2_values))]


@dataclass(frozen=True)
class Trial:
    """A fitted candidate model with its RMSE on the evaluation split and on the full dataset."""

    trial_id: int
    penalty: Penalty
    model: LinearModel
    eval_rmse: float
    overall_rmse: float


@dataclass(frozen=True)
class TuningResult:
    """The trials from one hyperparameter search."""

    trials: list[Trial]

    @property
    def best(self) -> Trial:
        """The trial with the lowest evaluation RMSE, breaking ties by lowest trial ID."""
        return min(self.trials, key=lambda trial: (trial.eval_rmse, trial.trial_id))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            {
                "trial_id": trial.trial_id,
                "l1_reg": trial.penalty.l1,
                "l2_reg": trial.penalty.l2,
                "eval_rmse": trial.eval_rmse,
                "overall_rmse": trial.overall_rmse,
                "is_best": trial is self.best,
            }
            for trial in self.trials
        ]
        trials_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        return trials_df.withColumn("trial_id", col("trial_id").cast("int"))


def tune(
    rows: DataFrame,
    features: FeatureSpec,
    penalties: Sequence[Penalty],
    parallelism: int = 2,
    limits: TrainingLimits = DEFAULT_LIMITS,
) -> TuningResult:
    """Fit one model per penalty, ``parallelism`` at a time, and evaluate each on the ``eval`` split."""
    training_set = TrainingSet(
        rows.filter(col(SPLIT_COLUMN) == TRAIN), features, limits
    )
    squared_error = col("error") * col("error")

    def run_trial(indexed_penalty: tuple[int, Penalty]) -> Trial:
        trial_id, penalty = indexed_penalty
        model = training_set.fit(penalty)
        # One query for all models would be slower: its generated code is too long for the JIT.
        eval_squared_error = when(col(SPLIT_COLUMN) == EVAL, squared_error)
        metrics = (
            model.errors(rows)
            .agg(sqrt(avg(eval_squared_error)), sqrt(avg(squared_error)))
            .first()
        )
        if metrics[0] is None:
            raise ValueError("there are no held-out rows to judge the trials on")
        return Trial(trial_id, penalty, model, *metrics)

    with cached(training_set.vectors):
        trials = map_concurrently(
            rows.sparkSession, run_trial, enumerate(penalties, 1), parallelism
        )
    return TuningResult(trials)
