"""A fitted linear model: scoring, explaining, evaluating, saving and loading.

The model is a table of weights on the original feature scale. Scoring needs only arithmetic and a
lookup join per categorical feature, so it runs in generated JVM code on batch and streaming data.
"""

import json
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tripflow import storage
from tripflow.functions.numbers import finite
from tripflow.functions.text import key_text
from tripflow.ml.features import FeatureSpec, index_categories, write_vocabulary
from tripflow.operators.joins import lookup_join

INTERCEPT = "intercept"

_WEIGHT_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "category": pa.string(),
        "weight": pa.float64(),
        "mean": pa.float64(),
    }
)


@dataclass(frozen=True)
class Weight:
    """The coefficient and training mean of one model input.

    For a numeric feature, the mean also imputes nulls. For a category, it is the fraction of rows.
    """

    feature: str
    category: str | None
    weight: float
    mean: float


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a weight per numeric feature, and a weight per category seen in training."""

    features: FeatureSpec
    weights: tuple[Weight, ...]

    @property
    def prediction(self) -> str:
        """The name of the prediction column."""
        return f"predicted_{self.features.label}"

    @property
    def baseline(self) -> float:
        """The mean prediction over the training rows."""
        return sum(weight.weight * weight.mean for weight in self.weights)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights, with the ``fill_value`` used to impute each numeric feature."""
        fill_value = when(col("feature").isin(*self.features.numeric), col("mean"))
        return self._table(spark).select(
            "feature", "category", "weight", fill_value.alias("fill_value")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction. Missing numeric values are mean-imputed; unseen categories add 0."""
        joined_df, terms = self._terms(df)
        return joined_df.select(*df.columns, self._total(terms))

    def explain(self, df: DataFrame, k: int = 3) -> DataFrame:
        """Add the prediction and the top ``k`` features by absolute attribution.

        A feature's attribution is its term in the prediction minus that term's training mean, so
        the baseline, the listed attributions and ``other_attribution`` add up to the prediction.
        """
        joined_df, terms = self._terms(df)
        if not 1 <= k <= len(terms):
            raise ValueError(f"k must lie between 1 and {len(terms)}")
        attributions = {
            name: term - self._mean_term(name) for name, term in terms.items()
        }
        entries = [
            struct(
                (-F.abs(value)).alias("rank"),
                lit(name).alias("name"),
                value.alias("value"),
            )
            for name, value in attributions.items()
        ]
        ranked_df = joined_df.select(
            *df.columns,
            self._total(terms),
            sort_array(array(*entries)).alias("_ranked"),
        )
        columns = {"baseline": lit(self.baseline)}
        for rank in range(k):
            columns[f"feature_{rank + 1}"] = col("_ranked")[rank]["name"]
            columns[f"attribution_{rank + 1}"] = col("_ranked")[rank]["value"]
        other_attributions = (
            col("_ranked")[rank]["value"] for rank in range(k, len(terms))
        )
        columns["other_attribution"] = sum(other_attributions, lit(0.0))
        return ranked_df.withColumns(columns).drop("_ranked")

    def errors(self, df: DataFrame) -> DataFrame:
        """Score the labelled rows and add ``error``: prediction minus label."""
        label = col(self.features.label)
        scored_df = self.predict(df.filter(finite(label).isNotNull()))
        return scored_df.withColumn("error", col(self.prediction) - label)

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Aggregate the labelled rows into ``row_count``, ``mae``, ``mse``, ``rmse`` and ``r2``."""
        error = col("error")
        mse = avg(error * error)
        return self.errors(df).agg(
            count("*").alias("row_count"),
            avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            (1 - try_divide(mse, var_pop(self.features.label))).alias("r2"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Export the weights, fill values and vocabularies, overwriting any previous export."""
        weights_df = self._table(spark).coalesce(1)
        storage.overwrite_output(weights_df, f"{model_dir}/weights")
        write_vocabulary(index_categories(weights_df), f"{model_dir}/vocabulary")
        storage.write_text_file(
            spark, f"{model_dir}/features.json", json.dumps(asdict(self.features))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load a saved model from ``model_dir``."""
        spec = json.loads(storage.read_text_file(spark, f"{model_dir}/features.json"))
        features = FeatureSpec(
            spec["label"], tuple(spec["numeric"]), tuple(spec["categorical"])
        )
        weights = spark.read.parquet(f"{model_dir}/weights").collect()
        return cls(features, tuple(Weight(**row.asDict()) for row in weights))

    def _table(self, spark: SparkSession) -> DataFrame:
        table = pa.Table.from_pylist(
            [asdict(weight) for weight in self.weights], _WEIGHT_SCHEMA
        )
        return spark.createDataFrame(table)

    def _weights_of(self, feature: str) -> list[Weight]:
        return [weight for weight in self.weights if weight.feature == feature]

    def _mean_term(self, feature: str) -> float:
        return sum(weight.weight * weight.mean for weight in self._weights_of(feature))

    def _terms(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` joined to its category weights, and each feature's prediction term."""
        terms = {}
        for name in self.features.numeric:
            (coefficient,) = self._weights_of(name)
            terms[name] = coefficient.weight * coalesce(
                finite(col(name)), lit(coefficient.mean)
            )
        weights_df = self._table(df.sparkSession)
        for name in self.features.categorical:
            category_weights = weights_df.filter(col("feature") == name).select(
                key_text(col("category")).alias("_key"), col("weight").alias(f"_{name}")
            )
            keyed_df = df.withColumn("_key", key_text(col(name)))
            df = lookup_join(keyed_df, category_weights, ["_key"], "left")
            terms[name] = coalesce(f"_{name}", lit(0.0))
        return df, terms

    def _total(self, terms: dict[str, Column]) -> Column:
        (intercept,) = self._weights_of(INTERCEPT)
        return sum(terms.values(), lit(intercept.weight)).alias(self.prediction)
