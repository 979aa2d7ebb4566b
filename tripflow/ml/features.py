"""Feature specification, profiling and train/eval splitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    pmod,
    row_number,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from tripflow.functions.numbers import finite

SPLIT_COLUMN = "split_name"
TRAIN, EVAL = "train", "eval"

_SPLIT_BUCKETS = 500


@dataclass(frozen=True)
class FeatureSpec:
    """The label and feature column names of a regression model."""

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_SPLIT_BUCKETS))


def with_split(
    rows: DataFrame, keys: Sequence[str], eval_share: float = 0.2
) -> DataFrame:
    """Add ``split_name`` (``train`` or ``eval``), based only on a hash of the keys.

    Rows with equal keys share a split, and assignments are stable across reruns and added rows.
    """
    is_eval = _hash_bucket(keys) < eval_share * _SPLIT_BUCKETS
    return rows.withColumn(SPLIT_COLUMN, when(is_eval, EVAL).otherwise(TRAIN))


def with_holdout(
    rows: DataFrame,
    keys: Sequence[str],
    eval_share: float = 0.2,
    hot_share: float = 0.01,
    min_hot_rows: int = 100,
) -> DataFrame:
    """Split like :func:`with_split`, but maintain the holdout fraction under key skew.

    Hot keys, with more than ``hot_share`` of the rows and more than ``min_hot_rows``, always go to
    the training set. If held out, they would be missing from the model and would dominate its
    evaluation. They are detected in one pass by counting the rows in each of the 500 hash buckets.
    With a ``hot_share`` of 1, the split matches :func:`with_split` and is stable as rows are added.
    """
    bucket_sizes = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_buckets = [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > max(hot_share * total_rows, min_hot_rows)
    ]
    non_hot_share = 1 - sum(bucket_sizes[bucket] / total_rows for bucket in hot_buckets)
    split_df = with_split(rows, keys, eval_share / max(non_hot_share, 0.5))
    return split_df.withColumn(
        SPLIT_COLUMN,
        when(_hash_bucket(keys).isin(hot_buckets), TRAIN).otherwise(col(SPLIT_COLUMN)),
    )


def category_pairs(features: FeatureSpec) -> Column:
    """Build an array with one ``(feature, category)`` struct per categorical feature."""
    return array(
        *(
            struct(
                lit(name).alias("feature"), col(name).cast("string").alias("category")
            )
            for name in features.categorical
        )
    ).cast("array<struct<feature: string, category: string>>")


def summarize_features(rows: DataFrame, features: FeatureSpec) -> DataFrame:
    """Return one row per feature with its numeric statistics or cardinality, and null count."""
    statistics = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": avg,
        "stddev_value": stddev_samp,
    }

    def profile_feature(name: str) -> Column:
        is_numeric = name in features.numeric
        value = finite(col(name)).cast("double") if is_numeric else col(name)
        null_double = lit(None).cast("double")
        null_bigint = lit(None).cast("bigint")
        return struct(
            lit(name).alias("feature"),
            *(
                (agg_fn(value) if is_numeric else null_double).alias(stat)
                for stat, agg_fn in statistics.items()
            ),
            (null_bigint if is_numeric else count_distinct(value)).alias(
                "category_count"
            ),
            count_if(value.isNull()).alias("null_count"),
        )

    profiles = array(*map(profile_feature, features.numeric + features.categorical))
    return rows.agg(profiles.alias("profiles")).select(inline("profiles"))


def index_categories(pairs: DataFrame) -> DataFrame:
    """Index each ``feature``'s distinct non-null ``category`` values from 0, lexicographically."""
    categories = (
        pairs.select("feature", "category")
        .filter(col("category").isNotNull())
        .distinct()
    )
    window = Window.partitionBy("feature").orderBy("category")
    return categories.withColumn("category_index", row_number().over(window) - 1)


def vocabulary(rows: DataFrame, features: FeatureSpec) -> DataFrame:
    """Return the distinct values of each categorical feature, with their indices."""
    return index_categories(rows.select(inline(category_pairs(features))))


def write_vocabulary(vocabulary_df: DataFrame, output_dir: str) -> None:
    """Write one text file per feature, under ``feature=NAME``, with its values in index order."""
    sorted_df = vocabulary_df.repartition("feature").sortWithinPartitions(
        "feature", "category_index"
    )
    sorted_df.drop("category_index").write.mode("overwrite").partitionBy(
        "feature"
    ).text(output_dir)
