"""Mixing data sources to target weights using Poisson sampling.

A source is upsampled if its target share of the mixture exceeds its share of the corpus, and
downsampled if it is lower. Both use the same step: each document's copy count is drawn from a
Poisson distribution whose mean is its source's sampling rate. The count is computed by evaluating
the inverse CDF at a hash of the document, so the mixture and its order depend only on the documents
and the seed, not on partitioning or task retries.

A null source is treated as a regular source. Null and empty texts count as one byte. Rows with the
same ID and text get the same copy count and positions. Texts are never truncated, and empty input
produces empty output. Other columns are preserved unless their names collide with an added column.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tripflow.llm.arrays import bind, indexes, prefix_scan
from tripflow.llm.frames import (
    join_derived_columns,
    unique_column_name,
    store,
    text_or_empty,
    uniform_hash,
)

PARTITION_BYTES = 128 << 20
# Documents with more copies than this are replicated across multiple tasks.
COPIES_IN_PLACE = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each source's size in ``bytes``, target ``weight`` and required sampling ``rate``.

    Weights are fractions of the mixture's bytes, and the mixture is ``epochs`` times the size of
    the corpus. Explicit ``weights`` are normalized to sum to 1 over the sources present, and
    unlisted sources get weight 0. By default, a source's weight is proportional to its size raised
    to the power 1 / ``temperature``.
    """
    if temperature <= 0 or not all(
        0 <= n < math.inf for n in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative; temperature positive"
        )
    if weights is None:
        raw_weight = F.pow("bytes", 1 / temperature)
    else:
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        raw_weight = coalesce(*cases, lit(0.0))
    sources = store(
        docs.groupBy(col(source).cast("string").alias("source"))
        .agg(F.sum(octet_length(text_or_empty(text)) + 1).alias("bytes"))
        .withColumn("weight", raw_weight)
    )
    total_bytes, total_weight = sources.agg(F.sum("bytes"), F.sum("weight")).first()
    weight = col("weight") / (total_weight or 1.0)
    rate = weight * (epochs * (total_bytes or 0)) / col("bytes")
    return sources.withColumns({"weight": weight, "rate": rate})


def poisson_cdf_table(rate: Column) -> Column:
    """Return a Poisson CDF struct: the minimum count (``least``) and ``cumulative`` probabilities.

    The table covers at least nine standard deviations on each side of the mean, beyond the range
    of a 53-bit uniform draw. Probabilities are computed relative to that of ``least`` to avoid
    underflow at any rate.
    """
    margin = 9 * sqrt(rate)
    min_count = greatest(floor(rate - margin), lit(0))
    counts = sequence(min_count, ceil(rate + margin) + 30)
    ratios = transform(
        counts, lambda count, i: when(i == 0, 1.0).otherwise(rate / count)
    )
    prefix_sums = prefix_scan(
        prefix_scan(ratios, lambda a, b: a * b), lambda a, b: a + b
    )
    cdf = bind(
        prefix_sums, lambda sums: transform(sums, lambda s: s / element_at(sums, -1))
    )
    return struct(min_count.alias("least"), cdf.alias("cumulative"))


def poisson_quantile(table: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``probability``."""
    lower_tail = bind(
        probability, lambda p: F.filter(table["cumulative"], lambda x: x <= p)
    )
    return table["least"] + size(lower_tail)


def _replicate_locally(df: DataFrame, count: Column, copy_col: str) -> DataFrame:
    return df.withColumn(copy_col, explode(indexes(count)))


def _replicate_in_chunks(
    df: DataFrame, count: Column, copy_col: str, *repartition_args
) -> DataFrame:
    """Replicate rows in repartitioned chunks of about ``sqrt(count)`` to bound per-task fan-out."""
    chunk_size = ceil(sqrt(count))
    chunk_start = col(copy_col)
    chunks = df.withColumn(copy_col, explode(sequence(lit(0), count - 1, chunk_size)))
    copy_indices = sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)
    return chunks.repartition(*repartition_args, copy_col).withColumn(
        copy_col, explode(copy_indices)
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    numbered: bool = True,
) -> DataFrame:
    """Sample documents at their source's rate and shuffle them, dropping sources with no rate.

    If ``numbered``, adds ``copy``, a zero-based copy index per document, and ``position``, a value
    in [0, 1) by which the result is globally sorted.
    """
    cdf_tables = store(
        rates.select(
            struct("source").alias("key"), poisson_cdf_table(col("rate")).alias("table")
        )
    )
    mixture_bytes, max_rate = rates.agg(
        expr("sum(bytes * rate)"), F.max("rate")
    ).first()
    n_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((mixture_bytes or 0) / PARTITION_BYTES),
    )
    temp_cols = [
        unique_column_name(docs, name) for name in ("identity", "count", "nth", "place")
    ]
    hash_col, count_col, copy_col, position_col = temp_cols
    docs_with_counts = join_derived_columns(
        docs.withColumn(hash_col, xxhash64(lit(seed), doc_id, text_or_empty(text))),
        struct(col(source).cast("string").alias("source")),
        cdf_tables,
        lambda match: {
            count_col: poisson_quantile(match["table"], uniform_hash(hash_col))
        },
        how="inner",
    )
    copies = _replicate_locally(docs_with_counts, col(count_col), copy_col)
    if (max_rate or 0) > COPIES_IN_PLACE:
        is_low_fanout = col(count_col) <= COPIES_IN_PLACE
        chunked_copies = _replicate_in_chunks(
            docs_with_counts.filter(~is_low_fanout),
            col(count_col),
            copy_col,
            n_partitions,
            hash_col,
        )
        copies = copies.filter(is_low_fanout).union(chunked_copies)
    # Positions are uniform, so equal-width range partitions are balanced without a sampling pass.
    mixed = (
        copies.withColumn(position_col, uniform_hash(hash_col, copy_col))
        .repartitionById(n_partitions, (col(position_col) * n_partitions).cast("int"))
        .sortWithinPartitions(position_col)
    )
    if numbered:
        mixed = mixed.withColumns(
            {"copy": col(copy_col), "position": col(position_col)}
        )
    return mixed.drop(*temp_cols)
