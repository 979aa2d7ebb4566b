"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan, table

TEXT_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": f"{TEXT_SCHEMA}, lang string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string",
    "benchmark": "item_id bigint, text string",
}
# The operators' internal and output column names, plus one name that requires quoting.
CLASHING_NAMES = """
    key _key found count Counts words hash start score kept shard slot part draw copy position place
    identity node root bag bands size block verdict rule host path tokens secrets contaminated
    n_words removed_lines assessment class_id row column_0 a.b
""".split()


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def text(seed: int, length: int, vocab_size: int = 5000) -> str:
    return " ".join(random_words(seed, length, vocab_size))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_unchanged(df: DataFrame, *overwritten: str) -> None:
    """Assert that each clashing column not in ``overwritten`` appears once and is unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    arrow_table = df.toArrow()
    assert arrow_table.num_rows
    for name in set(CLASHING_NAMES) - set(overwritten):
        assert set(arrow_table[name].to_pylist()) == {"mine"}, name


def assert_no_python_or_cartesian_nodes(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def write_tables(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    """Write all four tables with clashing extra columns. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        df = with_clashing_columns(table(spark, schema, tables.get(name, [])))
        df.repartition(3).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
