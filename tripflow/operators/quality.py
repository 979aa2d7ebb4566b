"""Declarative data quality tests.

Each rule defines a column constraint and can list its violations. Nulls violate only
:class:`NotNull`. :func:`build_quality_report` evaluates many rules across several models at once.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tripflow.operators.aggregates import count_by
from tripflow.operators.joins import lookup_join
from tripflow.operators.unions import union_all


@dataclass(frozen=True)
class RowRule(ABC):
    """A rule evaluated independently on each row, so multiple rules can share one scan."""

    column: str

    @abstractmethod
    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true for rows that violate the rule."""

    def offenders(self, df: DataFrame) -> DataFrame:
        return self.mark(df, "_broken").filter("_broken").drop("_broken")


@dataclass(frozen=True)
class NotNull(RowRule):
    """The column must not contain nulls."""

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Every value must be one of ``values``."""

    values: Sequence[object]

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, ~col(self.column).isin(list(self.values)))


@dataclass(frozen=True)
class Relationship(RowRule):
    """Referential integrity: every value must exist in column ``key`` of ``parent``."""

    parent: DataFrame
    key: str

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        parent_keys_df = self.parent.select(col(self.key).alias(self.column)).distinct()
        joined_df = lookup_join(
            df, parent_keys_df.withColumn(flag_col, lit(False)), [self.column], "left"
        )
        return joined_df.withColumn(
            flag_col, coalesce(flag_col, col(self.column).isNotNull())
        )


@dataclass(frozen=True)
class Unique:
    """Values must be unique. Violations are reported per duplicated value rather than per row."""

    column: str

    def offenders(self, df: DataFrame) -> DataFrame:
        non_null_df = df.filter(col(self.column).isNotNull())
        return count_by(non_null_df, [self.column], "occurrences").filter(
            col("occurrences") > 1
        )


@dataclass(frozen=True)
class DataTest:
    """A named rule for one model, with a failure severity."""

    model: str
    name: str
    rule: RowRule | Unique
    severity: Literal["warn", "error"] = "error"


def _add_failure_flags(
    df: DataFrame, rules: Sequence[RowRule]
) -> tuple[DataFrame, list[Column]]:
    flag_cols = [f"_broken_{index}" for index in range(len(rules))]
    for rule, flag_col in zip(rules, flag_cols):
        df = rule.mark(df, flag_col)
    return df, [col(flag_col) for flag_col in flag_cols]


def find_failing_rows(df: DataFrame, rules: Mapping[str, RowRule]) -> DataFrame:
    """Return each row once per rule it violates, with the rule's name as ``check_name``."""
    flagged_df, flags = _add_failure_flags(df, list(rules.values()))
    failed_checks = array(*(when(flag, name) for flag, name in zip(flags, rules)))
    failing_df = flagged_df.filter(reduce(or_, flags))
    exploded_df = failing_df.select(
        explode(failed_checks).alias("check_name"), *df.columns
    )
    return exploded_df.filter(col("check_name").isNotNull())


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return fully non-null keys duplicated within or across tables, with row counts per table."""
    all_keys_df = union_all(
        df.select(*keys, lit(name).alias("_table")).dropna()
        for name, df in tables.items()
    )
    counts = [count_if(col("_table") == name).alias(f"{name}_rows") for name in tables]
    key_counts_df = all_keys_df.groupBy(*keys).agg(*counts)
    return key_counts_df.filter(sum(col(f"{name}_rows") for name in tables) > 1)


def _count_failures(
    df: DataFrame, tests: Sequence[DataTest], failure_counts: list[Column]
) -> DataFrame:
    test_results = [
        struct(
            lit(test.model).alias("model"),
            lit(test.name).alias("test_name"),
            lit(test.severity).alias("severity"),
            failure_count.alias("failures"),
            when(lit(isinstance(test.rule, RowRule)), count("*")).alias("model_rows"),
        )
        for test, failure_count in zip(tests, failure_counts)
    ]
    return df.agg(array(*test_results).alias("outcomes")).select(inline("outcomes"))


def build_quality_report(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per test with its ``failures`` and ``status`` (``pass`` or the test's severity).

    A model's row-level rules are all evaluated in a single scan, which also computes ``model_rows``.
    """
    result_dfs = []
    for model in dict.fromkeys(test.model for test in tests):
        model_tests = [test for test in tests if test.model == model]
        row_tests = [test for test in model_tests if isinstance(test.rule, RowRule)]
        if row_tests:
            flagged_df, flags = _add_failure_flags(
                models[model], [test.rule for test in row_tests]
            )
            result_dfs.append(
                _count_failures(
                    flagged_df, row_tests, [count_if(flag) for flag in flags]
                )
            )
        result_dfs += [
            _count_failures(test.rule.offenders(models[model]), [test], [count("*")])
            for test in model_tests
            if not isinstance(test.rule, RowRule)
        ]
    status = when(col("failures") == 0, "pass").otherwise(col("severity"))
    return union_all(result_dfs).withColumn("status", status)
