"""Tests that compare each plan expressible in SQL with its reference query."""

import importlib

import pytest

from tests.support import assert_matches_sql
from tripflow.plans import discover_plans


def pair_plans_with_sql():
    """Pair each plan with the SQL constant of the same name in its sibling `_sql` module."""
    for name, plan in discover_plans().items():
        if sql := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(plan, sql, id=name)


@pytest.mark.parametrize(("plan", "sql"), list(pair_plans_with_sql()))
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_plan_matches_reference_sql(spark, request, tables, plan, sql):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, input_dir), input_dir, sql)
