"""Check each built-in query against the reference SQL in its package's ``sql`` module, if any."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfwatch.cli import discover_queries
from tests.compare import assert_matches_sql


def _generate_cases():
    for name, query in discover_queries().items():
        module = query.__module__.replace(".queries", ".sql")
        sql = find_spec(module) and getattr(
            import_module(module), f"{name.upper()}_SQL", None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_generate_cases()))


def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, at_scale, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
