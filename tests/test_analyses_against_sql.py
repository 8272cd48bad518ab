"""Test that each analysis with a reference SQL query matches it on sample, edge-case and empty data."""

from importlib import import_module
from pathlib import Path

import pytest

from tastemine.jobs.analyses import available_analyses
from tests.helpers import assert_matches_sql


def get_analyses_with_sql():
    for name, analysis in available_analyses().items():
        if sql := getattr(
            import_module(f"{analysis.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(analysis, sql, id=name)


@pytest.mark.parametrize(("analysis", "sql"), list(get_analyses_with_sql()))
def test_analysis_matches_reference_sql(spark, data_dir, analysis, sql):
    assert_matches_sql(analysis(spark, data_dir), data_dir, sql)


def test_every_analysis_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in available_analyses() if f"| `{name}`" not in guide] == []
