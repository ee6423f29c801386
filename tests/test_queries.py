"""Test every named query against its reference SQL, on empty tables, and for scalable plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_table, get_physical_plan, run_sql
from winnowry.plans.catalog import get_named_queries, get_reference_sql

QUERIES = get_named_queries()


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    captured_plans = []

    def capture_plans(cls: type, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    return captured_plans


def assert_scalable(name: str, plans: list[str]) -> None:
    plan_text = "\n".join(plans)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    # This query has the only unpartitioned window, and its input is just one row per calendar day.
    if name != "approx_vocabulary_size":
        assert not re.search(
            r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text
        )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql_with_scalable_plans(spark, data_dir, plans, name):
    result = QUERIES[name](spark, data_dir)
    assert_scalable(name, [*plans, get_physical_plan(result)])
    assert_same_table(
        result.toArrow(), run_sql(get_reference_sql(QUERIES[name]), data_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
def test_query_without_reference_sql_has_scalable_plans(
    spark, odd_dir, no_broadcasts, plans, name
):
    result = QUERIES[name](spark, odd_dir)
    assert_scalable(name, [*plans, get_physical_plan(result)])


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert result.collect() == ([(0, 0, 0, 0, 0)] if name == "corpus_summary" else [])


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("book_index_search", "In(term, [война,мир,университет,школа])"),
        ("tfidf_lookup", "EqualTo(sent_id,0)"),
    ],
)
def test_lookup_filters_are_pushed_down_to_scan(spark, odd_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["frame_energy", "grid_neighbor_sums", "puzzle_cell_conflicts"]
)
def test_deduplication_adds_no_extra_shuffle(spark, odd_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, odd_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
