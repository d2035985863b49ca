"""Tests that compare each built-in query with its equivalent SQL."""

import re

import pytest

from gaugehouse.plans.catalog import discover_queries, load_equivalent_sql
from tests.comparison import assert_same_rows, get_dataset_path, run_sql
from tests.odd_tables import write_edge_case_tables

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if load_equivalent_sql(query)
}
# Edge cases for ingestion, streaming and maintenance are covered by their own tests.
REPORTS = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if not re.search("ingestion|streaming|maintenance", query.__module__)
]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


def check(spark, query_name, data_dir):
    result_df = QUERIES_WITH_SQL[query_name](spark, data_dir)
    assert_same_rows(
        result_df, run_sql(load_equivalent_sql(QUERIES_WITH_SQL[query_name]), data_dir)
    )
    return result_df


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_exported_tables(spark, capsys, name):
    original_conf = spark.conf.getAll
    check(spark, name, get_dataset_path("sf0.01")).explain()

    assert not UNSCALABLE_OPERATORS.search(capsys.readouterr().out)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    check(spark, name, odd_tables)
