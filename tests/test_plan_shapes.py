"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kithlens import catalog
from kithlens.storage.tables import KeyedTable

QUERIES = catalog.queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "kithlens.analytics.queries"
]
PAIRING_JOBS = [
    "above_average_users",
    "approx_audience_overlap",
    "approx_similar_friend_lists",
    "friend_suggestions",
]
ITERATIVE_JOBS = [
    "core_numbers",
    "connected_groups",
    "fame_rank",
    "page_cascades",
    "infer_country",
]
SINGLE_SHUFFLE_JOBS = [
    "visit_sessions",
    "favorite_pages",
    "pair_status",
    "ids_without_profile",
    "approx_unvisited_friends",
]
INPUT_COUNTS = {
    "read_profiles": 1,
    "route_by_field_type": 2,
    "top_pages": 2,
    "top_pages_with_counts": 2,
    "friend_counts": 2,
}
STREAMS = [
    "stream_access_ingest",
    "stream_country_traffic",
    "stream_repeat_visitors",
    "stream_visit_sessions",
]


@pytest.fixture
def plan_of(spark, small_dataset, capsys, monkeypatch):
    """Return a function that captures the physical plans of a query's result and its intermediate writes."""

    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            write(writer, *args, **kwargs)

        return explain_and_write

    def get_plan(name):
        capsys.readouterr()
        QUERIES[name](spark, small_dataset).explain("formatted")
        return capsys.readouterr().out

    for file_format in ("parquet", "json", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_with_explain(getattr(DataFrameWriter, file_format)),
        )
    return get_plan


def count_plan_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", [*ANALYSES, *PAIRING_JOBS])
def test_no_cross_joins_or_scalar_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))


@pytest.mark.slow
@pytest.mark.parametrize("name", [*ITERATIVE_JOBS, *STREAMS])
def test_iterative_and_streaming_jobs_have_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan_of(name)
    )


@pytest.mark.parametrize("name", INPUT_COUNTS)
def test_each_input_is_parsed_once(plan_of, name):
    assert (
        len(
            re.findall(
                r"_lines\.parquet.*\n(?:.*\n)?ReadSchema: .*raw_line", plan_of(name)
            )
        )
        == INPUT_COUNTS[name]
    )


def test_keyed_table_filters_keys_before_shuffle(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    for value in range(2):
        table.merge(spark.range(50_000).selectExpr("id", f"{value}L AS value"))
    matched_df = table.read(matching=spark.range(5))
    assert sorted(matched_df.collect()) == [(key, 1) for key in range(5)]
    plan = matched_df._sc._jvm.PythonSQLUtils.explainString(
        matched_df._jdf.queryExecution(), "formatted"
    )
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", plan)))
        < 20
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(nationality,British   )" in plan_of("filter_equals")
    assert "ReadSchema: struct<by_who:bigint,what_page:bigint>" in plan_of(
        "page_view_counts"
    )


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert count_plan_operators("TakeOrderedAndProject", plan_of("top_k")) == 1
    assert "row_number(), 8, Partial" in plan_of("top_pages_per_country")


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_plan_has_single_shuffle(plan_of, name):
    assert count_plan_operators("Exchange", plan_of(name)) == 1


@pytest.mark.parametrize(
    "name",
    ["enriched_access_log", "country_flows", "friend_attention", "person_summary"],
)
def test_unbounded_tables_have_no_forced_broadcast(plan_of, as_if_large, name):
    assert count_plan_operators("BroadcastExchange", plan_of(name)) == 0


@pytest.mark.parametrize(
    "name", ["inactive_users", "repeat_visitors", "read_access_log"]
)
def test_scan_splits_each_line_once(plan_of, name):
    assert plan_of(name).count("split(raw_line") == 1
