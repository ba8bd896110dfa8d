"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from blotter.catalog import discover_jobs
from blotter.operators import components, edit_distance
from blotter.operators.causes import change_by_cause, figures_by_offence
from blotter.operators.deliveries import (
    extract_facts_and_audit_rows,
    parse_header_layouts,
    find_rejected_lines,
)
from blotter.operators.ordering import scan_in_order
from blotter.operators.partitioning import salted_join, split_skewed_partitions
from blotter.operators.returns import find_large_revisions
from blotter.plans.inputs import load_districts, load_keyed_rows, load_panel
from blotter.sources.tables import OFFENCES, read_table
from tests.support import settings, write_tables

JOBS = discover_jobs()


@pytest.fixture
def executed_plan(capsys):
    def run_and_explain(df, mode="simple"):
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return strip_initial_plans(capsys.readouterr().out)

    return run_and_explain


def strip_initial_plans(plan):
    """Remove the initial plans that adaptive query execution prints alongside the final ones."""
    output_lines, skipped_depth = [], None
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            output_lines.append(line)
    return "\n".join(output_lines)


def largest_partition_share(df):
    sizes = [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_shuffle_row_counts(df):
    """Execute the query and return each shuffle's row count once per reader, last shuffle first."""

    def walk(node):
        if node.nodeName() == "ShuffleQueryStage":
            yield int(node.getRuntimeStatistics().rowCount().get())
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("offence_sum_check", 0),
        ("top_states", 1),
        ("preview_panel", 1),
        ("year_over_year_change", 1),
        ("fill_district_gaps", 1),
        ("district_outlier_years", 1),
        ("district_robust_trends", 1),
        ("scale_district_totals", 2),
        ("state_forecasts", 2),
        ("tune_trend_penalty", 2),
        ("offence_mix_by_state", 2),
        ("marker_intensities", 2),
        ("approx_heavy_states", 2),
        ("approx_total_quantiles", 2),
        ("top_districts_per_state", 3),
        ("totals_rollup", 3),
    ],
)
def test_each_extract_is_scanned_once(spark, small_dir, executed_plan, name, shuffles):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == 3
    assert plan.count("+- Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_panel_scans_are_pruned_to_three_columns(spark, small_dir, executed_plan):
    plan = executed_plan(load_panel(spark, small_dir), "formatted")
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)] == [
        3,
        3,
        3,
    ]


def test_year_filter_is_pushed_down(spark, small_dir, executed_plan):
    plan = executed_plan(load_districts(spark, small_dir).rows(), "formatted")
    assert plan.count("GreaterThanOrEqual(year,2001), LessThanOrEqual(year,2014)") == 2


def test_top_districts_limit_is_applied_before_shuffle(spark, small_dir, executed_plan):
    plan = executed_plan(JOBS["top_districts_per_state"](spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_large_lookup_is_not_broadcast(spark, small_dir, executed_plan, spread_out):
    assert "Broadcast" not in executed_plan(JOBS["placed_states"](spark, small_dir))


def test_skewed_group_is_ranked_across_partitions(spark, spread_out):
    df = spark.range(20_000).selectExpr("id", "int(id < 10) AS name")
    ranked_df = scan_in_order(df, ["name"], ["id"], {"rows": "1"}).filter(
        "running_rows > 0"
    )
    assert largest_partition_share(ranked_df) < 0.25


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out):
    df = spark.range(20_000).selectExpr("id", "int(id < 10) AS name")
    joined_df = salted_join(
        df, df.groupBy("name").agg(F.count("*").alias("size")), ["name"]
    )
    assert dict(joined_df.groupBy("size").count().collect()) == {10: 10, 19_990: 19_990}
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_split_skewed_partitions_isolates_hot_key(spark, spread_out, hot):
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", f"if(id % 5 = 0, {hot}, id) AS name"
    )
    regular_df, skewed_df = split_skewed_partitions(df, ["name"])
    assert sorted(regular_df.union(skewed_df).collect()) == df.collect()
    assert skewed_df.filter(f"name <=> {hot}").count() == 4_000
    assert regular_df.count() > 13_000
    assert max(map(largest_partition_share, (regular_df, skewed_df))) < 0.2


def test_offence_counts_are_shuffled_without_partial_aggregation(
    spark, medium_dir, executed_plan
):
    plan = executed_plan(
        figures_by_offence(load_keyed_rows(spark, medium_dir), OFFENCES)
    )
    _, before_shuffle = plan.split("+- Exchange")
    assert "Aggregate" not in before_shuffle


def test_state_changes_are_aggregated_before_shuffle(spark, spread_out):
    totals_df = spark.range(4_000).selectExpr(
        "id % 200 AS state_key",
        "id % 2000 AS district_key",
        "id DIV 2000 AS year",
        "double(id) AS total_crimes",
        "id AS theft",
    )
    *aggregated_counts, raw_count = get_shuffle_row_counts(
        change_by_cause(totals_df, ["theft"])
    )
    assert raw_count == 4_000
    assert (
        max(aggregated_counts)
        < 1.1 * totals_df.select("state_key", "year").distinct().count()
    )


def test_duplicate_detection_uses_one_shuffle_and_no_aggregation(
    spark, medium_dir, executed_plan
):
    plan = executed_plan(JOBS["repeated_district_years"](spark, medium_dir))
    assert plan.count("+- Exchange") == 1
    assert plan.count("Sort [") == 1
    assert "Aggregate" not in plan


def test_rollup_aggregates_states_before_shuffle(spark, medium_dir, spread_out):
    rollup_df = JOBS["totals_rollup"](spark, medium_dir)
    (dedup_count,) = get_shuffle_row_counts(load_districts(spark, medium_dir).folded)
    post_dedup_counts = [
        count for count in get_shuffle_row_counts(rollup_df) if count != dedup_count
    ]
    assert (
        max(post_dedup_counts) < 1.1 * rollup_df.filter("level <> 'district'").count()
    )


def test_rollup_deduplicates_series_once(spark, small_dir, executed_plan):
    plan = executed_plan(JOBS["totals_rollup"](spark, small_dir))
    assert plan.count("functions=[max(usable") == 1


def test_rollup_splits_skewed_state_across_tasks(
    spark, tmp_path, spread_out, executed_plan
):
    rows = (
        {"state_ut": "Hot", "district": str(n), "year": 2013, "total_ipc_crimes": n}
        for n in range(2_000)
    )
    data_dir = write_tables(tmp_path, district_crimes_2013=rows)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        plan = executed_plan(JOBS["totals_rollup"](spark, data_dir))
    assert plan.count("AQEShuffleRead skewed") == 2


def test_delivered_files_are_scanned_once(spark, small_dir, executed_plan):
    layouts_df = parse_header_layouts(read_table(spark, small_dir, "extract_files"))
    schemas_df = JOBS["infer_file_schemas"](spark, small_dir)
    facts_df = extract_facts_and_audit_rows(layouts_df, {"refusal": "string"})
    for df in (facts_df, find_rejected_lines(layouts_df), schemas_df):
        assert executed_plan(df).count("FileScan") == 1


def test_large_file_is_parsed_across_partitions(spark, spread_out):
    content = r"'total_ipc_crimes\n' || repeat('1\n', 200000) AS content"
    layouts_df = parse_header_layouts(
        spark.range(1).selectExpr("id AS file_id", content)
    )
    assert largest_partition_share(extract_facts_and_audit_rows(layouts_df, {})) < 0.25


@pytest.mark.parametrize(
    "name",
    ["approx_heavy_states", "approx_total_quantiles", "approx_distinct_districts"],
)
def test_sketches_are_merged_per_bucket_first(spark, small_dir, executed_plan, name):
    shuffles = re.findall(
        r"\+- Exchange (.*)", executed_plan(JOBS[name](spark, small_dir))
    )
    assert "bundle" in shuffles[-1]


def _build_revisions_query(rows):
    feed_df = rows.selectExpr(
        "id return_id",
        "'A' state",
        "string(key) district",
        "1 year",
        "id total_ipc_crimes",
    )
    series_exprs = (
        "'A' AS state_key",
        "string(id) AS district_key",
        "1 AS year",
        "1D AS total_crimes",
    )
    return find_large_revisions(feed_df, rows.selectExpr(*series_exprs))


def _build_relabel_query(rows):
    edges_df = rows.selectExpr("key AS node", "id AS other")
    return components._relabel(
        edges_df, "node", components._choose_leaders(edges_df, 0)
    )


def _build_name_pairs_query(rows):
    entries_df = rows.selectExpr(
        "key AS block", "string(id) AS text", "id < 9 AS is_target"
    )
    return edit_distance._join_candidates_on_key(entries_df, "block")


@pytest.mark.parametrize(
    "join", [_build_revisions_query, _build_relabel_query, _build_name_pairs_query]
)
def test_aqe_skew_join_splits_hot_key(spark, spread_out, executed_plan, join):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, skew_conf):
        assert "skew=true" in executed_plan(join(df))
