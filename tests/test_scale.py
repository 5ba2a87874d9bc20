"""Tests for the query plan properties that let jobs scale to large inputs."""

import inspect
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from starmill.cli import get_jobs
from starmill.operators.joins import full_outer_lookup
from starmill.operators.numbering import number_lines
from starmill.plans import medals, people, products, sales

REPORT_JOBS = [
    job
    for job in get_jobs().values()
    if "warehouse_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


def max_task_row_fraction(df):
    """Return the fraction of all rows in the largest partition."""
    fractions = (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts(normalize=True)
    )
    return fractions.max()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_cross_join_global_window_or_python_udf(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_filters_and_projections_are_pushed_down(spark, small_data, plan_of):
    plan = plan_of(medals.top_country_in_discipline(spark, small_data))
    assert "EqualTo(discipline_title,Wrestling)" in plan and "athlete_url" not in plan
    plan = plan_of(sales.cube_slice_units(spark, small_data))
    assert (
        "EqualTo(gender,F)" in plan
        and "territories" not in plan
        and "demographics" not in plan
    )
    assert "GreaterThanOrEqual(orderdate,2012-07-01" in plan_of(
        sales.basket_orders(spark, small_data)
    )
    assert "LessThanOrEqual(salesorderid," in plan_of(
        sales.basket_lines(spark, small_data)
    )


def test_rank_limit_is_applied_before_the_shuffle(spark, small_data, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(medals.hosting_impact(spark, small_data))
    )


@pytest.mark.parametrize(
    "job",
    [people.resume_summary, people.resume_employment, products.manufacturing_steps],
)
def test_each_xml_document_is_parsed_once(spark, small_data, plan_of, job):
    assert plan_of(job(spark, small_data)).count("from_xml") == 1


@pytest.mark.parametrize(
    ("job", "fact"),
    [
        (medals.cube_medal_subtotals, "medal_results"),
        (medals.event_gender_diversity, "medal_results"),
        (sales.cube_store_rollup, "order_details"),
        (sales.cube_margin_scenarios, "order_details"),
    ],
)
def test_fact_is_scanned_once_for_all_grains_and_scenarios(
    spark, small_data, plan_of, job, fact
):
    result_df = job(spark, small_data)
    result_df.collect()
    final_plan = re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan_of(result_df)
    )
    assert final_plan.count(f"{fact}.parquet") == 1


def test_distinct_subtotals_do_not_group_by_both_level_and_counted_column(
    spark, small_data, plan_of
):
    groupings = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        plan_of(medals.cube_medal_subtotals(spark, small_data)),
    )
    athlete_groupings = [keys for keys in groupings if "athlete_full_name" in keys]
    assert athlete_groupings and not any("depth_" in keys for keys in athlete_groupings)


def test_distinct_counts_share_shuffles_without_repeating_values_per_subtotal(
    spark, small_data, plan_of
):
    plan = plan_of(medals.cube_medal_subtotals(spark, small_data))
    subtotal_shuffles = [
        keys
        for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
        if "depth_" in keys
    ]
    assert len(subtotal_shuffles) == 1 and not re.search(
        "event_title|medal_type", subtotal_shuffles[0]
    )
    assert "Exchange" not in plan[plan.index("Window") : plan.rindex("Window")]


def test_sales_calendar_columns_are_derived_after_the_shuffle(
    spark, small_data, plan_of, as_if_large
):
    post_shuffle, _, pre_shuffle = plan_of(
        sales.mining_prep(spark, small_data)
    ).partition("Exchange")
    assert "fiscalyear" in post_shuffle and not re.search(
        "calendaryear|fiscalyear|calendarmonth", pre_shuffle
    )


def test_number_lines_spreads_skewed_order_across_tasks(spark, as_if_large):
    lines_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id DIV 4) AS order", "id"
    )
    headers_df = spark.range(30_000).selectExpr("id AS order")
    assert (
        max_task_row_fraction(
            number_lines(lines_df, headers_df, "order", "id", "line", block_rows=512)
        )
        < 0.1
    )


def test_full_outer_lookup_spreads_skewed_key_across_tasks(spark, as_if_large):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS member", "xxhash64(id)"
    )
    assert (
        max_task_row_fraction(full_outer_lookup(df, spark.range(6000), "member", "id"))
        < 0.1
    )
