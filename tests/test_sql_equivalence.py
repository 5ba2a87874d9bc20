"""Test that each job with an equivalent SQL query exactly matches that query's result in DuckDB."""

import pytest

from starmill import streaming
from starmill.cli import get_jobs
from starmill.plans import (
    insights,
    medals,
    operational,
    people,
    products,
    quality,
    retail,
    sales,
    snowflake,
)
from starmill.plans.insights import sql as insights_sql
from starmill.plans.medals import sql as medals_sql
from starmill.plans.operational import sql as operational_sql
from starmill.plans.people import sql as people_sql
from starmill.plans.products import sql as products_sql
from starmill.plans.quality import sql as quality_sql
from starmill.plans.sales import sql as sales_sql
from starmill.streaming import sql as streaming_sql
from tests.support.compare import assert_matches_sql, assert_rows_equal

SQL_EQUIVALENTS = {
    medals.cube_level_catalog: medals_sql.LEVEL_MEMBERS,
    medals.cube_medal_subtotals: medals_sql.MEDAL_SUBTOTALS,
    medals.cube_scoped_measures: medals_sql.SCOPED_MEASURES,
    medals.cube_top_country: medals_sql.TOP_COUNTRY_PER_DISCIPLINE,
    medals.cube_top_discipline: medals_sql.TOP_DISCIPLINE_PER_REGION,
    medals.dim_athlete: medals_sql.ATHLETE_DIMENSION,
    medals.dim_country: medals_sql.COUNTRY_DIMENSION,
    medals.dim_event: medals_sql.EVENT_DIMENSION,
    medals.event_gender_diversity: medals_sql.EVENT_GENDER_DIVERSITY,
    medals.gender_split_latest: medals_sql.LATEST_GENDER_SPLIT,
    medals.hosting_impact: medals_sql.HOSTING_IMPACT,
    medals.medal_rejects: medals_sql.REJECTED_MEDALS,
    medals.medal_star_build: medals_sql.MEDAL_FACT,
    medals.medal_star_export: medals_sql.WIDE_WINS,
    medals.medal_star_increment: medals_sql.MEDAL_FACT_AFTER_TWO_LOADS,
    medals.medal_table_refresh: medals_sql.MEDAL_TABLE,
    medals.most_versatile_athlete: medals_sql.MOST_VERSATILE_ATHLETE,
    medals.region_leaders: medals_sql.REGION_LEADERS,
    medals.region_trend: medals_sql.REGION_TREND,
    medals.regional_hosting_impact: medals_sql.REGIONAL_HOSTING_IMPACT,
    medals.top_country_in_discipline: medals_sql.COUNTRIES_IN_DISCIPLINE,
    medals.top_discipline_in_region: medals_sql.DISCIPLINES_IN_REGION,
    sales.basket_lines: sales_sql.BASKET_LINES,
    sales.basket_orders: sales_sql.BASKET_ORDERS,
    sales.cube_adhoc_query: sales_sql.STORE_MARGIN_CUBE,
    sales.cube_auto_measures: sales_sql.SUBCATEGORY_MEASURES,
    sales.cube_margin_scenarios: sales_sql.MARGIN_SCENARIOS,
    sales.cube_single_value: sales_sql.AGREED_PRODUCT_VALUES,
    sales.cube_slice_units: sales_sql.UNITS_BOUGHT_BY_WOMEN,
    sales.cube_store_rollup: sales_sql.STORE_ROLLUP,
    sales.department_group_load: sales_sql.DEPARTMENT_GROUPS,
    sales.dim_date: sales_sql.DATE_DIMENSION,
    sales.fiscal_sales: sales_sql.FISCAL_SALES,
    sales.fiscal_sales_pivot: sales_sql.FISCAL_SALES_PIVOT,
    sales.mining_prep: sales_sql.FLAT_INTERNET_SALES,
    sales.model_time_series: sales_sql.MODEL_TIME_SERIES,
    sales.order_enrichment_load: sales_sql.ENRICHED_LINES_AFTER_TWO_LOADS,
    sales.order_line_totals: sales_sql.ORDER_LINE_TOTALS,
    sales.sales_breakdown: sales_sql.SALES_BREAKDOWN,
    sales.sales_reason_load: sales_sql.SALES_REASONS_AFTER_TWO_LOADS,
    sales.sales_territory_load: sales_sql.SALES_TERRITORIES,
    sales.target_mail: sales_sql.MAILING_TARGETS,
    sales.territory_staffing: sales_sql.TERRITORY_STAFFING,
    people.current_departments: people_sql.CURRENT_DEPARTMENTS,
    people.customer_territory_update: people_sql.TERRITORY_CHANGES,
    people.employee_department_history: people_sql.DEPARTMENT_HISTORY,
    people.employee_directory: people_sql.EMPLOYEE_DIRECTORY,
    people.individual_customers: people_sql.INDIVIDUAL_CUSTOMERS,
    people.org_rollup: people_sql.ORGANISATION_ROLLUP,
    people.partner_addresses: people_sql.PARTNER_ADDRESSES,
    people.partner_contacts: people_sql.PARTNER_CONTACTS,
    people.salesperson_directory: people_sql.SALESPERSON_DIRECTORY,
    people.sorted_table_copy: people_sql.SORTED_PERSONS,
    people.state_country_view: people_sql.STATES,
    products.assembly_roots: products_sql.ASSEMBLY_ROOTS,
    products.check_culture_mapping: products_sql.UNMAPPED_DESCRIPTIONS,
    products.product_description_load: products_sql.TRANSLATED_DESCRIPTIONS,
    products.product_description_refresh: products_sql.DESCRIPTIONS_PER_CULTURE,
    operational.operational_schema_install: operational_sql.ALIAS_VIEW_SUMMARY,
    quality.check_domains: quality_sql.DOMAIN_VIOLATIONS,
    quality.check_foreign_keys: quality_sql.ORPHANED_ROWS,
    quality.check_rules: quality_sql.FAILED_CHECKS,
    quality.check_unique_keys: quality_sql.DUPLICATE_KEYS,
    quality.reconcile_order_totals: quality_sql.SUBTOTAL_DIFFERENCES,
    quality.validated_order_load: quality_sql.ORDER_OUTCOMES,
    insights.basket_recommendations: insights_sql.RECOMMENDED_MODELS,
    insights.basket_vocabulary: insights_sql.ATTRIBUTE_VOCABULARY,
    insights.candidate_itemsets: insights_sql.CANDIDATE_MODEL_SETS,
    insights.frequent_itemsets: insights_sql.FREQUENT_ATTRIBUTE_SETS,
    insights.frequent_models: insights_sql.FREQUENT_MODELS,
    insights.income_quantile_bins: insights_sql.INCOME_BINS,
    insights.itemset_support: insights_sql.LATER_SUPPORT_OF_EARLIER_SETS,
    insights.one_hot_baskets: insights_sql.ONE_HOT_CUSTOMERS,
    insights.order_basket_rules: insights_sql.MODEL_RULES_BY_CONFIDENCE,
    insights.order_sequence_pairs: insights_sql.MODEL_TRANSITIONS,
    insights.rules_by_lift: insights_sql.ATTRIBUTE_RULES_BY_LIFT,
    streaming.stream_medal_star: streaming_sql.ATHLETE_CAREERS,
    streaming.stream_rate_upsert: streaming_sql.CLOSING_RATES,
    streaming.stream_sales_reason_load: streaming_sql.SALES_REASONS,
}

# Expected row counts for jobs that return rows even when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    snowflake.sales_warehouse_install: 33,
    retail.retail_margin_report: 2,
}


@pytest.mark.parametrize(
    "data", ["medium_data", "odd_data", "given_odd_data", "empty_data"]
)
@pytest.mark.parametrize("job", SQL_EQUIVALENTS, ids=lambda job: job.__name__)
def test_job_matches_equivalent_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), SQL_EQUIVALENTS[job], data_dir)


@pytest.mark.parametrize(
    "job",
    [job for job in get_jobs().values() if job not in SQL_EQUIVALENTS],
    ids=lambda job: job.__name__,
)
def test_job_without_sql_accepts_empty_tables(spark, empty_data, job):
    rows = job(spark, empty_data).collect()
    if job is quality.table_profile:
        assert rows and all(row.row_count == 0 for row in rows)
    else:
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


def test_grand_totals_are_returned_for_empty_fact_tables(spark, empty_data):
    scenarios = ("Base", "Lower actual cost")
    assert_rows_equal(
        sales.sales_breakdown(spark, empty_data), [("total", None, None, None, None)]
    )
    assert_rows_equal(
        sales.cube_store_rollup(spark, empty_data),
        [(0, None, None, None, None, None, None, 0, 0)],
    )
    assert_rows_equal(
        sales.cube_margin_scenarios(spark, empty_data),
        [(name, 0, None, None, 0, 0, 0) for name in scenarios],
    )
    assert_rows_equal(
        retail.retail_margin_report(spark, empty_data),
        [(name, None, None, None, None) for name in scenarios],
    )
