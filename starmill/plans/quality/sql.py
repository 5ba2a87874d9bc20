"""DuckDB reference queries that compute the data quality jobs' results from the source tables."""

from starmill.plans.sales.sql import EXACT_LINE_TOTAL

DOMAIN_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           '{"max_length" if max_length else "not_null"}' AS rule_name, count(*) AS rows_checked,
           count(*) FILTER ({f"length({column}) > {max_length}" if max_length else f"{column} IS NULL"}) AS violations
    FROM {table}"""
    for table, column, max_length in (
        ("medal_results", "discipline_title", None),
        ("medal_results", "event_title", None),
        ("medal_results", "slug_game", None),
        ("medal_results", "athlete_full_name", None),
        ("medal_results", "country_name", None),
        ("medal_results", "participant_title", 255),
        ("medal_results", "athlete_full_name", 255),
        ("country_sources", "country_3_letter_code", 3),
        ("persons", "title", 8),
        ("persons", "firstname", 50),
        ("persons", "lastname", 50),
        ("order_headers", "ordercomment", 128),
        ("order_details", "carriertrackingnumber", 25),
    )
)

DUPLICATE_KEYS = """
WITH keys (table_name, k) AS (
    SELECT 'currency_rates', [currencyrateid::VARCHAR] FROM currency_rates
    UNION ALL SELECT 'games_hosts', [game_slug] FROM games_hosts
    UNION ALL SELECT 'products', [productnumber] FROM products
    UNION ALL SELECT 'employees', [loginid] FROM employees
    UNION ALL SELECT 'order_details', [salesorderid::VARCHAR, productid::VARCHAR] FROM order_details
    UNION ALL SELECT 'medal_results', [slug_game, discipline_title, event_title, athlete_full_name]
              FROM medal_results)
SELECT table_name, k[1] AS key_1, k[2] AS key_2, k[3] AS key_3, k[4] AS key_4, count(*) AS occurrences
FROM keys WHERE list_count(k) = len(k) GROUP BY table_name, k HAVING count(*) > 1"""

ORPHANED_ROWS = " UNION ALL ".join(
    f"SELECT '{constraint_name}' AS constraint_name, #1 AS row_id FROM {child_table} c "
    f"WHERE {' AND '.join(f'c.{column} IS NOT NULL' for column in join_keys)} AND NOT EXISTS "
    f"(SELECT 1 FROM {parent_table} p WHERE {' AND '.join(f'c.{child_key} = p.{parent_key}' for child_key, parent_key in join_keys.items())})"
    for constraint_name, child_table, parent_table, join_keys in (
        (
            "line_order",
            "order_details",
            "order_headers",
            {"salesorderid": "salesorderid"},
        ),
        ("line_product", "order_details", "products", {"productid": "productid"}),
        (
            "order_customer",
            "order_headers",
            "persons",
            {"customerid": "businessentityid"},
        ),
        ("order_store", "order_headers", "partners", {"storeid": "partnerid"}),
        (
            "order_salesperson",
            "order_headers",
            "employees",
            {"salespersonid": "businessentityid"},
        ),
        (
            "order_buyer",
            "order_headers",
            "persons",
            {"customerid": "businessentityid", "storeid": "partnerid"},
        ),
        ("person_territory", "persons", "territories", {"territoryid": "territoryid"}),
        ("product_assembly", "products", "products", {"assemblyid": "productid"}),
    )
)

FAILED_CHECKS = " UNION ALL ".join(
    f"SELECT '{rule_name}' AS rule_name, #1 AS row_id FROM {table} WHERE {violation_condition}"
    for rule_name, table, violation_condition in (
        ("line_qty", "order_details", "orderqty <= 0"),
        ("line_price", "order_details", "unitprice < 0"),
        ("line_discount", "order_details", "unitpricediscount < 0"),
        ("order_status", "order_headers", "orderstatus NOT BETWEEN 0 AND 8"),
        ("order_due", "order_headers", "duedate < orderdate"),
        ("order_ship", "order_headers", "shipdate < orderdate"),
        ("order_amounts", "order_headers", "least(subtotal, taxamt, freight) < 0"),
        ("person_promotion", "persons", "emailpromotion NOT IN (0, 1, 2)"),
        (
            "person_type",
            "persons",
            "upper(rtrim(persontype, ' ')) NOT IN ('SC', 'VC', 'IN', 'EM', 'SP', 'GC')",
        ),
        (
            "employee_hired",
            "employees",
            "hiredate NOT BETWEEN '1996-07-01' AND '2015-07-01'",
        ),
        ("employee_vacation", "employees", "vacationhours NOT BETWEEN -40 AND 240"),
        ("employee_sick", "employees", "sickleavehours NOT BETWEEN 0 AND 120"),
        ("employee_quota", "employees", "salesquota <= 0"),
        (
            "product_line",
            "products",
            "upper(rtrim(productline, ' ')) NOT IN ('S', 'T', 'M', 'R')",
        ),
        ("product_dates", "products", "sellenddate < sellstartdate"),
        ("product_self", "products", "assemblyid = productid"),
    )
)

SUBTOTAL_DIFFERENCES = f"""
WITH shipped AS (SELECT salesorderid, subtotal::DECIMAL(38,4) AS subtotal FROM order_headers),
rebuilt AS (SELECT salesorderid, round(sum({EXACT_LINE_TOTAL}), 4) AS subtotal FROM order_details GROUP BY 1)
SELECT 'missing' AS side, * FROM (FROM shipped EXCEPT FROM rebuilt)
UNION ALL SELECT 'extra', * FROM (FROM rebuilt EXCEPT FROM shipped)"""

ORDER_OUTCOMES = """
WITH lines AS (
    SELECT salesorderid, count(*) AS line_count,
           bool_or(orderqty < 1 OR unitprice < 0 OR unitpricediscount < 0) AS bad_line,
           bool_or(productid NOT IN (SELECT productid FROM products)) AS unknown_product
    FROM order_details GROUP BY 1)
SELECT salesorderid,
       CASE WHEN orderdate IS NULL THEN 'no_header'
            WHEN orderstatus NOT BETWEEN 0 AND 8 OR duedate < orderdate OR shipdate < orderdate
                 OR least(subtotal, taxamt, freight) < 0 THEN 'bad_header'
            WHEN customerid NOT IN (SELECT businessentityid FROM persons) THEN 'unknown_customer'
            WHEN bad_line THEN 'bad_line' WHEN unknown_product THEN 'unknown_product'
            ELSE 'accepted' END AS outcome,
       coalesce(line_count, 0) AS line_count
FROM order_headers FULL JOIN lines USING (salesorderid)"""
