"""DuckDB SQL queries that compute the expected results of the sales jobs from the source tables."""

EXACT_LINE_TOTAL = (
    "(unitprice * orderqty)::DECIMAL(24,4) * (1 - unitpricediscount)::DECIMAL(14,4)"
)

_NUMBERED_LINES_CTE = """
numbered AS (
    SELECT *, 'SO' || salesorderid AS ordernumber,
           (row_number() OVER (PARTITION BY salesorderid ORDER BY salesorderdetailid))::INTEGER AS linenumber
    FROM order_details)"""

_STORE_LINES_CTE = f"""
store_lines AS (
    SELECT salesorderid, productid, orderqty, customerid, storeid, salespersonid,
           {EXACT_LINE_TOTAL} AS linetotal
    FROM order_details JOIN order_headers USING (salesorderid) WHERE NOT onlineorderflag)"""

INTERNET_SALES_CTE = f"""{_NUMBERED_LINES_CTE},
sales AS (
    SELECT ordernumber, linenumber, categoryname, coalesce(modelname, productname) AS model, customerid,
           territorygroup AS region,
           (2015 - year(birthdate) - CASE WHEN month(birthdate) > 6 THEN 1 ELSE 0 END)::INTEGER AS age,
           CASE WHEN yearlyincome < 40000 THEN 'Low' WHEN yearlyincome > 60000 THEN 'High'
                ELSE 'Moderate' END AS incomegroup,
           year(orderdate)::INTEGER AS calendaryear,
           year(orderdate + INTERVAL 6 MONTH)::INTEGER AS fiscalyear,
           month(orderdate)::INTEGER AS calendarmonth,
           orderqty::INTEGER AS quantity, (orderqty * unitprice)::DECIMAL(38,4) AS amount
    FROM numbered JOIN order_headers USING (salesorderid) JOIN products USING (productid)
    JOIN persons p ON businessentityid = customerid JOIN territories t ON t.territoryid = p.territoryid
    WHERE onlineorderflag AND categoryname IS NOT NULL)"""

DEPARTMENT_GROUPS = """
SELECT row_number() OVER (ORDER BY entry.groupname) AS departmentgroupkey,
       NULL::BIGINT AS parentdepartmentgroupkey, entry.groupname AS departmentgroupname
FROM (SELECT unnest(assignments) AS entry FROM employees)
WHERE entry.groupname IS NOT NULL GROUP BY entry.groupname"""

SALES_TERRITORIES = """
SELECT row_number() OVER (ORDER BY territoryid) AS salesterritorykey,
       territoryid AS salesterritoryalternatekey, territoryname AS salesterritoryregion,
       CASE countryregioncode WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada'
            WHEN 'GB' THEN 'United Kingdom' WHEN 'AU' THEN 'Australia' WHEN 'DE' THEN 'Germany'
            WHEN 'FR' THEN 'France' ELSE countryregioncode END AS salesterritorycountry,
       territorygroup AS salesterritorygroup
FROM territories
UNION ALL SELECT count(*) + 1, count(*) + 1, 'NA', 'NA', 'NA' FROM territories"""

DATE_DIMENSION = """
WITH years AS (
    SELECT DISTINCT unnest([year(orderdate), year(duedate), year(shipdate)]) AS y FROM order_headers),
days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years)
SELECT strftime(d, '%Y%m%d')::INTEGER AS datekey, d AS fulldate, (dayofweek(d) + 1)::INTEGER AS dayofweek,
       month(d)::INTEGER AS calendarmonth, quarter(d)::INTEGER AS calendarquarter,
       year(d)::INTEGER AS calendaryear, quarter(d + INTERVAL 6 MONTH)::INTEGER AS fiscalquarter,
       year(d + INTERVAL 6 MONTH)::INTEGER AS fiscalyear
FROM days"""

SALES_REASONS_AFTER_TWO_LOADS = f"""
WITH {_NUMBERED_LINES_CTE}
SELECT DISTINCT ordernumber AS salesordernumber, linenumber AS salesorderlinenumber, salesreasonkey,
       CASE WHEN orderdate < '2014-01-01' THEN 1 ELSE 2 END AS load_no
FROM numbered
JOIN (SELECT salesorderid, orderdate, unnest(salesreasons) AS salesreasonkey FROM order_headers)
     USING (salesorderid)
WHERE salesreasonkey IS NOT NULL"""

ENRICHED_LINES_AFTER_TWO_LOADS = f"""
WITH {_NUMBERED_LINES_CTE}
SELECT ordernumber AS salesordernumber, linenumber AS salesorderlinenumber,
       (sum(unitpricediscount) OVER whole)::DOUBLE / count(*) OVER whole AS average_discount,
       (epoch_us(shipdate) - epoch_us(orderdate)) // 1000000 AS processing_seconds,
       CASE WHEN orderdate IS NULL THEN NULL WHEN totaldue > 8000 THEN 1 ELSE 0 END AS is_high_value_order,
       CASE WHEN orderdate < '2014-01-01' THEN 1 ELSE 2 END AS load_no
FROM numbered LEFT JOIN order_headers USING (salesorderid)
WINDOW whole AS (PARTITION BY salesorderid)"""

ORDER_LINE_TOTALS = f"""
SELECT salesorderdetailid, salesorderid, {EXACT_LINE_TOTAL} AS linetotal,
       coalesce(subtotal + taxamt + freight - coalesce(totaldue, 0), 0)::DECIMAL(38,4) AS due_difference
FROM order_details LEFT JOIN order_headers USING (salesorderid)"""

SUBCATEGORY_MEASURES = """
SELECT categoryname, subcategoryname,
       sum(orderqty)::BIGINT AS orderqty_sum, sum(orderqty)::DOUBLE / count(*) AS orderqty_mean,
       sum(unitprice) AS unitprice_sum, sum(unitprice)::DOUBLE / count(*) AS unitprice_mean,
       sum(unitpricediscount) AS unitpricediscount_sum,
       sum(unitpricediscount)::DOUBLE / count(*) AS unitpricediscount_mean, count(*) AS contributors_count
FROM order_details LEFT JOIN products USING (productid) GROUP BY 1, 2"""

UNITS_BOUGHT_BY_WOMEN = f"""
WITH {_STORE_LINES_CTE}
SELECT country, stateprovince, city, productname, sum(orderqty)::BIGINT AS quantity
FROM store_lines LEFT JOIN partners ON partnerid = storeid LEFT JOIN products USING (productid)
WHERE customerid IN (SELECT businessentityid FROM persons WHERE gender = 'F') GROUP BY 1, 2, 3, 4"""

STORE_ROLLUP = f"""
WITH {_STORE_LINES_CTE}
SELECT (4 - bit_count(grouping(country, stateprovince, city, partnername)))::INTEGER AS depth,
       country, stateprovince, city, partnername, sum(orderqty)::BIGINT AS quantity, sum(linetotal) AS sales,
       count(DISTINCT salesorderid) AS order_count, count(DISTINCT customerid) AS customers
FROM store_lines LEFT JOIN partners ON partnerid = storeid
GROUP BY ROLLUP (country, stateprovince, city, partnername)"""

AGREED_PRODUCT_VALUES = """
SELECT (3 - bit_count(grouping(categoryname, modelname, productname)))::INTEGER AS depth,
       categoryname, modelname, productname, sum(orderqty)::BIGINT AS quantity,
       CASE WHEN count(DISTINCT listprice) = 1 THEN min(listprice) END AS listprice,
       CASE WHEN count(DISTINCT productline) = 1 THEN min(productline) END AS productline
FROM order_details LEFT JOIN products USING (productid)
GROUP BY categoryname, ROLLUP (modelname, productname)"""

_SCENARIO_LINES_CTE = """
lines AS (
    SELECT d.*, h.orderdate, h.onlineorderflag, h.customerid, h.storeid, territorygroup, categoryname,
           listprice, standardcost
    FROM order_details d LEFT JOIN order_headers h USING (salesorderid)
    LEFT JOIN territories USING (territoryid) LEFT JOIN products USING (productid)),
scenario_lines AS (
    SELECT 'Base' AS scenario, *, standardcost * 1.0 AS unitcost FROM lines
    UNION ALL
    SELECT 'Lower actual cost', *, standardcost * CASE WHEN categoryname = 'Bikes' THEN 0.9 ELSE 1.0 END
    FROM lines)"""

MARGIN_SCENARIOS = f"""
WITH {_SCENARIO_LINES_CTE}
SELECT scenario, (2 - bit_count(grouping(territorygroup, categoryname)))::INTEGER AS depth,
       territorygroup, categoryname, coalesce(sum(orderqty * listprice), 0)::DECIMAL(38,8) AS income,
       coalesce(sum(orderqty * unitcost), 0)::DECIMAL(38,8) AS cost, income - cost AS margin
FROM scenario_lines GROUP BY scenario, ROLLUP (territorygroup, categoryname)
UNION ALL
SELECT unnest(['Base', 'Lower actual cost']), 0, NULL, NULL, 0, 0, 0 WHERE NOT EXISTS (FROM order_details)"""

STORE_MARGIN_CUBE = f"""
WITH {_SCENARIO_LINES_CTE},
facts AS (
    SELECT l.*, country, gender, year(orderdate + INTERVAL 6 MONTH)::INTEGER AS fiscalyear
    FROM scenario_lines l LEFT JOIN partners s ON s.partnerid = storeid
    LEFT JOIN persons ON businessentityid = customerid WHERE NOT onlineorderflag)
SELECT scenario, (1 - grouping(territorygroup))::INTEGER AS territory_depth,
       (1 - grouping(country))::INTEGER AS store_depth, (1 - grouping(gender))::INTEGER AS customer_depth,
       (1 - grouping(fiscalyear))::INTEGER AS fiscal_depth, territorygroup, country, gender, fiscalyear,
       sum(orderqty)::BIGINT AS quantity, sum({EXACT_LINE_TOTAL}) AS sales,
       coalesce(sum(orderqty * (listprice - unitcost)), 0)::DECIMAL(38,8) AS margin
FROM facts GROUP BY scenario, CUBE (territorygroup, country, gender, fiscalyear)"""

SALES_BREAKDOWN = f"""
WITH {_STORE_LINES_CTE}
SELECT 'store' AS breakdown, storeid, NULL::BIGINT AS customerid, NULL::BIGINT AS salespersonid,
       sum(linetotal) AS sales
FROM store_lines GROUP BY storeid
UNION ALL SELECT 'customer', NULL, customerid, NULL, sum(linetotal) FROM store_lines GROUP BY customerid
UNION ALL SELECT 'salesperson', NULL, NULL, salespersonid, sum(linetotal)
          FROM store_lines GROUP BY salespersonid
UNION ALL SELECT 'salesperson_customer', NULL, customerid, salespersonid, sum(linetotal)
          FROM store_lines GROUP BY customerid, salespersonid
UNION ALL SELECT 'total', NULL, NULL, NULL, sum(linetotal) FROM store_lines"""

TERRITORY_STAFFING = """
SELECT businessentityid, e.territoryid AS staff_territoryid, salesquota, t.territoryid, territoryname,
       territorygroup
FROM (SELECT * FROM employees WHERE salespersonflag) e
FULL JOIN territories t ON t.territoryid = e.territoryid"""

FISCAL_SALES = """
SELECT salespersonid, firstname || ' ' || coalesce(middlename || ' ', '') || lastname AS fullname, jobtitle,
       territoryname AS salesterritory, year(orderdate + INTERVAL 6 MONTH)::INTEGER AS fiscalyear,
       sum(subtotal) AS subtotal
FROM employees e JOIN persons USING (businessentityid) JOIN territories t ON t.territoryid = e.territoryid
JOIN order_headers ON salespersonid = businessentityid
WHERE salespersonflag GROUP BY ALL"""

FISCAL_SALES_PIVOT = f"""
SELECT salespersonid, fullname, jobtitle, salesterritory,
       sum(subtotal) FILTER (fiscalyear = 2012) AS fy2012, sum(subtotal) FILTER (fiscalyear = 2013) AS fy2013,
       sum(subtotal) FILTER (fiscalyear = 2014) AS fy2014
FROM ({FISCAL_SALES}) GROUP BY ALL"""

FLAT_INTERNET_SALES = f"WITH {INTERNET_SALES_CTE} SELECT * FROM sales"

MODEL_TIME_SERIES = f"""
WITH {INTERNET_SALES_CTE},
codes (model, code) AS (VALUES
    ('Mountain-100', 'M200'), ('Mountain-200', 'M200'), ('Road-150', 'R250'), ('Road-250', 'R250'),
    ('Road-650', 'R750'), ('Road-750', 'R750'), ('Touring-1000', 'T1000'))
SELECT code || ' ' || region AS modelregion, calendaryear * 100 + calendarmonth AS timeindex,
       calendaryear, calendarmonth, sum(quantity)::BIGINT AS quantity, sum(amount) AS amount
FROM sales JOIN codes USING (model) GROUP BY ALL"""

MAILING_TARGETS = f"""
WITH {INTERNET_SALES_CTE}
SELECT customerid, firstname, lastname, maritalstatus, gender, yearlyincome, totalchildren, education,
       occupation, houseownerflag, numbercarsowned, commutedistance, region, age,
       bool_or(categoryname = 'Bikes')::INTEGER AS bikebuyer
FROM sales JOIN persons ON businessentityid = customerid GROUP BY ALL"""

BASKET_ORDERS = f"""
WITH {INTERNET_SALES_CTE}
SELECT ordernumber, customerid, region, incomegroup FROM sales WHERE fiscalyear = 2013 GROUP BY ALL"""

BASKET_LINES = f"WITH {INTERNET_SALES_CTE} SELECT ordernumber, linenumber, model FROM sales WHERE fiscalyear = 2013"
