"""DuckDB reference queries that compute the mining jobs' results from the source tables."""

_ATTRIBUTES = (
    "gender, maritalstatus, totalchildren, education, occupation, houseownerflag, numbercarsowned, "
    "commutedistance"
)

_CUSTOMER_ITEMS_CTE = f"""
contents AS (
    SELECT businessentityid AS basket, name || '=' || value AS item
    FROM (UNPIVOT (SELECT businessentityid, COLUMNS(* EXCLUDE businessentityid)::VARCHAR
                   FROM (SELECT businessentityid, {_ATTRIBUTES} FROM persons)) ON {_ATTRIBUTES})),
size AS (SELECT count(*) AS total FROM persons)"""

_INTERNET_LINES_CTE = """
lines AS (
    SELECT salesorderid AS basket, salesorderdetailid, orderdate, coalesce(modelname, productname) AS item
    FROM order_details JOIN order_headers USING (salesorderid) JOIN products USING (productid)
    WHERE onlineorderflag)"""


def _build_order_items_cte(condition: str = "true") -> str:
    return f"""{_INTERNET_LINES_CTE},
    contents AS (SELECT DISTINCT basket, item FROM lines WHERE {condition}),
    size AS (SELECT count(DISTINCT basket) AS total FROM contents)"""


def _build_frequent_itemsets_cte(min_support_pct: int) -> str:
    """Build CTEs that count every subset of each basket's frequent items and derive all association rules."""
    return f"""
    common AS (SELECT * FROM contents QUALIFY count(*) OVER (PARTITION BY item) * 100 >= {min_support_pct} * (FROM size)),
    subsets AS (
        SELECT basket, [item] AS items FROM common
        UNION ALL
        SELECT basket, list_append(items, item) FROM subsets JOIN common USING (basket) WHERE item > items[-1]),
    counted AS (SELECT items, count(*) AS baskets, (FROM size) AS total FROM subsets GROUP BY items),
    frequent AS (SELECT * FROM counted WHERE baskets * 100 >= {min_support_pct} * total),
    rules AS (
        SELECT a.items AS antecedents, c.items AS consequents, f.baskets, f.total,
               a.baskets AS with_first, c.baskets AS with_second, f.baskets / f.total AS support,
               f.baskets / a.baskets AS confidence, confidence / (c.baskets / f.total) AS lift
        FROM frequent f JOIN frequent a ON list_has_all(f.items, a.items) AND len(a.items) < len(f.items)
        JOIN frequent c ON c.items = [item FOR item IN f.items IF NOT list_contains(a.items, item)])"""


_RULE_REPORT = """
SELECT array_to_string(antecedents, ' | ') AS antecedents, array_to_string(consequents, ' | ') AS consequents,
       support, confidence, lift
FROM rules"""

ATTRIBUTE_VOCABULARY = f"""
WITH {_CUSTOMER_ITEMS_CTE}
SELECT row_number() OVER (ORDER BY item) AS position, item FROM contents GROUP BY item"""

ONE_HOT_CUSTOMERS = f"""
WITH {_CUSTOMER_ITEMS_CTE},
baskets AS (
    SELECT businessentityid, coalesce(list(item ORDER BY item) FILTER (item IS NOT NULL), []) AS items,
           (SELECT list(DISTINCT item ORDER BY item) FROM contents) AS vocabulary
    FROM persons LEFT JOIN contents ON basket = businessentityid GROUP BY 1)
SELECT businessentityid, coalesce(array_to_string(items, ' | '), '') AS basket,
       len(items)::INTEGER AS item_count,
       coalesce(array_to_string([list_contains(items, word)::INTEGER FOR word IN vocabulary], ''), '') AS one_hot
FROM baskets"""

FREQUENT_ATTRIBUTE_SETS = f"""
WITH RECURSIVE {_CUSTOMER_ITEMS_CTE}, {_build_frequent_itemsets_cte(20)}
SELECT array_to_string(items, ' | ') AS itemset, len(items)::INTEGER AS item_count, baskets,
       baskets / total AS support, len(items) = 2 AND baskets * 10 >= 3 * total AS is_strong_pair
FROM frequent"""

ATTRIBUTE_RULES_BY_LIFT = f"""
WITH RECURSIVE {_CUSTOMER_ITEMS_CTE}, {_build_frequent_itemsets_cte(20)}
{_RULE_REPORT} WHERE baskets * total >= with_first * with_second"""

FREQUENT_MODELS = f"""
WITH {_build_order_items_cte()}
SELECT item AS model, count(*) AS baskets, count(*) / (FROM size) AS support
FROM contents GROUP BY item HAVING count(*) * 100 >= (FROM size)"""

CANDIDATE_MODEL_SETS = f"""
WITH RECURSIVE {_build_order_items_cte()}, {_build_frequent_itemsets_cte(1)},
candidates AS (
    SELECT list_sort(list_concat(f.items, single.items)) AS items
    FROM frequent f JOIN frequent single ON len(single.items) = 1 AND NOT list_has_any(f.items, single.items)
    GROUP BY 1 HAVING count(*) = max(len(f.items)) + 1)
SELECT array_to_string(items, ' | ') AS itemset, len(items)::INTEGER AS item_count,
       coalesce(counted.baskets, 0) AS baskets, coalesce(counted.baskets * 100 >= total, false) AS is_frequent
FROM candidates LEFT JOIN counted USING (items)"""

LATER_SUPPORT_OF_EARLIER_SETS = f"""
WITH RECURSIVE {_build_order_items_cte("orderdate < '2014-01-01'")}, {_build_frequent_itemsets_cte(1)},
later AS (SELECT list(DISTINCT item) AS held FROM lines WHERE orderdate >= '2014-01-01' GROUP BY basket)
SELECT array_to_string(items, ' | ') AS itemset, count(held) AS baskets,
       count(held) / nullif((SELECT count(*) FROM later), 0) AS support
FROM frequent LEFT JOIN later ON list_has_all(held, items) GROUP BY items"""

MODEL_RULES_BY_CONFIDENCE = f"""
WITH RECURSIVE {_build_order_items_cte()}, {_build_frequent_itemsets_cte(1)}
{_RULE_REPORT} WHERE baskets * 2 >= with_first"""

RECOMMENDED_MODELS = f"""
WITH RECURSIVE {_build_order_items_cte()}, {_build_frequent_itemsets_cte(1)}
SELECT basket AS salesorderid, consequents[1] AS recommended_model, confidence
FROM subsets s JOIN rules ON items = antecedents
WHERE len(consequents) = 1 AND baskets * 2 >= with_first
  AND NOT EXISTS (SELECT 1 FROM contents c WHERE c.basket = s.basket AND c.item = consequents[1])
QUALIFY row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, consequents[1]) = 1"""

MODEL_TRANSITIONS = f"""
WITH {_INTERNET_LINES_CTE},
steps AS (
    SELECT item AS model, lead(item) OVER (PARTITION BY basket ORDER BY salesorderdetailid) AS next_model
    FROM lines)
SELECT model, next_model, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY model) AS probability
FROM steps WHERE next_model IS NOT NULL GROUP BY 1, 2"""

INCOME_BINS = """
WITH incomes AS (SELECT list(yearlyincome ORDER BY yearlyincome) AS v FROM persons WHERE yearlyincome IS NOT NULL),
limited AS (
    SELECT *, (SELECT v[(len(v) + 2) // 3] FROM incomes) AS lower_limit,
              (SELECT v[(2 * len(v) + 2) // 3] FROM incomes) AS upper_limit
    FROM persons)
SELECT businessentityid,
       CASE WHEN yearlyincome < 40000 THEN 'Low' WHEN yearlyincome > 60000 THEN 'High'
            ELSE 'Moderate' END AS domain_band,
       CASE WHEN yearlyincome <= lower_limit THEN 'low' WHEN yearlyincome <= upper_limit THEN 'medium'
            WHEN yearlyincome > upper_limit THEN 'high' END AS quantile_bin,
       lower_limit, upper_limit
FROM limited"""
