"""DuckDB reference queries that compute the product jobs' results from the source tables."""

_ENTRIES_CTE = r"""
entries AS (
    SELECT *, entry.cultureid, entry.description,
           CASE regexp_replace(entry.cultureid, '^\s+|\s+$', '', 'g')
                WHEN 'en' THEN 'English' WHEN 'fr' THEN 'French' WHEN 'ar' THEN 'Arabic'
                WHEN 'he' THEN 'Hebrew' WHEN 'th' THEN 'Thai' WHEN 'zh-cht' THEN 'Traditional Chinese'
           END AS culturename
    FROM (SELECT productid, productname, modelname, unnest(descriptions) AS entry,
                 generate_subscripts(descriptions, 1)::INTEGER AS entry_no FROM products))"""

TRANSLATED_DESCRIPTIONS = f"""
WITH {_ENTRIES_CTE}
SELECT DISTINCT productid AS productkey, culturename, description AS productdescription
FROM entries WHERE culturename IS NOT NULL"""

UNMAPPED_DESCRIPTIONS = f"""
WITH {_ENTRIES_CTE}
SELECT productid, entry_no, cultureid FROM entries WHERE culturename IS NULL"""

DESCRIPTIONS_PER_CULTURE = f"""
WITH {_ENTRIES_CTE}
SELECT rtrim(cultureid, ' ') AS cultureid, productid, productname, modelname,
       min(description) AS description, count(*) AS entries
FROM entries WHERE modelname IS NOT NULL AND cultureid IS NOT NULL GROUP BY 1, 2, 3, 4"""

ASSEMBLY_ROOTS = """
WITH RECURSIVE reached AS (
    SELECT productid, 'rooted' AS outcome, productid AS root_id, 0 AS depth, 1::DOUBLE AS quantity
    FROM products WHERE assemblyid IS NULL
    UNION ALL
    SELECT productid, 'orphan', NULL, NULL, NULL
    FROM products WHERE assemblyid NOT IN (SELECT productid FROM products)
    UNION ALL
    SELECT p.productid, outcome, root_id, depth + 1, quantity * coalesce(perassemblyqty, 1)
    FROM reached r JOIN products p ON p.assemblyid = r.productid)
SELECT productid, coalesce(outcome, 'cycle') AS outcome, root_id, depth, quantity
FROM products LEFT JOIN reached USING (productid)"""
