"""DuckDB reference queries that compute the operational jobs' results from the source tables."""

ALIAS_VIEW_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{view}' AS view_name, '{table}' AS table_name,
           (SELECT count(*) + 1 FROM (DESCRIBE {table}))::INTEGER AS column_count,
           count(*) AS row_count, min(#1) AS min_id, max(#1) AS max_id
    FROM {table}"""
    for view, table in {
        "pe.p": "persons",
        "hr.e": "employees",
        "pr.p": "products",
        "sa.s": "partners",
        "sa.st": "territories",
        "sa.soh": "order_headers",
        "sa.sod": "order_details",
    }.items()
)
