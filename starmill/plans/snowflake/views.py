"""SQL definitions of the five data mining views over the snowflake schema's internet sales."""

import datetime

from starmill.plans.sales.mining_views import BIKES_CATEGORY, INCOME_GROUP, MODEL_CODES
from starmill.schema import quoted


def build_mining_views(
    schema: str, fiscal_year: int, as_of: datetime.date
) -> dict[str, str]:
    """Return each view's query over the tables in ``schema``, keyed by view name in creation order.

    The market basket views are filtered to ``fiscal_year``, and customer ages are calculated at the ``as_of`` date.
    """
    quoted_schema = quoted(schema)
    model_code_pairs = ", ".join(
        f"'{model}', '{code}'" for model, code in MODEL_CODES.items()
    )
    tracked_models = ", ".join(f"'{model}'" for model in MODEL_CODES)
    is_before_birthday = (
        f"month(birthdate) * 100 + day(birthdate) > {as_of.month * 100 + as_of.day}"
    )
    fiscal_year_source = (
        f"{quoted_schema}.vdmprep WHERE fiscalyear = {int(fiscal_year)}"
    )
    return {
        "vdmprep": f"""
            WITH products AS (
                SELECT productkey, englishproductcategoryname, coalesce(modelname, englishproductname) AS model
                FROM {quoted_schema}.dimproduct
                JOIN {quoted_schema}.dimproductsubcategory USING (productsubcategorykey)
                JOIN {quoted_schema}.dimproductcategory USING (productcategorykey)
            ), customers AS (
                SELECT customerkey, salesterritorygroup AS region, {INCOME_GROUP} AS incomegroup,
                       {as_of.year} - year(birthdate) - int({is_before_birthday}) AS age
                FROM {quoted_schema}.dimcustomer
                JOIN {quoted_schema}.dimgeography USING (geographykey)
                JOIN {quoted_schema}.dimsalesterritory USING (salesterritorykey)
            )
            SELECT englishproductcategoryname, model, customerkey, region, age, incomegroup, calendaryear,
                   fiscalyear, monthnumberofyear AS month, salesordernumber AS ordernumber,
                   salesorderlinenumber AS linenumber, orderquantity AS quantity, extendedamount AS amount
            FROM {quoted_schema}.factinternetsales
            JOIN {quoted_schema}.dimdate ON datekey = orderdatekey
            JOIN products USING (productkey)
            JOIN customers USING (customerkey)""",
        "vtimeseries": f"""
            SELECT concat(map({model_code_pairs})[model], ' ', region) AS modelregion, calendaryear * 100 + month AS timeindex,
                   sum(quantity) AS quantity, sum(amount) AS amount, calendaryear, month
            FROM {quoted_schema}.vdmprep WHERE model IN ({tracked_models}) GROUP BY ALL""",
        "vtargetmail": f"""
            SELECT * FROM {quoted_schema}.dimcustomer JOIN (
                SELECT customerkey, region, age, max(int(englishproductcategoryname = '{BIKES_CATEGORY}')) AS bikebuyer
                FROM {quoted_schema}.vdmprep GROUP BY ALL
            ) USING (customerkey)""",
        "vassocseqorders": f"SELECT DISTINCT ordernumber, customerkey, region, incomegroup FROM {fiscal_year_source}",
        "vassocseqlineitems": f"SELECT ordernumber, linenumber, model FROM {fiscal_year_source}",
    }
