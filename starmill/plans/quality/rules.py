"""Data quality constraints for the source tables, keyed by table name."""

from starmill.schema import ForeignKey

NOT_NULL_COLUMNS = {
    "medal_results": (
        "discipline_title",
        "event_title",
        "slug_game",
        "athlete_full_name",
        "country_name",
    ),
}

MAX_LENGTHS = {
    "medal_results": {"participant_title": 255, "athlete_full_name": 255},
    "country_sources": {"country_3_letter_code": 3},
    "persons": {"title": 8, "firstname": 50, "lastname": 50},
    "order_headers": {"ordercomment": 128},
    "order_details": {"carriertrackingnumber": 25},
}

UNIQUE_KEYS = {
    "currency_rates": ("currencyrateid",),
    "games_hosts": ("game_slug",),
    "products": ("productnumber",),
    "employees": ("loginid",),
    "order_details": ("salesorderid", "productid"),
    "medal_results": (
        "slug_game",
        "discipline_title",
        "event_title",
        "athlete_full_name",
    ),
}

FOREIGN_KEYS = {
    "order_details": {
        "line_order": ForeignKey("order_headers", {"salesorderid": "salesorderid"}),
        "line_product": ForeignKey("products", {"productid": "productid"}),
    },
    "order_headers": {
        "order_customer": ForeignKey("persons", {"customerid": "businessentityid"}),
        "order_store": ForeignKey("partners", {"storeid": "partnerid"}),
        "order_salesperson": ForeignKey(
            "employees", {"salespersonid": "businessentityid"}
        ),
        "order_buyer": ForeignKey(
            "persons", {"customerid": "businessentityid", "storeid": "partnerid"}
        ),
    },
    "persons": {
        "person_territory": ForeignKey("territories", {"territoryid": "territoryid"})
    },
    "products": {
        "product_assembly": ForeignKey("products", {"assemblyid": "productid"})
    },
}


def _build_in_condition(column: str, *allowed_codes: str) -> str:
    """Build a SQL predicate that matches any of ``allowed_codes``, ignoring case and trailing spaces."""
    return rf"{column} RLIKE r'(?i)\A({'|'.join(allowed_codes)}) *\z'"


CHECKS = {
    "order_details": {
        "line_qty": "orderqty > 0",
        "line_price": "unitprice >= 0",
        "line_discount": "unitpricediscount >= 0",
    },
    "order_headers": {
        "order_status": "orderstatus BETWEEN 0 AND 8",
        "order_due": "duedate >= orderdate",
        "order_ship": "shipdate >= orderdate",
        "order_amounts": "subtotal >= 0 AND taxamt >= 0 AND freight >= 0",
    },
    "persons": {
        "person_promotion": "emailpromotion BETWEEN 0 AND 2",
        "person_type": _build_in_condition(
            "persontype", "SC", "VC", "IN", "EM", "SP", "GC"
        ),
    },
    "employees": {
        "employee_hired": "hiredate BETWEEN DATE '1996-07-01' AND DATE '2015-07-01'",
        "employee_vacation": "vacationhours BETWEEN -40 AND 240",
        "employee_sick": "sickleavehours BETWEEN 0 AND 120",
        "employee_quota": "salesquota > 0",
    },
    "products": {
        "product_line": _build_in_condition("productline", "S", "T", "M", "R"),
        "product_dates": "sellenddate >= sellstartdate",
        "product_self": "assemblyid != productid",
    },
}
