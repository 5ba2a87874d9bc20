"""Business definitions shared by all sales jobs, as SQL expressions over the order tables."""

import datetime

ORDER_NUMBER = "concat('SO', salesorderid)"

# Cast the operands to a lower precision so that Spark does not reduce the result's scale from 8 to 6.
LINE_TOTAL = """CAST(
    CAST(unitprice * orderqty AS decimal(24,4)) * CAST(1 - unitpricediscount AS decimal(13,4))
    AS decimal(38,8))"""
LINE_DISCOUNT = "CAST(unitprice * orderqty AS decimal(24,4)) * CAST(unitpricediscount AS decimal(13,4))"

LINE_AMOUNT = "CAST(unitprice * orderqty AS decimal(38,4))"
TOTAL_DUE = "subtotal + taxamt + freight"
MODEL = "coalesce(modelname, productname)"

# Orders before this date are historical; the rest belong to the current period.
CURRENT_PERIOD_START = datetime.date(2014, 1, 1)

# Default as-of date for age calculations.
REPORTING_DATE = datetime.date(2015, 6, 30)
