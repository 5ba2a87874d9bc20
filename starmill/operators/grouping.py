"""Aggregation over multiple grouping sets in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id, lit

from starmill.functions.cleaning import recode
from starmill.operators.joins import union_all
from starmill.schema import quoted


def aggregate_grouping_sets(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    label_col: str,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate by each of the distinct ``groupings``, with the grouping's name in the first column, ``label_col``.

    Columns outside a grouping set are null in its rows. An empty grouping set (grand total) produces one row
    even if ``df`` is empty.
    """
    grand_totals = [
        df.agg(lit(name).alias(label_col), *agg_exprs)
        for name, grouping in groupings.items()
        if not grouping
    ]
    groupings = {name: grouping for name, grouping in groupings.items() if grouping}
    if not groupings:
        return union_all(grand_totals)
    columns = list(
        dict.fromkeys(column for grouping in groupings.values() for column in grouping)
    )
    # grouping_id() sets a bit for each column outside the grouping set; the last column is the least significant bit.
    names_by_grouping_id = {
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping
        ): name
        for name, grouping in groupings.items()
    }
    grouped = df.groupingSets(
        [list(grouping) for grouping in groupings.values()], *columns
    )
    aggregated = grouped.agg(
        recode(grouping_id(), names_by_grouping_id).alias(label_col), *agg_exprs
    )
    return union_all(
        [
            aggregated.select(
                label_col,
                *(
                    quoted(column)
                    for column in aggregated.columns
                    if column != label_col
                )
            ),
            *grand_totals,
        ]
    )
