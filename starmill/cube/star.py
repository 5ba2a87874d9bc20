"""A fact table and its many-to-one dimensions, joined only when a query needs them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import upsert_rows
from starmill.schema import quoted


class Attribute(NamedTuple):
    """A column of a table in the star schema."""

    table: str
    column: str

    @property
    def alias(self) -> str:
        """The quoted column name after joining, prefixed with the table name to avoid collisions."""
        return quoted(f"{self.table}__{self.column}")


class DimensionJoin(NamedTuple):
    """A many-to-one join, where ``on`` maps the foreign key columns of ``parent`` to the key of ``table``."""

    table: str
    parent: str
    on: Mapping[str, str]

    @property
    def pairs(self) -> list[tuple[Attribute, Attribute]]:
        return [
            (Attribute(self.parent, left), Attribute(self.table, right))
            for left, right in self.on.items()
        ]


class Star:
    """A star or snowflake schema. Dimensions are left-joined, so unmatched facts are kept with null attributes."""

    def __init__(self, fact_table: str, fact_df: DataFrame, key: Sequence[str] = ()):
        self.fact = fact_table
        self.tables = {fact_table: fact_df}
        self.keys = {fact_table: list(key)}
        self.links: dict[str, DimensionJoin] = {}

    def link(
        self,
        table: str,
        dimension_df: DataFrame,
        on: str | Mapping[str, str],
        parent: str | None = None,
    ) -> Star:
        """Link ``dimension_df``, which must be unique on its join key, to the fact table or another linked table."""
        parent = parent or self.fact
        if table in self.tables or parent not in self.tables:
            raise ValueError(
                f"Cannot link {table!r} to {parent!r} in a star of {list(self.tables)}"
            )
        link = DimensionJoin(
            table, parent, {on: on} if isinstance(on, str) else dict(on)
        )
        self.tables[table], self.keys[table], self.links[table] = (
            dimension_df,
            list(link.on.values()),
            link,
        )
        return self

    def attribute(self, name: str) -> Attribute:
        """Resolve ``table.column``, or an unqualified column name that exists in exactly one table."""
        table, _, column = name.rpartition(".")
        if table:
            matching_tables = (
                [table]
                if table in self.tables and column in self.tables[table].columns
                else []
            )
        else:
            matching_tables = [
                candidate
                for candidate in self.tables
                if column in self.own_columns(candidate)
            ]
        if len(matching_tables) != 1:
            raise LookupError(
                f"{name!r} is {f'ambiguous between {matching_tables}' if matching_tables else 'not in the star'}"
            )
        return Attribute(matching_tables[0], column)

    def own_columns(self, table: str) -> list[str]:
        """Return the table's columns, excluding join keys that have the same name in the parent table."""
        on = self.links[table].on if table in self.links else {}
        return [
            column for column in self.tables[table].columns if on.get(column) != column
        ]

    def with_overrides(self, overrides: Mapping[str, DataFrame]) -> Star:
        """Return a copy with the override rows upserted by key into the named tables."""
        copy = Star(self.fact, self.tables[self.fact])
        copy.tables, copy.keys, copy.links = (
            dict(self.tables),
            dict(self.keys),
            dict(self.links),
        )
        for table, override_df in overrides.items():
            if not self.keys[table]:
                raise ValueError(
                    f"Rows of {table!r} cannot be overridden, because it has no key"
                )
            copy.tables[table] = upsert_rows(
                self.tables[table], override_df, self.keys[table]
            )
        return copy

    def joined(
        self,
        attributes: Iterable[Attribute],
        additive_exprs: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the facts with ``attributes`` under their aliases, plus the named SQL ``additive_exprs``.

        Only the tables needed to reach an attribute are joined. Because ``additive_exprs`` are only ever
        summed, facts are pre-aggregated by the remaining columns before the last join from the fact
        table, which shrinks that join and reduces skew from hot keys.
        """
        attributes, additive_exprs = set(attributes), additive_exprs or {}
        links = self._links_to({attribute.table for attribute in attributes})
        last_fact_link = next(
            (link for link in reversed(links) if link.parent == self.fact), None
        )
        required_attributes = attributes | _get_join_keys(links)
        joined_tables = {self.fact}
        df = self._select(
            self.fact,
            required_attributes,
            *(f"{expr} AS {name}" for name, expr in additive_exprs.items()),
        )
        for index, link in enumerate(links):
            if link is last_fact_link and additive_exprs:
                downstream_attributes = sorted(
                    attributes | _get_join_keys(links[index:])
                )
                grain = (
                    attribute.alias
                    for attribute in downstream_attributes
                    if attribute.table in joined_tables
                )
                df = df.groupBy(*grain).agg(
                    *(F.sum(name).alias(name) for name in additive_exprs)
                )
            join_condition = " AND ".join(
                f"{left.alias} = {right.alias}" for left, right in link.pairs
            )
            df = df.join(
                self._select(link.table, required_attributes),
                F.expr(join_condition),
                "left",
            )
            joined_tables.add(link.table)
        return df

    def _select(
        self, table: str, attributes: set[Attribute], *extra_exprs: str
    ) -> DataFrame:
        table_attributes = (
            attribute for attribute in sorted(attributes) if attribute.table == table
        )
        return self.tables[table].selectExpr(
            *(
                f"{quoted(attribute.column)} AS {attribute.alias}"
                for attribute in table_attributes
            ),
            *extra_exprs,
        )

    def _links_to(self, tables: set[str]) -> list[DimensionJoin]:
        """Return the joins needed to reach ``tables``, in declaration order."""
        for link in reversed(self.links.values()):
            if link.table in tables:
                tables = tables | {link.parent}
        return [link for link in self.links.values() if link.table in tables]


def _get_join_keys(links: Iterable[DimensionJoin]) -> set[Attribute]:
    return {attribute for link in links for pair in link.pairs for attribute in pair}
