"""Cube model: named hierarchies, measures and scenarios over a star schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType, StringType

from starmill.cube import measures as m
from starmill.cube.cells import CellAggregator, Path
from starmill.cube.star import Attribute, Star
from starmill.operators.grouping import aggregate_grouping_sets
from starmill.operators.joins import union_all
from starmill.schema import quoted, sql_text

BASE_SCENARIO = "Base"


class Cube:
    """An OLAP model over a star schema. Queries return ordinary, lazily evaluated DataFrames.

    Configure it through three dictionaries. ``hierarchies`` maps a name to its levels, top level first,
    each a column of the star schema. ``measures`` maps a name to a measure. ``scenarios`` maps a name to
    its override rows, keyed by table. Refer to a level as ``level`` or ``Hierarchy.level``.
    """

    def __init__(self, star: Star):
        self.star = star
        self.hierarchies: dict[str, Sequence[str]] = {}
        self.measures: dict[str, m.Measure] = {}
        self.scenarios: dict[str, Mapping[str, DataFrame]] = {BASE_SCENARIO: {}}

    def derive_measures(self) -> Cube:
        """Add a sum and a mean for each numeric non-key fact column, and a fact row count."""
        for field in self.star.tables[self.star.fact].schema:
            if (
                isinstance(field.dataType, NumericType)
                and field.name not in self.star.keys[self.star.fact]
            ):
                qualified_name = f"{self.star.fact}.{field.name}"
                self.measures |= {
                    f"{field.name}_sum": m.total(qualified_name),
                    f"{field.name}_mean": m.mean(qualified_name),
                }
        self.measures["contributors_count"] = m.count()
        return self

    def derive_hierarchies(self) -> Cube:
        """Add a single-level hierarchy ``table_column`` for each fact key column and each string column."""
        for table, df in self.star.tables.items():
            for column in self.star.own_columns(table):
                is_fact_key = (
                    table == self.star.fact and column in self.star.keys[table]
                )
                if is_fact_key or isinstance(df.schema[column].dataType, StringType):
                    self.hierarchies[f"{table}_{column}"] = [f"{table}.{column}"]
        return self

    def query(
        self,
        measures: Sequence[str],
        levels: Sequence[str] = (),
        where: Mapping[str, Any] | None = None,
        subtotals: bool = False,
        scenarios: Sequence[str] = (),
        always_total: bool = False,
    ) -> DataFrame:
        """Return one row per non-empty cell, with the level columns followed by the measure columns.

        Selecting a level also selects its ancestors. ``where`` maps levels, or other columns of the star
        schema, to a member, a list of members or a function that builds a predicate from the column.

        ``subtotals`` adds every rollup up to the grand total. Rolled-up levels are null, and ``depth``
        (``<hierarchy>_depth`` if there are several hierarchies) is the number of levels not rolled up.
        ``scenarios`` runs the query once per scenario and adds a leading ``scenario`` column.
        ``always_total`` returns the grand total even if there are no facts, with zero counts and null sums.
        """
        if always_total and levels and not subtotals:
            raise ValueError("A query by levels has a grand total only with subtotals")
        query_args = (measures, levels, where or {}, subtotals, always_total)
        if not scenarios:
            return self._answer(self.star, *query_args)
        scenario_stars = {
            name: self.star.with_overrides(self.scenarios[name]) for name in scenarios
        }
        return union_all(
            self._answer(star, *query_args).select(lit(name).alias("scenario"), "*")
            for name, star in scenario_stars.items()
        )

    def describe(self) -> DataFrame:
        """Return the model's metadata as rows of ``kind``, ``name`` and ``definition``."""
        entries = [
            *(
                ("link", link.table, f"{link.parent}({', '.join(link.on)})")
                for link in self.star.links.values()
            ),
            *(
                ("hierarchy", name, " > ".join(levels))
                for name, levels in self.hierarchies.items()
            ),
            *(
                ("measure", name, type(measure).__name__.lower())
                for name, measure in self.measures.items()
            ),
            *(
                ("scenario", name, ", ".join(tables))
                for name, tables in self.scenarios.items()
            ),
        ]
        spark = self.star.tables[self.star.fact].sparkSession
        return spark.createDataFrame(
            entries, "kind string, name string, definition string"
        )

    def count_members(self) -> DataFrame:
        """Count the members with facts per level, returning ``hierarchy``, ``level_no``, ``level_name`` and ``members``.

        A member is identified by its full path, so the same name under two parents counts twice.
        """
        paths = self._hierarchy_paths()
        grouping_sets = {}
        stack_args = []
        for hierarchy, path in paths.items():
            for depth, level in enumerate(path, start=1):
                columns = sorted(attribute.alias for attribute in path[:depth])
                grouping_sets[str(columns)] = columns
                count_expr = f"count_if(grain = {sql_text(str(columns))})"
                stack_args.append(
                    f"{sql_text(hierarchy)}, {depth}, {sql_text(level.column)}, {count_expr}"
                )
        facts_df = self.star.joined(chain.from_iterable(paths.values()))
        return aggregate_grouping_sets(facts_df, grouping_sets, "grain").selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (hierarchy, level_no, level_name, members)"
        )

    def _answer(
        self,
        star: Star,
        measures: Sequence[str],
        levels: Sequence[str],
        where: Mapping[str, Any],
        subtotals: bool,
        always_total: bool,
    ) -> DataFrame:
        if not measures:
            raise ValueError("A query needs at least one measure")
        paths: dict[str, Path] = {}
        for hierarchy, path in map(self._level, levels):
            paths[hierarchy] = max(path, paths.get(hierarchy, ()), key=len)
        aggregator = CellAggregator(
            star,
            list(paths.values()),
            [self.measures[name] for name in measures],
            [
                (
                    self._level_or_column(name)[-1],
                    _build_member_predicate(member_filter),
                )
                for name, member_filter in where.items()
            ],
            subtotals,
            self._scope_paths,
        )
        measure_columns = (
            aggregator.value(self.measures[name]).alias(name) for name in measures
        )
        cells_df = aggregator.rows_with_total() if always_total else aggregator.rows
        return cells_df.select(
            *map(expr, _get_cell_column_names(paths, subtotals)), *measure_columns
        )

    def _hierarchy_paths(self) -> dict[str, Path]:
        return {
            name: tuple(map(self.star.attribute, levels))
            for name, levels in self.hierarchies.items()
        }

    def _levels_named(self, name: str) -> dict[str, Path]:
        """Map each hierarchy that contains the level ``name`` to the path down to that level."""
        qualifier, _, column = name.rpartition(".")
        return {
            hierarchy: path[: index + 1]
            for hierarchy, path in self._hierarchy_paths().items()
            for index, attribute in enumerate(path)
            if attribute.column == column and qualifier in ("", hierarchy)
        }

    def _level(self, name: str) -> tuple[str, Path]:
        matches = self._levels_named(name)
        if len(matches) != 1:
            raise LookupError(
                f"Level {name!r} is {f'ambiguous between {list(matches)}' if matches else 'unknown'}"
            )
        return matches.popitem()

    def _level_or_column(self, name: str) -> Path:
        return (
            self._level(name)[1]
            if self._levels_named(name)
            else (self.star.attribute(name),)
        )

    def _scope_paths(self, measure: m.ScopedMeasure) -> list[Path]:
        if measure.as_levels:
            return [self._level_or_column(name) for name in measure.scope]
        return [(self.star.attribute(name),) for name in measure.scope]


def _build_member_predicate(member_filter: Any) -> Callable[[Column], Column]:
    """Build a null-safe predicate from a member or a collection of members. A callable is returned unchanged."""
    if callable(member_filter):
        return member_filter
    members = (
        list(member_filter)
        if isinstance(member_filter, (list, tuple, set))
        else [member_filter]
    )
    if None in members:
        return lambda column: column.isNull() | column.isin(members)
    return lambda column: column.isin(members)


def _get_cell_column_names(
    paths: Mapping[str, Sequence[Attribute]], subtotals: bool
) -> list[str]:
    """Build SQL aliases for the depth and level columns, prefixing duplicate level names with their hierarchy."""
    name_counts = Counter(
        attribute.column for path in paths.values() for attribute in path
    )
    depth_exprs, level_exprs = [], []
    for i, (hierarchy, path) in enumerate(paths.items()):
        prefix = f"{hierarchy.lower()}_"
        depth_exprs.append(
            f"depth_{i} AS {quoted(prefix + 'depth' if len(paths) > 1 else 'depth')}"
        )
        for j, (_, column) in enumerate(path):
            level_exprs.append(
                f"level_{i}_{j} AS {quoted(prefix + column if name_counts[column] > 1 else column)}"
            )
    return depth_exprs + level_exprs if subtotals else level_exprs
