"""Aggregation of a star schema's fact rows into cube cells."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, struct

from starmill.cube.measures import CalculatedMeasure, Measure, ScopedMeasure, Summary
from starmill.cube.star import Attribute, Star
from starmill.operators.joins import union_all
from starmill.schema import quoted

Path = Sequence[Attribute]
Scope = frozenset[Attribute]
Depths = tuple[int, ...]
Filters = Sequence[tuple[Attribute, Callable[[Column], Column]]]


class _AggregationSpec(NamedTuple):
    """Specifies how to compute the distinct count ``measure`` for cells matching the SQL predicate ``serves``.

    Rows are grouped by ``grain`` and partitioned by ``owner``, so rows with the same ``owner`` go to the same task.
    """

    measure: ScopedMeasure
    owner: Scope
    grain: Scope
    serves: str


class CellAggregator:
    """Computes ``measures`` for the cells defined by ``paths``, with one path per hierarchy.

    Facts are pre-aggregated once, at the finest grain that any measure needs. Subtotals and scoped
    measures are then merged from those partial aggregates without rescanning the facts. Distinct
    counts that are sorted together each use their own grain instead. In ``rows``, level j of path i
    is ``level_i_j``, and ``depth_i`` is the number of levels that are not rolled up.
    """

    def __init__(
        self,
        star: Star,
        paths: Sequence[Path],
        measures: Sequence[Measure],
        filters: Filters,
        subtotals: bool,
        get_scope_paths: Callable[[ScopedMeasure], Sequence[Path]],
    ):
        self._paths = paths
        self._subtotals = subtotals
        self._scope_paths = get_scope_paths
        self._names = {
            measure: f"measure_{index}"
            for index, measure in enumerate(_get_all_input_measures(measures))
        }
        self._summaries = {
            measure: name
            for measure, name in self._names.items()
            if isinstance(measure, Summary)
        }
        self._scopes = {
            measure: Scope(chain(*get_scope_paths(measure)))
            for measure in self._names
            if isinstance(measure, ScopedMeasure)
        }
        self._merges = [
            expr(f"{summary.merge.format(name)} AS {name}")
            for summary, name in self._summaries.items()
        ]
        self._depths = [f"depth_{i}" for i in range(len(paths))]
        self._levels = {
            f"level_{i}_{j}": f"if(depth_{i} > {j}, {attribute.alias}, NULL)"
            for i, path in enumerate(paths)
            for j, attribute in enumerate(path)
        }
        grain = Scope(chain(*paths, *self._scopes.values()))
        self._facts, self._starts = self._summarize_facts(star, grain, filters)
        self._finest = self._facts.groupBy(*_get_sorted_aliases(grain)).agg(
            *self._starts
        )
        self.rows = self._evaluate(measures, Scope())

    def rows_with_total(self) -> DataFrame:
        """Return ``rows``, including a grand total row even if there are no facts."""
        empty_total_df = self.rows.sparkSession.range(1).selectExpr(
            *(f"0 AS {depth}" for depth in self._depths)
        )
        agg_exprs = (
            f"coalesce(any_value({name}, true), {'0L' if measure.is_count else 'NULL'}) AS {name}"
            for measure, name in self._names.items()
            if name in self.rows.columns
        )
        return (
            union_all([self.rows, empty_total_df])
            .groupBy(*self._depths, *self._levels)
            .agg(*map(expr, agg_exprs))
        )

    def value(self, measure: Measure) -> Column:
        """Return the column expression that evaluates ``measure`` on ``rows``."""
        if isinstance(measure, CalculatedMeasure):
            return measure.combine(*map(self.value, measure.operands))
        return col(self._names[measure])

    def _summarize_facts(
        self, star: Star, grain: Scope, filters: Filters
    ) -> tuple[DataFrame, list[Column]]:
        """Return the filtered facts and the expressions that aggregate them by any subset of ``grain``."""
        attributes = {attribute for attribute, _ in filters} | grain
        additive_exprs = {}
        agg_exprs = []
        for summary, name in self._summaries.items():
            source = (
                star.attribute(summary.column)
                if summary.column
                else Attribute(star.fact, "")
            )
            if not summary.is_additive:
                attributes.add(source)
                agg_exprs.append(f"{summary.start.format(source.alias)} AS {name}")
            elif source.table == star.fact:
                factors = [star.attribute(summary.factor)] if summary.factor else []
                attributes.update(factors)
                additive_exprs[name] = summary.start.format(quoted(source.column))
                agg_exprs.append(
                    f"sum({' * '.join([name, *_get_sorted_aliases(factors)])}) AS {name}"
                )
            else:
                raise ValueError(
                    f"Only fact columns add up, and {summary.column} is in {source.table}"
                )
        facts_df = star.joined(attributes, additive_exprs)
        for attribute, predicate in filters:
            facts_df = facts_df.where(predicate(col(attribute.alias)))
        return facts_df, list(map(expr, agg_exprs))

    def _evaluate(self, measures: Iterable[Measure], scope: Scope) -> DataFrame:
        """Return one row per cell and ``scope`` member, with all summaries and the scoped inputs of ``measures``."""
        group_keys = [*self._depths, *self._levels, *_get_sorted_aliases(scope)]
        scoped_measures = [
            measure
            for measure in _get_input_measures(measures)
            if isinstance(measure, ScopedMeasure)
        ]
        if not scoped_measures:
            return (
                self._in_every_cell(self._summaries_by(scope))
                .groupBy(*group_keys)
                .agg(*self._merges)
            )
        count_batches = [
            [measure]
            for measure in scoped_measures
            if measure.many_members and self._subtotals and self._paths
        ]
        if count_batches and len(self._paths) > 1:
            # Crossing hierarchies multiplies the subtotals, so avoid exploding rows for any of the distinct counts.
            count_batches = [
                [measure for measure in scoped_measures if measure.counts_members]
            ]
        measures_to_reduce = [
            measure
            for measure in scoped_measures
            if measure not in chain(*count_batches)
        ]
        partial_dfs = [
            self._count_members(batch, scope, group_keys) for batch in count_batches
        ]
        for inner_scope in dict.fromkeys(
            scope | self._scopes[measure] for measure in measures_to_reduce
        ):
            batch = [
                measure
                for measure in measures_to_reduce
                if scope | self._scopes[measure] == inner_scope
            ]
            members_df = self._evaluate(
                [measure.inner for measure in batch], inner_scope
            )
            partial_dfs.append(
                members_df.groupBy(*group_keys).agg(
                    *self._merges, *map(self._reduce, batch)
                )
            )
        if len(partial_dfs) == 1:
            return partial_dfs[0]
        measure_columns = [
            self._names[measure] for measure in (*self._summaries, *scoped_measures)
        ]
        return (
            union_all(partial_dfs)
            .groupBy(*group_keys)
            .agg(
                *(
                    expr(f"any_value({name}, true) AS {name}")
                    for name in measure_columns
                )
            )
        )

    def _reduce(self, measure: ScopedMeasure) -> Column:
        member_columns = (col(path[-1].alias) for path in self._scope_paths(measure))
        return measure.reduce(self.value(measure.inner), *member_columns).alias(
            self._names[measure]
        )

    def _count_members(
        self, measures: Sequence[ScopedMeasure], scope: Scope, group_keys: Sequence[str]
    ) -> DataFrame:
        """Compute all summaries and exact distinct counts by ``group_keys``, without a row per subtotal and member.

        Only the first row of each member in a cell is flagged, so counts of flagged rows are additive.
        All ``measures`` share the same shuffles; the ``tally`` column holds the index of each row's aggregation spec.
        """
        specs = [spec for measure in measures for spec in self._tallies(measure, scope)]
        partition_keys = [
            expr(
                _mask_value_sql(
                    [attribute in spec.owner for spec in specs], attribute.alias
                )
            )
            for attribute in sorted(scope.union(*(spec.owner for spec in specs)))
        ]
        # Skew is bounded: even a hot key sends only one row per finest-grain cell to its task.
        flagged_df, first_row_predicates = _flag_first_rows(
            self._tally_rows(specs), partition_keys, self._paths, len(measures)
        )
        not_null_predicate = " OR ".join(
            " AND ".join(
                [
                    f"tally = {spec_id}",
                    *(
                        f"{alias} IS NOT NULL"
                        for alias in _get_sorted_aliases(self._scopes[spec.measure])
                    ),
                ]
            )
            for spec_id, spec in enumerate(specs)
        )
        count_columns = {
            depths: f"firsts_{index}"
            for index, depths in enumerate(first_row_predicates)
        }
        leaf_cells_df = (
            flagged_df.withColumn("known", expr(not_null_predicate))
            .groupBy("tally", *_get_sorted_aliases(scope.union(*self._paths)))
            .agg(
                *self._merges,
                *(
                    expr(
                        f"count_if(known AND {first_row_predicates[depths]}) AS {name}"
                    )
                    for depths, name in count_columns.items()
                ),
            )
        )
        depth_cases = " ".join(
            f"WHEN {self._is_at(depths)} THEN {name}"
            for depths, name in count_columns.items()
        )
        cell_predicate = " OR ".join(
            f"tally = {spec_id} AND {spec.serves}" for spec_id, spec in enumerate(specs)
        )
        cells_df = (
            self._in_every_cell(leaf_cells_df)
            .where(cell_predicate)
            .selectExpr("*", f"CASE {depth_cases} END AS firsts")
        )
        # Every spec aggregates all facts, so take the summaries from one measure's specs to avoid double counting.
        first_measure_mask = [spec.measure == measures[0] for spec in specs]
        agg_exprs = [
            f"{summary.merge.format(_mask_value_sql(first_measure_mask, name))} AS {name}"
            for summary, name in self._summaries.items()
        ]
        for measure in measures:
            masked_count = _mask_value_sql(
                [spec.measure == measure for spec in specs], "firsts"
            )
            agg_exprs.append(
                f"zeroifnull(sum({masked_count})) AS {self._names[measure]}"
            )
        return cells_df.groupBy(*group_keys).agg(*map(expr, agg_exprs))

    def _tallies(self, measure: ScopedMeasure, scope: Scope) -> list[_AggregationSpec]:
        """Build the aggregation specs for a distinct count.

        Low-cardinality members would put all rows in a few tasks, so such a measure gets one spec per
        depth of the longest path, each also partitioned by the levels down to that depth.
        """
        member_key = scope | self._scopes[measure]
        if measure.many_members:
            return [
                _AggregationSpec(
                    measure, member_key, member_key.union(*self._paths), "true"
                )
            ]
        index, longest_path = max(
            enumerate(self._paths), key=lambda entry: len(entry[1])
        )
        other_paths = [*self._paths[:index], *self._paths[index + 1 :]]
        keys_per_depth = (
            member_key.union(longest_path[:depth])
            for depth in range(len(longest_path) + 1)
        )
        return [
            _AggregationSpec(
                measure, keys, keys.union(*other_paths), f"depth_{index} = {depth}"
            )
            for depth, keys in enumerate(keys_per_depth)
        ]

    def _tally_rows(self, specs: Sequence[_AggregationSpec]) -> DataFrame:
        """Aggregate the summaries at each spec's grain, with null in the columns that only other specs use."""
        # Pre-aggregating the facts is only worthwhile if other measures reuse the result.
        other_measures = self._scopes.keys() - {spec.measure for spec in specs}
        df, agg_exprs = (
            (self._finest, self._merges)
            if other_measures
            else (self._facts, self._starts)
        )
        if len(specs) > 1:
            # Rebalance so that a task gets whole cells (unless too large) instead of holding every spec for a whole file.
            df = df.hint("rebalance", *_get_sorted_aliases(Scope(chain(*self._paths))))
        df = df.selectExpr("*", f"explode(sequence(0, {len(specs) - 1})) AS tally")
        group_keys = []
        for attribute in sorted(Scope().union(*(spec.grain for spec in specs))):
            # Group by a masked copy, because a summary may need the original column in every spec.
            key_column = f"by_{attribute.table}__{attribute.column}"
            masked_value = _mask_value_sql(
                [attribute in spec.grain for spec in specs], attribute.alias
            )
            df = df.withColumn(key_column, expr(masked_value))
            group_keys.append(expr(f"{quoted(key_column)} AS {attribute.alias}"))
        return df.groupBy("tally", *group_keys).agg(*agg_exprs)

    def _is_at(self, depths: Depths) -> str:
        return " AND ".join(
            f"{name} = {depth}"
            for name, depth in zip(self._depths, depths, strict=True)
        )

    def _summaries_by(self, scope: Scope) -> DataFrame:
        """Return the summaries; for subtotals, merge them to one row per finest-grain cell and ``scope`` member."""
        if self._subtotals and scope:
            return self._finest.groupBy(
                *_get_sorted_aliases(scope.union(*self._paths))
            ).agg(*self._merges)
        return self._finest

    def _in_every_cell(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per cell that it contributes to."""
        for depth_column, path in zip(self._depths, self._paths, strict=True):
            depth_expr = (
                f"explode(sequence(0, {len(path)}))" if self._subtotals else len(path)
            )
            df = df.selectExpr("*", f"{depth_expr} AS {depth_column}")
        return df.selectExpr(
            "*",
            *(f"{level_expr} AS {name}" for name, level_expr in self._levels.items()),
        )


def _flag_first_rows(
    df: DataFrame,
    partition_keys: Sequence[Column],
    paths: Sequence[Path],
    num_measures: int,
) -> tuple[DataFrame, dict[Depths, str]]:
    """Flag the first row in each cell, per ``partition_keys`` value and aggregation spec.

    Return ``df`` with the marker columns, and a mapping from cell depths to the SQL predicate for a first row.
    One sort covers a whole drill-down: a row is first at the level where it differs from the previous row,
    and at all deeper levels. The number of partitions scales with ``num_measures``.
    """
    drill_downs = _plan_drill_downs(paths)
    # Set the partition count explicitly: Spark would derive it from the compressed size, ignoring the number of sorts.
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        len(drill_downs) * spark.sparkContext.defaultParallelism,
    )
    df = df.repartition(num_partitions * num_measures, *partition_keys)
    first_row_predicates = {}
    for index, steps in enumerate(drill_downs):
        grouping_sets = [
            Scope(
                chain(*(path[:depth] for path, depth in zip(paths, step, strict=True)))
            )
            for step in steps
        ]
        levels = list(
            dict.fromkeys(
                alias
                for grouping_set in grouping_sets
                for alias in _get_sorted_aliases(grouping_set - grouping_sets[0])
            )
        )
        cell_window = Window.partitionBy(
            *partition_keys, "tally", *_get_sorted_aliases(grouping_sets[0])
        )
        sort_keys = levels or ["tally"]
        previous_row = lag(struct(*sort_keys)).over(cell_window.orderBy(*sort_keys))
        change_cases = " ".join(
            f"WHEN NOT (previous.{level} <=> {level}) THEN {j + 1}"
            for j, level in enumerate(levels)
        )
        first_depth = expr(f"CASE WHEN previous IS NULL THEN 0 {change_cases} END")
        df = (
            df.withColumn("previous", previous_row)
            .withColumn(f"first_depth_{index}", first_depth)
            .drop("previous")
        )
        for depths, grouping_set in zip(steps, grouping_sets, strict=True):
            first_row_predicates[depths] = (
                f"first_depth_{index} <= {len(grouping_set - grouping_sets[0])}"
            )
    return df, first_row_predicates


def _plan_drill_downs(paths: Sequence[Path]) -> list[list[Depths]]:
    """Cover all depth combinations with the fewest sequences that drill down by one level per step."""
    drill_downs: list[list[Depths]] = [[()]]
    for path in paths:
        previous_drill_downs, drill_downs, depths = (
            drill_downs,
            [],
            range(len(path) + 1),
        )
        for steps in previous_drill_downs:
            # Each successive depth reuses one step fewer of the previous sequence, then drills down this path.
            for depth in depths[: len(steps)]:
                *prefix, last_step = steps[: len(steps) - depth]
                drill_downs.append(
                    [(*step, depth) for step in prefix]
                    + [(*last_step, drill_depth) for drill_depth in depths[depth:]]
                )
    return drill_downs


def _mask_value_sql(spec_mask: Sequence[bool], value_sql: str) -> str:
    """Build SQL that returns ``value_sql`` for rows of the specs selected by ``spec_mask``, and null otherwise."""
    spec_ids = ", ".join(
        str(spec_id) for spec_id, is_selected in enumerate(spec_mask) if is_selected
    )
    return (
        value_sql if all(spec_mask) else f"if(tally IN ({spec_ids}), {value_sql}, NULL)"
    )


def _get_input_measures(measures: Iterable[Measure]) -> list[Measure]:
    return list(
        dict.fromkeys(
            input_measure for measure in measures for input_measure in measure.inputs()
        )
    )


def _get_all_input_measures(measures: Iterable[Measure]) -> list[Measure]:
    """Return the distinct inputs of ``measures``, recursing into scoped measures."""
    inputs = _get_input_measures(measures)
    inner_measures = [
        measure.inner for measure in inputs if isinstance(measure, ScopedMeasure)
    ]
    return (
        list(dict.fromkeys(inputs + _get_all_input_measures(inner_measures)))
        if inner_measures
        else inputs
    )


def _get_sorted_aliases(attributes: Iterable[Attribute]) -> list[str]:
    return [attribute.alias for attribute in sorted(attributes)]
