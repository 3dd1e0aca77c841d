"""Approximate ranks and medians from quantile sketches. No provider row is shuffled.

Ranks come from a grid of evenly spaced quantiles. The share of the grid below a value and the
share up to it estimate its first and last rank. So ties are averaged, equal values get equal
estimates, and a larger value never gets a smaller one.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, get, lit, percentile_approx

from peerlens.functions.arithmetic import double_array
from peerlens.operators.lookup import LookupTable
from peerlens.operators.measures import MEASURES
from peerlens.operators.ordering import range_edges, with_ranges
from peerlens.operators.peers import has_peer_group, unpack_baseline
from peerlens.schema import PEER_GROUP


def approx_peer_baseline(
    rows: DataFrame,
    rank_error: float = 0.01,
    measures: Sequence[str] = MEASURES,
    group: str = PEER_GROUP,
) -> DataFrame:
    """The peer baseline with every median within ``rank_error`` of the group's middle."""
    accuracy = math.ceil(4 / rank_error)

    def medians_of(values: Sequence[str]) -> str:
        return f"array({', '.join(f'percentile_approx({v}, 0.5, {accuracy})' for v in values)})"

    rows = rows.filter(has_peer_group(group))
    values = [f"`{name}`" for name in measures]
    medians = LookupTable(
        rows.groupBy(group).agg(expr(f"{medians_of(values)} AS medians")), [group]
    )
    distances = [f"abs({value} - medians[{i}])" for i, value in enumerate(values)]
    mads = (
        medians.attach_to(rows)
        .groupBy(group)
        .agg(expr("count(*) AS n_providers"), expr(f"{medians_of(distances)} AS mads"))
    )
    return unpack_baseline(medians.attach_to(mads), measures, group)


def with_approx_percentile_ranks(
    rows: DataFrame, columns: Mapping[str, str], error: float
) -> DataFrame:
    """Add rank shares over the whole table, within ``error`` of the exact ones."""
    sources = list(columns.values())
    sketches = rows.agg(*_grid_aggregates(sources, error)).first()
    grids = {name: sketches[f"_grid{i}"] or [] for i, name in enumerate(sources)}
    shares = []
    for i, (name, source) in enumerate(columns.items()):
        grid = grids[source]
        starts = range_edges(grids[source])
        passed = np.searchsorted(grid, starts, "left") + np.searchsorted(
            grid, starts, "right"
        )
        estimates = np.minimum(
            1, passed / max(2 * len(grid), 1) + 0.5 / max(sketches[f"_n{i}"], 1)
        )
        shares.append(get(double_array(estimates), f"{source}_range").alias(name))
    return with_ranges(rows, grids).select(*rows.columns, *shares)


def with_approx_peer_percentiles(
    rows: DataFrame, columns: Mapping[str, str], error: float, group: str = PEER_GROUP
) -> DataFrame:
    """Add rank shares within each group, within ``error``; null for rows without peers."""
    steps = _grid_depth(error)
    points = 2**steps - 1
    sources = list(columns.values())
    grids = (
        rows.filter(has_peer_group(group))
        .groupBy(group)
        .agg(*_grid_aggregates(sources, error))
    )
    searches = {
        f"_{side}{i}": (f"_grid{i}", f"{comparison} `{value}`")
        for i, value in enumerate(sources)
        for side, comparison in (("below", "<"), ("upto", "<="))
    }
    found = (
        LookupTable(grids, [group])
        .attach_to(rows)
        .withColumns(dict.fromkeys(searches, lit(0)))
    )
    # A binary search, unrolled into one projection per halving so that it is compiled.
    for stride in (2**step for step in reversed(range(steps))):
        found = found.withColumns(
            {
                at: expr(
                    f"{at} + {stride} * int(get({grid}, {at} + {stride - 1}) {test})"
                )
                for at, (grid, test) in searches.items()
            }
        )
    shares = (
        expr(
            f"if(_upto{i} IS NULL, NULL, least(1D, (_below{i} + _upto{i}) / {2 * points} + "
            f"0.5D / _n{i})) AS `{name}`"
        )
        for i, name in enumerate(columns)
    )
    return found.select(*rows.columns, *shares)


def _grid_depth(error: float) -> int:
    """A grid of ``2 ** halvings - 1`` points uses up at most half of the allowed error."""
    return math.ceil(math.log2(1 / error + 1))


def _grid_aggregates(sources: Sequence[str], error: float) -> list[Column]:
    """The count ``_n<i>`` and the quantile grid ``_grid<i>`` of each column."""
    points = 2 ** _grid_depth(error) - 1
    fractions = double_array((i + 0.5) / points for i in range(points))
    accuracy = math.ceil(5 / error)
    return [
        aggregate
        for i, name in enumerate(sources)
        for aggregate in (
            count(name).alias(f"_n{i}"),
            percentile_approx(name, fractions, accuracy).alias(f"_grid{i}"),
        )
    ]
