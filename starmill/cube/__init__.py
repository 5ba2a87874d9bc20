"""OLAP cubes over a star schema of DataFrames: hierarchies, measures, subtotals and scenarios."""

from starmill.cube import measures
from starmill.cube.model import BASE_SCENARIO, Cube
from starmill.cube.star import Star

__all__ = ["BASE_SCENARIO", "Cube", "Star", "measures"]
