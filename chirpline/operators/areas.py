"""Matching statuses to named areas (longitude/latitude boxes).

Statuses and areas are both cut into grid cells and joined on the cell, then tested
exactly, so no status is compared with areas far away, however many areas there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chirpline.operators.statuses import first_ring, has_point, point_lat, point_lon, ring_extent

GRID_DEGREES = 5.0


def _cells(low: Column, high: Column, grid: float) -> Column:
    """The grid cells that a range of degrees touches."""
    cell = lambda value: F.floor(value / F.lit(grid)).cast("int")
    return F.sequence(cell(F.least(low, high)), cell(F.greatest(low, high)))


def statuses_in_areas(statuses: DataFrame, areas: DataFrame, area_cols: tuple[str, ...] = ("area_id",),
                      grid: float = GRID_DEGREES) -> DataFrame:
    """One row per (status, area) the status lies in, with ``matched_by``; repeated statuses are kept.

    Statuses keep all their columns; ``area_cols`` are carried from the areas.
    """
    ring = ring_extent(first_ring())
    at = lambda point, edge: F.when(has_point(), point).otherwise(ring[edge])
    extent = F.struct(
        at(point_lon(), "min_lon").alias("west"), at(point_lat(), "min_lat").alias("south"),
        at(point_lon(), "max_lon").alias("east"), at(point_lat(), "max_lat").alias("north"),
        F.when(has_point(), F.lit("point")).otherwise(F.lit("place")).alias("matched_by"),
    )

    def in_cells(df: DataFrame, box: str) -> DataFrame:
        columns, rows = _cells(F.col(f"{box}.west"), F.col(f"{box}.east"), grid), _cells(F.col(f"{box}.south"), F.col(f"{box}.north"), grid)
        first = df.withColumn(f"{box}_x", F.array_min(columns)).withColumn(f"{box}_y", F.array_min(rows))
        return first.withColumn("_x", F.explode(columns)).withColumn("_y", F.explode(rows))

    boxes = areas.select(*area_cols, F.struct("west", "south", "east", "north").alias("_area"))
    joined = in_cells(statuses.withColumn("_status", extent), "_status").join(in_cells(boxes, "_area"), ["_x", "_y"])
    # Boxes that share several cells count in the first one only.
    once = (F.col("_x") == F.greatest("_status_x", "_area_x")) & (F.col("_y") == F.greatest("_status_y", "_area_y"))
    overlap = (
        (F.col("_status.west") <= F.col("_area.east")) & (F.col("_status.east") >= F.col("_area.west"))
        & (F.col("_status.south") <= F.col("_area.north")) & (F.col("_status.north") >= F.col("_area.south"))
    )
    return joined.where(once & overlap).select(*statuses.columns, *area_cols, F.col("_status.matched_by").alias("matched_by"))
