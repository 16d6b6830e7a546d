"""Parcels for maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources.map_layout import read_box, write_for_maps
from .parcels import current_parcels

#: South, north, west and east of the first view: the south-east of Michigan.
FIRST_VIEW = (41.7, 43.2, -84.2, -82.4)


def parcel_map_view(spark: SparkSession, root: str, box: Sequence[float] = FIRST_VIEW, out: str | None = None) -> DataFrame:
    """Place and value of the current parcels in a map's view.

    All current parcels are laid out in the new folder ``out`` first; further views
    can be read from there with :func:`landscore.sources.map_layout.read_box`.
    """
    out = out or work_path(spark, "parcel-map")
    parcels = current_parcels(spark, root).select("clip", "block_level_latitude", "block_level_longitude",
                                                  "property_indicator_code", "total_value_calculated")
    write_for_maps(parcels, out, "block_level_latitude", "block_level_longitude")
    return read_box(spark, out, "block_level_latitude", "block_level_longitude", box)
