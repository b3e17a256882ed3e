"""Coordinate columns: exact decimals, mainland bounds and grid cells."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD_TYPE = "decimal(9,6)"
HEIGHT_TYPE = "decimal(7,2)"
COORD = ["latitude", "longitude"]

# Mainland bounds of the register, inclusive: latitude 57..72, longitude 4..32.
MAINLAND_LAT = (57, 72)
MAINLAND_LON = (4, 32)


def dec(value: str | int) -> Column:
    """An exact decimal literal (a Python float would make the column a double)."""
    return F.lit(Decimal(str(value)))


def in_mainland(lat: Column, lon: Column) -> Column:
    return lat.between(MAINLAND_LAT[0], MAINLAND_LAT[1]) & lon.between(MAINLAND_LON[0], MAINLAND_LON[1])
