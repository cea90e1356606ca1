"""Numeric column expressions for NaN handling, monetary sums, ratios and distances."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    col,
    cos,
    lit,
    nanvl,
    radians,
    rint,
    sin,
    size,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0

_FIXED_POINT_SCALE = 1e9
# Below this limit, a value scaled to fixed point is still exactly representable as a double.
_MAX_SCALED_UNITS = 2**23


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark would otherwise sort NaN above every number."""
    return nanvl(value, lit(None))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts deterministically: for up to nine decimal places, the result is independent of row order.

    The last digits of a plain floating-point sum vary with partitioning, which is enough to flip
    a tie in a model. Whole units and billionths are summed separately as integer-valued doubles,
    which is exact and faster than using decimals. A third sum holds the residual, so nothing is
    lost to rounding. Returns null if there are no non-null amounts.
    """

    def combine(units: Column, nanos: Column) -> Column:
        rounded_once = (units * _FIXED_POINT_SCALE + nanos) / _FIXED_POINT_SCALE
        return when(F.abs(units) < _MAX_SCALED_UNITS, rounded_once).otherwise(
            units + nanos / _FIXED_POINT_SCALE
        )

    amount = as_column(amount)
    units = rint(amount)
    nanos = rint((amount - units) * _FIXED_POINT_SCALE)
    return combine(F.sum(units), F.sum(nanos)) + F.sum(amount - combine(units, nanos))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    return rint(F.round(amount, 2) * 100).cast("long")


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    filtered_count = (
        as_column(count) if where is None else when(where, as_column(count))
    )
    return coalesce(F.sum(filtered_count), lit(0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def array_mean(values: Column | str, transform: Callable[[Column], Column]) -> Column:
    """Return the mean of ``transform`` applied to each element of a non-empty array."""
    return aggregate(
        values, lit(0.0), lambda acc, value: acc + transform(value)
    ) / size(values)


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in kilometres between two structs of ``lat`` and ``lng`` in degrees."""

    def haversine(axis: str) -> Column:
        return sin(radians(end[axis] - start[axis]) / 2) ** 2

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    half_chord = sqrt(F.abs(haversine("lat") + cos_lat_product * haversine("lng")))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
