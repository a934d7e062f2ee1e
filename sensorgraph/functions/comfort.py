"""Body-comfort index, its ten levels, and the temperature-humidity index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorgraph.functions.aqi import round_half_away
from sensorgraph.functions.xsd import col_of

# Upper index of each comfort level from -4 to 4; anything higher is level 5.
LEVEL_UPPER_BOUNDS = ((25, -4), (38, -3), (50, -2), (58, -1), (70, 0), (75, 1), (79, 2), (85, 3), (88, 4))
TOP_LEVEL = 5


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def comfort_raw(t, h, wind=0.0, humidity: str = "fraction") -> Column:
    """Unrounded comfort index in doubles; NULL where it is not finite (t = 45).

    ``(1.818t + 18.18)(0.88 + 0.002(h/100)) + (t - 32)/(45 - t) - 3.2v + 18.2`` with ``t`` in
    degrees Celsius, ``h`` in percent and wind speed ``v``. With ``humidity='percent'`` the
    humidity term is ``0.002h`` instead of ``0.002(h/100)``.
    """
    t, h = col_of(t), col_of(h)
    v = wind if isinstance(wind, Column) else F.lit(float(wind))
    humid = h / F.lit(100.0) if humidity == "fraction" else h
    first = (F.lit(1.818) * t + F.lit(18.18)) * (F.lit(0.88) + F.lit(0.002) * humid)
    second = F.try_divide(t - F.lit(32.0), F.lit(45.0) - t)
    raw = first + second - F.lit(3.2) * v + F.lit(18.2)
    return F.when(t != F.lit(45.0), _finite(raw))


def comfort_index(t, h, wind=0.0, humidity: str = "fraction") -> Column:
    """Integer comfort index, rounded half away from zero; NULL at t = 45 or a non-finite result."""
    return round_half_away(comfort_raw(t, h, wind, humidity))


def comfort_level(index) -> Column:
    """Comfort level from -4 to 5; NULL stays NULL."""
    idx = col_of(index)
    out = F.when(idx.isNull(), F.lit(None))
    for upper, level in LEVEL_UPPER_BOUNDS:
        out = out.when(idx <= F.lit(upper), F.lit(level))
    return out.otherwise(F.lit(TOP_LEVEL)).cast("int")


def temp_humidity_index(t, h_percent) -> Column:
    """Unrounded temperature-humidity index: ``T - 0.55(1 - f)(T - 58)``, ``T = 1.8t + 32``, ``f = h/100``."""
    t, h = col_of(t), col_of(h_percent)
    big_t = F.lit(1.8) * t + F.lit(32.0)
    f = h / F.lit(100.0)
    return big_t - F.lit(0.55) * (F.lit(1.0) - f) * (big_t - F.lit(58.0))
