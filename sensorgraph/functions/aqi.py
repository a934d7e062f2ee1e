"""Air-quality sub-index and piecewise-linear scoring against caller-supplied bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgraph.functions.xsd import col_of
from sensorgraph.session import broadcast_if_small

# Sub-index values at the breakpoints of China's ambient air-quality index.
INDEX_BREAKPOINTS = (0, 50, 100, 150, 200, 300, 400, 500)
# Concentration at each of those breakpoints, per pollutant.
CONCENTRATION_BREAKPOINTS = {
    "PM10": (0, 50, 150, 250, 350, 420, 500, 600),
    "PM2p5": (0, 35, 75, 115, 150, 250, 350, 500),
    "O3": (0, 160, 200, 300, 400, 800, 1000, 1200),
    "CO": (0, 5, 10, 35, 60, 90, 120, 150),
    "SO2": (0, 50, 150, 475, 800, 1600, 2100, 2620),
    "NO2": (0, 40, 80, 180, 280, 565, 750, 940),
}
TOP_INDEX = 500


def round_half_away(x: Column) -> Column:
    """Round a double to the nearest integer, halves away from zero, as an int; NULL beyond its range."""
    return F.round(x, 0).try_cast("int")


def _segments(value: Column, conc: tuple) -> Column:
    out = None
    for i in range(1, len(conc)):
        i_lo, i_hi = INDEX_BREAKPOINTS[i - 1], INDEX_BREAKPOINTS[i]
        c_lo, c_hi = conc[i - 1], conc[i]
        score = F.lit((i_hi - i_lo) / (c_hi - c_lo)) * (value - F.lit(float(c_lo))) + F.lit(float(i_lo))
        cond = value <= F.lit(float(c_hi))
        out = F.when(cond, round_half_away(score)) if out is None else out.when(cond, round_half_away(score))
    return out.otherwise(F.lit(TOP_INDEX))


def aqi(value_type, value) -> Column:
    """Integer sub-index of one reading.

    The first segment whose upper concentration is at least the value is used, so values at or
    below zero extrapolate the first segment. Above the last breakpoint the index is 500. A type
    other than the six pollutants (matched exactly) gives -1; a NULL, NaN or infinite value, or one
    so far below zero that its index is no int, gives NULL.
    """
    vt, v = col_of(value_type), col_of(value)
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    out = None
    for name, conc in CONCENTRATION_BREAKPOINTS.items():
        branch = F.when(finite, _segments(v, conc))
        out = F.when(vt == name, branch) if out is None else out.when(vt == name, branch)
    return out.otherwise(F.lit(-1)).cast("int")


def score_by_bands(readings: DataFrame, bands: DataFrame, value_col: str = "value") -> DataFrame:
    """Piecewise-linear score of each reading against a band table.

    ``bands`` has ``value_type, band, conc_lo, conc_hi, index_lo, index_hi`` with contiguous
    bands per type starting at 0. A reading falls in the band with ``conc_lo < value <=
    conc_hi``; values at or below zero use band 1; the open top band (NULL ``conc_hi``) scores
    its ``index_hi``. Readings of types without bands are dropped.

    Each reading meets only the bands of its type. The band table is broadcast when its checked size
    allows, as that of any usual scheme does.
    """
    b = bands.select("value_type", "band", "conc_lo", "conc_hi", "index_lo", "index_hi")
    v = F.col(value_col)
    first = F.col("band") == F.lit(1)
    fits = (
        ((v > F.col("conc_lo")) | (first & (v <= F.lit(0.0))))
        & (F.col("conc_hi").isNull() | (v <= F.col("conc_hi")))
    )
    slope = (F.col("index_hi") - F.col("index_lo")).cast("double") / (F.col("conc_hi") - F.col("conc_lo"))
    linear = slope * (v - F.col("conc_lo")) + F.col("index_lo").cast("double")
    score = F.when(F.col("conc_hi").isNull(), F.col("index_hi")).otherwise(round_half_away(linear))
    joined = readings.join(broadcast_if_small(b), on="value_type", how="inner").where(fits)
    return joined.withColumn("score", score.cast("int")).drop("conc_lo", "conc_hi", "index_lo", "index_hi")
