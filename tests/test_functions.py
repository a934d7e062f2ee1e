"""Formula vectors: sub-index, band scores, comfort index and level, THI, XSD casts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorgraph.functions.aqi import aqi, score_by_bands
from sensorgraph.functions.comfort import comfort_index, comfort_level, temp_humidity_index
from sensorgraph.functions.xsd import xsd_datetime, xsd_double, xsd_integer

AQI_VECTORS = [
    ("PM10", 78.0, 64),
    ("PM2p5", 48.0, 66),
    ("O3", 48.0, 15),
    ("CO", 149.0, 497),
    ("SO2", 56.0, 53),
    ("NO2", 900.0, 479),
    ("PM2p5", 83.0, 110),
    ("PM10", 0.0, 0),
    ("PM10", 50.0, 50),
    ("PM10", 600.0, 500),
    ("PM10", 51.0, 51),
    ("PM10", 601.0, 500),
    ("PM10", -10.0, -10),
    ("HCHO", 1.0, -1),
    ("pm10", 10.0, -1),
    ("CO2", 900.0, -1),
    ("PM10", None, None),
    ("PM10", float("nan"), None),
    ("PM10", float("inf"), None),
]


def test_aqi_vectors(spark):
    df = spark.createDataFrame(AQI_VECTORS, "value_type string, value double, expected int")
    got = df.select("value_type", "value", "expected", aqi("value_type", "value").alias("aqi")).collect()
    for r in got:
        assert r["aqi"] == r["expected"], r


def test_aqi_never_falls_as_concentration_rises(spark):
    df = spark.range(0, 7000).select((F.col("id") / 4.0).alias("value"))
    for kind in ("PM10", "PM2p5", "O3", "CO", "SO2", "NO2"):
        scored = df.select("value", aqi(F.lit(kind), "value").alias("a")).orderBy("value").collect()
        values = [r["a"] for r in scored]
        assert values == sorted(values), kind


COMFORT_VECTORS = [
    (32.0, 53.0, 85, 3, 93, 81.4314),
    (20.0, 50.0, 66, 0, 71, 65.25),
    (25.0, 60.0, 74, 1, 81, 72.82),
    (0.0, 40.0, 34, -3, 35, 40.58),
    (-10.0, 30.0, 17, -4, 17, 30.94),
    (38.0, 80.0, 96, 5, 110, 95.736),
    (45.0, 50.0, None, None, None, 97.875),
]


def test_comfort_vectors(spark):
    df = spark.createDataFrame(COMFORT_VECTORS, "t double, h double, i int, lvl int, doc int, thi double")
    out = df.select(
        "*",
        comfort_index("t", "h").alias("gi"),
        comfort_index("t", "h", humidity="percent").alias("gd"),
        temp_humidity_index("t", "h").alias("gt"),
    ).withColumn("gl", comfort_level("gi"))
    for r in out.collect():
        assert (r["gi"], r["gl"], r["gd"]) == (r["i"], r["lvl"], r["doc"]), r
        assert r["gt"] == pytest.approx(r["thi"], abs=1e-9)


@pytest.mark.parametrize(
    "index,level",
    [(25, -4), (26, -3), (38, -3), (39, -2), (50, -2), (51, -1), (58, -1), (59, 0), (70, 0), (71, 1), (75, 1), (76, 2),
     (79, 2), (80, 3), (85, 3), (86, 4), (88, 4), (89, 5), (None, None)],
)
def test_comfort_level_boundaries(spark, index, level):
    got = spark.createDataFrame([(index,)], "i int").select(comfort_level("i").alias("l")).first()["l"]
    assert got == level


def test_band_scores(spark):
    bands = spark.createDataFrame(
        [("X", 1, 0.0, 10.0, 0, 50), ("X", 2, 10.0, 20.0, 50, 100), ("X", 3, 20.0, None, 100, 500)],
        "value_type string, band int, conc_lo double, conc_hi double, index_lo int, index_hi int",
    )
    readings = spark.createDataFrame(
        [(1, "X", -1.0), (2, "X", 0.0), (3, "X", 5.0), (4, "X", 10.0), (5, "X", 15.1), (6, "X", 99.0), (7, "Y", 1.0)],
        "id int, value_type string, value double",
    )
    got = {r["id"]: (r["band"], r["score"]) for r in score_by_bands(readings, bands).collect()}
    assert got == {1: (1, -5), 2: (1, 0), 3: (1, 25), 4: (1, 50), 5: (2, 76), 6: (3, 500)}


def test_xsd_casts(spark):
    df = spark.createDataFrame(
        [(" 83.0 ",), ("1.2E-02",), ("abc",), ("",), ("N/A",), ("8,5",), ("83.0.1",), ("NaN",), ("INF",), ("01",),
         ("2025-03-01T08:10:00+08:00",), ("2025-03-01T00:00:00.5Z",), ("2025-03-32T00:00:00Z",), ("2025-03-01 00:00:00",),
         ("1740787200",)],
        "o string",
    )
    got = {r["o"]: (r["d"], r["i"], r["t"]) for r in df.select("o", xsd_double("o").alias("d"), xsd_integer("o").alias("i"), xsd_datetime("o").alias("t")).collect()}
    assert got[" 83.0 "][0] == 83.0 and got["1.2E-02"][0] == 0.012 and got["01"][1] == 1
    for bad in ("abc", "", "N/A", "8,5", "83.0.1", "NaN", "INF"):
        assert got[bad][0] is None, bad
    assert str(got["2025-03-01T08:10:00+08:00"][2]) == "2025-03-01 00:10:00"
    assert str(got["2025-03-01T00:00:00.5Z"][2]) == "2025-03-01 00:00:00.500000"
    for bad in ("2025-03-32T00:00:00Z", "2025-03-01 00:00:00", "1740787200"):
        assert got[bad][2] is None, bad


def test_numeric_aggregates_unbind_on_a_non_number(spark):
    from sensorgraph.functions.xsd import xsd_double
    from sensorgraph.operators.graph import numeric_aggregates

    sol = spark.createDataFrame([("a", "1"), ("a", "3"), ("b", "2"), ("b", "abc")], "k string, v string")
    got = {r["k"]: tuple(r)[1:] for r in numeric_aggregates(sol, ["k"], xsd_double("v")).collect()}
    assert got == {"a": (2, 4.0, 2.0, 1.0, 3.0), "b": (2, None, None, None, None)}
