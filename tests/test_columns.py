"""Exact percentage rounding, safe casts and name cleaning."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from decadal.functions.columns import clean_field_name, member_period, pct_change, to_bigint


def _pct(spark, pairs):
    df = spark.createDataFrame(pairs, "x bigint, y bigint")
    return [r[0] for r in df.select(pct_change("x", "y")).collect()]


def test_rounding_edges(spark):
    assert _pct(spark, [(2000, 2001), (2000, 1999), (100000, 99999), (0, 5), (None, 5)]) == [0.1, -0.1, 0.0, None, None]


def test_known_growth(spark):
    # 2000 -> 2010 -> 2020 values with their published growth figures
    assert _pct(spark, [(626932, 710231), (710231, 733391), (626932, 733391)]) == [13.3, 3.3, 17.0]
    assert _pct(spark, [(3808610, 3725789), (3725789, 3285874), (3808610, 3285874)]) == [-2.2, -11.8, -13.7]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10**12), st.integers(0, 10**12)), min_size=1, max_size=20))
def test_matches_decimal_half_up(spark, pairs):
    want = []
    for x, y in pairs:
        q = (Decimal(y - x) * 100 / Decimal(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        want.append(float(q))
    assert _pct(spark, pairs) == want


def test_to_bigint_and_names(spark):
    df = spark.createDataFrame(
        [(" 0000042 ", "\ufeffFILEID", "ak00001.upl"), ("12.0", "NAME\r", "akgeo2010.pl"), ("x1", "POP100", "zz.txt")],
        "t string, n string, m string",
    )
    rows = df.select(to_bigint("t"), clean_field_name("n"), member_period("m")).collect()
    assert [tuple(r) for r in rows] == [(42, "FILEID", 2000), (None, "NAME", 2010), (None, "POP100", None)]


def test_pct_is_null_safe_in_filters(spark):
    df = spark.createDataFrame([(0, 1), (10, 9)], "x bigint, y bigint")
    assert df.where(pct_change("x", "y") < 0).count() == 1
    assert df.select(F.count(pct_change("x", "y"))).first()[0] == 1
