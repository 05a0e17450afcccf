"""Sketch-based questions stay within their stated error of the exact answer.

The exact answers are computed on DuckDB from the same parsed geography.
"""

from __future__ import annotations

import pytest

from decadal.plans import geography_questions as gq
from decadal.plans.reference_sql import geo_cte_sql
from oracle import duck

GEO = geo_cte_sql({"sumlev": "string", "name": "string"})


@pytest.fixture(params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _sorted_values(con, where: str, keys: str) -> dict:
    rows = con.execute(
        f"WITH {GEO} SELECT {keys}, list(pop100 ORDER BY pop100) FROM geo WHERE {where} GROUP BY {keys}"
    ).fetchall()
    return {tuple(r[:-1]): r[-1] for r in rows}


def _within(values: list[int], got: int, q: float, slack: float) -> bool:
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= slack * n + 1 for r in positions)


def test_median_block_population(spark, base):
    exact = _sorted_values(duck(base), "sumlev IN ('101', '750')", "period, stusab")
    got = gq.approx_median_block_population(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["period"], r["stusab"])]
        assert r["blocks"] == len(values)
        assert _within(values, r["median_pop"], 0.5, 0.01)


def test_place_size_percentiles(spark, base):
    exact = _sorted_values(duck(base), "sumlev = '160'", "period")
    got = gq.approx_place_size_percentiles(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["period"],)]
        assert r["places"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within(values, r[col], q, 0.005), (r["period"], col)


def test_distinct_place_names(spark, base):
    rows = duck(base).execute(
        f"WITH {GEO} SELECT period, count(DISTINCT name), count(*) FROM geo WHERE sumlev = '160' GROUP BY period"
    ).fetchall()
    exact = {p: (d, n) for p, d, n in rows}
    got = gq.approx_distinct_place_names(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        distinct, places = exact[r["period"]]
        assert r["places"] == places
        assert abs(r["distinct_names"] - distinct) <= 0.05 * distinct
