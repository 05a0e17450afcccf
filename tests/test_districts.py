"""Districts against cutting each area on its own, and running totals against a plain sum; blocks are made up."""

from __future__ import annotations

import random
from itertools import accumulate

from decadal.operators.districting import with_districts
from decadal.operators.numbering import with_running_total
from decadal.plans.district_questions import district_plan, district_profile


def cut_plainly(blocks, n, first=1):
    """``{record: district}`` for blocks ``(record, population, lat, lon)``."""
    if n == 1 or not blocks:
        return {b[0]: first for b in blocks}
    spans = [max(b[i] for b in blocks) - min(b[i] for b in blocks) for i in (2, 3)]
    axis = 2 if spans[0] >= spans[1] else 3
    blocks = sorted(blocks, key=lambda b: (b[axis], b[0]))
    m, total = n // 2, sum(b[1] for b in blocks)
    cut = sum(upto * n <= m * total for upto in accumulate(b[1] for b in blocks))
    return cut_plainly(blocks[:cut], m, first) | cut_plainly(blocks[cut:], n - m, first + m)


def test_districts_equal_cutting_each_area_on_its_own(spark):
    draw = random.Random(8)
    areas = {area: (n, [(i, draw.choice((0, 3, 50, 400)), draw.randrange(9) / 4, draw.randrange(12) / 4) for i in range(size)]) for area, n, size in (("A", 7, 300), ("B", 1, 20), ("C", 4, 2), ("D", 0, 5), ("E", 3, 40))}
    rows = [(area, *block, n) for area, (n, blocks) in areas.items() for block in blocks]
    found = with_districts(spark.createDataFrame(rows, "stusab string, lrn long, population long, lat double, lon double, seats int")).collect()
    for area, (n, blocks) in areas.items():
        assert {r.lrn: r.district for r in found if r.stusab == area} == (cut_plainly(blocks, n) if n else {})


def test_running_total_over_many_tasks(spark):
    draw = random.Random(1)
    rows = [("big" if i % 3 else "small", i, draw.randrange(10)) for i in range(3000)]
    found = with_running_total(spark.createDataFrame(rows, "g string, i long, v long").repartition(5), ["g"], ["i"], "v", "upto").collect()
    for group in ("big", "small"):
        own = [row for row in rows if row[0] == group]
        assert sorted((r.i, r.upto) for r in found if r.g == group) == list(zip((r[1] for r in own), accumulate(r[2] for r in own)))


def test_profiles_add_up_to_the_plan(spark, tiny_dir):
    plan = district_plan(spark, tiny_dir).where("district IS NOT NULL").collect()
    profile = district_profile(spark, tiny_dir).collect()
    assert {(r.stusab, r.district) for r in plan} == {(r.stusab, r.district) for r in profile}
    assert sum(r.blocks for r in profile) == len(plan) and sum(r.population for r in profile) == sum(r.population for r in plan)
    assert all((r.largest_item is None) == (r.largest_share is None) and (r.largest_share or 0) <= 1 for r in profile)
