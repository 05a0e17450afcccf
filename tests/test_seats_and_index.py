"""Seats against a seat-by-seat allocation with exact fractions, and record numbers against a plain sort."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from decadal.operators import numbering
from decadal.operators.apportionment import apportioned


def one_by_one(populations: dict[str, int], house: int) -> dict[str, int]:
    """Give out seats one after another, always comparing exact squares."""
    seats = dict.fromkeys(populations, 0)
    for area in sorted(populations, key=lambda a: (-populations[a], a))[:house]:
        seats[area] = 1
    for _ in range(house - len(populations)):
        best = min(populations, key=lambda a: (-Fraction(populations[a] ** 2, seats[a] * (seats[a] + 1)), a))
        seats[best] += 1
    return seats


@pytest.mark.parametrize("house", [3, 12, 435])
def test_seats_equal_an_allocation_one_by_one(spark, house):
    draw = random.Random(house)
    groups = {
        2000: {"A": 6, "B": 6, "C": 6, "D": 12},  # ties throughout
        2010: {f"S{i}": draw.randrange(1, 40_000_000) for i in range(9)},
        2020: {"A": 1},
        2030: {f"S{i}": 39_999_999_000 + i for i in range(5)},
    }
    rows = [(period, area, value) for period, own in groups.items() for area, value in own.items()]
    found = apportioned(spark.createDataFrame(rows, "period int, stusab string, value long"), house).collect()
    assert len(found) == len(rows)
    for period, own in groups.items():
        assert {r.stusab: r.seats for r in found if r.period == period} == one_by_one(own, house)


def test_index_has_no_gaps_and_follows_the_order(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_BITS", 3)
    draw = random.Random(4)
    keys = {(draw.choice((2000, 2010)), draw.choice("aABz"), draw.randrange(-50, 400)) for _ in range(700)}
    rows = list(keys)
    found = numbering.with_index(spark.createDataFrame(rows, "period int, area string, n long"), ["period", "area"], "n").collect()
    assert sorted((r.row_index, r.period, r.area, r.n) for r in found) == [(i, *key) for i, key in enumerate(sorted(rows))]
