"""Growth, change, ranking and back-tests over a complete panel.

Input is the wide panel ``stusab, pop2000, pop2010, pop2020`` of complete
areas (one row per area, already aggregated), written ``a, b, c`` below.
Windows without a partition key appear only here, on that aggregated input;
their size is the number of areas, not the number of delivered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decadal.functions.columns import pct_change, rounded_quotient



def ranked(df: DataFrame, *order: Column, partition: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Add a one-based ``rank`` (row number) in the given order."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top(df: DataFrame, k: int, *order: Column, partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (per partition), with their ``rank``.

    Spark pushes the limit below the window (a window group limit), so each
    task keeps only ``k`` rows per partition key before the final sort.
    """
    return ranked(df, *order, partition=partition).where(F.col("rank") <= k)


def period_growth(panel: DataFrame) -> DataFrame:
    """Per area: its values and the rounded growth of each decade."""
    return panel.select(
        "stusab",
        "pop2000",
        "pop2010",
        pct_change(F.col("pop2000"), F.col("pop2010")).alias("pop2000_2010"),
        "pop2020",
        pct_change(F.col("pop2010"), F.col("pop2020")).alias("pop2010_2020"),
    )


def growth_ranking(panel: DataFrame) -> DataFrame:
    """All areas by ``pct(a, c)``, fastest first, nulls last, ties by area."""
    g = panel.select("stusab", "pop2020", "pop2010", "pop2000", pct_change(F.col("pop2000"), F.col("pop2020")).alias("popGrowth"))
    return ranked(g, F.col("popGrowth").desc_nulls_last(), F.col("stusab").asc())


def declining_entities(panel: DataFrame) -> DataFrame:
    """Areas whose rounded 2000-2020 growth is below zero, steepest fall first."""
    g = panel.select(
        "stusab", "pop2020", "pop2010", "pop2000", pct_change(F.col("pop2000"), F.col("pop2020")).alias("popGrowth")
    ).where(F.col("popGrowth") < 0)
    return ranked(g, F.col("popGrowth").asc(), F.col("stusab").asc())


def period_change(panel: DataFrame) -> DataFrame:
    """Per area: ``a`` and the absolute change of each following decade."""
    return panel.select(
        "stusab", "pop2000", (F.col("pop2010") - F.col("pop2000")).alias("change10"), (F.col("pop2020") - F.col("pop2010")).alias("change20")
    )


def top_period_change(panel: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` areas with the largest total change from the first to the last period."""
    ch = panel.select(
        "stusab",
        "pop2000",
        (F.col("pop2010") - F.col("pop2000")).alias("change10"),
        (F.col("pop2020") - F.col("pop2010")).alias("change20"),
        (F.col("pop2020") - F.col("pop2000")).alias("total_change"),
    )
    return top(ch, k, F.col("total_change").desc(), F.col("stusab").asc()).select(
        "rank", "stusab", "pop2000", "change10", "change20", "total_change"
    )


def geometric_backtest(panel: DataFrame, k: int = 15) -> DataFrame:
    """Predict ``c`` by repeating the first decade's growth rate; the ``k`` smallest.

    ``(b - a) / a * b + b`` equals ``b * b / a`` exactly, which is rounded half
    away from zero to one decimal without any intermediate rounding.
    """
    p = panel.where(F.col("pop2000") != 0).select(
        "stusab",
        "pop2000",
        "pop2010",
        rounded_quotient(F.col("pop2010").cast("decimal(38,0)") * F.col("pop2010").cast("decimal(38,0)"), F.col("pop2000")).alias("pop2020Pred"),
        "pop2020",
    )
    return top(p, k, F.col("pop2020Pred").asc(), F.col("stusab").asc())


def linear_backtest(panel: DataFrame) -> DataFrame:
    """Predict ``c`` as ``2b - a``; ``difference`` is the absolute error in % of ``c``."""
    pred = F.lit(2) * F.col("pop2010") - F.col("pop2000")
    return panel.where(F.col("pop2020") != 0).select(
        "stusab",
        "pop2000",
        "pop2010",
        pred.alias("pop2020Pred"),
        "pop2020",
        (F.abs(pred - F.col("pop2020")).cast("double") / F.col("pop2020").cast("double") * F.lit(100.0)).alias("difference"),
    )


def linear_backtest_best(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` linear back-tests with the lowest error, ranked from the lowest."""
    return top(linear_backtest(panel), k, F.col("difference").asc(), F.col("stusab").asc())


def linear_backtest_worst(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` linear back-tests with the highest error, ranked from the highest."""
    return top(linear_backtest(panel), k, F.col("difference").desc(), F.col("stusab").asc())


def backtest_extremes(panel: DataFrame, k: int = 10) -> DataFrame:
    """Worst ``k`` then best ``k`` linear back-tests, tagged by ``side`` and ``rank``."""
    cols = ["side", "rank", "stusab", "pop2000", "pop2010", "pop2020Pred", "pop2020", "difference"]
    worst = linear_backtest_worst(panel, k).withColumn("side", F.lit("worst")).select(*cols)
    best = linear_backtest_best(panel, k).withColumn("side", F.lit("best")).select(*cols)
    return worst.unionByName(best)


def rank_shift(panel: DataFrame) -> DataFrame:
    """Each area's size rank in the first and last period, and how far it moved."""
    r = ranked(panel, F.col("pop2000").desc(), F.col("stusab").asc(), name="rank2000")
    r = ranked(r, F.col("pop2020").desc(), F.col("stusab").asc(), name="rank2020")
    return r.select(
        "stusab", "rank2000", "rank2020", (F.col("rank2000") - F.col("rank2020")).alias("shift")
    )
