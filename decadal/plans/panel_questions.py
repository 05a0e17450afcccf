"""Questions over the area panel: totals, growth, change, ranks and back-tests.

Every question takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame. The panel is the
``p0010001`` (total population) of each area's summary record per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decadal.operators import growth
from decadal.operators.growth import ranked
from decadal.operators.panel import area_values, complete_panel, period_sums
from decadal.plans.reference_sql import SUMMARY_CTE_SQL, pct_sql
from decadal.sources.tables import read_table


def values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long panel of the folder's segment-1 rows."""
    return area_values(read_table(spark, base_dir, "pl_segment1"))


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide panel of areas with a value in every period."""
    return complete_panel(values(spark, base_dir))


def area_period_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long panel: per area and period, its summary record and value."""
    return values(spark, base_dir).select("period", "stusab", "summary_logrecno", "value", "loaded_at")


AREA_PERIOD_VALUES_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT period, stusab, logrecno AS summary_logrecno, value, loaded_at FROM vals"""


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the sum of all areas' values in each period."""
    return period_sums(values(spark, base_dir))


PERIOD_TOTALS_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT sum(CASE WHEN period = 2000 THEN value END)::BIGINT AS pop2000,
       sum(CASE WHEN period = 2010 THEN value END)::BIGINT AS pop2010,
       sum(CASE WHEN period = 2020 THEN value END)::BIGINT AS pop2020
FROM vals"""


def period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complete area: its three values and the growth of each decade."""
    return growth.period_growth(panel(spark, base_dir))


PERIOD_GROWTH_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT stusab, pop2000, pop2010, {pct_sql('pop2000', 'pop2010')} AS pop2000_2010,
       pop2020, {pct_sql('pop2010', 'pop2020')} AS pop2010_2020
FROM panel"""


def growth_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All complete areas by growth over the whole span, fastest first."""
    return growth.growth_ranking(panel(spark, base_dir))


GROWTH_RANKING_SQL = f"""WITH {SUMMARY_CTE_SQL},
g AS (SELECT stusab, pop2020, pop2010, pop2000, {pct_sql('pop2000', 'pop2020')} AS popGrowth FROM panel)
SELECT *, row_number() OVER (ORDER BY popGrowth DESC NULLS LAST, stusab)::INTEGER AS rank FROM g"""


def declining_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete areas whose rounded growth over the whole span is negative."""
    return growth.declining_entities(panel(spark, base_dir))


DECLINING_ENTITIES_SQL = f"""WITH {SUMMARY_CTE_SQL},
g AS (SELECT stusab, pop2020, pop2010, pop2000, {pct_sql('pop2000', 'pop2020')} AS popGrowth FROM panel)
SELECT *, row_number() OVER (ORDER BY popGrowth, stusab)::INTEGER AS rank FROM g WHERE popGrowth < 0"""


def period_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complete area: the first value and the absolute change of each decade."""
    return growth.period_change(panel(spark, base_dir))


PERIOD_CHANGE_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT stusab, pop2000, pop2010 - pop2000 AS change10, pop2020 - pop2010 AS change20 FROM panel"""


def top_period_change(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` complete areas with the largest total change."""
    return growth.top_period_change(panel(spark, base_dir), k)


TOP_PERIOD_CHANGE_SQL = f"""WITH {SUMMARY_CTE_SQL},
c AS (SELECT stusab, pop2000, pop2010 - pop2000 AS change10, pop2020 - pop2010 AS change20,
             pop2020 - pop2000 AS total_change FROM panel),
r AS (SELECT *, row_number() OVER (ORDER BY total_change DESC, stusab)::INTEGER AS rank FROM c)
SELECT rank, stusab, pop2000, change10, change20, total_change FROM r WHERE rank <= 20"""


def geometric_backtest(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Predict the last value from the first decade's growth rate; the ``k`` smallest."""
    return growth.geometric_backtest(panel(spark, base_dir), k)


GEOMETRIC_BACKTEST_SQL = f"""WITH {SUMMARY_CTE_SQL},
p AS (
  SELECT stusab, pop2000, pop2010,
         (sign(pop2000) * ((20 * CAST(pop2010 AS HUGEINT) * pop2010 + abs(pop2000)) // (2 * abs(CAST(pop2000 AS HUGEINT)))))::DOUBLE / 10
           AS pop2020Pred,
         pop2020
  FROM panel WHERE pop2000 <> 0
),
r AS (SELECT *, row_number() OVER (ORDER BY pop2020Pred, stusab)::INTEGER AS rank FROM p)
SELECT * FROM r WHERE rank <= 15"""

LINEAR_BACKTEST_CTE_SQL = """
lb AS (
  SELECT stusab, pop2000, pop2010, 2 * pop2010 - pop2000 AS pop2020Pred, pop2020,
         abs(2 * pop2010 - pop2000 - pop2020)::DOUBLE / pop2020::DOUBLE * 100.0 AS difference
  FROM panel WHERE pop2020 <> 0
)"""


def linear_backtest_best(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Predict the last value by repeating the first decade's change; lowest errors."""
    return growth.linear_backtest_best(panel(spark, base_dir), k)


LINEAR_BACKTEST_BEST_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LINEAR_BACKTEST_CTE_SQL},
r AS (SELECT *, row_number() OVER (ORDER BY difference, stusab)::INTEGER AS rank FROM lb)
SELECT * FROM r WHERE rank <= 10"""


def linear_backtest_worst(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Predict the last value by repeating the first decade's change; highest errors."""
    return growth.linear_backtest_worst(panel(spark, base_dir), k)


LINEAR_BACKTEST_WORST_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LINEAR_BACKTEST_CTE_SQL},
r AS (SELECT *, row_number() OVER (ORDER BY difference DESC, stusab)::INTEGER AS rank FROM lb)
SELECT * FROM r WHERE rank <= 10"""


def backtest_extremes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Worst then best linear back-tests in one table, tagged by side and rank."""
    return growth.backtest_extremes(panel(spark, base_dir), k)


BACKTEST_EXTREMES_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LINEAR_BACKTEST_CTE_SQL},
w AS (SELECT 'worst' AS side, row_number() OVER (ORDER BY difference DESC, stusab)::INTEGER AS rank, * FROM lb),
b AS (SELECT 'best' AS side, row_number() OVER (ORDER BY difference, stusab)::INTEGER AS rank, * FROM lb)
SELECT side, rank, stusab, pop2000, pop2010, pop2020Pred, pop2020, difference FROM w WHERE rank <= 10
UNION ALL
SELECT side, rank, stusab, pop2000, pop2010, pop2020Pred, pop2020, difference FROM b WHERE rank <= 10"""


def rank_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each complete area's size rank moved from the first to the last period."""
    return growth.rank_shift(panel(spark, base_dir))


RANK_SHIFT_SQL = f"""WITH {SUMMARY_CTE_SQL},
r AS (SELECT stusab,
             row_number() OVER (ORDER BY pop2000 DESC, stusab)::INTEGER AS rank2000,
             row_number() OVER (ORDER BY pop2020 DESC, stusab)::INTEGER AS rank2020
      FROM panel)
SELECT stusab, rank2000, rank2020, rank2000 - rank2020 AS shift FROM r"""


def area_share_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's share of its period's total and its size rank in the period.

    The windows are keyed by period over the long panel, one row per area and
    period, so each task holds at most the areas of one period.
    """
    v = values(spark, base_dir).where(F.col("value").isNotNull())
    total = F.sum("value").over(Window.partitionBy("period"))
    v = v.withColumn("share", F.when(total != 0, F.col("value").cast("double") / total.cast("double")))
    return ranked(v, F.col("value").desc(), F.col("stusab").asc(), partition=["period"]).select(
        "period", "stusab", "value", "share", "rank"
    )


AREA_SHARE_OF_TOTAL_SQL = f"""WITH {SUMMARY_CTE_SQL},
v AS (SELECT * FROM vals WHERE value IS NOT NULL)
SELECT period, stusab, value,
       CASE WHEN sum(value) OVER (PARTITION BY period) <> 0
            THEN value::DOUBLE / (sum(value) OVER (PARTITION BY period))::DOUBLE END AS share,
       row_number() OVER (PARTITION BY period ORDER BY value DESC, stusab)::INTEGER AS rank
FROM v"""
