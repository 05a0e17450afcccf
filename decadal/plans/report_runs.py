"""Run the population questions end to end and write each answer as a report.

The summary records are resolved once from the delivered rows, for every
measure the questions read, and checkpointed into the shared checkpoint
folder. That cuts the lineage, so the answers are all derived from one small,
reliably stored table: a lost executor costs a re-read of the checkpoint, not a
re-scan of the segment-1 rows. Each answer is written as its own headed CSV
report folder, replaced on every run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import output_dir, shared_dir
from decadal.operators import growth
from decadal.operators.forecast import forecast
from decadal.operators.measures import category_period_table, period_totals_by_measure, with_labels
from decadal.operators.panel import complete_panel, period_sums
from decadal.operators.records import summary_records
from decadal.operators.rollup import with_decade_growth, zone_rule_table, zone_table
from decadal.sinks.reports import write_report
from decadal.sources.tables import P2_MEASURES, read_table

CATEGORY_MEASURES = P2_MEASURES[1:]


def population_answers(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The answers, by report name, all derived from one checkpointed summary table."""
    shared_dir(spark)
    pl = read_table(spark, base_dir, "pl_segment1")
    summary = summary_records(pl, ["p0010001", *CATEGORY_MEASURES]).checkpoint()
    return answers_from(summary, read_table(spark, base_dir, "area_codes"), read_table(spark, base_dir, "measure_labels"))


def answers_from(summary: DataFrame, areas: DataFrame, labels: DataFrame) -> dict[str, DataFrame]:
    """The answers, by report name, from stored summary records: ``period, stusab`` and the counts."""
    values = summary.select("period", "stusab", F.col("p0010001").alias("value"))
    panel = complete_panel(values)
    zones = zone_table(values, areas, zone_rule_table(summary.sparkSession))
    zone_growth = growth.ranked(
        with_decade_growth(zones), F.col("pop2010_2020").desc_nulls_last(), F.col("zone").asc()
    )
    measure_totals = with_labels(period_totals_by_measure(summary, CATEGORY_MEASURES), labels)
    return {
        "period_totals": period_sums(values),
        "period_growth": growth.period_growth(panel),
        "geometric_backtest": growth.geometric_backtest(panel),
        "linear_backtest_best": growth.linear_backtest_best(panel),
        "linear_backtest_worst": growth.linear_backtest_worst(panel),
        "backtest_extremes": growth.backtest_extremes(panel),
        "growth_ranking": growth.growth_ranking(panel),
        "declining_entities": growth.declining_entities(panel),
        "period_change": growth.period_change(panel),
        "zone_totals": zones.select("zone", "pop2000", "pop2010", "pop2020"),
        "zone_growth": zone_growth,
        "labelled_measure_totals": measure_totals.select("period", "item_code", "label", "total"),
        "category_totals": category_period_table(summary, labels, CATEGORY_MEASURES),
        "area_forecasts": forecast(panel),
        "total_forecasts": forecast(period_sums(values)),
    }


# Report order: a sort key per report so each file reads naturally.
REPORT_ORDER: dict[str, Callable[[DataFrame], list]] = {
    "labelled_measure_totals": lambda df: ["period", "item_code"],
    "zone_totals": lambda df: ["zone"],
    "category_totals": lambda df: ["category"],
    "area_forecasts": lambda df: ["stusab", "model"],
    "total_forecasts": lambda df: ["model"],
}


def write_answers(answers: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every answer as a report folder below ``root``; return ``question, path, rows`` per report."""
    inventory = []
    for name, df in answers.items():
        path = f"{root}/{name}"
        order = REPORT_ORDER.get(name, lambda d: ["rank"] if "rank" in d.columns else d.columns[:1])(df)
        write_report(df.orderBy(*order), path)
        back = df.sparkSession.read.csv(path, header=True)
        inventory.append(back.agg(F.lit(name).alias("question"), F.lit(path).alias("path"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, inventory)


def population_questions_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every answer as a report folder; return ``question, path, rows`` per report."""
    return write_answers(population_answers(spark, base_dir), out_dir or output_dir(spark, base_dir, "population_questions"))
