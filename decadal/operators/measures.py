"""Measures: dictionary labels, long form, totals and group categories.

The 144 segment-1 counts form a hierarchy (P1: all groups; P2: Hispanic origin
and the same groups for the not-Hispanic population). Totals are always taken
over summary records, whose number is the number of areas and periods, so the
reshaping below works on small aggregated data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decadal.config import PERIODS
from decadal.operators.panel import wide_values

# Group categories over the not-Hispanic measures P0020002-P0020073, as
# (category, match kind, text). Labels are trimmed and matched case-sensitively;
# a measure counts once in every category it matches, so categories overlap.
CATEGORY_RULES = (
    ("Alpine", "contains", "Alpine"),
    ("Coastal", "contains", "Coastal"),
    ("Prairie", "contains", "Prairie"),
    ("Native", "contains", "Native"),
    ("Hispanic", "prefix", "Hispanic"),
)


def category_names(rules: Sequence[tuple[str, str, str]] = CATEGORY_RULES) -> list[str]:
    """The category names of ``rules``, in rule order."""
    return [r[0] for r in rules]


def clean_labels(labels: DataFrame) -> DataFrame:
    """``item_code, label``: coded dictionary rows, labels without outer spaces."""
    return (
        labels.where(F.col("item_code").isNotNull())
        .groupBy(F.upper("item_code").alias("item_code"))
        .agg(F.min_by(F.trim("label"), "seq").alias("label"))
    )


def to_long(wide: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unpivot ``measures`` to ``ids..., item_code (upper case), value``."""
    return wide.unpivot(list(ids), list(measures), "item_code", "value").withColumn(
        "item_code", F.upper("item_code")
    )


def with_labels(long: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach dictionary labels by item code (left join; the dictionary is small)."""
    return long.join(clean_labels(labels), "item_code", "left")


def period_totals_by_measure(summary: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``period, item_code, total``: each measure summed over the summary records.

    Sums first (one hash aggregate over the few summary records), unpivot after,
    so the reshape touches one row per period.
    """
    sums = summary.groupBy("period").agg(*[F.sum(m).alias(m) for m in measures])
    return to_long(sums, ["period"], measures).withColumnRenamed("value", "total")


def _matches(label: Column, kind: str, text: str) -> Column:
    if kind == "contains":
        return label.contains(text)
    if kind == "prefix":
        return label.startswith(text)
    raise ValueError(f"unknown match kind {kind!r}")


def measure_categories(
    labels: DataFrame,
    measures: Sequence[str],
    rules: Sequence[tuple[str, str, str]] = CATEGORY_RULES,
) -> DataFrame:
    """``item_code, category`` for every measure of ``measures`` whose label matches a rule."""
    codes = [m.upper() for m in measures]
    lab = clean_labels(labels).where(F.col("item_code").isin(codes))
    hits = F.array_compact(
        F.array(*[F.when(_matches(F.col("label"), kind, text), F.lit(name)) for name, kind, text in rules])
    )
    return lab.select("item_code", F.explode(hits).alias("category"))


def category_period_table(
    summary: DataFrame,
    labels: DataFrame,
    measures: Sequence[str],
    rules: Sequence[tuple[str, str, str]] = CATEGORY_RULES,
    periods: Sequence[int] = PERIODS,
) -> DataFrame:
    """One row per category: ``category, pop<p>...`` summed over the category's measures."""
    totals = period_totals_by_measure(summary, measures)
    sums = (
        totals.join(measure_categories(labels, measures, rules), "item_code")
        .groupBy("category", "period")
        .agg(F.sum("total").alias("value"))
    )
    names = summary.sparkSession.createDataFrame([(n,) for n in category_names(rules)], "category string")
    return names.join(wide_values(sums, periods, key="category"), "category", "left")
