"""Questions over the 144 segment-1 measures of each summary record: the long
snapshot, labelled totals, group categories, shares and the hierarchy check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import BROADCAST_ROW_LIMIT, shared_dir, PERIODS
from decadal.functions.columns import pct_change, ratio
from decadal.operators.joins import bounded_broadcast
from decadal.operators.measures import (
    category_names,
    category_period_table,
    measure_categories,
    period_totals_by_measure,
    to_long,
    with_labels,
)
from decadal.operators.records import RECORD, summary_records, with_record_number
from decadal.operators.rollup import with_decade_growth
from decadal.plans.reference_sql import SUMMARY_CTE_SQL, pct_sql
from decadal.sources.tables import P1_MEASURES, P2_MEASURES, SEGMENT1_MEASURES, read_table

# The not-Hispanic block whose labels name the groups: P0020002-P0020073.
CATEGORY_MEASURES = P2_MEASURES[1:]


def _summary(spark: SparkSession, base_dir: str, measures) -> DataFrame:
    return summary_records(read_table(spark, base_dir, "pl_segment1"), measures)


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "measure_labels")


def snapshot_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's summary-record counts as one labelled row per period, area and measure."""
    s = _summary(spark, base_dir, SEGMENT1_MEASURES)
    long = to_long(s, ["period", "stusab"], SEGMENT1_MEASURES)
    return with_labels(long, _labels(spark, base_dir)).select("period", "stusab", "item_code", "label", "value")


LABELS_CTE_SQL = """
lab AS (SELECT upper(item_code) AS item_code, arg_min(trim(label), seq) AS label
        FROM measure_labels WHERE item_code IS NOT NULL GROUP BY upper(item_code))"""

SUMMARY_LONG_CTE_SQL = f"""
slong AS (
  SELECT period, stusab,
         unnest([{", ".join(f"'{m.upper()}'" for m in SEGMENT1_MEASURES)}]) AS item_code,
         unnest([{", ".join(SEGMENT1_MEASURES)}]) AS value
  FROM summary)"""

SNAPSHOT_LONG_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LABELS_CTE_SQL}, {SUMMARY_LONG_CTE_SQL}
SELECT s.period, s.stusab, s.item_code, l.label, s.value FROM slong s LEFT JOIN lab l USING (item_code)"""


def measure_change_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area with summary records in the first and last period, every measure's
    values per period and its change over the whole span."""
    s = _summary(spark, base_dir, SEGMENT1_MEASURES)
    long = to_long(s, ["period", "stusab"], SEGMENT1_MEASURES)
    first, last = PERIODS[0], PERIODS[-1]
    wide = long.groupBy("stusab", "item_code").agg(
        *[F.max(F.when(F.col("period") == p, F.col("value"))).alias(f"v{p}") for p in PERIODS],
        F.max(F.col("period") == first).alias("has_first"),
        F.max(F.col("period") == last).alias("has_last"),
    )
    return wide.where("has_first AND has_last").select(
        "stusab",
        "item_code",
        *[f"v{p}" for p in PERIODS],
        (F.col(f"v{last}") - F.col(f"v{first}")).alias("change"),
        pct_change(f"v{first}", f"v{last}").alias("pct"),
    )


MEASURE_CHANGE_BY_AREA_SQL = f"""WITH {SUMMARY_CTE_SQL}, {SUMMARY_LONG_CTE_SQL},
w AS (SELECT stusab, item_code,
             max(CASE WHEN period = 2000 THEN value END) AS v2000,
             max(CASE WHEN period = 2010 THEN value END) AS v2010,
             max(CASE WHEN period = 2020 THEN value END) AS v2020,
             bool_or(period = 2000) AS h0, bool_or(period = 2020) AS h2
      FROM slong GROUP BY stusab, item_code)
SELECT stusab, item_code, v2000, v2010, v2020, v2020 - v2000 AS change, {pct_sql('v2000', 'v2020')} AS pct
FROM w WHERE h0 AND h2"""


def labelled_measure_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period, totals over all areas of every Hispanic-origin measure, labelled."""
    s = _summary(spark, base_dir, CATEGORY_MEASURES)
    totals = period_totals_by_measure(s, CATEGORY_MEASURES)
    return with_labels(totals, _labels(spark, base_dir)).select("period", "item_code", "label", "total")


LABELLED_MEASURE_TOTALS_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LABELS_CTE_SQL}, {SUMMARY_LONG_CTE_SQL}
SELECT s.period, s.item_code, l.label, sum(s.value)::BIGINT AS total
FROM slong s LEFT JOIN lab l USING (item_code)
WHERE s.item_code BETWEEN 'P0020002' AND 'P0020073'
GROUP BY s.period, s.item_code, l.label"""


def measure_period_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure as a row, with its total over all areas per period as columns."""
    s = _summary(spark, base_dir, SEGMENT1_MEASURES)
    totals = period_totals_by_measure(s, SEGMENT1_MEASURES)
    wide = totals.groupBy("item_code").agg(
        *[F.max(F.when(F.col("period") == p, F.col("total"))).alias(f"total{p}") for p in PERIODS]
    )
    codes = s.sparkSession.createDataFrame([(m.upper(),) for m in SEGMENT1_MEASURES], "item_code string")
    return with_labels(codes.join(wide, "item_code", "left"), _labels(spark, base_dir)).select(
        "item_code", "label", *[f"total{p}" for p in PERIODS]
    )


MEASURE_PERIOD_MATRIX_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LABELS_CTE_SQL}, {SUMMARY_LONG_CTE_SQL},
codes AS (SELECT upper(c) AS item_code FROM
          (SELECT unnest(['p001' || lpad(i::VARCHAR, 4, '0') FOR i IN range(1, 72)]
                         || ['p002' || lpad(i::VARCHAR, 4, '0') FOR i IN range(1, 74)]) AS c)),
t AS (SELECT item_code,
             sum(CASE WHEN period = 2000 THEN value END)::BIGINT AS total2000,
             sum(CASE WHEN period = 2010 THEN value END)::BIGINT AS total2010,
             sum(CASE WHEN period = 2020 THEN value END)::BIGINT AS total2020
      FROM slong GROUP BY item_code)
SELECT c.item_code, l.label, t.total2000, t.total2010, t.total2020
FROM codes c LEFT JOIN t USING (item_code) LEFT JOIN lab l USING (item_code)"""


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group category and period, the summed counts of its measures."""
    s = _summary(spark, base_dir, CATEGORY_MEASURES)
    return category_period_table(s, _labels(spark, base_dir), CATEGORY_MEASURES).select(
        "category", "pop2000", "pop2010", "pop2020"
    )


CATEGORY_SUMS_CTE_SQL = """
cats(category, kind, txt) AS (VALUES ('Alpine', 'contains', 'Alpine'), ('Coastal', 'contains', 'Coastal'),
  ('Prairie', 'contains', 'Prairie'), ('Native', 'contains', 'Native'), ('Hispanic', 'prefix', 'Hispanic')),
mcat AS (
  SELECT DISTINCT c.category, l.item_code FROM cats c JOIN lab l
    ON (c.kind = 'contains' AND contains(l.label, c.txt)) OR (c.kind = 'prefix' AND starts_with(l.label, c.txt))
  WHERE l.item_code BETWEEN 'P0020002' AND 'P0020073'),
ctot AS (
  SELECT c.category,
         sum(CASE WHEN s.period = 2000 THEN s.value END)::BIGINT AS pop2000,
         sum(CASE WHEN s.period = 2010 THEN s.value END)::BIGINT AS pop2010,
         sum(CASE WHEN s.period = 2020 THEN s.value END)::BIGINT AS pop2020
  FROM cats c LEFT JOIN mcat m ON m.category = c.category LEFT JOIN slong s ON s.item_code = m.item_code
  GROUP BY c.category)"""

CATEGORY_TOTALS_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LABELS_CTE_SQL}, {SUMMARY_LONG_CTE_SQL}, {CATEGORY_SUMS_CTE_SQL}
SELECT category, pop2000, pop2010, pop2020 FROM ctot"""


def category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage growth of each group category between periods."""
    s = _summary(spark, base_dir, CATEGORY_MEASURES)
    t = category_period_table(s, _labels(spark, base_dir), CATEGORY_MEASURES)
    return with_decade_growth(t).select(
        "category", "pop2000", "pop2010", "pop2020", "pop2000_2010", "pop2010_2020", "pop2000_2020"
    )


CATEGORY_GROWTH_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LABELS_CTE_SQL}, {SUMMARY_LONG_CTE_SQL}, {CATEGORY_SUMS_CTE_SQL}
SELECT category, pop2000, pop2010, pop2020, {pct_sql('pop2000', 'pop2010')} AS pop2000_2010,
       {pct_sql('pop2010', 'pop2020')} AS pop2010_2020, {pct_sql('pop2000', 'pop2020')} AS pop2000_2020
FROM ctot"""


def category_totals_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group category counts per area and period, from each summary record."""
    s = _summary(spark, base_dir, CATEGORY_MEASURES)
    long = to_long(s, ["period", "stusab"], CATEGORY_MEASURES)
    sums = (
        long.join(measure_categories(_labels(spark, base_dir), CATEGORY_MEASURES), "item_code")
        .groupBy("period", "stusab", "category")
        .agg(F.sum("value").alias("total"))
    )
    grid = s.select("period", "stusab").withColumn(
        "category", F.explode(F.array(*[F.lit(c) for c in category_names()]))
    )
    return grid.join(sums, ["period", "stusab", "category"], "left").select("period", "stusab", "category", "total")


CATEGORY_TOTALS_BY_AREA_SQL = f"""WITH {SUMMARY_CTE_SQL}, {LABELS_CTE_SQL}, {SUMMARY_LONG_CTE_SQL}, {CATEGORY_SUMS_CTE_SQL}
SELECT a.period, a.stusab, c.category,
       (SELECT sum(s.value) FROM slong s JOIN mcat m ON m.item_code = s.item_code
        WHERE s.period = a.period AND s.stusab = a.stusab AND m.category = c.category)::BIGINT AS total
FROM summary a CROSS JOIN cats c"""


def _share(spark: SparkSession, base_dir: str, part: str, whole: str, name: str) -> DataFrame:
    s = _summary(spark, base_dir, [part, whole])
    return s.select(
        "period",
        "stusab",
        F.col(part).alias(name),
        F.col(whole).alias("total"),
        ratio(part, whole).alias("share"),
    )


def hispanic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each area's population that is Hispanic or Latino, per period."""
    return _share(spark, base_dir, "p0020002", "p0020001", "hispanic")


HISPANIC_SHARE_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT period, stusab, p0020002 AS hispanic, p0020001 AS total,
       CASE WHEN p0020001 <> 0 THEN p0020002::DOUBLE / p0020001::DOUBLE END AS share
FROM summary"""


def multigroup_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each area's population reporting two or more groups, per period."""
    return _share(spark, base_dir, "p0010009", "p0010001", "multigroup")


MULTIGROUP_SHARE_SQL = f"""WITH {SUMMARY_CTE_SQL}
SELECT period, stusab, p0010009 AS multigroup, p0010001 AS total,
       CASE WHEN p0010001 <> 0 THEN p0010009::DOUBLE / p0010001::DOUBLE END AS share
FROM summary"""


def _span(prefix: str, ranges) -> list[str]:
    return [f"{prefix}{i:04d}" for a, b in ranges for i in range(a, b + 1)]


# The leaves of each group table: every single group and every combination,
# leaving out the subtotal rows (the counts of one, two, ... six groups).
P1_LEAVES = _span("p001", [(3, 8), (11, 25), (27, 46), (48, 62), (64, 69), (71, 71)])
P2_LEAVES = _span("p002", [(5, 10), (13, 27), (29, 48), (50, 64), (66, 71), (73, 73)])

# (rule, expected, parts that must add up to it)
HIERARCHY_RULES = (
    ("p1_total", "p0010001", P1_LEAVES),
    ("p2_not_hispanic", "p0020003", P2_LEAVES),
    ("p2_split", "p0020001", ["p0020002", "p0020003"]),
    ("p1_p2_total", "p0010001", ["p0020001"]),
)


def measure_hierarchy_check(
    spark: SparkSession, base_dir: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Every record whose latest counts break a rule of the measure hierarchy.

    Rules are evaluated on every delivered row in one pass, which stores only
    failing rows in the checkpoint folder. Whether a failing row is its record's latest version is
    then settled against the record keys alone: the failing records' keys are
    semi-joined (broadcast after a size check) with the narrow key columns, and
    their latest ``loaded_at`` is compared. The wide table is never shuffled.
    """
    rows = with_record_number(read_table(spark, base_dir, "pl_segment1")).where(F.col("lrn").isNotNull())
    checks = []
    for rule, expected, parts in HIERARCHY_RULES:
        cols = [expected, *parts]
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        actual = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
        checks.append(
            F.when(complete & (F.col(expected) != actual), F.struct(F.lit(rule).alias("rule"), F.col(expected).alias("expected"), actual.alias("actual")))
        )
    failing = rows.select(*RECORD, "logrecno", "loaded_at", F.explode(F.array_compact(F.array(*checks))).alias("f"))
    failing = failing.select(*RECORD, "logrecno", "loaded_at", "f.rule", "f.expected", "f.actual")
    shared_dir(spark)
    failing = failing.checkpoint()
    keys = bounded_broadcast(failing.select(*RECORD).distinct(), max_broadcast_rows)
    latest = (
        rows.select(*RECORD, "loaded_at")
        .join(keys, RECORD, "left_semi")
        .groupBy(*RECORD)
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    return (
        failing.join(latest, [*RECORD, "loaded_at"])
        .dropDuplicates([*RECORD, "rule"])
        .select("period", "stusab", "logrecno", "rule", "expected", "actual")
    )


def _sum_sql(cols) -> str:
    return " + ".join(cols)


def _nonnull_sql(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


MEASURE_HIERARCHY_CHECK_SQL = f"""WITH rec AS (
  SELECT *, CASE WHEN regexp_matches(trim(logrecno), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(logrecno) AS BIGINT) END AS lrn
  FROM pl_segment1),
latest AS (SELECT * FROM rec WHERE lrn IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY period, stusab, lrn ORDER BY loaded_at DESC) = 1)
""" + "\nUNION ALL\n".join(
    f"""SELECT period, stusab, logrecno, '{rule}' AS rule, {exp} AS expected, ({_sum_sql(parts)})::BIGINT AS actual
FROM latest WHERE {_nonnull_sql([exp, *parts])} AND {exp} <> ({_sum_sql(parts)})"""
    for rule, exp, parts in HIERARCHY_RULES
)

__all__ = [
    "P1_MEASURES",
    "snapshot_long",
    "measure_change_by_area",
    "labelled_measure_totals",
    "measure_period_matrix",
    "category_totals",
    "category_growth",
    "category_totals_by_area",
    "hispanic_share",
    "multigroup_share",
    "measure_hierarchy_check",
]


# One measure for each group of the population: Hispanic, six single groups, two or more.
GROUP_MEASURES = ("p0020002", *(f"p00200{i:02d}" for i in range(5, 12)))


def diversity_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that two people of an area belong to different groups, and its largest group, per period.

    Taken from each area's summary record. Null where a group's count is missing
    or nobody lives there; ties for the largest group go to the lower code.
    """
    rows = summary_records(read_table(spark, base_dir, "pl_segment1"), GROUP_MEASURES)
    total = sum((F.col(c) for c in GROUP_MEASURES[1:]), F.col(GROUP_MEASURES[0]))
    rows = rows.withColumn("total", F.nullif(total, F.lit(0)))
    shares = [F.col(c) / F.col("total") for c in GROUP_MEASURES]
    same = sum((share * share for share in shares[1:]), shares[0] * shares[0])
    highest = F.greatest(*GROUP_MEASURES)
    largest = F.coalesce(*[F.when(F.col(c) == highest, F.lit(c.upper())) for c in GROUP_MEASURES])
    return rows.select(
        "period",
        "stusab",
        (1 - same).alias("diversity"),
        F.when(F.col("total").isNotNull(), largest).alias("largest_item"),
        (highest / F.col("total")).alias("largest_share"),
    )


DIVERSITY_INDEX_SQL = f"""WITH {SUMMARY_CTE_SQL},
t AS (SELECT *, nullif({" + ".join(GROUP_MEASURES)}, 0) AS total FROM summary)
SELECT period, stusab,
       1 - ({" + ".join(f"pow({c} / total, 2)" for c in GROUP_MEASURES)}) AS diversity,
       CASE WHEN total IS NOT NULL THEN CASE {" ".join(f"WHEN {c} = greatest({', '.join(GROUP_MEASURES)}) THEN '{c.upper()}'" for c in GROUP_MEASURES)} END END AS largest_item,
       greatest({", ".join(GROUP_MEASURES)}) / total AS largest_share
FROM t"""
