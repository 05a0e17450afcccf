"""Districts drawn from the blocks of 2020, and who lives in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.functions.columns import ratio
from decadal.operators.districting import with_districts
from decadal.plans.seat_questions import seat_apportionment
from decadal.sources.geography import parse_geography
from decadal.sources.raw_lines import best_lines, quarantine_reason
from decadal.sources.segments import parse_segment
from decadal.sources.tables import read_table

PERIOD = 2020
BLOCK_LEVEL = "750"
ADULTS = "p0040001"
# Hispanic or Latino; everyone else of one group; everyone else of two or more.
ADULT_GROUPS = ("p0040002", *(f"p004{i:04d}" for i in range(5, 12)))


def _blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocks with their area's seats and their district, which is null without seats or a point."""
    lines = read_table(spark, base_dir, "geo_lines").where(F.col("member").endswith(f"geo{PERIOD}.pl"))
    fields = ["sumlev", "pop100", "intptlat", "intptlon"]
    parsed = parse_geography(lines, read_table(spark, base_dir, "record_layouts"), fields, [PERIOD])
    blocks = best_lines(parsed.where(quarantine_reason(parsed, True).isNull())).where(F.col("sumlev") == BLOCK_LEVEL)
    seats = seat_apportionment(spark, base_dir).where(F.col("period") == PERIOD).select("stusab", "seats")
    blocks = blocks.join(seats, "stusab", "left").select(
        "stusab",
        "lrn",
        "logrecno",
        F.greatest(F.coalesce("pop100", F.lit(0)), F.lit(0)).alias("population"),
        F.col("intptlat").alias("lat"),
        F.col("intptlon").alias("lon"),
        "seats",
    )
    blocks = blocks.checkpoint()
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.coalesce("seats", F.lit(0)) > 0)
    return with_districts(blocks.where(placed)).unionByName(blocks.where(~placed), allowMissingColumns=True)


def district_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign every block of 2020 to one of its area's districts, which have nearly equal populations."""
    return _blocks(spark, base_dir).select("stusab", "logrecno", "population", "district")


def district_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each district its blocks, how far its population is off the target, and the largest group of its adults."""
    blocks = _blocks(spark, base_dir).where(F.col("district").isNotNull())
    segment2 = parse_segment(read_table(spark, base_dir, "segment_lines"), read_table(spark, base_dir, "record_layouts"), 2, [ADULTS, *ADULT_GROUPS], [PERIOD])
    adults = best_lines(segment2.where(F.col("lrn").isNotNull())).select("stusab", "lrn", ADULTS, *ADULT_GROUPS)
    districts = blocks.join(adults, ["stusab", "lrn"], "left").groupBy("stusab", "district").agg(
        F.count("*").alias("blocks"),
        F.sum("population").alias("population"),
        F.first("seats").alias("seats"),
        F.sum(ADULTS).alias("adults"),
        *[F.sum(c).alias(c) for c in ADULT_GROUPS],
    )
    totals = districts.groupBy("stusab").agg(F.sum("population").alias("of_area"))
    # the highest sum; a lower code stands further ahead and wins a tie
    highest = F.greatest(*ADULT_GROUPS)
    item = F.when(F.col("adults") != 0, F.coalesce(*[F.when(F.col(c) == highest, F.lit(c.upper())) for c in ADULT_GROUPS]))
    return districts.join(totals, "stusab").select(
        "stusab",
        "district",
        "blocks",
        "population",
        (ratio(F.col("population") * F.col("seats"), "of_area") - F.lit(1.0)).alias("deviation"),
        "adults",
        item.alias("largest_item"),
        F.when(item.isNotNull(), ratio(highest, "adults")).alias("largest_share"),
    )
