"""Daily market-index close series, merged from overlapping extracts.

The raw table holds several extracts of the same daily series that overlap
and can disagree slightly. The merge keeps, for every date, the valid row of
the highest-priority extract; everything downstream (weekly means, percent
changes, smoothing) starts from that one clean series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import parse_grouped_number
from strata.operators.series import first_difference, moving_average, percent_change
from strata.session import materialize, output_folder
from strata.sources.delimited import write_delimited
from strata.sources.tables import read_table

# Extract names in priority order; any other extract ranks after these, by name.
EXTRACT_PRIORITY = ("extract_a", "extract_b", "extract_c")


def merge_extracts(prices: DataFrame, priority: Sequence[str] = EXTRACT_PRIORITY) -> DataFrame:
    """One row per date: (price_date, close, extract) from the best valid extract.

    Dates are parsed before merging, so two spellings of one date cannot both
    survive. The choice per date is a grouped ``min`` over (priority, name),
    a single shuffle keyed by date with map-side pre-aggregation.
    """
    rank = F.coalesce(*[F.when(F.col("extract") == name, F.lit(i)) for i, name in enumerate(priority)],
                      F.lit(len(priority)))
    valid = (prices
             .select(F.to_date(F.try_to_timestamp(F.col("price_date"), F.lit("yyyy-MM-dd"))).alias("price_date"),
                     parse_grouped_number("close_text").alias("close"), "extract", rank.alias("_rank"))
             .where(F.col("price_date").isNotNull() & F.col("close").isNotNull()))
    best = valid.groupBy("price_date").agg(F.min(F.struct("_rank", "extract", "close")).alias("_b"))
    return best.select("price_date", F.col("_b.close").alias("close"), F.col("_b.extract").alias("extract"))


def index_price_merge(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The merged daily close series (price_date, close, extract), also written as CSV in date order."""
    series = materialize(merge_extracts(read_table(spark, root, "index_prices")))
    write_delimited(series.orderBy("price_date"), output_folder(spark, "index-prices", output))
    return series


def weekly_means(series: DataFrame, date: str = "price_date", value: str = "close") -> DataFrame:
    """Mean value per ISO week-year and ISO week."""
    return series.groupBy(F.extract(F.lit("YEAROFWEEK"), F.col(date)).cast("int").alias("iso_year"),
                          F.weekofyear(date).cast("int").alias("iso_week")).agg(F.avg(value).alias("avg_close"))


def weekly_index_change(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean close and its percent change from the previous week with data.

    The week series is calendar-sized (52 rows a year), so the one ordered
    window over it is cheap regardless of how large the daily input grows.
    """
    weeks = weekly_means(merge_extracts(read_table(spark, root, "index_prices")))
    prev = F.lag("avg_close").over(Window.orderBy("iso_year", "iso_week"))
    return weeks.select("iso_year", "iso_week", "avg_close", percent_change(F.col("avg_close"), prev).alias("pct_change"))


def index_close_smoothing(spark: SparkSession, root: str) -> DataFrame:
    """Two-row moving average and first difference of the merged daily closes."""
    s = merge_extracts(read_table(spark, root, "index_prices"))
    return s.select("price_date", "close",
                    moving_average("close", [], ["price_date"], 2).alias("moving_avg"),
                    first_difference("close", [], ["price_date"]).alias("first_diff"))


_MERGED_CTE = """
merged AS (
  SELECT price_date, close, extract FROM (
    SELECT try_strptime(price_date, '%Y-%m-%d')::DATE AS price_date,
           TRY_CAST(trim(replace(close_text, ',', '')) AS DOUBLE) AS close, extract,
           CASE extract WHEN 'extract_a' THEN 0 WHEN 'extract_b' THEN 1 WHEN 'extract_c' THEN 2 ELSE 3 END AS pri
    FROM index_prices) v
  WHERE price_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY pri, extract) = 1)"""

INDEX_PRICE_MERGE_SQL = "WITH" + _MERGED_CTE + "\nSELECT price_date, close, extract FROM merged"

WEEKLY_INDEX_CHANGE_SQL = "WITH" + _MERGED_CTE + """,
w AS (SELECT isoyear(price_date)::INT AS iso_year, week(price_date)::INT AS iso_week, avg(close) AS avg_close
      FROM merged GROUP BY 1, 2)
SELECT iso_year, iso_week, avg_close,
       coalesce((avg_close - lag(avg_close) OVER (ORDER BY iso_year, iso_week))
                / nullif(lag(avg_close) OVER (ORDER BY iso_year, iso_week), 0) * 100, 0.0) AS pct_change
FROM w"""

INDEX_CLOSE_SMOOTHING_SQL = "WITH" + _MERGED_CTE + """
SELECT price_date, close,
       (close + lead(close) OVER (ORDER BY price_date)) / 2 AS moving_avg,
       close - lag(close) OVER (ORDER BY price_date) AS first_diff
FROM merged"""
