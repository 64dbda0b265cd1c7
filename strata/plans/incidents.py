"""Incident analytics over the published incident feed.

The feed re-sends records and publishes corrections under the same
``incident_id``; almost every report therefore starts from the *current*
incidents (the newest version of each id) with the occurrence time parsed
from its 12-hour text form. Reports below are the calendar profiles,
hotspot lists, correlation and period tests, lookups and panels that an
analyst runs over that table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import (district_in_range, is_true_text, normalize_key, padded_code,
                                      padded_digits, parse_time, text_to_bool)
from strata.operators.aggregates import missing_counts, multi_grain_counts, seasonal_mean, top_keys, top_by
from strata.operators.dedupe import latest_version
from strata.operators.sampling import hash_uniform, keyed_bernoulli, sample_with_replacement
from strata.operators.series import convolve_series, global_row_number
from strata.operators.stats import dense_series, pairwise_correlation, two_sample_t
from strata.plans.prices import merge_extracts, weekly_means
from strata.session import materialize, output_folder, stored
from strata.sources.delimited import write_delimited, write_report
from strata.sources.store import put_rows, read_rows
from strata.sources.tables import read_table


def current_incidents(spark: SparkSession, root: str, columns: Sequence[str] = ()) -> DataFrame:
    """Newest version of each incident with ``occurred_at`` parsed.

    Only ``columns`` (plus the key, version and date text) are read, so the
    Parquet scan prunes everything else before the dedup shuffle.
    """
    raw = read_table(spark, root, "incidents")
    cols = list(dict.fromkeys(["date_text", *columns]))
    cur = latest_version(raw, "incident_id", "updated_on", ["incident_id", "updated_on", *cols])
    return cur.withColumn("occurred_at", parse_time("date_text"))


def _occurred(spark: SparkSession, root: str, columns: Sequence[str] = ()) -> DataFrame:
    return current_incidents(spark, root, columns).where(F.col("occurred_at").isNotNull())


# ----------------------------------------------------------------------------- calendar profiles

def monthly_incident_seasonality(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Mean incidents per calendar month across years (month, avg_incidents), also written as one text line per month."""
    means = materialize(seasonal_mean(_occurred(spark, root), "occurred_at", "avg_incidents"))
    write_report(means, output_folder(spark, "monthly-seasonality", output), "%d %s",
                 ["month", F.col("avg_incidents").cast("string")], ["month"])
    return means


def arrest_time_profile(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Arrests by hour, weekday (1 = Sunday) and month from one scan, also written as one sorted file per grain."""
    arrests = _occurred(spark, root, ["arrest"]).where(F.col("arrest") == "true")
    ts = F.col("occurred_at")
    profile = materialize(multi_grain_counts(
        arrests, {"hour": F.hour(ts), "weekday": F.dayofweek(ts), "month": F.month(ts)}, "arrests"))
    write_delimited(profile.repartition("grain").sortWithinPartitions("grain", "bucket"),
                    output_folder(spark, "arrest-profile", output), partition_by=["grain"])
    return profile


def district_monthly_arrest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, arrests and arrest rate per district and 'yyyy-MM'."""
    df = _occurred(spark, root, ["district", "arrest"]).where(F.col("district").isNotNull())
    out = df.groupBy(F.trim("district").alias("district"),
                     F.date_format("occurred_at", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(is_true_text("arrest")).alias("arrests"))
    return out.withColumn("arrest_rate", F.col("arrests") / F.col("incidents"))


def daily_incident_convolution(spark: SparkSession, root: str,
                               kernel: Sequence[float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Causal smoothing of daily counts: sum_j kernel[j] * x[d - j], valid days only.

    Days without incidents count as zero. The calendar between the first and
    last day is generated from a one-row aggregate (its size is bounded by
    the calendar, not the data), and the convolution fans each day out to
    the days it feeds, so no ordered window over the whole series is needed.
    """
    days = materialize(_occurred(spark, root).groupBy(F.to_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")))
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    dense = calendar.join(days, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("n"),
        F.date_diff("day", F.lit("1970-01-01").cast("date")).alias("i"))
    conv = convolve_series(dense.select("i", F.col("n").cast("double").alias("n")), [], "i", "n", kernel)
    valid = conv.where(F.col("terms") == len(kernel)).select("i", F.col("n").alias("smoothed"))
    return dense.join(valid, "i").select("day", F.col("n").cast("bigint").alias("count"), "smoothed")


def district_daily_smoothing(spark: SparkSession, root: str, kernel: Sequence[float] = (2 / 6, 3 / 6, 1 / 6)) -> DataFrame:
    """Centred smoothing of each district's daily incident counts (district, day, incidents, smoothed).

    Every district gets every day between the first and the last occurrence of
    all; days without incidents, and those outside this range, count as zero.
    Incidents without a district form a series of their own.
    """
    counts = materialize(_occurred(spark, root, ["district"]).groupBy("district", F.datediff(
        F.to_date("occurred_at"), F.lit("1970-01-01")).alias("i")).agg(F.count("*").cast("double").alias("x")))
    first, last = counts.agg(F.min("i")).scalar(), counts.agg(F.max("i")).scalar()
    calendar = counts.select("district").distinct().select("district", F.explode(F.sequence(first, last)).alias("i"))
    dense = calendar.withColumn("x", F.lit(0.0)).unionByName(counts).groupBy("district", "i").agg(F.sum("x").alias("x"))
    smooth = convolve_series(dense, ["district"], "i", "x", kernel, "same")
    return smooth.select("district", F.date_add(F.lit("1970-01-01").cast("date"), F.col("i")).alias("day"),
                         F.col("input").cast("long").alias("incidents"), F.col("x").alias("smoothed"))


# ----------------------------------------------------------------------------- hotspots

def recent_block_hotspots(spark: SparkSession, root: str, years_back: int = 3, k: int = 10,
                          output: str | None = None) -> DataFrame:
    """Top ``k`` blocks in the years ``>= max(year) - years_back`` (rank, block, incidents), also as a text report.

    Current incidents are reduced once to counts per (block, year), a table
    bounded by blocks x years, which is materialised so the anchor year (a
    scalar subquery) and the window sum read it instead of repeating the
    dedup shuffle of the fact table.
    """
    df = _occurred(spark, root, ["block"])
    counts = materialize(df.groupBy(normalize_key("block").alias("block"), F.year("occurred_at").alias("year"))
                         .agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg(F.max("year")).scalar()
    recent = counts.where(F.col("year") >= latest - years_back).groupBy("block").agg(F.sum("n").alias("incidents"))
    top = recent.orderBy(F.col("incidents").desc(), F.col("block")).limit(k)
    ranked = materialize(top.select(F.row_number().over(Window.orderBy(F.col("incidents").desc(), F.col("block")))
                                    .cast("int").alias("rank"), "block", "incidents"))
    write_report(ranked, output_folder(spark, "block-hotspots", output), "%d. %s: %d", ["rank", "block", "incidents"], ["rank"])
    return ranked


def hotspot_beats_per_capita(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` beats with most current incidents per thousand residents."""
    counts = (current_incidents(spark, root, ["beat"])
              .select(padded_digits("beat").alias("beat")).where(F.col("beat").isNotNull())
              .groupBy("beat").agg(F.count(F.lit(1)).alias("incidents")))
    demo = (read_table(spark, root, "beat_demographics")
            .select(padded_digits("beat").alias("beat"), "population")
            .where(F.col("beat").isNotNull() & (F.col("population") > 0)))
    joined = counts.join(demo, "beat").withColumn(
        "rate", 1000 * F.col("incidents") / F.col("population"))
    return top_by(joined, [F.col("rate").desc(), F.col("beat").asc()], k).select(
        "rank", "beat", "incidents", "population", "rate")


# ----------------------------------------------------------------------------- statistics

def beat_yearly_correlation(spark: SparkSession, root: str, years_back: int = 5, output: str | None = None) -> DataFrame:
    """Pearson r of yearly counts for every pair of 4-digit beats (beat_a < beat_b).

    The pairs are also written as a text report, the highest correlation first.
    """
    df = _occurred(spark, root, ["beat"]).where(F.col("beat").rlike("^[0-9]{4}$"))
    return _yearly_correlation(df, "beat", years_back, output, "%s %s %s")


def _yearly_correlation(df: DataFrame, entity: str, years_back: int, output: str | None, line: str) -> DataFrame:
    """Pearson r of yearly counts for every pair of entities, also written as text lines, the highest first."""
    spark = df.sparkSession
    counts = materialize(df.groupBy(entity, F.year("occurred_at").alias("year")).agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg(F.max("year")).scalar()
    series = dense_series(counts.where(F.col("year") >= latest - years_back), entity, "year", "n")
    pairs = stored(pairwise_correlation(series, entity), f"{entity}-correlation")
    write_report(pairs, output_folder(spark, f"{entity}-correlation-report", output), line,
                 [f"{entity}_a", f"{entity}_b", F.coalesce(F.col("correlation").cast("string"), F.lit("-"))],
                 [F.col("correlation").desc_nulls_last(), f"{entity}_a", f"{entity}_b"])
    return pairs


def incident_location_correlation(spark: SparkSession, root: str, years_back: int = 5, output: str | None = None) -> DataFrame:
    """Pearson r of yearly counts for every pair of location descriptions (location_a < location_b).

    Case and extra white space in a description don't matter. The pairs are
    also written as a text report, the highest correlation first.
    """
    df = _occurred(spark, root, ["location_description"]).withColumn("location", normalize_key("location_description"))
    return _yearly_correlation(df.where("location <> ''"), "location", years_back, output, "%s / %s: %s")


# Administration periods compared by the period test: [start, end] then (end, stop].
PERIOD_START, PERIOD_SPLIT, PERIOD_STOP = "1989-04-24 00:00:00", "2011-05-16 00:00:00", "2019-05-20 00:00:00"


def district_period_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Unpooled two-sample t test of per-district totals between two periods."""
    df = _occurred(spark, root, ["district"]).where(district_in_range("district"))
    ts = F.col("occurred_at")
    start, split, stop = (F.lit(x).cast("timestamp_ntz") for x in (PERIOD_START, PERIOD_SPLIT, PERIOD_STOP))
    period = F.when((ts >= start) & (ts <= split), "p1").when((ts > split) & (ts <= stop), "p2")
    counts = (df.withColumn("period", period).where(F.col("period").isNotNull())
              .groupBy("period", "district").agg(F.count(F.lit(1)).alias("n")))
    return two_sample_t(counts, "period", "n", "p1", "p2").select(
        "mean_1", "sd_1", "n_1", "mean_2", "sd_2", "n_2", "t_stat", "dof", "p_value")


# ----------------------------------------------------------------------------- lookups and joins

def offence_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incidents, arrests and arrest share per offence category of the code lookup."""
    cur = current_incidents(spark, root, ["iucr", "arrest"]).select(
        padded_code("iucr").alias("iucr"), "arrest")
    codes = read_table(spark, root, "offence_codes").select("iucr", "primary_description")
    out = cur.join(codes, "iucr").groupBy("primary_description").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(is_true_text("arrest")).alias("arrests"))
    return out.withColumn("arrest_share", F.col("arrests") / F.col("incidents"))


def district_beat_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per district, sorted beat lists from incidents and from demographics.

    Each side is reduced to distinct beat keys before grouping, so a list
    holds at most the beats of one district (two-digit prefix, so at most
    100 values) however many incident rows there are.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        beats = df.select(padded_digits("beat").alias("b")).where(F.col("b").isNotNull()).distinct()
        return beats.groupBy(F.substring("b", 1, 2).alias("district")).agg(
            F.array_sort(F.collect_list("b")).alias(name))

    inc = side(read_table(spark, root, "incidents"), "incident_beats")
    dem = side(read_table(spark, root, "beat_demographics"), "demographic_beats")
    empty = F.array().cast("array<string>")
    return inc.join(dem, "district", "full").select(
        "district", F.coalesce("incident_beats", empty).alias("incident_beats"),
        F.coalesce("demographic_beats", empty).alias("demographic_beats"))


def weekly_incidents_vs_index(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per ISO week joined to that week's mean index close."""
    inc = _occurred(spark, root).groupBy(
        F.extract(F.lit("YEAROFWEEK"), F.col("occurred_at")).cast("int").alias("iso_year"),
        F.weekofyear("occurred_at").cast("int").alias("iso_week")).agg(F.count(F.lit(1)).alias("incidents"))
    idx = weekly_means(merge_extracts(read_table(spark, root, "index_prices")))
    return inc.join(idx, ["iso_year", "iso_week"]).select("iso_year", "iso_week", "incidents", "avg_close")


# ----------------------------------------------------------------------------- table maintenance

def typed_incidents(raw: DataFrame) -> DataFrame:
    """Raw incident rows with typed time and flags."""
    return raw.select(
        "incident_id", "case_number", parse_time("date_text").alias("occurred_at"), "block", "iucr",
        "primary_type", "location_description", text_to_bool("arrest").alias("arrest"),
        text_to_bool("domestic").alias("domestic"), "beat", "district", "ward", "community_area",
        "latitude", "longitude", "updated_on")


def typed_current_incidents(raw: DataFrame) -> DataFrame:
    """Newest version per id with typed time and flags."""
    return typed_incidents(latest_version(raw, "incident_id", "updated_on"))


def incidents_latest_version(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge the raw feed into the keyed, typed table of incidents and return its current rows."""
    table = output_folder(spark, "incident-table", output)
    upsert_incidents(read_table(spark, root, "incidents"), table)
    return stored_incidents(spark, table)


def upsert_incidents(batch: DataFrame, table: str) -> None:
    """Merge raw incidents into the keyed table in folder ``table``.

    A newer ``updated_on`` replaces a row and an older one is ignored. So the
    order of batches doesn't matter, and one that is applied again after a
    stop changes nothing.
    """
    put_rows(typed_incidents(batch), table, ["incident_id"], "updated_on")


def stored_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of the keyed table in folder ``table``."""
    return read_rows(spark, table, ["incident_id"])


# Failure reasons, checked in this order; the first failing check names the row.
QUARANTINE_REASONS = ("bad_date", "unknown_code", "bad_beat", "bad_district")


def validate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with ``reason`` (NULL when it passes every check)."""
    raw = read_table(spark, root, "incidents")
    codes = read_table(spark, root, "offence_codes").select(F.col("iucr").alias("_code"))
    rows = raw.join(codes, padded_code(raw["iucr"]) == F.col("_code"), "left")
    beat_ok = F.coalesce(F.col("beat").rlike("^[0-9]{1,4}$"), F.lit(False))
    reason = (F.when(parse_time("date_text").isNull(), "bad_date")
              .when(F.col("_code").isNull(), "unknown_code")
              .when(~beat_ok, "bad_beat")
              .when(~district_in_range("district"), "bad_district"))
    return rows.withColumn("reason", reason).drop("_code")


def incident_parse_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Failing raw rows with their first failing reason.

    One pass writes the failing rows to the quarantine ``rows/accepted=false``
    and the clean ones to ``rows/accepted=true``, both below ``output``, where
    ``counts`` reports the failing rows per reason.
    """
    output = output_folder(spark, "incident-checks", output)
    rows = validate_incidents(spark, root).withColumn("accepted", F.col("reason").isNull())
    rows.write.mode("errorifexists").partitionBy("accepted").parquet(f"{output}/rows")
    failing = spark.read.schema(rows.schema).parquet(f"{output}/rows").where("NOT accepted")
    write_report(failing.groupBy("reason").agg(F.count("*").alias("n")), f"{output}/counts", "%s %d", ["reason", "n"], ["reason"])
    return failing.select("incident_id", "updated_on", "reason")


# ----------------------------------------------------------------------------- profiling and sampling

def incident_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw feed (NULL, NaN or blank text)."""
    return missing_counts(read_table(spark, root, "incidents"))


def district_distinct_blocks_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised blocks per district.

    A fixed-size sketch per district and partition is merged across the
    shuffle, so memory does not grow with the number of blocks.
    """
    raw = read_table(spark, root, "incidents")
    return raw.groupBy("district").agg(
        F.approx_count_distinct(normalize_key("block"), rsd).cast("double").alias("estimated_blocks"))


def incident_sample_keyed(spark: SparkSession, root: str, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Bernoulli sample of distinct incident ids, decided by a hash of id and seed.

    The decision depends only on the id, so the sample is taken before the
    distinct: only the kept ids (a ``fraction`` of the rows) are shuffled.
    """
    ids = keyed_bernoulli(read_table(spark, root, "incidents").select("incident_id"), "incident_id", fraction, seed)
    return ids.distinct()


# Per-district sampling rates; other districts (and NULL) use DEFAULT_RATE.
DISTRICT_RATES = {"001": 0.05}
DEFAULT_RATE = 0.01


def district_stratified_sample(spark: SparkSession, root: str, seed: int = 6) -> DataFrame:
    """Poisson (with-replacement) sample of current incidents at a rate per district.

    An incident gets at least one copy only if its draw u satisfies
    u >= exp(-rate), and no rate exceeds the largest configured one, so
    rows below exp(-largest rate) are dropped before the dedup shuffle; the
    result is unchanged and only a few percent of the rows are shuffled.
    """
    top = max([DEFAULT_RATE, *DISTRICT_RATES.values()])
    raw = read_table(spark, root, "incidents").where(hash_uniform(["incident_id"], seed) >= math.exp(-top))
    cur = latest_version(raw, "incident_id", "updated_on", ["incident_id", "updated_on", "district"])
    rate = F.coalesce(*[F.when(F.col("district") == d, F.lit(r)) for d, r in DISTRICT_RATES.items()],
                      F.lit(DEFAULT_RATE))
    return sample_with_replacement(cur, "incident_id", rate, seed).select("incident_id", "district", "copies")


def incident_global_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free sequence 1..N of current incidents by (updated_on, incident_id)."""
    cur = latest_version(read_table(spark, root, "incidents"), "incident_id", "updated_on",
                         ["incident_id", "updated_on"])
    return global_row_number(cur, [F.col("updated_on"), F.col("incident_id")], "seq")


# ============================================================================= DuckDB check SQL
# DuckDB statements over the same tables (registered as views under their
# names) that state what each report returns; the tests run both and compare.

_CURRENT = """
cur AS (SELECT * FROM incidents
        QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1),
occ AS (SELECT *, try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') AS ts FROM cur)"""

_BEAT_KEY = "CASE WHEN regexp_full_match(trim(beat), '[0-9]{1,4}') THEN lpad(trim(beat), 4, '0') END"

MONTHLY_INCIDENT_SEASONALITY_SQL = "WITH" + _CURRENT + """,
ym AS (SELECT year(ts) AS y, month(ts) AS m, count(*) AS n FROM occ WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT m::INT AS month, round(avg(n), 2) AS avg_incidents FROM ym GROUP BY m"""

DISTRICT_DAILY_SMOOTHING_SQL = "WITH" + _CURRENT + """,
c AS (SELECT district, ts::DATE AS day, count(*) AS n FROM occ WHERE ts IS NOT NULL GROUP BY ALL),
s AS (SELECT min(day) AS lo, max(day) AS hi FROM c),
d AS (SELECT district, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM (SELECT DISTINCT district FROM c), s),
x AS (SELECT d.district, d.day, coalesce(c.n, 0) AS n
      FROM d LEFT JOIN c ON c.day = d.day AND c.district IS NOT DISTINCT FROM d.district)
SELECT district, day, n AS incidents,
       (2 * lead(n, 1, 0) OVER w + 3 * n + lag(n, 1, 0) OVER w) / 6 AS smoothed
FROM x WINDOW w AS (PARTITION BY district ORDER BY day)"""

ARREST_TIME_PROFILE_SQL = "WITH" + _CURRENT + """,
a AS (SELECT ts FROM occ WHERE ts IS NOT NULL AND arrest = 'true')
SELECT 'hour' AS grain, hour(ts)::INT AS bucket, count(*) AS arrests FROM a GROUP BY 2
UNION ALL SELECT 'weekday', (dayofweek(ts) + 1)::INT, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'month', month(ts)::INT, count(*) FROM a GROUP BY 2"""

DISTRICT_MONTHLY_ARREST_RATE_SQL = "WITH" + _CURRENT + """
SELECT trim(district) AS district, strftime(ts, '%Y-%m') AS year_month, count(*) AS incidents,
       count(*) FILTER (WHERE arrest = 'true') AS arrests,
       count(*) FILTER (WHERE arrest = 'true') / count(*) AS arrest_rate
FROM occ WHERE ts IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2"""

DAILY_INCIDENT_CONVOLUTION_SQL = "WITH" + _CURRENT + """,
d AS (SELECT ts::DATE AS day, count(*) AS n FROM occ WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM d)::TIMESTAMP, (SELECT max(day) FROM d)::TIMESTAMP,
                                      INTERVAL 1 DAY))::DATE AS day),
x AS (SELECT cal.day, coalesce(d.n, 0) AS n FROM cal LEFT JOIN d USING (day)),
s AS (SELECT day, n, 0.5::DOUBLE * n + 0.3::DOUBLE * lag(n, 1) OVER (ORDER BY day)
                    + 0.2::DOUBLE * lag(n, 2) OVER (ORDER BY day) AS sm,
             row_number() OVER (ORDER BY day) AS rn FROM x)
SELECT day, n::BIGINT AS count, sm AS smoothed FROM s WHERE rn >= 3"""

RECENT_BLOCK_HOTSPOTS_SQL = "WITH" + _CURRENT + r""",
k AS (SELECT upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS block,
             year(ts) AS y FROM occ WHERE ts IS NOT NULL),
w AS (SELECT * FROM k WHERE y >= (SELECT max(y) FROM k) - 3),
c AS (SELECT block, count(*) AS incidents FROM w GROUP BY block)
SELECT (row_number() OVER (ORDER BY incidents DESC, block))::INT AS rank, block, incidents
FROM c ORDER BY incidents DESC, block LIMIT 10"""

HOTSPOT_BEATS_PER_CAPITA_SQL = "WITH" + _CURRENT + f""",
c AS (SELECT {_BEAT_KEY} AS beat, count(*) AS incidents FROM cur GROUP BY 1),
d AS (SELECT {_BEAT_KEY} AS beat, population FROM beat_demographics),
j AS (SELECT c.beat, c.incidents, d.population, 1000 * c.incidents / d.population AS rate
      FROM c JOIN d ON c.beat = d.beat WHERE c.beat IS NOT NULL AND d.population > 0)
SELECT (row_number() OVER (ORDER BY rate DESC, beat))::INT AS rank, beat, incidents, population, rate
FROM j ORDER BY rate DESC, beat LIMIT 20"""

BEAT_YEARLY_CORRELATION_SQL = "WITH" + _CURRENT + """,
k AS (SELECT beat, year(ts) AS y FROM occ WHERE ts IS NOT NULL AND regexp_full_match(beat, '[0-9]{4}')),
w AS (SELECT * FROM k WHERE y >= (SELECT max(y) FROM k) - 5),
grid AS (SELECT b.beat, yr.y, (SELECT count(*) FROM w WHERE w.beat = b.beat AND w.y = yr.y) AS n
         FROM (SELECT DISTINCT beat FROM w) b, (SELECT DISTINCT y FROM w) yr)
SELECT a.beat AS beat_a, b.beat AS beat_b,
       CASE WHEN var_pop(a.n) > 0 AND var_pop(b.n) > 0 THEN round(corr(a.n, b.n), 5) END AS correlation
FROM grid a JOIN grid b ON a.y = b.y AND a.beat < b.beat GROUP BY 1, 2"""

INCIDENT_LOCATION_CORRELATION_SQL = "WITH" + _CURRENT + r""",
k AS (SELECT upper(trim(regexp_replace(location_description, '\s+', ' ', 'g'))) AS place, year(ts) AS y
      FROM occ WHERE ts IS NOT NULL AND trim(regexp_replace(location_description, '\s+', ' ', 'g')) <> ''),
w AS (SELECT * FROM k WHERE y >= (SELECT max(y) FROM k) - 5),
c AS (SELECT place, y, count(*) AS n FROM w GROUP BY ALL),
grid AS (SELECT p.place, yr.y, coalesce(c.n, 0) AS n
         FROM (SELECT DISTINCT place FROM w) p CROSS JOIN (SELECT DISTINCT y FROM w) yr LEFT JOIN c ON c.place = p.place AND c.y = yr.y)
SELECT a.place AS location_a, b.place AS location_b,
       CASE WHEN var_pop(a.n) > 0 AND var_pop(b.n) > 0 THEN round(corr(a.n, b.n), 5) END AS correlation
FROM grid a JOIN grid b ON a.y = b.y AND a.place < b.place GROUP BY 1, 2"""

OFFENCE_CATEGORY_COUNTS_SQL = "WITH" + _CURRENT + """
SELECT c.primary_description, count(*) AS incidents, count(*) FILTER (WHERE cur.arrest = 'true') AS arrests,
       count(*) FILTER (WHERE cur.arrest = 'true') / count(*) AS arrest_share
FROM cur JOIN offence_codes c ON lpad(trim(cur.iucr), 4, '0') = c.iucr GROUP BY 1"""

DISTRICT_BEAT_COGROUP_SQL = f"""
WITH ib AS (SELECT DISTINCT {_BEAT_KEY} AS b FROM incidents),
db AS (SELECT DISTINCT {_BEAT_KEY} AS b FROM beat_demographics),
i AS (SELECT substr(b, 1, 2) AS district, list_sort(list(b)) AS beats FROM ib WHERE b IS NOT NULL GROUP BY 1),
d AS (SELECT substr(b, 1, 2) AS district, list_sort(list(b)) AS beats FROM db WHERE b IS NOT NULL GROUP BY 1)
SELECT coalesce(i.district, d.district) AS district, coalesce(i.beats, []::VARCHAR[]) AS incident_beats,
       coalesce(d.beats, []::VARCHAR[]) AS demographic_beats
FROM i FULL OUTER JOIN d ON i.district = d.district"""

WEEKLY_INCIDENTS_VS_INDEX_SQL = "WITH" + _CURRENT + """,
wi AS (SELECT isoyear(ts)::INT AS iso_year, week(ts)::INT AS iso_week, count(*) AS incidents
       FROM occ WHERE ts IS NOT NULL GROUP BY 1, 2),
merged AS (
  SELECT price_date, close FROM (
    SELECT try_strptime(price_date, '%Y-%m-%d')::DATE AS price_date,
           TRY_CAST(trim(replace(close_text, ',', '')) AS DOUBLE) AS close, extract,
           CASE extract WHEN 'extract_a' THEN 0 WHEN 'extract_b' THEN 1 WHEN 'extract_c' THEN 2 ELSE 3 END AS pri
    FROM index_prices) v
  WHERE price_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY pri, extract) = 1),
wp AS (SELECT isoyear(price_date)::INT AS iso_year, week(price_date)::INT AS iso_week, avg(close) AS avg_close
       FROM merged GROUP BY 1, 2)
SELECT iso_year, iso_week, incidents, avg_close FROM wi JOIN wp USING (iso_year, iso_week)"""

INCIDENTS_LATEST_VERSION_SQL = "WITH" + _CURRENT + """
SELECT incident_id, case_number, ts::TIMESTAMP AS occurred_at, block, iucr, primary_type, location_description,
       CASE lower(trim(arrest)) WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
       CASE lower(trim(domestic)) WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
       beat, district, ward, community_area, latitude, longitude, updated_on
FROM occ"""

INCIDENT_PARSE_QUARANTINE_SQL = """
WITH r AS (SELECT i.incident_id, i.updated_on, i.beat, i.district,
                  try_strptime(i.date_text, '%m/%d/%Y %I:%M:%S %p') AS ts, c.iucr AS code
           FROM incidents i LEFT JOIN offence_codes c ON lpad(trim(i.iucr), 4, '0') = c.iucr),
v AS (SELECT incident_id, updated_on,
        CASE WHEN ts IS NULL THEN 'bad_date'
             WHEN code IS NULL THEN 'unknown_code'
             WHEN beat IS NULL OR NOT regexp_full_match(beat, '[0-9]{1,4}') THEN 'bad_beat'
             WHEN district IS NULL OR NOT regexp_full_match(district, '[0-9]+')
                  OR coalesce(TRY_CAST(district AS BIGINT) NOT BETWEEN 1 AND 25, true)
                  OR TRY_CAST(district AS BIGINT) IN (13, 21, 23) THEN 'bad_district' END AS reason
      FROM r)
SELECT incident_id, updated_on, reason FROM v WHERE reason IS NOT NULL"""

INCIDENT_GLOBAL_SEQUENCE_SQL = "WITH" + _CURRENT + """
SELECT incident_id, updated_on, row_number() OVER (ORDER BY updated_on, incident_id) AS seq FROM cur"""

INCIDENT_WAREHOUSE_LOAD_SQL = "WITH" + _CURRENT + """
SELECT year(ts)::INT AS year, district, count(*) AS incidents FROM occ WHERE ts IS NOT NULL GROUP BY 1, 2"""


def _missing_sql() -> str:
    from strata.sources.tables import SCHEMAS
    parts = []
    for spec in SCHEMAS["incidents"].split(","):
        name, typ = spec.split()
        cond = f"{name} IS NULL"
        if typ == "double":
            cond += f" OR isnan({name})"
        if typ == "string":
            cond += rf" OR regexp_replace({name}, '^\s+|\s+$', '', 'g') = ''"
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing, "
                     f"count(*) AS rows FROM incidents")
    return "\nUNION ALL ".join(parts)


INCIDENT_MISSING_COUNTS_SQL = _missing_sql()


# ============================================================================= beat-week panel and forecasts

# Offence categories counted as violent and as non-violent; other categories are in neither total.
VIOLENT_CATEGORIES = ("OFFENSE INVOLVING CHILDREN", "PUBLIC PEACE VIOLATION", "ARSON", "ASSAULT", "BATTERY",
                      "ROBBERY", "HUMAN TRAFFICKING", "SEX OFFENSE", "CRIMINAL DAMAGE", "KIDNAPPING",
                      "INTERFERENCE WITH PUBLIC OFFICER")
NON_VIOLENT_CATEGORIES = ("OBSCENITY", "OTHER OFFENSE", "GAMBLING", "CRIMINAL TRESPASS", "LIQUOR LAW VIOLATION",
                          "PUBLIC INDECENCY", "INTIMIDATION", "PROSTITUTION", "DECEPTIVE PRACTICE",
                          "CONCEALED CARRY LICENSE VIOLATION", "NARCOTICS", "NON-CRIMINAL", "WEAPONS VIOLATION",
                          "OTHER NARCOTIC VIOLATION")
PANEL_LAGS = (1, 2, 3, 4)
LAGGED = ("total_crimes", "total_arrests", "total_domestic")


def _iso_week(ts) -> list:
    return [F.extract(F.lit("YEAROFWEEK"), ts).cast("int").alias("iso_year"), F.weekofyear(ts).cast("int").alias("iso_week")]


def beat_week_panel(spark: SparkSession, root: str) -> DataFrame:
    """Beat x ISO-week training table.

    Per (beat, week): violent and non-violent counts (their sum is the
    target ``total_crimes``; other categories are in neither), arrests,
    domestic incidents, distinct districts, wards, community areas and
    location descriptions; the week's mean index close and its percent
    change; row lags 1-4 of crimes, arrests and domestic counts; and the
    beat's demographics. Missing values become 0. Calendar year is paired
    with the ISO week-year, so late-December days fall in the right week.
    """
    cur = _occurred(spark, root, ["iucr", "beat", "arrest", "domestic", "district", "ward", "community_area",
                                  "location_description"])
    codes = read_table(spark, root, "offence_codes").select("iucr", "primary_description")
    inc = (cur.withColumn("iucr", padded_code("iucr")).join(codes, "iucr")
           .withColumn("beat", padded_digits("beat")).where(F.col("beat").isNotNull())
           .select("*", *_iso_week(F.col("occurred_at"))))
    cat = F.col("primary_description")
    weekly = inc.groupBy("beat", "iso_year", "iso_week").agg(
        F.count_if(cat.isin(*VIOLENT_CATEGORIES)).alias("total_violent"),
        F.count_if(cat.isin(*NON_VIOLENT_CATEGORIES)).alias("total_non_violent"),
        F.count_if(text_to_bool("arrest") == F.lit(True)).alias("total_arrests"),
        F.count_if(text_to_bool("domestic") == F.lit(True)).alias("total_domestic"),
        # the city's lists of places bound these sets; several exact distinct counts would copy every incident for each
        *(F.size(F.collect_set(c)).alias(name) for c, name in (
            ("district", "num_districts"), ("ward", "num_wards"), ("community_area", "num_community_areas"),
            ("location_description", "num_location_descriptions"))))
    weekly = weekly.withColumn("total_crimes", F.col("total_violent") + F.col("total_non_violent"))
    index = weekly_means(merge_extracts(read_table(spark, root, "index_prices")))
    prev = F.lag("avg_close").over(Window.orderBy("iso_year", "iso_week"))
    index = index.select("iso_year", "iso_week", "avg_close",
                         F.coalesce(F.try_divide(F.col("avg_close") - prev, prev) * 100, F.lit(0.0)).alias(
                             "weekly_close_change"))
    panel = weekly.join(index, ["iso_year", "iso_week"])
    w = Window.partitionBy("beat").orderBy("iso_year", "iso_week")
    lags = [F.lag(c, n).over(w).alias(f"{c}_lag_{n}") for c in LAGGED for n in PANEL_LAGS]
    panel = panel.select("*", *lags)
    demo = read_table(spark, root, "beat_demographics")
    demo = demo.select(padded_digits("beat").alias("beat"), *[c for c in demo.columns if c != "beat"]) \
        .where(F.col("beat").isNotNull()).dropDuplicates(["beat"])
    return panel.join(demo, "beat").na.fill(0)


# Inputs of the weekly forecast: only values known before the week starts, plus static beat attributes.
FORECAST_FEATURES = [f"{c}_lag_{n}" for c in LAGGED for n in PANEL_LAGS] + [
    "prior_close", "prior_close_change", "population", "med_income", "num_white", "num_hispanic", "num_black",
    "num_asian", "num_mixed", "num_other", "bachelors", "high_school", "no_high_school"]


def beat_week_forecast_models(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 1234) -> DataFrame:
    """Linear, forest and boosted-tree forecasts of weekly beat totals, scored on the latest weeks.

    The split is by time: weeks after the ``1 - test_share`` quantile of
    the week index are held out, so no model trains on the future.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
    from strata.operators.metrics import regression_metrics

    before = Window.partitionBy("beat").orderBy("iso_year", "iso_week")
    panel = beat_week_panel(spark, root).withColumns({
        "prior_close": F.lag("avg_close").over(before),
        "prior_close_change": F.lag("weekly_close_change").over(before)}).na.fill(0, ["prior_close", "prior_close_change"])
    panel = panel.withColumn("week_index", F.col("iso_year") * 100 + F.col("iso_week")) \
        .withColumn("label", F.col("total_crimes").cast("double"))
    cutoff = panel.agg(F.percentile_approx("week_index", 1 - test_share, 10000)).scalar()
    rows = panel.withColumn("is_test", F.col("week_index") > cutoff).cache()
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    models = {"linear": LinearRegression(featuresCol="features", labelCol="label"),
              "forest": RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed),
              "boosted": GBTRegressor(featuresCol="features", labelCol="label", seed=seed)}
    out = None
    for name, est in models.items():
        scored = Pipeline(stages=[assembler, est]).fit(train).transform(test)
        m = regression_metrics(scored, "label", "prediction").select(
            F.lit(name).alias("model"), "rmse", "r2", "mae", "rows")
        out = m if out is None else out.unionByName(m)
    return out


# Median-income bands: [lower, upper) in order; the last band is open above.
INCOME_BANDS = (("a", 0, 25000), ("b", 25000, 50000), ("c", 50000, 75000), ("d", 75000, 100000), ("e", 100000, None))


def weekly_beat_error_by_income_band(spark: SparkSession, root: str) -> DataFrame:
    """MSE of the previous-week forecast of beat counts, overall and per income band."""
    inc = _occurred(spark, root, ["beat"]).select(padded_digits("beat").alias("beat"),
                                                  *_iso_week(F.col("occurred_at"))).where(F.col("beat").isNotNull())
    weekly = inc.groupBy("beat", "iso_year", "iso_week").agg(F.count(F.lit(1)).alias("n"))
    prev = F.lag("n").over(Window.partitionBy("beat").orderBy("iso_year", "iso_week"))
    scored = weekly.select("beat", "n", prev.alias("p")).where(F.col("p").isNotNull())
    demo = read_table(spark, root, "beat_demographics").select(padded_digits("beat").alias("beat"), "med_income") \
        .where(F.col("beat").isNotNull())
    income = F.col("med_income")
    band = None
    for name, lo, hi in INCOME_BANDS:
        cond = (income >= lo) if hi is None else ((income >= lo) & (income < hi))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    rows = scored.join(demo, "beat").withColumn("band", band).where(F.col("band").isNotNull())
    keyed = rows.select(F.explode(F.array("band", F.lit("all"))).alias("band"),
                        ((F.col("n") - F.col("p")) ** 2).alias("se"))
    return keyed.groupBy("band").agg(F.avg("se").alias("mse"), F.count(F.lit(1)).alias("rows"))


WEEKLY_BEAT_ERROR_BY_INCOME_BAND_SQL = "WITH" + _CURRENT + f""",
k AS (SELECT {_BEAT_KEY} AS beat, isoyear(ts) AS iy, week(ts) AS iw FROM occ WHERE ts IS NOT NULL),
c AS (SELECT beat, iy, iw, count(*) AS n FROM k WHERE beat IS NOT NULL GROUP BY ALL),
p AS (SELECT beat, n, lag(n) OVER (PARTITION BY beat ORDER BY iy, iw) AS prev FROM c),
d AS (SELECT {_BEAT_KEY} AS beat, med_income FROM beat_demographics),
j AS (SELECT p.n, p.prev, CASE WHEN med_income >= 0 AND med_income < 25000 THEN 'a'
                               WHEN med_income >= 25000 AND med_income < 50000 THEN 'b'
                               WHEN med_income >= 50000 AND med_income < 75000 THEN 'c'
                               WHEN med_income >= 75000 AND med_income < 100000 THEN 'd'
                               WHEN med_income >= 100000 THEN 'e' END AS band
      FROM p JOIN d ON p.beat = d.beat WHERE p.prev IS NOT NULL AND d.beat IS NOT NULL),
b AS (SELECT * FROM j WHERE band IS NOT NULL)
SELECT band, avg((n - prev) ^ 2) AS mse, count(*) AS rows FROM b GROUP BY band
UNION ALL SELECT 'all', avg((n - prev) ^ 2), count(*) FROM b"""


# ============================================================================= warehouse load

def yearly_district_summary(current: DataFrame) -> DataFrame:
    return current.where(F.col("occurred_at").isNotNull()).groupBy(
        F.year("occurred_at").cast("int").alias("year"), "district").agg(F.count(F.lit(1)).alias("incidents"))


def load_incident_warehouse(spark: SparkSession, root: str, database: str, export_path: str) -> DataFrame:
    """Typed current incidents into a year-partitioned table, plus a yearly district summary.

    Both tables are replaced on every load (they belong to this job), so
    loading the same input again leaves them unchanged. The summary is also
    exported as a tab-separated folder, which must not exist yet; the
    returned rows are read back from the catalog.
    """
    from strata.sources.catalog import create_table_as, ensure_database
    ensure_database(spark, database)
    typed = typed_current_incidents(read_table(spark, root, "incidents")).where(
        F.col("occurred_at").isNotNull()).withColumn("year", F.year("occurred_at").cast("int"))
    # a year gets as many files as its size needs
    create_table_as(typed.hint("rebalance", "year"), f"{database}.current_incidents", partition_by=["year"])
    summary = yearly_district_summary(spark.table(f"{database}.current_incidents"))
    create_table_as(summary, f"{database}.yearly_district_summary")
    loaded = spark.table(f"{database}.yearly_district_summary")
    write_delimited(loaded, export_path, sep="\t", header=False)
    return loaded


def incident_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    from strata.session import shared_dir
    return load_incident_warehouse(spark, root, "incident_warehouse", shared_dir(spark, "yearly-summary") + "/tsv")


# ============================================================================= demographics

def demographics_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, quartiles, range and midpoint of each numeric demographic column.

    The demographics are one row per beat (a fixed-size table), so exact
    interpolated percentiles are cheap here.
    """
    from strata.operators.aggregates import describe_columns
    demo = read_table(spark, root, "beat_demographics")
    cols = [c for c, t in demo.dtypes if t == "double"]
    return describe_columns(demo, cols)


def _describe_sql() -> str:
    from strata.sources.tables import SCHEMAS
    parts = []
    for spec in SCHEMAS["beat_demographics"].split(","):
        name, typ = spec.split()
        if typ != "double":
            continue
        v = f"CASE WHEN NOT isnan({name}) THEN {name} END"
        parts.append(
            f"SELECT '{name}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max, (min({v}) + max({v})) / 2 AS midpoint "
            f"FROM beat_demographics")
    return "\nUNION ALL ".join(parts)


DEMOGRAPHICS_DESCRIBE_SQL = _describe_sql()


# ============================================================================= location profile

def incident_arrest_share_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Arrest share of current incidents per occurrence year and location description.

    Locations are trimmed and upper-cased; a missing or blank location is
    reported as 'UNKNOWN'. One grouped aggregation (partial, then final).
    """
    df = _occurred(spark, root, ["arrest", "location_description"])
    loc = normalize_key("location_description")
    loc = F.when(loc.isNull() | (loc == ""), F.lit("UNKNOWN")).otherwise(loc)
    out = df.groupBy(F.year("occurred_at").cast("int").alias("year"), loc.alias("location")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(is_true_text("arrest")).alias("arrests"))
    return out.withColumn("arrest_share", F.col("arrests") / F.col("incidents"))


INCIDENT_ARREST_SHARE_BY_LOCATION_SQL = "WITH" + _CURRENT + r""",
k AS (SELECT year(ts)::INT AS year,
             coalesce(nullif(upper(regexp_replace(regexp_replace(location_description, '^\s+|\s+$', '', 'g'),
                                                  '\s+', ' ', 'g')), ''), 'UNKNOWN') AS location, arrest
      FROM occ WHERE ts IS NOT NULL)
SELECT year, location, count(*) AS incidents, count(*) FILTER (WHERE arrest = 'true') AS arrests,
       count(*) FILTER (WHERE arrest = 'true') / count(*) AS arrest_share FROM k GROUP BY 1, 2"""
