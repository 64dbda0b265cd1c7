"""Published versions of incidents, and incidents that repeat near each other."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.incidents import current_incidents
from strata.session import output_folder, stored
from strata.sources.store import put_rows, read_rows
from strata.sources.tables import read_table

EARTH_RADIUS = 6_371_000.0


def store_versions(batch: DataFrame, table: str) -> None:
    """Merge raw incident rows into the stored versions in folder ``table``.

    A version is one ``updated_on`` of an incident. Batches may come late, in any
    order or twice: the stored versions are the same.
    """
    put_rows(batch.withColumn("published", F.col("updated_on")), table, ["incident_id", "updated_on"], "published")


def version_history(spark: SparkSession, table: str) -> DataFrame:
    """All stored versions with their number, period of validity and the columns that changed.

    A version is valid from ``valid_from`` until before ``valid_to``, which is
    null for the newest one. ``changed`` names the columns that differ from the
    version before; it is empty for the first one.
    """
    rows = read_rows(spark, table, ["incident_id", "updated_on"]).drop("published")
    values = [c for c in rows.columns if c not in ("incident_id", "updated_on")]
    versions = Window.partitionBy("incident_id").orderBy("updated_on")
    rows = rows.select("*", F.row_number().over(versions).alias("version"), F.lead("updated_on").over(versions).alias("valid_to"),
                       F.lag(F.struct(*values)).over(versions).alias("_before"))
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values)))
    return rows.select("incident_id", "version", F.col("updated_on").alias("valid_from"), "valid_to",
                       F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed"), *values)


def known_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The version of each incident that was the newest one published at ``time``."""
    moment = F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to"))))


def incident_version_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge the raw feed into the stored versions in folder ``output`` and return their history."""
    table = output_folder(spark, "incident-versions", output)
    store_versions(read_table(spark, root, "incidents"), table)
    return version_history(spark, table)


INCIDENT_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (incident_id, updated_on) * FROM incidents),
w AS (SELECT incident_id, row_number() OVER k AS version, updated_on AS valid_from, lead(updated_on) OVER k AS valid_to,
             [{changed}] AS names, {values} FROM v WINDOW k AS (PARTITION BY incident_id ORDER BY updated_on))
SELECT incident_id, version::INT AS version, valid_from, valid_to,
       CASE WHEN version = 1 THEN [] ELSE list_filter(names, lambda n: n IS NOT NULL) END AS changed, {values} FROM w"""
_VALUES = ("case_number", "date_text", "block", "iucr", "primary_type", "location_description", "arrest", "domestic", "beat",
           "district", "ward", "community_area", "latitude", "longitude")
INCIDENT_VERSION_HISTORY_SQL = INCIDENT_VERSION_HISTORY_SQL.format(
    values=", ".join(_VALUES), changed=", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER k THEN '{c}' END" for c in _VALUES))


def meeting_places(points: DataFrame, metres: float, span: int) -> tuple[DataFrame, DataFrame]:
    """``points`` as earlier and as later ones, so that two near ones are equal in field, band and period exactly once.

    The globe is cut into bands of latitude, each band into fields of about equal
    size, and time into periods of ``span`` seconds. Two points meet in the field of
    the later one and the period of the earlier one. So the earlier ones are copied
    to the fields that they reach, and the later ones to two periods: 7.5 rows for a
    point in all, where copies of one side to every combination would be 12.
    """
    side, reach = 1.5 * metres, (metres + 1) / EARTH_RADIUS  # a metre to spare for rounding
    north, east, period = F.radians("latitude"), F.col("longitude"), F.floor(F.col("second") / span)

    def band(angle: Column) -> Column:
        return F.floor(angle * EARTH_RADIUS / side)

    def field(degrees: Column) -> Column:
        return F.floor((degrees + 180) / 360 * F.col("fields"))

    # As many fields as fit into the band where it is narrowest, so that none is narrower than ``side``.
    edge = F.least(F.greatest(F.abs("band"), F.abs(F.col("band") + 1)) * side / EARTH_RADIUS, F.lit(math.pi / 2))
    fields = F.greatest(F.floor(2 * math.pi * EARTH_RADIUS * F.cos(edge) / side), F.lit(1))
    # The largest difference in longitude within reach; around a pole, that is all of them.
    aside = F.when(F.abs(north) + reach < math.pi / 2, F.degrees(F.asin(math.sin(reach) / F.cos(north)))).otherwise(180.0)
    first, last = field(east - aside), field(east + aside)
    earlier = points.withColumn("band", F.explode(F.sequence(band(north - reach), band(north + reach)))).withColumn("fields", fields).withColumn(
        "field", F.explode(F.sequence(first, F.least(last, first + F.col("fields") - 1)))).withColumn("period", period)
    later = points.withColumn("band", band(north)).withColumn("fields", fields).withColumn("field", field(east)).withColumn(
        "period", F.explode(F.array(period - 1, period)))
    return tuple(rows.withColumn("field", F.pmod("field", "fields")).drop("fields") for rows in (earlier, later))


def near_repeats(events: DataFrame, metres: float = 1000.0, days: int = 28) -> DataFrame:
    """(event, earlier, later): events of the same kind at most ``metres`` away, and at most ``days`` before or after.

    ``events`` has the columns event, kind, latitude, longitude and second; rows
    that lack a value in the last four are left out. Events at the same second don't
    count. Nothing is special at the poles or the date line. Events equal in all but
    their id are compared once, with their number.
    """
    span = days * 86400
    place = ["kind", "latitude", "longitude", "second"]
    events = events.where(" AND ".join(f"{c} IS NOT NULL" for c in place))
    points = stored(events.groupBy(*place).agg(F.count("*").alias("n")), "points")
    old, new = (side.alias(name) for side, name in zip(meeting_places(points, metres, span), "ab"))
    wait = F.col("b.second") - F.col("a.second")
    half = [F.pow(F.sin(F.radians(F.col(f"b.{c}") - F.col(f"a.{c}")) / 2), F.lit(2)) for c in ("latitude", "longitude")]
    arc = half[0] + F.cos(F.radians("a.latitude")) * F.cos(F.radians("b.latitude")) * half[1]
    pairs = old.join(new, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("period", "field", "band", "kind")]).where(
        (wait > 0) & (wait <= span) & (2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(arc, F.lit(1.0)))) <= metres))
    none = F.lit(0).cast("long")
    counts = pairs.select(F.inline(F.array(
        F.struct(*(F.col(f"a.{c}") for c in place), none.alias("earlier"), F.col("b.n").alias("later")),
        F.struct(*(F.col(f"b.{c}") for c in place), F.col("a.n").alias("earlier"), none.alias("later"))))).groupBy(*place).agg(
        F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    return events.join(stored(counts, "repeats"), place, "left").select("event", *(F.coalesce(c, none).alias(c) for c in ("earlier", "later")))


def incident_near_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per current incident with a valid time and place, how many of the same type happened near it in the 28 days before and after."""
    rows = current_incidents(spark, root, ["primary_type", "latitude", "longitude"]).where(
        F.col("occurred_at").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    events = stored(rows.select(F.struct("incident_id", "occurred_at").alias("event"), F.lower(F.trim("primary_type")).alias("kind"),
                                "latitude", "longitude", F.unix_timestamp("occurred_at").alias("second")), "events")
    return near_repeats(events).select("event.incident_id", "event.occurred_at", "earlier", "later")


INCIDENT_NEAR_REPEATS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) AS r FROM incidents),
e AS (SELECT incident_id, try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') AS occurred_at, lower(trim(primary_type)) AS kind,
             latitude, longitude FROM n WHERE r = 1),
v AS (SELECT * FROM e WHERE occurred_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.incident_id AS a, b.incident_id AS b FROM v a JOIN v b ON a.kind = b.kind AND a.occurred_at < b.occurred_at
      AND b.occurred_at <= a.occurred_at + INTERVAL 28 DAY
      AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 1000)
SELECT incident_id, occurred_at, coalesce(x.n, 0) AS earlier, coalesce(y.n, 0) AS later FROM v
LEFT JOIN (SELECT b, count(*) AS n FROM p GROUP BY b) x ON x.b = incident_id
LEFT JOIN (SELECT a, count(*) AS n FROM p GROUP BY a) y ON y.a = incident_id"""
