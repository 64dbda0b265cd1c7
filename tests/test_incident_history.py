"""Versions of incidents and near repeats."""

import datetime as dt
import math
import random

import pytest

from strata.plans import incident_history as history
from tests.support import assert_frames_match, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_frames_match(history.incident_version_history(spark, root), duck(history.INCIDENT_VERSION_HISTORY_SQL, root))


def test_late_and_repeated_batches_give_the_same_history(spark, tmp_path):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = spark.createDataFrame([(1, "a", float("nan"), day(1)), (1, "a", float("nan"), day(3)), (1, None, 2.0, day(5)), (2, "x", None, day(2))],
                                 "incident_id long, block string, latitude double, updated_on timestamp_ntz")
    for part in ("block IS NULL", "block = 'a'", "incident_id = 2", "block = 'a'"):
        history.store_versions(rows.where(part), str(tmp_path / "versions"))
    got = history.version_history(spark, str(tmp_path / "versions"))
    assert [tuple(r)[:5] for r in got.orderBy("incident_id", "version").collect()] == [
        (1, 1, day(1), day(3), []), (1, 2, day(3), day(5), []), (1, 3, day(5), None, ["block", "latitude"]), (2, 1, day(2), None, [])]
    at = {n: sorted((r["incident_id"], r["version"]) for r in history.known_at(got, day(n)).collect()) for n in (1, 3, 4, 5)}
    assert at == {1: [(1, 1)], 3: [(1, 2), (2, 1)], 4: [(1, 2), (2, 1)], 5: [(1, 3), (2, 1)]}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_near_repeats_match_a_comparison_of_all_pairs(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_frames_match(history.incident_near_repeats(spark, root), duck(history.INCIDENT_NEAR_REPEATS_SQL, root))


def test_near_repeats_cross_the_date_line_and_the_pole(spark):
    day = 86400
    rows = [(1, "k", 0.0, 179.999, 0), (2, "k", 0.0, -179.999, 28 * day), (3, "k", 0.0, -179.999, 28 * day + 1), (4, "k", 89.999, 0.0, 5),
            (5, "k", 89.999, 180.0, 6), (6, "other", 89.999, 180.0, 7), (7, "k", 89.999, 0.0, 5)]
    events = spark.createDataFrame(rows, "event long, kind string, latitude double, longitude double, second long")
    got = {r[0]: tuple(r)[1:] for r in history.near_repeats(events).collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (1, 0), 4: (0, 1), 5: (2, 0), 6: (0, 0), 7: (0, 1)}


def test_near_points_meet_once_with_few_copies(spark):
    rng, span = random.Random(3), 100
    corners = [(41.9, -87.6), (0.0, 180.0), (89.999, 0.0), (-89.98, 50.0), (-60.0, -179.99)]
    rows = []
    for i in range(500):
        lat, lon = corners[i % 5]
        lat, lon = lat + rng.uniform(-0.02, 0.02), lon + rng.uniform(-0.02, 0.02) / math.cos(math.radians(lat))
        rows.append((i, max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180, rng.randrange(-300, 300)))
    rows += [(500, 90.0, 10.0, 0), (501, 90.0, -170.0, 50), (502, 0.0, 180.0, 0), (503, 0.0, -180.0, 100)]

    def metres(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        arc = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * history.EARTH_RADIUS * math.asin(math.sqrt(min(arc, 1)))

    near = {(a[0], b[0]) for a in rows for b in rows if 0 < b[3] - a[3] <= span and metres(a, b) <= 1000}
    points = spark.createDataFrame(rows, "id long, latitude double, longitude double, second long")
    old, new = (side.toPandas() for side in history.meeting_places(points, 1000.0, span))
    met = old.merge(new, on=["band", "field", "period"])[["id_x", "id_y"]]
    assert not met.duplicated().any() and near <= set(met.itertuples(index=False, name=None)) and len(near) > 1000
    city = {r[0] for r in rows[:500:5]}
    assert sum(i in city for side in (old, new) for i in side["id"]) < 8 * len(city)


def test_near_repeats_of_incomplete_and_repeated_events(spark):
    rows = [(1, "k", 1.0, 1.0, 0), (1, "k", 1.0, 1.0, 0), (2, "k", 1.0, 1.0, 9), (None, "k", 1.0, 1.0, 9), (3, None, 1.0, 1.0, 5),
            (4, "k", None, 1.0, 5), (5, "k", 1.0, None, 5), (6, "k", 1.0, 1.0, None), (7, "", 1.0, 1.0, 5)]
    events = spark.createDataFrame(rows, "event long, kind string, latitude double, longitude double, second long")
    got = sorted((tuple(r) for r in history.near_repeats(events).collect()), key=str)
    assert got == [(1, 0, 2), (1, 0, 2), (2, 2, 0), (7, 0, 0), (None, 2, 0)]
