import pytest

from strata.plans import incidents as inc
from strata.plans import prices
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (inc.monthly_incident_seasonality, inc.MONTHLY_INCIDENT_SEASONALITY_SQL),
    (inc.arrest_time_profile, inc.ARREST_TIME_PROFILE_SQL),
    (inc.district_monthly_arrest_rate, inc.DISTRICT_MONTHLY_ARREST_RATE_SQL),
    (inc.daily_incident_convolution, inc.DAILY_INCIDENT_CONVOLUTION_SQL),
    (inc.recent_block_hotspots, inc.RECENT_BLOCK_HOTSPOTS_SQL),
    (inc.hotspot_beats_per_capita, inc.HOTSPOT_BEATS_PER_CAPITA_SQL),
    (inc.beat_yearly_correlation, inc.BEAT_YEARLY_CORRELATION_SQL),
    (inc.offence_category_counts, inc.OFFENCE_CATEGORY_COUNTS_SQL),
    (inc.district_beat_cogroup, inc.DISTRICT_BEAT_COGROUP_SQL),
    (inc.weekly_incidents_vs_index, inc.WEEKLY_INCIDENTS_VS_INDEX_SQL),
    (inc.incidents_latest_version, inc.INCIDENTS_LATEST_VERSION_SQL),
    (inc.incident_parse_quarantine, inc.INCIDENT_PARSE_QUARANTINE_SQL),
    (inc.incident_global_sequence, inc.INCIDENT_GLOBAL_SEQUENCE_SQL),
    (inc.incident_missing_counts, inc.INCIDENT_MISSING_COUNTS_SQL),
    (prices.index_price_merge, prices.INDEX_PRICE_MERGE_SQL),
    (prices.weekly_index_change, prices.WEEKLY_INDEX_CHANGE_SQL),
    (prices.index_close_smoothing, prices.INDEX_CLOSE_SMOOTHING_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-6, abs_=2e-5)
