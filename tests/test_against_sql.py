"""Each query against its DuckDB statement, on the small scale and on the table copy with nulls,
repeated rows and repeated keys."""

import os

import duckdb
import pytest

from celltrace.operators import feeds as feed_ops
from celltrace.operators import trace as trace_ops
from celltrace.plans import analytics, extracts, history_jobs, privacy, reports

TRACE = trace_ops.TRACE_SQL

CASES = {
    "trace_extract": (extracts.trace_extract, TRACE),
    "observation_extract": (extracts.observation_extract, feed_ops.OBSERVATION_EXTRACT_SQL),
    "export_row_count": (extracts.export_row_count, f"select count(*) as ROWS_WRITTEN from ({TRACE}) t"),
    "trace_modal": (extracts.trace_modal, trace_ops.TRACE_MODAL_SQL),
    "trace_floor_boundary": (extracts.trace_floor_boundary, trace_ops.TRACE_FLOOR_BOUNDARY_SQL),
    "salted_trace": (extracts.salted_trace, extracts.SALTED_TRACE_SQL),
    "incremental_trace_window": (extracts.incremental_trace_window, extracts.INCREMENTAL_TRACE_WINDOW_SQL),
    "pseudonym_map": (extracts.pseudonym_map, extracts.PSEUDONYM_MAP_SQL),
    "slotted_observations": (extracts.slotted_observations, trace_ops.SLOTTED_OBSERVATIONS_SQL),
    "location_counts": (extracts.location_counts, trace_ops.LOCATION_COUNTS_SQL),
    "location_rank": (extracts.location_rank, trace_ops.LOCATION_RANK_SQL),
    "slot_contention_report": (analytics.slot_contention_report, trace_ops.SLOT_CONTENTION_REPORT_SQL),
    "history_upsert": (history_jobs.history_upsert, history_jobs.history_upsert_sql(TRACE)),
    "history_append_all": (history_jobs.history_append_all, history_jobs.history_append_all_sql(TRACE)),
    "history_append_distinct": (history_jobs.history_append_distinct, history_jobs.history_append_distinct_sql(TRACE)),
    "history_first_load": (history_jobs.history_first_load, TRACE),
    "history_partitioned_write": (history_jobs.history_partitioned_write, history_jobs.HISTORY_PARTITIONED_WRITE_SQL),
    "history_refresh": (history_jobs.history_refresh, history_jobs.history_refresh_sql(TRACE)),
    "merge_key_match": (history_jobs.merge_key_match, history_jobs.merge_key_match_sql(TRACE)),
    "history_key_duplicates": (history_jobs.history_key_duplicates, history_jobs.HISTORY_KEY_DUPLICATES_SQL),
    "weekly_history_growth": (history_jobs.weekly_history_growth, history_jobs.weekly_history_growth_sql(TRACE)),
    "history_versions": (history_jobs.history_versions, history_jobs.HISTORY_VERSIONS_SQL),
    "exposure_spread": (analytics.exposure_spread, analytics.EXPOSURE_SPREAD_SQL),
    "subscriber_erasure": (privacy.subscriber_erasure, privacy.subscriber_erasure_sql(TRACE)),
    "history_rekey": (privacy.history_rekey, privacy.HISTORY_REKEY_SQL),
    "research_release": (privacy.research_release, privacy.research_release_sql(TRACE)),
    "late_arrival_trace_revisions": (
        history_jobs.late_arrival_trace_revisions,
        history_jobs.late_arrival_trace_revisions_sql(TRACE),
    ),
}
for _name in [
    "invalid_record_quarantine", "feed_quality_report", "unknown_cell_report", "unknown_subscriber_report",
    "duplicate_record_report", "cell_dimension_conflicts", "cross_feed_cell_conflicts", "late_arrival_report",
    "record_redelivery_dedup", "transaction_type_profile", "heavy_hitter_subscribers", "implausible_time_records",
    "apn_usage_profile", "subscriber_latest_version", "anomalous_subscriber_days", "cell_usage_per_feed",
    "data_volume_per_location_hour", "handover_pairs", "record_subscriber_type", "silent_cells", "cell_positions",
]:
    CASES[_name] = (getattr(reports, _name), getattr(reports, f"{_name.upper()}_SQL"))
for _name in [
    "home_location", "work_location", "radius_of_gyration", "user_daily_activity", "location_hourly_presence",
    "origin_destination_flows", "location_transition_model", "stay_segments", "top_locations_per_user",
    "busiest_locations_top_k", "location_entropy", "trace_gap_report", "daily_trace_completeness",
    "k_anonymity_check", "generalized_trace", "sampled_user_trace", "user_feed_mix",
    "subscriber_type_mix_per_location", "co_location_pairs", "co_location_components", "presence_hotspots", "trips",
    "frequent_routes",
]:
    CASES[_name] = (getattr(analytics, _name), getattr(analytics, f"{_name.upper()}_SQL"))


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    con = duckdb.connect()
    for f in sorted(os.listdir(path)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{path}/{f}'")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, source, name):
    path, con = source
    fn, sql = CASES[name]
    df = fn(spark, path)
    got = sorted((_norm(r) for r in df.collect()), key=repr)
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
    cols = [d[0] for d in con.execute(f"select * from ({sql}) q limit 0").description]
    assert df.columns == cols


def test_bytes_decide_between_copies_of_a_session_before_the_access_point(spark):
    """Two made-up deliveries of one session differ in access point and bytes only."""
    import datetime as dt

    from celltrace.operators.quality import first_sessions
    from celltrace.sources.feeds import FEED_UP, Feed
    from celltrace.sources.schemas import TABLE_SCHEMAS

    t = dt.datetime(2024, 1, 1)
    facts = spark.createDataFrame([(1, 2, 3, t, None, None, 9, 9, t, "a"), (1, 2, 3, t, None, None, 5, 9, t, "b")], TABLE_SCHEMAS["up_sessions"])
    assert [r.bytes_up for r in first_sessions(Feed(spec=FEED_UP, facts=facts, cells=None, subscribers=None)).collect()] == [5]
