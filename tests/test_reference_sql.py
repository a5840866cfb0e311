"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from transit_analytics.plans import export_jobs, jobs
from transit_analytics.plans import reference_sql as R

from .compare import assert_same_rows, rows_of_duck, rows_of_spark

TRIP_COLS = ["order_id", "from_dept", "to_dept", "transporter_id", "transport_type", "transport_mode",
             "request_source", "additional_requirements_flag", "assigned_at", "acknowledged_at",
             "in_progress_at", "completed_at", "duration"]
MATRIX_COLS = ["from_dept", "to_dept", "avg_ip_to_complete", "from_dept_name", "from_unit",
               "to_dept_name", "to_unit", "final_dest", "end_dept"]
ENRICHED_ID_COLS = ["order_id", "assignment_status", "datetime", "from_dept", "from_unit", "to_dept",
                    "to_unit", "final_dest", "transporter_id", "from_loc_desc", "to_dept_desc"]
NAME_TRIP_COLS = ["order_id", "from_location", "to_location", "from_dept", "to_dept", "transporter_id",
                  "acknowledged_at", "in_progress_at", "completed_at", "ack_to_ip", "ip_to_completed",
                  "duration"]

CASES = [
    ("scan_region_period", jobs.scan_region_period_job, R.SCAN_REGION_PERIOD_SQL,
     ["transport_request_id", "assignment_status", "event_instant_local_dttm", "transporter_id",
      "transport_from_location", "additional_requirements", "cancel_event_dttm"]),
    ("location_lookup", jobs.location_lookup_job, R.LOCATION_LOOKUP_SQL,
     ["loc", "loc_desc", "dept", "dept_desc", "unit"]),
    ("unit_rule_table", jobs.unit_rule_table_job, R.UNIT_RULE_TABLE_SQL,
     ["from_unit", "to_unit", "code", "final_dest"]),
    ("enrich_events_by_id", jobs.enrich_events_by_id_job, R.ENRICH_EVENTS_BY_ID_SQL, ENRICHED_ID_COLS),
    ("filter_mapped_events", jobs.filter_mapped_events_job, R.FILTER_MAPPED_EVENTS_SQL, ENRICHED_ID_COLS),
    ("assemble_trips", jobs.assemble_trips_job, R.ASSEMBLE_TRIPS_SQL, TRIP_COLS),
    ("assemble_trips_strict", jobs.assemble_trips_strict_job, R.ASSEMBLE_TRIPS_STRICT_SQL, TRIP_COLS),
    ("trip_calendar_features", jobs.trip_calendar_features_job, R.TRIP_CALENDAR_FEATURES_SQL,
     ["order_id", "from_dept", "to_dept", "hour_assigned", "day_assigned"]),
    ("pair_duration_stats", jobs.pair_duration_stats_job, R.PAIR_DURATION_STATS_SQL,
     ["from_dept", "to_dept", "count", "avg_time"]),
    ("hourly_pair_profile", jobs.hourly_pair_profile_job, R.HOURLY_PAIR_PROFILE_SQL,
     ["from_dept", "to_dept", "hour_assigned", "n_trips", "avg_time"]),
    ("rank_busiest_pairs", jobs.rank_busiest_pairs_job, R.RANK_BUSIEST_PAIRS_SQL,
     ["from_dept", "to_dept", "count", "rank"]),
    ("department_nodes", jobs.department_nodes_job, R.DEPARTMENT_NODES_SQL, ["dept", "id"]),
    ("weighted_edges", jobs.weighted_edges_job, R.WEIGHTED_EDGES_SQL, ["from", "to", "weight"]),
    ("all_pairs_shortest_paths", jobs.all_pairs_shortest_paths_job, R.ALL_PAIRS_SHORTEST_PATHS_SQL,
     ["from_dept", "to_dept", "shortest_path_dept"]),
    ("all_pairs_shortest_paths_directed", jobs.all_pairs_shortest_paths_directed_job,
     R.ALL_PAIRS_SHORTEST_PATHS_DIRECTED_SQL, ["from_dept", "to_dept", "shortest_path_dept"]),
    ("estimate_with_fallback", jobs.estimate_with_fallback_job, R.ESTIMATE_WITH_FALLBACK_SQL,
     ["from_dept", "to_dept", "avg_time", "shortest_path_dept", "transit_time_pred"]),
    ("transit_matrix", export_jobs.transit_matrix_job, R.TRANSIT_MATRIX_SQL, MATRIX_COLS),
    ("transit_matrix_directed", jobs.transit_matrix_directed_job, R.TRANSIT_MATRIX_DIRECTED_SQL,
     MATRIX_COLS),
    ("canonicalize_location_names", jobs.canonicalize_location_names_job,
     R.CANONICALIZE_LOCATION_NAMES_SQL, ["raw_name", "clean_name", "n_rows"]),
    ("location_name_lookup", jobs.location_name_lookup_job, R.LOCATION_NAME_LOOKUP_SQL, ["loc", "dept"]),
    ("enrich_events_by_name", jobs.enrich_events_by_name_job, R.ENRICH_EVENTS_BY_NAME_SQL,
     ["order_id", "transport_from_location", "transport_to_location", "from_dept", "to_dept",
      "assignment_status", "datetime"]),
    ("filter_clean_events", jobs.filter_clean_events_job, R.FILTER_CLEAN_EVENTS_SQL,
     ["order_id", "transport_from_location", "transport_to_location", "from_dept", "to_dept",
      "assignment_status", "datetime", "transporter_id", "addl_requirements_flag"]),
    ("assemble_trips_by_name", jobs.assemble_trips_by_name_job, R.ASSEMBLE_TRIPS_BY_NAME_SQL,
     NAME_TRIP_COLS),
    ("transit_matrix_by_name", export_jobs.transit_matrix_by_name_job, R.TRANSIT_MATRIX_BY_NAME_SQL,
     ["from_dept", "to_dept", "transit_time_pred"]),
    ("fallback_mape", jobs.fallback_mape_job, R.FALLBACK_MAPE_SQL, ["mape", "n_pairs"]),
    ("pair_coverage", jobs.pair_coverage_job, R.PAIR_COVERAGE_SQL,
     ["trips", "covered_trips", "pairs", "covered_pairs", "coverage"]),
    ("pair_captions", jobs.pair_captions_job, R.PAIR_CAPTIONS_SQL, ["from_dept", "to_dept"]),
    ("duration_histogram", jobs.duration_histogram_job, R.DURATION_HISTOGRAM_SQL,
     ["from_dept", "to_dept", "bin", "n_trips"]),
    ("distinct_event_rows", jobs.distinct_event_rows_job, R.DISTINCT_EVENT_ROWS_SQL,
     ["transport_request_id", "assignment_status", "event_instant_local_dttm", "transporter_id",
      "etl_load_dttm"]),
    ("latest_event_per_status", jobs.latest_event_per_status_job, R.LATEST_EVENT_PER_STATUS_KEYS_SQL,
     ["transport_request_id", "assignment_status", "event_instant_local_dttm"]),
    ("pivot_status_times", jobs.pivot_status_times_job, R.PIVOT_STATUS_TIMES_SQL,
     ["transport_request_id", "pending", "assigned", "acknowledged", "delayed", "postponed", "future",
      "in_progress", "completed"]),
    ("unmatched_location_report", jobs.unmatched_location_report_job, R.UNMATCHED_LOCATION_REPORT_SQL,
     ["side", "location_id", "n_rows", "n_requests"]),
    ("handover_requests", jobs.handover_requests_job, R.HANDOVER_REQUESTS_SQL,
     ["transport_request_id", "n_transporters", "completed_by"]),
    ("late_arrival_profile", jobs.late_arrival_profile_job, R.LATE_ARRIVAL_PROFILE_SQL,
     ["lag_days", "n_rows", "n_requests"]),
    ("delay_costs", jobs.delay_costs_job, R.DELAY_COSTS_SQL,
     ["from_dept", "delay_reason", "n_trips", "n_compared", "extra_minutes"]),
    ("transporter_daily_load", jobs.transporter_daily_load_job, R.TRANSPORTER_DAILY_LOAD_SQL,
     ["transporter_id", "day", "n_trips", "busy_minutes"]),
    ("hourly_supply_demand", jobs.hourly_supply_demand_job, R.HOURLY_SUPPLY_DEMAND_SQL,
     ["hour", "requests", "waiting_minutes", "transporters", "busy_minutes"]),
    ("overlap_audit", jobs.overlap_audit_job, R.OVERLAP_AUDIT_SQL,
     ["transporter_id", "order_id", "from_dept", "to_dept", "acknowledged_at", "completed_at",
      "next_acknowledged_at", "flag"]),
]


@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, name, job, sql, cols):
    actual = rows_of_spark(job(spark, sf001), cols)
    expected = rows_of_duck(duck001, sql, cols)
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from .conftest import data_root

    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, cols):
    from .conftest import duck_views

    actual = rows_of_spark(job(spark, odd_dir), cols)
    expected = rows_of_duck(duck_views(odd_dir), sql, cols)
    assert_same_rows(actual, expected)
