"""Named jobs over a folder of input tables.

Every function takes a session and the folder holding the Parquet tables
(``transport_events``, ``locations``, ``dept_units``, ``unit_rules``,
``location_hierarchy``) and returns a DataFrame.  Parameters default to
the production values in :mod:`transit_analytics.config`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import clustered, cut_lineage
from transit_analytics.operators import audit, estimates, graph, lookups, outcomes, pairs, supply, trips
from transit_analytics.plans.approach import approach_time_matrix, approaches, trip_starts
from transit_analytics.plans.backtest import matrix_backtest
from transit_analytics.plans.pipelines import EventPipeline, MatrixPipeline, NamePipeline
from transit_analytics.session import new_work_dir
from transit_analytics.sources.extract import scan_region_period
from transit_analytics.sources.tables import Tables

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.load(spark, base_dir)


def _events(spark: SparkSession, base_dir: str) -> EventPipeline:
    return EventPipeline(_tables(spark, base_dir))


def _matrix(spark: SparkSession, base_dir: str, directed: bool = False) -> MatrixPipeline:
    ev = _events(spark, base_dir)
    return MatrixPipeline(ev.trips(), ev.tables.dept_units, ev.rules, directed=directed)


# ---- scans and lookups -------------------------------------------------------

def scan_region_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event log rows of the default region and period, extract columns only."""
    return scan_region_period(_tables(spark, base_dir).events)


def location_lookup_job(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Location id to department and unit.

    What is wrong with the dimension is written beside it, for whoever keeps
    it: ``repeated_location_ids`` (location_id, n_rows) and
    ``departments_without_unit`` (dept), as Parquet under ``report_dir`` or
    else under a fresh folder of the shared checkpoint root, which is logged.
    """
    t = _tables(spark, base_dir)
    folder = report_dir or new_work_dir(spark, "location-reports")
    lookups.duplicate_location_ids(t.locations).write.parquet(f"{folder}/repeated_location_ids")
    lookups.departments_missing_units(t.locations, t.dept_units).write.parquet(
        f"{folder}/departments_without_unit")
    log.warning("repeated location ids and departments without a unit are listed under %s", folder)
    return lookups.location_lookup(t.locations, t.dept_units)


def unit_rule_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule matrix as one row per (from_unit, to_unit) cell."""
    return lookups.unit_rule_table(_tables(spark, base_dir).unit_rules)


def location_name_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-keyed location to department lookup of the older job."""
    return NamePipeline(_tables(spark, base_dir)).name_lookup


# ---- enrichment and filters --------------------------------------------------

def enrich_events_by_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows with origin and destination department, unit and end rule."""
    return _events(spark, base_dir).enriched


def filter_mapped_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows of completed, fully mapped requests without pending rows."""
    return _events(spark, base_dir).mapped


def canonicalize_location_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw location name with its cleaned form and how often it occurs."""
    return audit.canonicalize_location_names(_tables(spark, base_dir).events)


def enrich_events_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with cleaned names and departments looked up by name."""
    return NamePipeline(_tables(spark, base_dir)).enriched


def filter_clean_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-enriched rows of completed one-way patient transports in timed statuses."""
    return NamePipeline(_tables(spark, base_dir)).clean


# ---- trips ---------------------------------------------------------------------

def distinct_event_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event log without exact duplicate rows."""
    return clustered(_tables(spark, base_dir).events, "transport_request_id").distinct()


def latest_event_per_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest source row of every request and status."""
    ev = clustered(_tables(spark, base_dir).events, "transport_request_id")
    return trips.latest_event_per_status(ev, "transport_request_id", "assignment_status",
                                         "event_instant_local_dttm")


def pivot_status_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request with the kept time of each declared status."""
    ev = _tables(spark, base_dir).events.select(
        "transport_request_id", "assignment_status", "event_instant_local_dttm")
    # The kept time of a status is its latest, so one aggregate suffices.
    return trips.pivot_status_times(ev.where(F.col("assignment_status").isNotNull()),
                                    ["transport_request_id"], time_col="event_instant_local_dttm")


def assemble_trips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One timed trip per request and department pair (default rules)."""
    return _events(spark, base_dir).trips()


def assemble_trips_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips without any postponed, delayed or future status."""
    return _events(spark, base_dir).trips(drop_when="any")


def assemble_trips_by_request_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips keyed by request and departments, keeping handed-over requests."""
    return _events(spark, base_dir).trips(key="request")


def assemble_trips_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-keyed trips timed in whole minutes per leg."""
    return NamePipeline(_tables(spark, base_dir)).trips


def trip_calendar_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour and weekday of assignment per trip."""
    return trips.trip_calendar_features(_events(spark, base_dir).trips())


def request_outcomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every request became a trip and, if not, which rule dropped it."""
    ev = _events(spark, base_dir)
    return outcomes.request_outcomes(ev.enriched, ev.mapped, ev.trips(), ev.trips(key="request"))


def delay_costs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes that each delay reason costs at each department, against undelayed trips."""
    ev = _events(spark, base_dir)
    delays = scan_region_period(ev.tables.events, columns=("transport_request_id", "transport_delay_reason"))
    return outcomes.delay_costs(cut_lineage(ev.trips()), delays)


# ---- pair statistics -------------------------------------------------------------

def pair_duration_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean minutes of every pair with at least five trips."""
    return pairs.pair_duration_stats(_events(spark, base_dir).trips())


def pair_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of name-keyed trips covered by pairs with a historical mean."""
    return pairs.pair_coverage(NamePipeline(_tables(spark, base_dir)).trips)


def hourly_pair_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When a route is slow: mean trip minutes per department pair and hour of assignment."""
    return pairs.hourly_pair_profile(_events(spark, base_dir).trips())


def rank_busiest_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs by trip count, busiest first, with a gapless rank."""
    return pairs.rank_busiest_pairs(_events(spark, base_dir).trips())


def duration_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per one-minute bin for every name-keyed pair."""
    return pairs.duration_histogram(NamePipeline(_tables(spark, base_dir)).trips)


def pair_captions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart caption of every name-keyed pair."""
    return pairs.pair_captions(NamePipeline(_tables(spark, base_dir)).trips)


def approx_pair_duration_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per well-observed pair."""
    return pairs.approx_pair_duration_quantiles(_events(spark, base_dir).trips())


# ---- graph and matrix --------------------------------------------------------------

def department_nodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departments of well-observed pairs, numbered in department order."""
    return _matrix(spark, base_dir).nodes


def weighted_edges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed edges between node ids weighted by mean minutes."""
    return _matrix(spark, base_dir).edges


def all_pairs_shortest_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undirected shortest path minutes for every ordered pair of nodes."""
    return _matrix(spark, base_dir).paths


def all_pairs_shortest_paths_directed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed shortest path minutes for every ordered pair of nodes."""
    return _matrix(spark, base_dir, directed=True).paths


def department_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the well-observed pair graph."""
    mp = _matrix(spark, base_dir)
    return graph.department_components(mp.nodes, mp.stats)


def estimate_with_fallback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed mean, else path length, with the same-department constant, rounded."""
    return _matrix(spark, base_dir).estimates


def transit_matrix_directed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled estimate matrix with direction-respecting path fallbacks."""
    return _matrix(spark, base_dir, directed=True).matrix


def fallback_mape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path-against-mean error on the older job's well-observed pairs."""
    mp = NamePipeline(_tables(spark, base_dir)).matrix_pipeline()
    return estimates.fallback_mape(mp.paths, mp.stats)


def matrix_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's trips were from estimates built before that month."""
    return matrix_backtest(_events(spark, base_dir).trips())


# ---- supply and demand -------------------------------------------------------------

def transporter_daily_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and busy minutes per transporter and day, the supply side of matching."""
    return supply.transporter_daily_load(_events(spark, base_dir).trips())


def hourly_supply_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, waiting time and busy transporters for every hour of the period."""
    ev = _events(spark, base_dir)
    return supply.hourly_supply_demand(ev.extract, ev.trips(), ev.start, ev.end)


def approach_time_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes a free transporter takes from where it is to the next pick-up."""
    ev = _events(spark, base_dir)
    done = cut_lineage(ev.trips())
    matrix = MatrixPipeline(done, ev.tables.dept_units, ev.rules).matrix
    return approach_time_matrix(approaches(trip_starts(done, matrix)))


# ---- diagnostics -------------------------------------------------------------------

def unmatched_location_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows per location id that finds no department, per side."""
    t = _tables(spark, base_dir)
    return audit.unmatched_location_report(t.events, t.locations)


def handover_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose timed statuses carry more than one transporter."""
    return audit.handover_requests(_tables(spark, base_dir).events)


def overlap_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips completed after the transporter acknowledged the next one, with context."""
    return audit.overlap_audit(NamePipeline(_tables(spark, base_dir)).trips)


def late_arrival_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and requests per whole day of load delay."""
    return audit.late_arrival_profile(_tables(spark, base_dir).events)
