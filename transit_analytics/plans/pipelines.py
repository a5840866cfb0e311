"""Composed pipelines: events to trips, trips to the estimate matrix.

Each pipeline object builds its DataFrames lazily and materialises only
the small, reused intermediates (pair statistics, nodes) in the shared
checkpoint folder, so a job never recomputes the event pipeline for every
consumer of the pair table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import cut_lineage
from transit_analytics.operators import enrich, estimates, graph, lookups, pairs, trips
from transit_analytics.sources.extract import EXTRACT_COLUMNS, scan_region_period
from transit_analytics.sources.tables import Tables


@dataclass
class EventPipeline:
    """Region-period extract of the event log, enriched by location id."""

    tables: Tables
    region: str = config.DEFAULT_REGION
    start: dt.datetime = config.DEFAULT_PERIOD_START
    end: dt.datetime = config.DEFAULT_PERIOD_END
    columns: tuple[str, ...] = EXTRACT_COLUMNS
    cluster_by_request: bool = True  # false if the events are already

    @cached_property
    def extract(self) -> DataFrame:
        return scan_region_period(self.tables.events, self.region, self.start, self.end, self.columns)

    @cached_property
    def location_lookup(self) -> DataFrame:
        return lookups.location_lookup(self.tables.locations, self.tables.dept_units)

    @cached_property
    def rules(self) -> DataFrame:
        return lookups.unit_rule_table(self.tables.unit_rules)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_events_by_id(self.extract, self.location_lookup, self.rules, self.cluster_by_request)

    @cached_property
    def mapped(self) -> DataFrame:
        return enrich.filter_mapped_events(self.enriched)

    def trips(self, key: str = "all", drop_when: str = "all") -> DataFrame:
        return trips.assemble_trips(self.mapped, key=key, drop_when=drop_when)


@dataclass
class MatrixPipeline:
    """Trips to pair statistics, graph, paths and the labelled estimate matrix."""

    trips: DataFrame
    dept_units: DataFrame
    rules: DataFrame
    directed: bool = False
    min_trips: int = config.MIN_TRIPS
    same_dept_value: float = config.SAME_DEPT_MINUTES
    whole_minutes: bool = False
    pair_stats: DataFrame | None = None

    @cached_property
    def stats(self) -> DataFrame:
        """Pairs with enough trips, from the trips unless given precomputed."""
        if self.pair_stats is not None:
            return cut_lineage(self.pair_stats)
        return cut_lineage(pairs.pair_duration_stats(self.trips, self.min_trips, self.whole_minutes))

    @cached_property
    def nodes(self) -> DataFrame:
        return cut_lineage(graph.department_nodes(self.stats))

    @cached_property
    def edges(self) -> DataFrame:
        return graph.weighted_edges(self.stats, self.nodes)

    @cached_property
    def paths(self) -> DataFrame:
        return cut_lineage(graph.all_pairs_shortest_paths(self.nodes, self.edges, self.directed))

    @cached_property
    def estimates(self) -> DataFrame:
        return estimates.estimate_with_fallback(self.paths, self.stats, self.same_dept_value)

    @cached_property
    def matrix(self) -> DataFrame:
        return estimates.label_estimates(self.estimates, self.dept_units, self.rules)


@dataclass
class NamePipeline:
    """The older name-keyed pipeline: cleaned names, one-way patient trips, whole minutes."""

    tables: Tables
    placeholder: str = config.PLACEHOLDER_DEPT
    token: str = config.SITE_TOKEN

    @cached_property
    def name_lookup(self) -> DataFrame:
        return lookups.location_name_lookup(self.tables.hierarchy, self.placeholder, self.token)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_events_by_name(self.tables.events, self.name_lookup, self.token)

    @cached_property
    def clean(self) -> DataFrame:
        return enrich.filter_clean_events(self.enriched)

    @cached_property
    def trips(self) -> DataFrame:
        """Trips need few columns and no repeated rows, so only those of clean events are joined and shuffled."""
        events = enrich.filter_clean_events(self.tables.events).select(*enrich.NAMED_TRIP_COLUMNS)
        return trips.assemble_trips_by_name(enrich.enrich_events_by_name(events, self.name_lookup, self.token))

    def matrix_pipeline(self, same_dept_value: float = config.SAME_DEPT_MINUTES_BY_NAME,
                        directed: bool = False) -> MatrixPipeline:
        empty = self.tables.dept_units.limit(0)
        return MatrixPipeline(self.trips, empty, empty, directed=directed,
                              same_dept_value=same_dept_value, whole_minutes=True)

    def matrix(self, same_dept_value: float = config.SAME_DEPT_MINUTES_BY_NAME) -> DataFrame:
        mp = self.matrix_pipeline(same_dept_value)
        return mp.estimates.select("from_dept", "to_dept", "transit_time_pred")
