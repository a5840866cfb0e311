"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states, independently of the Spark plans, what one job
returns over the input tables registered as views under their own names.
The tests run both and compare.  Shortest paths use repeated min-plus
squaring, which covers paths of up to 128 edges.
"""

_EXTRACT_COLS = """transport_request_id, transport_type, transport_from_location,
    transport_from_location_id, transport_to_location, transport_to_location_id, round_trip_yn,
    transport_mode, request_source, request_department, cancel_event_dttm, region_id, region_name,
    sector_id, sector_name, transport_priority, transport_from_type, transport_to_type,
    current_status, additional_requirements, assignment_status, event_instant_local_dttm,
    transporter_id"""

_CARRIED = """transport_type, transport_from_location, transport_from_location_id,
    transport_to_location, transport_to_location_id, round_trip_yn, transport_mode, request_source,
    request_department, cancel_event_dttm, region_id, region_name, sector_id, sector_name,
    transport_priority, transport_from_type, transport_to_type, current_status,
    additional_requirements, transporter_id, from_loc_desc, from_dept, from_dept_desc, from_unit,
    to_loc_desc, to_dept, to_dept_desc, to_unit, final_dest"""

_TIEBREAK = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _CARRIED.split(","))

EXTRACT_CTE = f"""ext AS (
  SELECT {_EXTRACT_COLS} FROM transport_events
  WHERE region_name = 'Larkspur Health Region'
    AND transport_date >= TIMESTAMP '2024-03-01' AND transport_date < TIMESTAMP '2025-03-01')"""

LOOKUP_CTE = """lk AS (
  SELECT l.location_id AS loc, l.location_description AS loc_desc, l.department_id AS dept,
         l.department_description AS dept_desc, u.unit
  FROM locations l LEFT JOIN dept_units u ON l.department_id = u.dept)"""

_UNITS = ("north_tower", "south_tower", "heart_center", "imaging", "surgery", "emergency",
          "womens", "childrens", "oncology", "rehab", "outpatient", "support")

RULES_CTE = f"""rules AS (
  SELECT from_unit, to_unit, code,
    CASE WHEN code IN ('A', 'C', 'E') THEN 'from_dept'
         WHEN code IN ('B', 'F', 'G', 'H') THEN 'to_dept'
         WHEN code = 'D' THEN 'IMG MRI' END AS final_dest
  FROM (SELECT origin AS from_unit, unnest([{', '.join(repr(u) for u in _UNITS)}]) AS to_unit,
               unnest([{', '.join(_UNITS)}]) AS code FROM unit_rules))"""

ENRICHED_CTE = f"""{EXTRACT_CTE},
{LOOKUP_CTE},
{RULES_CTE},
joined AS (
  SELECT DISTINCT e.*, f.loc_desc AS from_loc_desc, f.dept AS from_dept, f.dept_desc AS from_dept_desc,
         f.unit AS from_unit, t.loc_desc AS to_loc_desc, t.dept AS to_dept, t.dept_desc AS to_dept_desc,
         t.unit AS to_unit
  FROM ext e LEFT JOIN lk f ON e.transport_from_location_id = f.loc
             LEFT JOIN lk t ON e.transport_to_location_id = t.loc),
enriched AS (
  SELECT j.* RENAME (transport_request_id AS order_id, event_instant_local_dttm AS datetime), r.final_dest
  FROM joined j LEFT JOIN rules r ON j.from_unit = r.from_unit AND j.to_unit = r.to_unit),
mapped AS (
  SELECT * FROM enriched
  WHERE current_status = 'Completed' AND from_dept IS NOT NULL AND to_dept IS NOT NULL
    AND from_unit IS NOT NULL AND to_unit IS NOT NULL
    AND assignment_status IS NOT NULL AND assignment_status <> 'Pending')"""


def _trips_cte(interrupt: str) -> str:
    return f"""{ENRICHED_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, assignment_status
                                 ORDER BY datetime DESC NULLS LAST, {_TIEBREAK}) AS rn
    FROM mapped) WHERE rn = 1),
wide AS (
  SELECT order_id, {_CARRIED},
    max(CASE WHEN assignment_status = 'Assigned' THEN datetime END) AS assigned_at,
    max(CASE WHEN assignment_status = 'Acknowledged' THEN datetime END) AS acknowledged_at,
    max(CASE WHEN assignment_status = 'Delayed' THEN datetime END) AS delayed_at,
    max(CASE WHEN assignment_status = 'Postponed' THEN datetime END) AS postponed_at,
    max(CASE WHEN assignment_status = 'Future' THEN datetime END) AS future_at,
    max(CASE WHEN assignment_status = 'In Progress' THEN datetime END) AS in_progress_at,
    max(CASE WHEN assignment_status = 'Completed' THEN datetime END) AS completed_at
  FROM latest GROUP BY ALL),
trips AS (
  SELECT order_id, from_dept, to_dept, transporter_id, transport_type,
         coalesce(transport_mode, 'Missing') AS transport_mode, request_source,
         CAST(additional_requirements IS NOT NULL AS INTEGER) AS additional_requirements_flag,
         assigned_at, acknowledged_at, in_progress_at, completed_at,
         (date_diff('second', acknowledged_at, in_progress_at)
          + date_diff('second', in_progress_at, completed_at)) / 60.0 AS duration,
         (date_diff('second', acknowledged_at, in_progress_at)
          + date_diff('second', in_progress_at, completed_at)) AS duration_seconds
  FROM wide
  WHERE NOT coalesce({interrupt}, false)
    AND assigned_at IS NOT NULL AND acknowledged_at IS NOT NULL AND in_progress_at IS NOT NULL
    AND completed_at IS NOT NULL
    AND date_diff('second', acknowledged_at, in_progress_at)
        + date_diff('second', in_progress_at, completed_at) > 0)"""


TRIPS_CTE = _trips_cte("postponed_at IS NOT NULL AND delayed_at IS NOT NULL AND future_at IS NOT NULL")
STRICT_TRIPS_CTE = _trips_cte("postponed_at IS NOT NULL OR delayed_at IS NOT NULL OR future_at IS NOT NULL")

_TRIP_OUT = """order_id, from_dept, to_dept, transporter_id, transport_type, transport_mode, request_source,
  additional_requirements_flag, assigned_at, acknowledged_at, in_progress_at, completed_at, duration"""

SCAN_REGION_PERIOD_SQL = f"WITH {EXTRACT_CTE} SELECT * FROM ext"

LOCATION_LOOKUP_SQL = f"WITH {LOOKUP_CTE} SELECT * FROM lk"

UNIT_RULE_TABLE_SQL = f"WITH {RULES_CTE} SELECT * FROM rules"

ENRICH_EVENTS_BY_ID_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

FILTER_MAPPED_EVENTS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM mapped"

ASSEMBLE_TRIPS_SQL = f"WITH {TRIPS_CTE} SELECT {_TRIP_OUT} FROM trips"

ASSEMBLE_TRIPS_STRICT_SQL = f"WITH {STRICT_TRIPS_CTE} SELECT {_TRIP_OUT} FROM trips"

TRIP_CALENDAR_FEATURES_SQL = f"""WITH {TRIPS_CTE}
SELECT order_id, from_dept, to_dept, CAST(hour(assigned_at) AS INTEGER) AS hour_assigned,
       CAST(dayofweek(assigned_at) + 1 AS INTEGER) AS day_assigned FROM trips"""

PAIR_STATS_CTE = f"""{TRIPS_CTE},
stats AS (
  SELECT from_dept, to_dept, count(*) AS count, sum(duration_seconds) / (60.0 * count(*)) AS avg_time
  FROM trips GROUP BY from_dept, to_dept HAVING count(*) >= 5)"""

PAIR_DURATION_STATS_SQL = f"WITH {PAIR_STATS_CTE} SELECT * FROM stats"

HOURLY_PAIR_PROFILE_SQL = f"""WITH {TRIPS_CTE}
SELECT from_dept, to_dept, CAST(hour(assigned_at) AS INTEGER) AS hour_assigned, count(*) AS n_trips,
       sum(duration_seconds) / (60.0 * count(*)) AS avg_time
FROM trips GROUP BY ALL"""

RANK_BUSIEST_PAIRS_SQL = f"""WITH {TRIPS_CTE}
SELECT from_dept, to_dept, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, from_dept, to_dept) AS rank
FROM trips GROUP BY from_dept, to_dept"""


def _paths_cte(directed: bool, stats: str = "stats") -> str:
    reverse = "" if directed else "UNION ALL SELECT t AS s, s AS t, w FROM e0"
    squarings = []
    prev = "d0"
    for k in range(1, 8):
        squarings.append(
            f"d{k} AS (SELECT a.s, b.t, min(a.w + b.w) AS w FROM {prev} a JOIN {prev} b ON a.t = b.s GROUP BY a.s, b.t)")
        prev = f"d{k}"
    return f"""nodes AS (
  SELECT dept, row_number() OVER (ORDER BY dept) AS id
  FROM (SELECT from_dept AS dept FROM {stats} UNION SELECT to_dept FROM {stats})),
e0 AS (SELECT from_dept AS s, to_dept AS t, avg_time AS w FROM {stats}),
d0 AS (
  SELECT s, t, min(w) AS w FROM (
    SELECT s, t, w FROM e0 {reverse}
    UNION ALL SELECT dept, dept, 0.0 FROM nodes) GROUP BY s, t),
{', '.join(squarings)},
paths AS (
  SELECT a.dept AS from_dept, b.dept AS to_dept, d.w AS shortest_path_dept
  FROM nodes a CROSS JOIN nodes b LEFT JOIN {prev} d ON d.s = a.dept AND d.t = b.dept)"""


DEPARTMENT_NODES_SQL = f"WITH {PAIR_STATS_CTE}, {_paths_cte(False)} SELECT dept, id FROM nodes"

WEIGHTED_EDGES_SQL = f"""WITH {PAIR_STATS_CTE}, {_paths_cte(False)}
SELECT f.id AS "from", t.id AS "to", s.avg_time AS weight
FROM stats s JOIN nodes f ON s.from_dept = f.dept JOIN nodes t ON s.to_dept = t.dept"""

ALL_PAIRS_SHORTEST_PATHS_SQL = f"WITH {PAIR_STATS_CTE}, {_paths_cte(False)} SELECT * FROM paths"

ALL_PAIRS_SHORTEST_PATHS_DIRECTED_SQL = f"WITH {PAIR_STATS_CTE}, {_paths_cte(True)} SELECT * FROM paths"


def _estimate_cte(same_dept: str) -> str:
    return f"""est AS (
  SELECT p.from_dept, p.to_dept, s.avg_time, p.shortest_path_dept,
    CAST(round_even(CAST(CASE WHEN coalesce(s.avg_time, p.shortest_path_dept) = 0 THEN {same_dept}
                              ELSE coalesce(s.avg_time, p.shortest_path_dept) END AS DECIMAL(38, 9)), 1)
         AS DOUBLE) AS transit_time_pred
  FROM paths p LEFT JOIN stats s ON p.from_dept = s.from_dept AND p.to_dept = s.to_dept)"""


ESTIMATE_WITH_FALLBACK_SQL = f"""WITH {PAIR_STATS_CTE}, {_paths_cte(False)}, {_estimate_cte('22.5')}
SELECT * FROM est"""

_MATRIX_SELECT = """SELECT e.from_dept, e.to_dept, e.transit_time_pred AS avg_ip_to_complete,
  fu.dept_name AS from_dept_name, fu.unit AS from_unit, tu.dept_name AS to_dept_name, tu.unit AS to_unit,
  r.final_dest,
  CASE WHEN r.final_dest = 'from_dept' THEN e.from_dept WHEN r.final_dest = 'to_dept' THEN e.to_dept
       WHEN r.final_dest = 'IMG MRI' THEN 4100200000363 END AS end_dept
FROM est e LEFT JOIN dept_units fu ON e.from_dept = fu.dept LEFT JOIN dept_units tu ON e.to_dept = tu.dept
LEFT JOIN rules r ON fu.unit = r.from_unit AND tu.unit = r.to_unit"""

TRANSIT_MATRIX_SQL = f"""WITH {PAIR_STATS_CTE}, {_paths_cte(False)}, {_estimate_cte('22.5')}
{_MATRIX_SELECT}"""

TRANSIT_MATRIX_DIRECTED_SQL = f"""WITH {PAIR_STATS_CTE}, {_paths_cte(True)}, {_estimate_cte('22.5')}
{_MATRIX_SELECT}"""

# ---- the older name-keyed job ---------------------------------------------------

_CLEAN = r"regexp_replace(upper({c}), '(?s)\s*LRK.?\s*', '', 'g')"

NAME_LOOKUP_CTE = f"""name_lk AS (
  SELECT DISTINCT loc_descr AS loc,
    {_CLEAN.format(c="CASE WHEN dept_descr = 'UNASSIGNED DEPARTMENT' THEN loc_descr ELSE dept_descr END")} AS dept
  FROM location_hierarchy)"""

NAME_ENRICHED_CTE = f"""{NAME_LOOKUP_CTE},
named AS (
  SELECT DISTINCT e.* RENAME (transport_request_id AS order_id, event_instant_local_dttm AS datetime),
         f.dept AS from_dept, t.dept AS to_dept
  FROM (SELECT * REPLACE ({_CLEAN.format(c="transport_from_location")} AS transport_from_location,
                          {_CLEAN.format(c="transport_to_location")} AS transport_to_location)
        FROM transport_events) e
  LEFT JOIN name_lk f ON e.transport_from_location IS NOT DISTINCT FROM f.loc
  LEFT JOIN name_lk t ON e.transport_to_location IS NOT DISTINCT FROM t.loc),
clean AS (
  SELECT *, CAST(additional_requirements IS NOT NULL AS INTEGER) AS addl_requirements_flag FROM named
  WHERE cancel_event_dttm IS NULL AND transport_delay_reason IS NULL AND current_status = 'Completed'
    AND assignment_status IN ('In Progress', 'Completed', 'Acknowledged')
    AND transport_type = 'Patient' AND round_trip_yn IS NULL)"""

NAME_TRIPS_CTE = f"""{NAME_ENRICHED_CTE},
n_latest AS (
  SELECT * FROM (
    SELECT order_id, transport_from_location, transport_to_location, from_dept, to_dept,
           assignment_status, datetime, transporter_id,
      row_number() OVER (PARTITION BY order_id, assignment_status ORDER BY datetime DESC NULLS LAST,
        transport_from_location ASC NULLS FIRST, transport_to_location ASC NULLS FIRST,
        from_dept ASC NULLS FIRST, to_dept ASC NULLS FIRST, transporter_id ASC NULLS FIRST) AS rn
    FROM clean) WHERE rn = 1),
n_wide AS (
  SELECT order_id, transport_from_location, transport_to_location, from_dept, to_dept, transporter_id,
    max(CASE WHEN assignment_status = 'Acknowledged' THEN datetime END) AS acknowledged_at,
    max(CASE WHEN assignment_status = 'In Progress' THEN datetime END) AS in_progress_at,
    max(CASE WHEN assignment_status = 'Completed' THEN datetime END) AS completed_at
  FROM n_latest GROUP BY ALL),
n_legs AS (
  SELECT *, CAST(trunc(date_diff('second', acknowledged_at, in_progress_at) / 60) AS BIGINT) AS ack_to_ip,
            CAST(trunc(date_diff('second', in_progress_at, completed_at) / 60) AS BIGINT) AS ip_to_completed
  FROM n_wide),
name_trips AS (
  SELECT order_id, transport_from_location AS from_location, transport_to_location AS to_location,
         from_dept, to_dept, transporter_id, acknowledged_at, in_progress_at, completed_at,
         ack_to_ip, ip_to_completed, ack_to_ip + ip_to_completed AS duration
  FROM n_legs
  WHERE ack_to_ip IS NOT NULL AND ip_to_completed IS NOT NULL AND from_dept IS NOT NULL
    AND to_dept IS NOT NULL AND ack_to_ip + ip_to_completed > 0)"""

NAME_STATS_CTE = f"""{NAME_TRIPS_CTE},
stats AS (
  SELECT from_dept, to_dept, count(*) AS count, sum(duration) / count(*) AS avg_time
  FROM name_trips GROUP BY from_dept, to_dept HAVING count(*) >= 5)"""

CANONICALIZE_LOCATION_NAMES_SQL = f"""SELECT raw_name, {_CLEAN.format(c="raw_name")} AS clean_name,
  count(*) AS n_rows
FROM (SELECT transport_from_location AS raw_name FROM transport_events
      UNION ALL SELECT transport_to_location FROM transport_events)
WHERE raw_name IS NOT NULL GROUP BY raw_name"""

LOCATION_NAME_LOOKUP_SQL = f"WITH {NAME_LOOKUP_CTE} SELECT * FROM name_lk"

ENRICH_EVENTS_BY_NAME_SQL = f"WITH {NAME_ENRICHED_CTE} SELECT * FROM named"

FILTER_CLEAN_EVENTS_SQL = f"WITH {NAME_ENRICHED_CTE} SELECT * FROM clean"

ASSEMBLE_TRIPS_BY_NAME_SQL = f"WITH {NAME_TRIPS_CTE} SELECT * FROM name_trips"

TRANSIT_MATRIX_BY_NAME_SQL = f"""WITH {NAME_STATS_CTE}, {_paths_cte(False)}, {_estimate_cte('8')}
SELECT from_dept, to_dept, transit_time_pred FROM est"""

FALLBACK_MAPE_SQL = f"""WITH {NAME_STATS_CTE}, {_paths_cte(False)},
ape AS (
  SELECT CAST(abs(CAST(p.shortest_path_dept AS DECIMAL(38, 9)) - CAST(s.avg_time AS DECIMAL(38, 9)))
              / CAST(s.avg_time AS DECIMAL(38, 9)) AS DOUBLE) AS ape
  FROM stats s JOIN paths p ON s.from_dept = p.from_dept AND s.to_dept = p.to_dept)
SELECT avg(ape) AS mape, count(*) AS n_pairs FROM ape WHERE ape > 0 AND ape < 1"""

PAIR_COVERAGE_SQL = f"""WITH {NAME_TRIPS_CTE},
c AS (SELECT from_dept, to_dept, count(*) AS n FROM name_trips GROUP BY ALL)
SELECT coalesce(sum(n), 0) AS trips, coalesce(sum(CASE WHEN n >= 5 THEN n ELSE 0 END), 0) AS covered_trips,
       count(*) AS pairs, count(*) FILTER (WHERE n >= 5) AS covered_pairs,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL
            ELSE sum(CASE WHEN n >= 5 THEN n ELSE 0 END) / sum(n) END AS coverage
FROM c"""

PAIR_CAPTIONS_SQL = f"""WITH {NAME_TRIPS_CTE}
SELECT DISTINCT from_dept, to_dept FROM name_trips"""

DURATION_HISTOGRAM_SQL = f"""WITH {NAME_TRIPS_CTE},
b AS (SELECT from_dept, to_dept, CAST(ceil(duration - 0.5) AS BIGINT) AS bin FROM name_trips),
c AS (SELECT from_dept, to_dept, bin, count(*) AS n_trips FROM b GROUP BY ALL),
s AS (SELECT from_dept, to_dept, min(bin) AS lo, max(bin) AS hi FROM c GROUP BY ALL),
g AS (SELECT from_dept, to_dept, unnest(range(lo, hi + 1)) AS bin FROM s)
SELECT g.from_dept, g.to_dept, g.bin, coalesce(c.n_trips, 0) AS n_trips
FROM g LEFT JOIN c USING (from_dept, to_dept, bin)"""

# ---- diagnostics on the raw log --------------------------------------------------

DISTINCT_EVENT_ROWS_SQL = "SELECT DISTINCT * FROM transport_events"

LATEST_EVENT_PER_STATUS_KEYS_SQL = """SELECT transport_request_id, assignment_status,
  max(event_instant_local_dttm) AS event_instant_local_dttm
FROM transport_events GROUP BY transport_request_id, assignment_status"""

PIVOT_STATUS_TIMES_SQL = """SELECT transport_request_id,
  max(CASE WHEN assignment_status = 'Pending' THEN event_instant_local_dttm END) AS pending,
  max(CASE WHEN assignment_status = 'Assigned' THEN event_instant_local_dttm END) AS assigned,
  max(CASE WHEN assignment_status = 'Acknowledged' THEN event_instant_local_dttm END) AS acknowledged,
  max(CASE WHEN assignment_status = 'Delayed' THEN event_instant_local_dttm END) AS delayed,
  max(CASE WHEN assignment_status = 'Postponed' THEN event_instant_local_dttm END) AS postponed,
  max(CASE WHEN assignment_status = 'Future' THEN event_instant_local_dttm END) AS future,
  max(CASE WHEN assignment_status = 'In Progress' THEN event_instant_local_dttm END) AS in_progress,
  max(CASE WHEN assignment_status = 'Completed' THEN event_instant_local_dttm END) AS completed
FROM transport_events WHERE assignment_status IS NOT NULL GROUP BY transport_request_id"""

UNMATCHED_LOCATION_REPORT_SQL = """WITH mapped AS (
  SELECT DISTINCT location_id FROM locations WHERE department_id IS NOT NULL),
sides AS (
  SELECT 'from' AS side, transport_from_location_id AS location_id, transport_request_id FROM transport_events
  UNION ALL
  SELECT 'to', transport_to_location_id, transport_request_id FROM transport_events)
SELECT side, location_id, count(*) AS n_rows, count(DISTINCT transport_request_id) AS n_requests
FROM sides WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM mapped)
GROUP BY side, location_id"""

HANDOVER_REQUESTS_SQL = """WITH r AS (
  SELECT * FROM (
    SELECT transport_request_id, assignment_status, transporter_id,
      row_number() OVER (PARTITION BY transport_request_id, assignment_status
                         ORDER BY event_instant_local_dttm DESC NULLS LAST, transporter_id ASC NULLS FIRST) AS rn
    FROM transport_events
    WHERE current_status = 'Completed'
      AND assignment_status IN ('Assigned', 'Acknowledged', 'In Progress', 'Completed')) WHERE rn = 1)
SELECT transport_request_id, count(DISTINCT transporter_id) AS n_transporters,
       max(CASE WHEN assignment_status = 'Completed' THEN transporter_id END) AS completed_by
FROM r GROUP BY transport_request_id HAVING count(DISTINCT transporter_id) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = """SELECT CAST(trunc(date_diff('second', event_instant_local_dttm, etl_load_dttm) / 86400)
         AS BIGINT) AS lag_days,
       count(*) AS n_rows, count(DISTINCT transport_request_id) AS n_requests
FROM transport_events WHERE event_instant_local_dttm IS NOT NULL GROUP BY 1"""

OVERLAP_AUDIT_SQL = f"""WITH {NAME_TRIPS_CTE},
f AS (
  SELECT transporter_id, order_id, from_dept, to_dept, acknowledged_at, completed_at,
    lead(acknowledged_at) OVER w AS next_acknowledged_at,
    CASE WHEN completed_at IS NOT NULL AND lead(acknowledged_at) OVER w IS NOT NULL
         THEN CAST(completed_at > lead(acknowledged_at) OVER w AS INTEGER) END AS flag
  FROM name_trips
  WINDOW w AS (PARTITION BY transporter_id ORDER BY acknowledged_at ASC NULLS FIRST, order_id,
               from_dept ASC NULLS FIRST, to_dept ASC NULLS FIRST)),
g AS (
  SELECT *, lag(flag, 1) OVER w AS p1, lag(flag, 2) OVER w AS p2, lead(flag, 1) OVER w AS n1
  FROM f
  WINDOW w AS (PARTITION BY transporter_id ORDER BY acknowledged_at ASC NULLS FIRST, order_id,
               from_dept ASC NULLS FIRST, to_dept ASC NULLS FIRST))
SELECT transporter_id, order_id, from_dept, to_dept, acknowledged_at, completed_at, next_acknowledged_at, flag
FROM g WHERE flag = 1 OR p1 = 1 OR p2 = 1 OR n1 = 1"""

DELAY_COSTS_SQL = f"""
WITH trips AS ({ASSEMBLE_TRIPS_SQL}),
reasons AS (SELECT DISTINCT transport_request_id AS order_id, transport_delay_reason AS delay_reason
            FROM transport_events WHERE transport_delay_reason IS NOT NULL AND region_name = 'Larkspur Health Region'
              AND transport_date >= TIMESTAMP '2024-03-01' AND transport_date < TIMESTAMP '2025-03-01'),
usual AS (SELECT from_dept, to_dept, avg(duration) AS m FROM trips WHERE order_id NOT IN (SELECT order_id FROM reasons)
          GROUP BY ALL HAVING count(*) >= 5)
SELECT from_dept, delay_reason, count(*) AS n_trips, count(m) AS n_compared, sum(duration - m) AS extra_minutes
FROM trips JOIN reasons USING (order_id) LEFT JOIN usual USING (from_dept, to_dept) GROUP BY from_dept, delay_reason
"""

# Disjoint spells of each transporter: a trip that begins after all earlier ones ended opens a new one.
_SPELLS_CTE = f"""trips AS ({ASSEMBLE_TRIPS_SQL}),
marked AS (SELECT *, coalesce(acknowledged_at > max(completed_at) OVER (PARTITION BY transporter_id
             ORDER BY acknowledged_at, completed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
           FROM trips WHERE transporter_id IS NOT NULL),
numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY transporter_id ORDER BY acknowledged_at, completed_at
               ROWS UNBOUNDED PRECEDING) AS spell FROM marked),
spells AS (SELECT transporter_id, min(acknowledged_at) AS b, max(completed_at) AS e FROM numbered
           GROUP BY transporter_id, spell)"""

TRANSPORTER_DAILY_LOAD_SQL = f"""WITH {_SPELLS_CTE},
days AS (SELECT transporter_id, b, e, unnest(generate_series(date_trunc('day', b)::TIMESTAMP, e, INTERVAL 1 DAY)) AS d
         FROM spells),
busy AS (SELECT transporter_id, d::DATE AS day,
           sum(date_diff('microsecond', greatest(b, d), least(e, d + INTERVAL 1 DAY))) / 60e6 AS busy_minutes
         FROM days WHERE d < e GROUP BY ALL),
started AS (SELECT transporter_id, acknowledged_at::DATE AS day, count(*) AS n FROM trips GROUP BY ALL)
SELECT transporter_id, day, coalesce(n, 0) AS n_trips, busy_minutes
FROM busy LEFT JOIN started USING (transporter_id, day)"""

HOURLY_SUPPLY_DEMAND_SQL = f"""WITH {_SPELLS_CTE}, ext AS ({SCAN_REGION_PERIOD_SQL}),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2025-02-28 23:00:00', INTERVAL 1 HOUR)) AS h),
req AS (SELECT max(event_instant_local_dttm) FILTER (assignment_status = 'Pending') AS b,
               max(event_instant_local_dttm) FILTER (assignment_status = 'Acknowledged') AS e
        FROM ext GROUP BY transport_request_id),
asked AS (SELECT date_trunc('hour', b)::TIMESTAMP AS h, count(*) AS n FROM req GROUP BY ALL),
waits AS (SELECT h, sum(date_diff('microsecond', greatest(b, h), least(e, h + INTERVAL 1 HOUR))) / 60e6 AS m
          FROM hours JOIN req ON b < h + INTERVAL 1 HOUR AND e > h AND b < e GROUP BY h),
busy AS (SELECT h, count(DISTINCT transporter_id) AS n,
           sum(date_diff('microsecond', greatest(b, h), least(e, h + INTERVAL 1 HOUR))) / 60e6 AS m
         FROM hours JOIN spells ON b < h + INTERVAL 1 HOUR AND e > h GROUP BY h)
SELECT h AS hour, coalesce(asked.n, 0) AS requests, coalesce(waits.m, 0) AS waiting_minutes,
       coalesce(busy.n, 0) AS transporters, coalesce(busy.m, 0) AS busy_minutes
FROM hours LEFT JOIN asked USING (h) LEFT JOIN waits USING (h) LEFT JOIN busy USING (h)"""
