"""Default parameters of the estimate jobs.

Every value here is a default that callers can override; none is read
from the environment.
"""

from __future__ import annotations

import datetime as _dt

# Region and half-open transport_date period read by the estimate jobs.
DEFAULT_REGION = "Larkspur Health Region"
DEFAULT_PERIOD_START = _dt.datetime(2024, 3, 1)
DEFAULT_PERIOD_END = _dt.datetime(2025, 3, 1)

# A department pair needs at least this many trips for its historical mean.
MIN_TRIPS = 5

# Estimate used when a pair's estimate is exactly zero (a department to itself).
SAME_DEPT_MINUTES = 22.5
# The older name-keyed job used a flat allowance instead.
SAME_DEPT_MINUTES_BY_NAME = 8.0

# Department that rule code D sends a trip to: the imaging MRI department.
IMAGING_MRI_DEPT = 4100200000363
IMAGING_MRI_LABEL = "IMG MRI"

# Site token that free-typed location names carry and canonical names drop.
SITE_TOKEN = "LRK"

# Department placeholder in the name hierarchy; the location itself is used instead.
PLACEHOLDER_DEPT = "UNASSIGNED DEPARTMENT"

# Status values of the event log, in workflow order, and the column each pivots to.
STATUSES = (
    "Pending",
    "Assigned",
    "Acknowledged",
    "Delayed",
    "Postponed",
    "Future",
    "In Progress",
    "Completed",
)
STATUS_COLUMNS = {s: s.lower().replace(" ", "_") for s in STATUSES}

# Statuses that mark a trip as interrupted.
INTERRUPTION_STATUSES = ("Postponed", "Delayed", "Future")

# End-location rule codes: which end of a trip it finishes at.
RULE_CODES = {
    "A": "from_dept",
    "B": "to_dept",
    "C": "from_dept",
    "D": IMAGING_MRI_LABEL,
    "E": "from_dept",
    "F": "to_dept",
    "G": "to_dept",
    "H": "to_dept",
}

# Model defaults: seeded three-quarter split, rare-level pooling share,
# baseline levels of the categorical predictors and the chosen predictors.
SPLIT_SEED = 22
TRAIN_FRACTION = 0.75
RARE_LEVEL_THRESHOLD = 0.1
BASELINE_LEVELS = {"transport_mode": "Missing", "request_source": "Scheduling"}
MODEL_PREDICTORS = (
    "avg_ip_to_complete",
    "transport_mode_Stretcher",
    "transport_mode_Wheelchair",
    "request_source_Discharge",
    "additional_requirements_flag",
)
