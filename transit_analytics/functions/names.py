"""Cleaning of free-typed location and department names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from transit_analytics import config


def site_token_pattern(token: str = config.SITE_TOKEN) -> str:
    """Regex that removes the site token with one following character and the
    white space around it.  It is not anchored, so it also cuts inside words."""
    return r"(?s)\s*" + re.escape(token) + r".?\s*"


def canonical_name(col: Column | str, token: str = config.SITE_TOKEN) -> Column:
    """Upper-case a name (full Unicode case mapping) and drop the site token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.upper(c), site_token_pattern(token), "")


def title_case(col: Column | str) -> Column:
    """First letter of each space-separated word upper case, the rest lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)
