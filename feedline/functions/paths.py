"""Feed, day and file name from landing paths ``.../landing/<feed>/<yyyy-MM-dd>/<name>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions.parsing import parse_date

LANDING_FILE = r"(^|/)landing/(users|promotions|transactions)/([^/]+)/([^/]+)$"


def landing_feed(path: Column) -> Column:
    """Feed name of a landing file path, NULL when the path is not a feed file."""
    return F.when(path.rlike(LANDING_FILE), F.regexp_extract(path, LANDING_FILE, 2))


def landing_day(path: Column) -> Column:
    """Folder date of a landing file path; NULL for malformed folder names."""
    return parse_date(F.regexp_extract(path, LANDING_FILE, 3))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def is_csv(path: Column) -> Column:
    """A ``.csv`` name (case-sensitive); other files in a feed folder are ignored."""
    return file_name(path).endswith(".csv")
