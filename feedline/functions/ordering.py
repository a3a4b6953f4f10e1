"""Sort terms with explicit NULL placement, so every ordering is total and repeatable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_last(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]
