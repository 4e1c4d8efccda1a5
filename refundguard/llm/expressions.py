"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then``
    uses it. Inside a higher-order function an array expression would
    otherwise be computed again for every element."""
    return F.transform(F.array(value), then)[0]
