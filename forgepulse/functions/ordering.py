"""Struct sort keys for selecting the first row of each group with an aggregate.

`min` over a sort key uses map-side partial aggregation, whereas ranking with a window function
would shuffle every row of a hot key to a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.functions.times import EPOCH, time_literal


def asc_nulls_last_fields(*names: str) -> list[Column]:
    """Build struct fields that sort by the named columns in order, ascending with nulls last."""
    fields = []
    for name in names:
        fields += [F.col(name).isNull().alias(f"{name}_missing"), F.col(name)]
    return fields


def desc_nulls_last_fields(name: str) -> list[Column]:
    """Build struct fields that sort by a timestamp column, descending with nulls last."""
    timestamp = F.col(name)
    return [
        timestamp.isNull().alias(f"{name}_missing"),
        (time_literal(EPOCH) - timestamp).alias(f"{name}_reversed"),
        timestamp,
    ]
