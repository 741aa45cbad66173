"""Answer recoding tables for the two report profiles.

Matching is exact and case-sensitive; any answer not listed passes through
unchanged, so off-list answers stay visible downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coded-form (D1) answers and their upload codes.
D1_RECODE = {"Yes": "1", "No": "0", "Unknown": "8", "Cannot assess": "8"}

# Imaging-form values: not-applicable and unanswered become blank, cannot-assess becomes 8.
IMAGING_RECODE = {"Not applicable": "", "null": "", "Cannot assess": "8"}

# Answers the coded form knows; anything else is off-list.
D1_KNOWN_ANSWERS = ["Yes", "No", "Unknown", "Cannot assess", "null"]


def recode(value: Column, table: dict[str, str]) -> Column:
    """Replaces listed values by their code; other values are kept as they are."""
    expr = None
    for k, v in table.items():
        expr = (F.when(value == k, F.lit(v)) if expr is None else expr.when(value == k, F.lit(v)))
    return expr.otherwise(value)
