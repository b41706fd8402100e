"""Column expressions shared by the reports (all built-in, JVM-side)."""

from quarry.functions.text import (
    concat_lenient,
    concat_strict,
    full_name,
    label_order,
    status_is,
    status_norm,
)
from quarry.functions.numeric import (
    exact_mean,
    percent_of,
    percent_ratio,
    ladder,
    truncated_mean,
)
from quarry.functions.dates import (
    days_between,
    month_index,
    month_key,
    month_name,
    to_date_lit,
)

__all__ = [
    "concat_lenient",
    "concat_strict",
    "full_name",
    "label_order",
    "status_is",
    "status_norm",
    "exact_mean",
    "percent_of",
    "percent_ratio",
    "ladder",
    "truncated_mean",
    "days_between",
    "month_index",
    "month_key",
    "month_name",
    "to_date_lit",
]
