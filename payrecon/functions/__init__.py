"""Column-to-column helpers; all are built-in Spark expressions."""
from payrecon.functions.dates import (
    base_date,
    month_text,
    payment_anchor,
    weekday_index,
)
from payrecon.functions.text import normalize_key, trace_key

__all__ = [
    "base_date",
    "month_text",
    "normalize_key",
    "payment_anchor",
    "trace_key",
    "weekday_index",
]
