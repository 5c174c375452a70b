"""Column-expression helpers: exact decimal math, time buckets and display text.

Everything here builds JVM-side expressions, so callers stay inside
whole-stage code generation; nothing runs in a Python worker.
"""

from tickflow.functions.decimals import (
    exact_mean,
    order_key,
    parse_price,
    ratio_half_up,
    round_half_up,
)
from tickflow.functions.display import money, fixed_places, python_list_text
from tickflow.functions.timefn import hour_bucket, latency_ms, local_date, zone_midnight

__all__ = [
    "exact_mean", "order_key", "parse_price", "ratio_half_up", "round_half_up",
    "money", "fixed_places", "python_list_text",
    "hour_bucket", "latency_ms", "local_date", "zone_midnight",
]
