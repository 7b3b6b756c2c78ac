"""Column -> Column helpers.  All run as native Spark expressions inside whole-stage codegen."""

from stratus.functions.money import line_total, net_price, round_exact, round_half_even, threshold_discount
from stratus.functions.temporal import (
    epoch_to_local,
    format_offset,
    format_offset_time,
    local_date,
    run_stamp,
    utc_date,
    utc_wall_clock,
)
from stratus.functions.text import (
    is_amount_text,
    is_strict_date_text,
    parse_amount,
    parse_date,
    parse_strict_date,
    trim_ws,
    upper_name,
)
from stratus.functions.temporal import ingest_time
from stratus.functions.weather import optional_field, to_fahrenheit

__all__ = [
    "epoch_to_local", "format_offset", "ingest_time", "optional_field", "round_exact", "format_offset_time", "is_amount_text",
    "is_strict_date_text", "line_total", "local_date", "net_price", "parse_amount", "parse_date",
    "parse_strict_date", "round_half_even", "run_stamp", "threshold_discount", "to_fahrenheit",
    "trim_ws", "upper_name", "utc_date", "utc_wall_clock",
]
