"""Column expressions: document fields, IPv4 addresses and local time."""

from loglark.functions.documents import (
    EVENT_FIELDS,
    event_fields,
    has_value,
    parse_event_time,
    time_text_matches,
)
from loglark.functions.localtime import (
    TIME_OF_DAY,
    day_name,
    time_of_day,
    time_of_day_lookup,
    to_local_time,
)
from loglark.functions.network import ip_block, ipv4_to_int

__all__ = [
    "EVENT_FIELDS",
    "TIME_OF_DAY",
    "day_name",
    "event_fields",
    "has_value",
    "ip_block",
    "ipv4_to_int",
    "parse_event_time",
    "time_of_day",
    "time_of_day_lookup",
    "time_text_matches",
    "to_local_time",
]
