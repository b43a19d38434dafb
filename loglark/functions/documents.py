"""Field access on raw JSON event documents.

A document is one JSON object held as text. All fields the pipeline needs
are pulled out with a single ``json_tuple`` per document: one parse,
JVM-side, inside whole-stage code generation. Being a generator, it also
stops the optimizer from copying the parse into pushed-down filters. Key
lookup is case-sensitive. A missing key and an explicit JSON ``null`` both
read as SQL NULL; other values read as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of an event document: the two feeds share the last four; the older
# feed carries `agent` instead of `ip_address`.
EVENT_FIELDS = ("agent", "ip_address", "datetime_iso8601", "user_event", "user_login")


# Zone-less event time: date, a space or 'T', time, optional fraction.
# "\z" is the very end of the text ("$" would also allow a final line break).
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def event_fields(doc: Column | str, prefix: str = "") -> Column:
    """Generator of the event keys of a JSON document, one string column per
    key of ``EVENT_FIELDS`` named ``prefix + key`` (NULL when absent)."""
    return F.json_tuple(doc, *EVENT_FIELDS).alias(*[prefix + name for name in EVENT_FIELDS])


def has_value(field: Column) -> Column:
    """True when a document field is present with a non-null value ('' counts)."""
    return field.isNotNull()


def time_text_matches(text: Column) -> Column:
    """True when text has the zone-less 'YYYY-MM-DD HH:MM:SS[.f]' shape."""
    return F.coalesce(text.rlike(_TIME_PATTERN), F.lit(False))


def parse_event_time(text: Column) -> Column:
    """Read event time text as TIMESTAMP_NTZ; NULL when it does not match.

    A 'T' separator is accepted, fractions past microseconds are cut (not
    rounded), and impossible dates such as Feb 30 give NULL.
    """
    # 'YYYY-MM-DD' + ' ' + 'HH:MM:SS.ffffff' is 26 characters: keeping at most
    # 15 characters after the separator truncates the fraction to microseconds.
    normalised = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 15))
    return F.when(time_text_matches(text), normalised.try_cast("timestamp_ntz"))
