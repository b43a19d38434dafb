"""IPv4 text to integer, as Catalyst expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated decimal parts; leading zeros are allowed, and after them
# each part has at most three digits (the 0-255 bound is checked numerically).
# "\z" is the very end of the text ("$" would also allow a final line break).
_IPV4_PATTERN = r"^0*[0-9]{1,3}\.0*[0-9]{1,3}\.0*[0-9]{1,3}\.0*[0-9]{1,3}\z"


def ipv4_to_int(ip: Column | str) -> Column:
    """Dotted IPv4 text to a BIGINT from 0 to 4294967295; NULL when invalid.

    Valid text is exactly four decimal parts each 0-255, with no spaces or
    signs. Empty text, IPv6, three or five parts and out-of-range parts give
    NULL.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(ip, r"\.")
    octets = [F.element_at(parts, i).cast("bigint") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(F.coalesce(ip.rlike(_IPV4_PATTERN), F.lit(False)) & in_range, value)


def ip_block(ip_int: Column | str, bits: int = 16) -> Column:
    """Coarse block of an address (``ip_int div 2**bits``); /16 by default."""
    ip_int = F.col(ip_int) if isinstance(ip_int, str) else ip_int
    return F.shiftright(ip_int, bits)
