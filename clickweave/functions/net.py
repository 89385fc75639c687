"""IPv4 addresses as integers, for range joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# "\z" is the very end; "$" would also match before a line end.
DOTTED = rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"


def ipv4_to_long(ip) -> Column:
    """Dotted IPv4 (octets 0..255) as a BIGINT; NULL for anything else."""
    s = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(s, r"\.")
    value = (F.try_element_at(parts, F.lit(1)).try_cast("bigint") * 16777216
             + F.try_element_at(parts, F.lit(2)).try_cast("bigint") * 65536
             + F.try_element_at(parts, F.lit(3)).try_cast("bigint") * 256
             + F.try_element_at(parts, F.lit(4)).try_cast("bigint"))
    return F.when(s.rlike(DOTTED), value)
