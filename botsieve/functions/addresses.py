"""IPv4 address validation and conversion between strings and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(ip: Column | str) -> Column:
    """Check whether a string is a dotted-decimal IPv4 address with no padding or leading zeros."""
    return F.rlike(ip, F.lit(_IPV4))


def leading_octets(ip: Column | str, count: int) -> Column:
    """Return the first ``count`` octets of an address, e.g. ``10.1`` for ``count=2``."""
    return F.substring_index(ip, ".", count)


def ipv4_number(ip: Column | str) -> Column:
    """Convert an address to an integer below 2**32, or null if it is not valid IPv4."""
    octets = F.split(ip, r"\.")
    parts = [
        F.shiftleft(octets[i].cast("long"), shift)
        for i, shift in enumerate(_OCTET_SHIFTS)
    ]
    return F.when(is_ipv4(ip), sum(parts))


def ipv4_text(ip_int: Column | str) -> Column:
    """Convert an integer address to dotted-decimal notation."""
    return F.concat_ws(
        ".", *(F.shiftright(ip_int, shift) % 256 for shift in _OCTET_SHIFTS)
    )
