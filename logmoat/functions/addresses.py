"""IP address parsing and predicates. Invalid input returns null or false and never raises."""

import ipaddress
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.text import or_default

# Private and loopback networks.
INTERNAL_NETWORKS = (
    "10.0.0.0/8",
    "172.16.0.0/12",
    "192.168.0.0/16",
    "127.0.0.0/8",
    "::1/128",
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV4 = rf"\A{_DOTTED_QUAD}\z"
_HEXTET = "[0-9a-f]{1,4}"
_HEXTETS = f"{_HEXTET}(?::{_HEXTET}){{0,6}}"
_FULL_IPV6 = f"{_HEXTET}(?::{_HEXTET}){{7}}"
_COMPRESSED_IPV6 = f"(?!(?::*+[0-9a-f]++){{8}})(?:{_HEXTETS})?::(?:{_HEXTETS})?"
_IPV6 = rf"\A(?:{_FULL_IPV6}|{_COMPRESSED_IPV6})(?:%[^%/]+)?\z"


def ipv4_to_long(ip: Column) -> Column:
    """Convert a strict dotted-quad IPv4 address to its 32-bit value, or null if invalid."""
    ip_long = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(ip, ".", position), ".", -1)
        ip_long = ip_long * 256 + octet.try_cast("bigint")
    return F.when(ip.rlike(_IPV4), ip_long)


def ipv6_to_hex(ip: Column) -> Column:
    """Normalise an IPv6 address in any notation to 32 hex digits, or null if invalid."""
    # An IPv4 suffix fills the last two hextets. Replace it with zeros, then overlay its hex value.
    hextets = F.regexp_replace(F.lower(ip), rf":{_DOTTED_QUAD}(?=%|\z)", ":0:0")
    ipv4_suffix = ipv4_to_long(
        F.substring_index(F.substring_index(ip, "%", 1), ":", -1)
    )
    ipv4_hex = or_default(F.lower(F.lpad(F.hex(ipv4_suffix), 8, "0")), "")

    def expand_hextets(side: int) -> Column:
        segment = F.substring_index(F.substring_index(hextets, "%", 1), "::", side)
        padded = F.concat(F.lit("000"), F.replace(segment, F.lit(":"), F.lit(":000")))
        return F.regexp_replace(padded, r"0*(\w{4})(?::|\z)|\A000\z", "$1")

    head, tail = expand_hextets(1), expand_hextets(-1)
    expanded = F.concat(F.rpad(head, 32 - F.length(tail), "0"), tail)
    return F.when(
        ip.contains(":") & hextets.rlike(_IPV6), F.overlay(expanded, ipv4_hex, 25)
    )


def is_address(ip: Column) -> Column:
    """Check whether the string is a valid IPv4 or IPv6 address without a zone ID."""
    return ip.rlike(_IPV4) | (~ip.contains("%") & ipv6_to_hex(ip).isNotNull())


def in_networks(ip: Column, networks: Iterable[str] = INTERNAL_NETWORKS) -> Column:
    """Check whether the address is in any of the CIDR networks (internal networks by default).

    A CIDR block defines a range of values for each byte, so it can be matched with a regex.
    """
    patterns = {4: ["(?!)"], 6: ["(?!)"]}
    for network in map(ipaddress.ip_network, networks):
        ranges = zip(network[0].packed, network[-1].packed)
        if network.version == 4:
            patterns[4].append(
                r"\.".join(_byte_pattern(*bounds, "d", _OCTET) for bounds in ranges)
            )
        else:
            patterns[6].append(
                "".join(_byte_pattern(*bounds, "02x", "..") for bounds in ranges)
            )
    in_ipv4 = ip.rlike(rf"\A(?:{'|'.join(patterns[4])})\z")
    in_ipv6 = ipv6_to_hex(ip).rlike(rf"\A(?:{'|'.join(patterns[6])})")
    return or_default(in_ipv4 | in_ipv6, False)


def _byte_pattern(low: int, high: int, format_spec: str, wildcard_pattern: str) -> str:
    if (low, high) == (0, 255):
        return wildcard_pattern
    return (
        f"(?:{'|'.join(format(value, format_spec) for value in range(low, high + 1))})"
    )
