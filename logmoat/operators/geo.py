"""Country-level geolocation of client IP addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.addresses import in_networks, ipv4_to_long
from logmoat.functions.logic import first_matching_case
from logmoat.functions.text import null_if_empty, or_default
from logmoat.primitives.lookup import join_lookup

# (country, code) pairs for addresses that are not resolved by the range table.
INTERNAL_LOCATION = ("Internal / Private", "INT")
TEST_NETWORK_LOCATIONS = {
    "198.51.100.": ("Attacker Lab / External", "ATT"),
    "203.0.113.": ("United States", "USA"),
    "192.0.2.": ("BruteForce Source / External", "BFR"),
}
IPV6_LOCATION = ("IPv6 Global", "IP6")
UNKNOWN_LOCATION = ("Unknown Origin", "UNK")
UNNAMED_RANGE_LOCATION = ("Unknown", "UNK")

_BUCKET_BITS = 14
_MAX_IPV4_ADDRESS = 2**32 - 1


def with_country(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``geo_country`` and ``geo_iso`` for ``ip``.

    If several ranges contain an address, the narrowest is used, with ties broken by the lowest
    ``range_id``. The range join is implemented as an equi-join on the address's leading bits with
    one lookup row per key, so there is no fan-out.
    """
    ip, ip_number = F.col("ip"), F.col("_number")
    bucketed = df.withColumn("_number", ipv4_to_long(ip)).withColumn(
        "_cell", F.shiftright(ip_number, _BUCKET_BITS)
    )
    matching_ranges = F.filter(
        "_ranges", lambda ip_range: ip_number.between(ip_range["low"], ip_range["high"])
    )
    fallback_location = first_matching_case(
        [
            *[
                (ip.startswith(prefix), _place(*location))
                for prefix, location in TEST_NETWORK_LOCATIONS.items()
            ],
            (ip.contains(":"), _place(*IPV6_LOCATION)),
        ],
        _place(*UNKNOWN_LOCATION),
    )
    location = F.coalesce(
        F.when(in_networks(ip), _place(*INTERNAL_LOCATION)),
        F.get(matching_ranges, 0)["place"],
        fallback_location,
    )
    geolocated = join_lookup(bucketed, _bucket_ranges(ranges), ["_cell"]).withColumn(
        "_place", location
    )
    return geolocated.select(*df.columns, "_place.*")


def _place(country: Column | str, iso_code: Column | str) -> Column:
    return F.struct(
        F.lit(country).alias("geo_country"), F.lit(iso_code).alias("geo_iso")
    )


def _bucket_ranges(ranges: DataFrame) -> DataFrame:
    """Split IP ranges at bucket boundaries and collect each bucket's segments in priority order.

    Segments with identical bounds are deduplicated, keeping the highest-priority range.
    """
    low = F.greatest("ip_from", F.lit(0))
    high = F.least("ip_to", F.lit(_MAX_IPV4_ADDRESS))
    buckets = F.sequence(
        F.shiftright(low, _BUCKET_BITS), F.shiftright(high, _BUCKET_BITS)
    )
    bucket_start = F.shiftleft("_cell", _BUCKET_BITS)
    default_country, default_iso_code = UNNAMED_RANGE_LOCATION
    location = _place(
        or_default(null_if_empty("country"), default_country),
        or_default(null_if_empty("iso_code"), default_iso_code),
    )
    width = F.col("ip_to").cast("double") - F.col("ip_from")
    return (
        ranges.filter(low <= high)
        .withColumn("_cell", F.explode(buckets))
        .groupBy(
            "_cell",
            F.greatest(low, bucket_start).alias("low"),
            F.least(high, bucket_start + (2**_BUCKET_BITS - 1)).alias("high"),
        )
        .agg(
            F.min(
                F.struct(width.alias("width"), "range_id", location.alias("place"))
            ).alias("best")
        )
        .groupBy("_cell")
        .agg(
            F.sort_array(F.collect_list(F.struct("best.*", "low", "high"))).alias(
                "_ranges"
            )
        )
    )
