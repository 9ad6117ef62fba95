"""Free-text search and filter presets over labelled requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import all_matching_cases, any_of
from logmoat.operators.labelling import BENIGN

SEARCHED_FIELDS = ("ip", "method", "raw_url", "decoded_url")
# Predefined filters, as SQL predicates.
PRESETS = {
    "attacks": f"label <> '{BENIGN}'",
    "critical": "severity = 'CRITICAL'",
    "high": "severity = 'HIGH'",
    "sqli": "label = 'sqli'",
    "xss": "label = 'xss'",
    "traversal": "label = 'path_traversal'",
    "errors": "status >= 400",
}
SCORED_PRESETS = ("critical", "high")


def search_requests(
    labelled: DataFrame, term: str = "", preset: str | None = None
) -> DataFrame:
    """Return requests containing ``term`` (case-insensitive), each with its matching ``presets``.

    If ``preset`` is given, only requests matching it are returned. The ``critical`` and ``high``
    presets are available only for scored requests.
    """
    unavailable = () if "severity" in labelled.columns else SCORED_PRESETS
    presets = {
        name: condition
        for name, condition in PRESETS.items()
        if name not in unavailable
    }
    if preset is not None:
        if preset not in presets:
            raise ValueError(
                f"Unknown preset {preset!r}; choose from {', '.join(presets)}"
            )
        labelled = labelled.filter(presets[preset])
    lower_term = F.lower(F.lit(term))
    matched = labelled.filter(
        any_of(F.lower(field).contains(lower_term) for field in SEARCHED_FIELDS)
    )
    matched_presets = all_matching_cases(
        (F.expr(condition), name) for name, condition in presets.items()
    )
    return matched.withColumn("presets", matched_presets)


def select_traffic(
    requests: DataFrame, labels: Sequence[str] = (), countries: Sequence[str] = ()
) -> DataFrame:
    """Filter geolocated requests by label and country. An empty sequence disables that filter."""
    for column, values in (("label", labels), ("geo_country", countries)):
        if values:
            requests = requests.filter(F.col(column).isin(list(values)))
    return requests
