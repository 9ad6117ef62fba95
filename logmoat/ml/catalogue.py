"""A catalogue of the engineered features, for consumers of the exported tables."""

from pyspark.sql import DataFrame, SparkSession

# Feature name -> (type, description, rationale).
_REQUEST_FEATURES = {
    "url_length": ("int", "Code points in the decoded URL", "Payloads need room"),
    "query_length": (
        "int",
        "Code points in the query",
        "Most payloads travel in parameters",
    ),
    "num_params": ("int", "Parts of the query", "Fuzzers try many parameters at once"),
    "special_chars": (
        "int",
        "Quotes, brackets and operators",
        "Injections break out of syntax",
    ),
    "digit_count": ("int", "ASCII digits", "Encoded payloads are rich in digits"),
    "upper_count": ("int", "ASCII capitals", "Mixed case is used to dodge filters"),
    "special_ratio": (
        "float",
        "special_chars per code point",
        "Compares short and long URLs",
    ),
    "digit_ratio": (
        "float",
        "digit_count per code point",
        "Compares short and long URLs",
    ),
    "upper_ratio": (
        "float",
        "upper_count per code point",
        "Compares short and long URLs",
    ),
    "url_entropy": (
        "float",
        "Shannon entropy in bits",
        "Generated text is more varied than words",
    ),
    "encoding_depth": (
        "int",
        "Decoding passes with an effect",
        "Browsers encode only once",
    ),
    "has_sql_kw": ("binary", "Holds an SQL keyword", "Points to SQL injection"),
    "has_script_tag": (
        "binary",
        "Holds script markup",
        "Points to cross-site scripting",
    ),
    "has_traversal": (
        "binary",
        "Holds a parent step or system file",
        "Points to path traversal",
    ),
    "has_cmd_kw": (
        "binary",
        "Holds a chained shell command",
        "Points to command injection",
    ),
    "method_is_post": ("binary", "Method is POST", "Logins and forms are posted"),
    "is_rare_method": (
        "binary",
        "Method is not GET, POST or HEAD",
        "Scanners try every method",
    ),
    "is_4xx": ("binary", "Status from 400 to 499", "Probes are mostly refused"),
    "is_404": ("binary", "Status 404", "Guessed paths mostly do not exist"),
    "is_5xx": (
        "binary",
        "Status from 500",
        "A payload may have reached the application",
    ),
    "ua_class": (
        "category",
        "browser, bot, tool or empty",
        "Many tools announce themselves",
    ),
}
_WINDOW_FEATURES = {
    "inter_request_gap": (
        "float",
        "Seconds since the client's last request",
        "Scripts are quick",
    ),
    "win_req_count": (
        "int",
        "The client's requests in five minutes",
        "Shows floods and bursts",
    ),
    "win_ratio_404": ("float", "Their share with status 404", "Shows path guessing"),
    "win_ratio_4xx": (
        "float",
        "Their share with status 400 to 499",
        "Shows repeated refusals",
    ),
    "win_gap_mean": ("float", "Mean of their gaps", "Shows a sustained pace"),
    "win_gap_std": (
        "float",
        "Standard deviation of their gaps",
        "Scripts keep an even pace",
    ),
    "win_unique_paths": (
        "int",
        "Distinct paths in the five-minute period",
        "Crawls are wide",
    ),
    "win_path_scan_ratio": (
        "float",
        "win_unique_paths per request",
        "Scanners rarely come back",
    ),
}


def feature_catalogue(spark: SparkSession) -> DataFrame:
    """Return one row for each request-level or window-level feature."""
    rows = [(name, "request", *entry) for name, entry in _REQUEST_FEATURES.items()]
    rows += [(name, "window", *entry) for name, entry in _WINDOW_FEATURES.items()]
    schema = (
        "name string, level string, type string, description string, rationale string"
    )
    return spark.createDataFrame(rows, schema)
