"""Feature matrices. Each has ``request_id``, numeric features and the binary target ``y``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from logmoat.operators.labelling import is_attack
from logmoat.operators.request_features import FLAG_FEATURES, with_request_features

MODEL_FEATURES = (
    "url_length",
    "query_length",
    "num_params",
    "special_chars",
    "special_ratio",
    "digit_ratio",
    "upper_ratio",
    "url_entropy",
    "has_sql_kw",
    "has_script_tag",
    "has_traversal",
    "has_cmd_kw",
    "method_is_post",
    "is_rare_method",
    "is_404",
)
# URL features used to compare class-balancing strategies.
CONTINUOUS_FEATURES = (
    "url_length",
    "query_length",
    "special_chars",
    "special_ratio",
    "url_entropy",
    "digit_ratio",
)

_NON_CONTINUOUS_COLUMNS = (
    "request_id",
    "line_id",
    "y",
    "status",
    "encoding_depth",
    *FLAG_FEATURES,
)


def continuous_features(df: DataFrame) -> list[str]:
    """List the numeric columns that can be interpolated, excluding flags, codes, ids and ``y``."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in _NON_CONTINUOUS_COLUMNS]


def feature_values(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the named features cast to double, with 0 for missing columns, nulls and NaNs."""
    existing_columns = set(df.columns)

    def build_sql(name: str) -> str:
        return (
            f"nanvl(coalesce(double(`{name}`), 0D), 0D)"
            if name in existing_columns
            else "0D"
        )

    return [F.expr(f"{build_sql(name)} AS `{name}`") for name in features]


def build_feature_matrix(
    labelled_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build the feature matrix from labelled requests, computing features if any are missing."""
    if not set(features) <= set(labelled_df.columns):
        labelled_df = with_request_features(labelled_df)
    target = is_attack().cast("int").alias("y")
    return labelled_df.select(
        "request_id", *feature_values(labelled_df, features), target
    )


def captures_to_requests(captures_df: DataFrame) -> DataFrame:
    """Add an id and features to parsed captures. They have no response, so status is set to 200."""
    requests_df = captures_df.withColumns(
        {"request_id": F.xxhash64("capture_id", "request_no"), "status": F.lit(200)}
    )
    return with_request_features(requests_df)


def class_sizes(matrix: DataFrame) -> dict[int, int]:
    """Return the row count of each class present in the matrix."""
    return dict(sorted(matrix.groupBy("y").count().collect()))
