"""Request labelling based on attack signatures and bursts of login attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmoat.functions.logic import all_matching_cases, any_of, first_matching_case
from logmoat.functions.times import MINUTE, time_bucket_index
from logmoat.primitives.columns import compute_once, filter_without_pushdown
from logmoat.primitives.lookup import join_lookup
from logmoat.primitives.trailing import TrailingWindow
from logmoat.rules.web import Signature, load_signatures
from logmoat.scratch import materialize

BENIGN = "benign"
BRUTE_FORCE = "brute_force"
BRUTE_FORCE_RULE = "BEH-AUTH-BF"
BRUTE_FORCE_NAME = "Burst of login attempts"
BRUTE_FORCE_POSTS = 5
# A POST whose path contains one of these words is a login attempt.
AUTH_PATH_WORDS = ("login", "signin", "auth", "session")


def is_attack() -> Column:
    """Return whether a labelled row is an attack."""
    return F.col("label") != BENIGN


def is_auth_post() -> Column:
    """Return whether a cleaned request is a login attempt."""
    is_auth_path = any_of(F.col("path").contains(word) for word in AUTH_PATH_WORDS)
    return (F.col("method") == "POST") & is_auth_path


def select_timestamped_auth_posts(requests: DataFrame) -> DataFrame:
    """Select login attempts with a timestamp. The method filter is pushed down to the scan."""
    posts = requests.filter((F.col("method") == "POST") & F.col("ts").isNotNull())
    return filter_without_pushdown(posts, is_auth_post())


def known_labels(signatures: Sequence[Signature] | None = None) -> list[str]:
    """Return the sorted labels that :func:`label_requests` can assign with these signatures."""
    signatures = load_signatures() if signatures is None else signatures
    return sorted({BENIGN, BRUTE_FORCE, *(signature.label for signature in signatures)})


def apply_signatures(
    requests: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Add ``rule_ids`` of all matching signatures, and the first match's ``label`` and severity.

    Signatures are given in order of precedence. Matching is stateless, so this works on streams.
    """
    signatures = load_signatures() if signatures is None else signatures
    with_hits = compute_once(
        requests, "_hits", F.array(*[rule.condition() for rule in signatures])
    )
    hits = [(F.get("_hits", index), rule) for index, rule in enumerate(signatures)]
    label_columns = {
        "label": first_matching_case([(hit, rule.label) for hit, rule in hits], BENIGN),
        "signature_severity": first_matching_case(
            [(hit, rule.severity) for hit, rule in hits], 0
        ),
        "rule_ids": all_matching_cases((hit, rule.rule_id) for hit, rule in hits),
    }
    return with_hits.withColumns(label_columns).drop("_hits")


def label_requests(
    requests: DataFrame,
    signatures: Sequence[Signature] | None = None,
    scope: Sequence[str] = (),
    min_posts: int = BRUTE_FORCE_POSTS,
    window_seconds: int = MINUTE,
    history: DataFrame | None = None,
) -> DataFrame:
    """Label cleaned requests by signature, then relabel login bursts as brute force.

    A burst is at least ``min_posts`` login attempts from one client in a tumbling window of
    ``window_seconds``, grouped by the ``scope`` columns. Attempts are counted in ``history`` if
    provided. Otherwise the POST requests are split off and materialized, as they are read twice.
    """
    keys = [*scope, "ip", "_period"]
    period = time_bucket_index("ts", window_seconds)
    is_post = F.col("method").eqNullSafe("POST")
    with_period = requests.withColumn("_period", period)
    join_input = (
        materialize(with_period.filter(is_post)) if history is None else with_period
    )
    bursts = (
        select_timestamped_auth_posts(
            join_input if history is None else history.withColumn("_period", period)
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("_posts"), F.lit(True).alias("_in_burst"))
        .filter(F.col("_posts") >= min_posts)
    )
    flagged = join_lookup(
        join_input, bursts, keys, candidates=is_auth_post(), row_count="_posts"
    )
    if history is None:
        flagged = with_period.filter(~is_post).unionByName(
            flagged, allowMissingColumns=True
        )
    labelled = relabel_brute_force(
        apply_signatures(flagged, signatures), F.col("_in_burst")
    )
    return labelled.drop("_period", "_in_burst")


def relabel_brute_force(labelled: DataFrame, in_burst: Column) -> DataFrame:
    """Relabel requests in a burst as brute force and append the burst rule to ``rule_ids``."""
    return labelled.withColumns(
        {
            "label": F.when(in_burst, BRUTE_FORCE).otherwise(F.col("label")),
            "rule_ids": F.concat(
                "rule_ids", all_matching_cases([(in_burst, BRUTE_FORCE_RULE)])
            ),
        }
    )


def detect_sliding_login_bursts(
    requests: DataFrame,
    min_posts: int = BRUTE_FORCE_POSTS,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Return login attempts whose client has at least ``min_posts`` in the trailing window.

    Adds ``posts_in_window`` and ``caught_by_minute``, which indicates whether the tumbling window
    count used by :func:`label_requests` also flags the request.
    """
    posts = select_timestamped_auth_posts(requests)
    window = TrailingWindow(["ip"], window_seconds)
    counts_by_ts = window.with_context(
        posts.groupBy("ip", "ts").agg(F.count("*").alias("posts"))
    )
    period_total = F.sum(F.when(~F.col("is_context"), F.col("posts"))).over(
        window.whole_slot()
    )
    window_counts = counts_by_ts.withColumns(
        {
            "posts_in_window": window.total("posts"),
            "caught_by_minute": period_total >= min_posts,
        }
    )
    bursts = window.without_context(window_counts).filter(
        F.col("posts_in_window") >= min_posts
    )
    joined = join_lookup(posts, bursts, ["ip", "ts"], row_count="posts")
    return joined.filter(F.col("posts_in_window").isNotNull())
