"""Reader and parser for capture files of raw, multi-line HTTP requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmoat.functions import urls
from logmoat.functions.text import null_if_empty, trim_whitespace
from logmoat.primitives.ordering import with_preceding_aggregates
from logmoat.sources.records import FIELD_DEFAULTS
from logmoat.sources.text_files import Paths, read_numbered_lines

# A request starts on a line that begins with one of these methods.
_METHOD = "(?:GET|POST|PUT|DELETE|HEAD|OPTIONS)"
_REQUEST_START = rf"\n(?={_METHOD}\s)"
_REQUEST_LINE = r"\A(\S+)[^\S\n]+(\S+)"
_BODY = r"(?s)\n\r?\n(.*)"
_USER_AGENT_HEADER = r"(?i)\nuser-agent:([^\n]*)"


def read_capture_files(spark: SparkSession, paths: Paths, label: str) -> DataFrame:
    """Read capture files that all have the same training label.

    A corpus is often a single large file, so it is read in splits and its lines are reassembled
    into one capture per request.
    """
    line_no = F.col("line_no")
    start_line_no = F.when(
        (line_no == 1) | F.col("line").rlike(rf"\A{_METHOD}(?:\s|\z)"), line_no
    )
    lines_df = with_preceding_aggregates(
        read_numbered_lines(spark, paths),
        ["log_file"],
        ["line_no"],
        maxima={"start": start_line_no},
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        lines_df.groupBy(
            "log_file", F.coalesce(start_line_no, "start").alias("first_line")
        )
        .agg(F.array_join(sorted_lines, "\n").alias("content"))
        .select(
            F.xxhash64("log_file", "first_line").alias("capture_id"),
            F.lit(label).alias("label"),
            "content",
        )
    )


def parse_captures(captures_df: DataFrame) -> DataFrame:
    """Return one labelled row per request. POST bodies are appended to the query string."""
    chunks = F.transform(
        F.split("content", _REQUEST_START), lambda chunk: trim_whitespace(chunk)
    )
    requests = F.filter(chunks, lambda chunk: chunk.rlike(_REQUEST_LINE))
    text = F.col("text")

    def extract(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(text, pattern, group)

    post_body = F.when(F.col("method") == "POST", trim_whitespace(extract(_BODY)))
    query = F.concat_ws(
        "&", null_if_empty(urls.url_query(F.col("target"))), null_if_empty(post_body)
    )
    user_agent = F.when(
        text.rlike(_USER_AGENT_HEADER), trim_whitespace(extract(_USER_AGENT_HEADER))
    )
    return (
        captures_df.select(
            "capture_id", "label", F.posexplode(requests).alias("index", "text")
        )
        .withColumn("method", F.upper(extract(_REQUEST_LINE)))
        .withColumn("target", extract(_REQUEST_LINE, 2))
        .withColumn("query", query)
        .withColumn(
            "url",
            F.concat_ws("?", urls.url_path(F.col("target")), null_if_empty("query")),
        )
        .select(
            "capture_id",
            (F.col("index") + 1).alias("request_no"),
            "method",
            "url",
            "query",
            urls.decode_url(F.col("url"), passes=1).alias("decoded_url"),
            user_agent.otherwise(FIELD_DEFAULTS["ua"]).alias("ua"),
            "label",
        )
    )
