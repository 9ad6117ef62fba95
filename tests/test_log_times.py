"""Test that positional parsing of access log timestamps matches the general parser."""

import re
from itertools import product

from pyspark.sql import functions as F

from logmoat.functions import times
from logmoat.sources.access_log import parse_access_lines
from logmoat.sources.tables import read_table
from tests.builders import make_access_line, log_lines


def test_positional_timestamp_parser_matches_general_parser(spark):
    days = ["00", "1", "01", "09", "28", "29", "30", "31", "32"]
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec mar Foo".split()
    years = ["1500", "1900", "1969", "2024", "2999"]
    times_of_day = [
        "00:00:00",
        "08:09:07",
        "23:59:59",
        "24:00:00",
        "12:60:00",
        "12:00:60",
    ]
    offsets = ["+0000", "-0000", "+0545", "-0030", "-1759", "+1800", "+1900"]
    samples = [
        "{}/{}/{}:{} {}".format(*parts)
        for parts in product(days, months, years, times_of_day, offsets)
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*samples, "", "-", None]], "text string"
    )
    parsers = times.mostly_regular_log_time, times.access_log_time
    epoch_micros = [
        F.unix_micros(parse(F.col("text"))).alias(parse.__name__) for parse in parsers
    ]
    actual, expected = zip(*df.select(*epoch_micros).collect())
    assert actual == expected


def test_line_parser_uses_positional_timestamps_within_jit_method_size_limit(
    spark, tables, capsys
):
    lines = read_table(
        spark, tables(log_lines=log_lines(site=[make_access_line()])), "log_lines"
    )
    parse_access_lines(lines).explain("codegen")
    code = capsys.readouterr().out
    assert "make_date" in code
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8_000
