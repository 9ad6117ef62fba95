"""Tests for optimisations that keep the upload parser's per-line cost low."""

import re

from logmoat.functions.text import ASCII_WHITESPACE, trim_column
from logmoat.sources.mixed_log import parse_mixed_lines
from logmoat.sources.tables import read_table
from logmoat.streaming import ingest
from tests.builders import make_access_line, log_lines
from tests.test_functions import generate_random_strings


def test_parser_codegen_stays_within_jit_method_size_limit(spark, tables, capsys):
    lines_df = read_table(
        spark, tables(log_lines=log_lines(site=[make_access_line()])), "log_lines"
    )
    parse_mixed_lines(lines_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


def test_trim_column_matches_python_strip(spark):
    samples = generate_random_strings([*ASCII_WHITESPACE, *"a!é🙂\x00\xa0"], 500, 4)
    df = spark.createDataFrame([(sample,) for sample in samples], "line string")
    expected = [sample.strip(ASCII_WHITESPACE) for sample in samples]
    assert [row[0] for row in df.select(trim_column("line")).collect()] == expected


def test_streaming_codegen_stays_within_jit_method_size_limit(
    spark, tables, capsys, monkeypatch
):
    monkeypatch.setattr(ingest, "start_updates", lambda df, *_: df.explain("codegen"))
    lines_df = read_table(
        spark, tables(log_lines=log_lines(site=[make_access_line()])), "log_lines"
    )
    ingest.watch_access_log(lines_df, store=None)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000
