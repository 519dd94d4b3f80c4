"""Archive reassembly and the batch counters' side outputs."""

import json

import pytest

from epiflow.plans import logs
from epiflow.session import run_dir
from epiflow.sources import archive as A
from epiflow.sources.tables import read_table
from tests.sequential_csv import read_archive_sequentially


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", [1 << 20, 7, 1])
def test_archive_matches_sequential_reader(spark, sf001, odd_dir, which, chunk):
    lines = read_table(spark, sf001 if which == "sf0.01" else odd_dir, "archive_lines")
    got = sorted((r.file, r.first_line, list(r.fields)) for r in A.parse_archive(lines, chunk).collect())
    want = sorted(read_archive_sequentially([tuple(r) for r in lines.collect()]))
    assert got == want


def test_archive_small_cases(spark):
    # Invented archive lines covering quoting corner cases.
    rows = [("a.csv", 1, 'vaccination,2024-01-01T00:00:00,Paris,low,"said ""hi"", left"'),
            ("a.csv", 2, 'vaccination,2024-01-01T00:00:00,Paris,low,"first line'),
            ("a.csv", 3, 'second line"'),
            ("a.csv", 4, 'x,2024-01-01 00:00:00,,"",5" tall'),
            ("a.csv", 5, 'torn,"open'),
            ("b.csv", 1, 'y,2024-02-30 00:00:00,Rome,high,ok'),
            ("b.csv", 2, '"unterminated')]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    parsed = {(r.file, r.first_line): list(r.fields) for r in A.parse_archive(lines, 2).collect()}
    assert parsed[("a.csv", 1)][4] == 'said "hi", left'
    assert parsed[("a.csv", 2)][4] == "first line\nsecond line"
    assert parsed[("a.csv", 4)] == ["x", "2024-01-01 00:00:00", None, "", '5" tall']
    assert parsed[("a.csv", 5)] == ["torn", "open"]
    assert parsed[("b.csv", 2)] == ["unterminated"]
    events = {(r.file, r.first_line): r for r in A.archive_events(A.parse_archive(lines)).collect()}
    assert events[("b.csv", 1)].ts is None
    rejects = {(r.file, r.first_line) for r in A.archive_rejects(A.parse_archive(lines)).collect()}
    assert rejects == {("a.csv", 5), ("b.csv", 2)}


def test_parse_archive_job_writes_tables(spark, sf001):
    out = run_dir(spark, "test_archive")
    events = logs.parse_archive_lines(spark, sf001, output=out)
    rejects = spark.read.parquet(f"{out}/rejects.parquet")
    records = spark.read.parquet(f"{out}/records.parquet")
    assert events.count() + rejects.count() == records.count()
    assert events.columns == ["file", "first_line", "event_type", "ts_text", "ts", "location",
                              "severity", "details"]


def test_counter_writes_part_files_and_skips(spark, odd_dir):
    out = run_dir(spark, "test_counter")
    counts = logs.event_type_counter(spark, odd_dir, output=out)
    text = spark.read.text(f"{out}/part-files")
    assert text.count() == counts.count()
    summary = json.loads(spark.read.text(f"{out}/summary.json").first()[0])
    short = read_table(spark, odd_dir, "event_log_lines").selectExpr(
        "size(split(regexp_replace(line, '^\\\\s+|\\\\s+$', ''), ',', -1)) < 2 AS s").where("s").count()
    assert summary["skipped_short_lines"] == short
    sample = text.first()[0]
    assert sample.count("\t") >= 1 and sample.rsplit("\t", 1)[1].lstrip("-").isdigit()
