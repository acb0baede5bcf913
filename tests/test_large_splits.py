"""Ledger jobs whose tasks hold a share of the rows, not a whole input split."""

import re

import pytest

from ledgerlens.operators.ledger import dedupe_reloaded
from ledgerlens.operators.quality import latest_statements, ledger_file_quality, loaded_archives
from ledgerlens.plans import ledger_views

LEDGER = (
    "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
    "vl_saldo_final string, source_file string, row_no long"
)


@pytest.fixture
def lines(spark):
    # Statement lines made up for the test: one quarter, in a single split.
    rows = [("2024-10-01", "1", "41", "X", "1,00", "2,00", "a.zip/4T2024.csv", i) for i in range(200)]
    return spark.createDataFrame(rows, LEDGER).coalesce(1)


@pytest.mark.parametrize("write", [ledger_views.write_partitioned_ledger, ledger_views.write_ranking_ledger])
def test_one_split_of_one_quarter_is_written_by_many_tasks(spark, lines, tmp_path, write):
    lines.write.parquet(str(tmp_path / "ledger_lines.parquet"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        written = write(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.set(key, before)
    assert sorted(r["row_no"] for r in written.collect()) == list(range(200))
    assert len(written.inputFiles()) > 1


def shuffled_before_grouping(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffle = re.search(r"Exchange hashpartitioning\(source_file#\d+, row_no#\d+L, \d+\)[^\n]*\n([^\n]*)", plan)
    return shuffle is not None and "Aggregate" not in shuffle[1] and "Sort" not in shuffle[1]


@pytest.mark.parametrize("job", [dedupe_reloaded, latest_statements, loaded_archives])
def test_records_are_shuffled_before_they_are_grouped(lines, job):
    assert shuffled_before_grouping(job(lines))


def test_file_quality_shuffles_records_before_it_groups_them(spark, lines):
    registry = spark.createDataFrame([(1, "1")], "id long, registro_ans string")
    assert shuffled_before_grouping(ledger_file_quality(lines, registry))
