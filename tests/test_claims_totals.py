"""Totals kept by difference equal those summed over the whole ledger; the small archives are made up for the test."""

import pytest

from ledgerlens.operators.balances import claims_by_insurer_quarter
from ledgerlens.plans.claims_totals import current_ledger, update_claims_totals, update_totals
from ledgerlens.plans.redelivery import reload_redelivered_archives
from ledgerlens.plans.ingest import load_ledger
from ledgerlens.streaming.versions import committed_epochs
from tests.test_ingest import CLAIM, HEADER, deliveries, empty_ledger, zip_bytes


def rows(frame):
    return sorted((tuple(r) for r in frame.select("reg_ans", "year", "quarter", "claims", "lines").collect()), key=str)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_totals_after_loads_and_reloads(spark, data_dir, tmp_path, size):
    folder, state = f"{data_dir}/{size}", str(tmp_path / "state")
    totals = rows(update_claims_totals(spark, folder, state))
    after = current_ledger(spark.read.parquet(f"{folder}/ledger_lines.parquet"), state)
    assert rows(claims_by_insurer_quarter(after)) == totals
    # The same ledger as after a reload and a load, one after the other.
    both = reload_redelivered_archives(spark, folder).unionByName(load_ledger(spark, folder), allowMissingColumns=True)
    assert rows(claims_by_insurer_quarter(both)) == totals
    updates = committed_epochs(spark, f"{state}/totals")
    assert rows(update_claims_totals(spark, folder, state)) == totals
    assert committed_epochs(spark, f"{state}/totals") == updates


def test_rows_come_and_go(spark, tmp_path):
    def archive(*lines):
        return zip_bytes({"x.csv": "\n".join([HEADER, *lines]).encode()})

    line = ("2024-{}-01;{};41;" + CLAIM + ";{};0").format
    state, rejects = str(tmp_path / "state"), str(tmp_path / "rejects")
    stored = spark.createDataFrame([
        ("2024-01-01", "1", "41", CLAIM, "5,5", "0", "a.zip/x.csv", 1), ("2024-01-01", "1", "41", CLAIM, "5,5", "0", "a.zip/x.csv", 1),
        ("2024-01-01", "1", "41", CLAIM, "1", "0", "b.zip/x.csv", 1), ("2024-04-01", "2", "41", CLAIM, "1", "0", "a.zip/x.csv", 2),
    ], empty_ledger(spark).schema)
    first = deliveries(spark, {"n/c.zip": archive(line("01", " 3", 7)), "n/broken.zip": b""})
    assert rows(update_totals(first, stored, state, rejects)) == [("1", 2024, 1, 12.0, 3), ("2", 2024, 2, 1.0, 1), ("3", 2024, 1, 7.0, 1)]
    # Rows leave with all their copies, and with them an insurer.  Of two deliveries of c.zip the largest path counts.
    second = deliveries(spark, {"m/a.zip": archive(line("01", "1", 2)), "m/c.zip": archive(line("01", "3", "NA"))})
    assert rows(update_totals(first.union(second), stored, state, rejects)) == [("1", 2024, 1, 3.0, 2), ("3", 2024, 1, 7.0, 1)]
    # A later delivery leaves a total without an amount.
    expected = [("1", 2024, 1, 3.0, 2), ("3", 2024, 1, None, 1)]
    later = second.selectExpr("path", "modification_time + interval 1 day AS modification_time", "length", "content")
    assert rows(update_totals(first.union(later), stored, state, rejects)) == expected
    assert rows(claims_by_insurer_quarter(current_ledger(stored, state))) == expected
