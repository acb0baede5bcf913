import pytest

from ledgerlens.operators.components import registry_entity_groups
from ledgerlens.operators.forecast import backtest_each_quarter, forecast_quarter


def test_entity_groups_chain(spark):
    rows = [
        (1, "10", "A"), (2, " 10", "B"), (3, "30", "B"), (4, "40", None), (5, "50", None), (6, "60", "C"),
        (7, "70", "C"), (8, "80", None),
    ]
    registry = spark.createDataFrame(rows, "id long, registro_ans string, cnpj string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in registry_entity_groups(registry).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 1)}


def test_every_insurer_with_a_history_gets_a_forecast(spark):
    rows = [("a", 8000, 100.0), ("a", 8002, 300.0), ("a", 9999, 1e9), ("b", 7900, 5.0), (None, 8002, 7.0), ("c", 8003, 1.0)]
    history = spark.createDataFrame(rows, "reg_ans string, _qidx long, y double")
    got = {r["reg_ans"]: r for r in forecast_quarter(history, 8003).collect()}
    assert set(got) == {"a", "b", None}
    assert got["a"]["forecast"] == pytest.approx((100 * 0.9**3 + 300 * 0.9) / (0.9**3 + 0.9))
    assert (got["b"]["forecast"], got["a"]["last_claims"], got["a"]["history_quarters"]) == (5.0, 300.0, 2)
    assert (got["b"]["year"], got["b"]["quarter"]) == (2000, 4)


def test_forecast_beats_repeating_the_last_value(spark, data_dir):
    scores = backtest_each_quarter(spark.read.parquet(f"{data_dir}/sf0.1/ledger_lines.parquet")).collect()
    total = lambda name: sum(r["insurers"] * r[name] for r in scores)
    assert total("mae_model") < 0.9 * total("mae_last_value")


def test_claims_by_group_equals_brute_force(spark, data_dir):
    from ledgerlens.plans.ledger_views import claims_by_insurer_group
    from ledgerlens.plans.rankings import claims_by_insurer_quarter

    folder = f"{data_dir}/sf0.01"
    registry = spark.read.parquet(f"{folder}/insurers.parquet").collect()
    parent = {r["id"]: r["id"] for r in registry}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_ident = {}
    for r in registry:
        idents = [("k", r["registro_ans"].strip(" "))] + ([("c", r["cnpj"])] if r["cnpj"] is not None else [])
        for ident in idents:
            if ident in by_ident:
                a, b = find(by_ident[ident]), find(r["id"])
                parent[max(a, b)] = min(a, b)
            else:
                by_ident[ident] = r["id"]
    group_of_key = {}
    for r in registry:
        key = r["registro_ans"].strip(" ")
        group_of_key[key] = min(group_of_key.get(key, 10**18), find(r["id"]))
    expected = {}
    for r in claims_by_insurer_quarter(spark, folder).collect():
        if r["reg_ans"] not in group_of_key:
            continue
        k = (group_of_key[r["reg_ans"]], r["year"], r["quarter"])
        claims, keys, lines = expected.get(k, (None, set(), 0))
        if r["claims"] is not None:
            claims = r["claims"] if claims is None else claims + r["claims"]
        expected[k] = (claims, keys | {r["reg_ans"]}, lines + r["lines"])
    got = {(r["group_id"], r["year"], r["quarter"]): r for r in claims_by_insurer_group(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (claims, keys, lines) in expected.items():
        assert got[k]["insurers"] == len(keys) and got[k]["lines"] == lines
        assert (got[k]["claims"] is None) == (claims is None)
        if claims is not None:
            assert got[k]["claims"] == pytest.approx(claims)
