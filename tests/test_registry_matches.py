"""Roll-up breaks, name matches and peer groups compared with plain-Python versions."""

import itertools
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.operators.ledger import parse_ledger_values
from ledgerlens.operators.name_matches import candidate_pairs, match_names
from ledgerlens.operators.peer_groups import account_profiles, peer_groups
from ledgerlens.plans.ledger_views import account_rollup_breaks, insurer_peer_groups, match_insurers_by_name, registry_entity_groups


def words_of(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return frozenset(re.findall(r"[^\W_]+", plain))


def all_pairs(names, threshold):
    sets = [(i, words_of(name)) for i, name in names if name]
    for (i, a), (j, b) in itertools.combinations(sorted(sets), 2):
        if a and b and len(a & b) / len(a | b) >= threshold:
            yield i, j, len(a & b) / len(a | b)


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_name_matches(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    names = [(r["id"], r["razao_social"]) for r in spark.read.parquet(f"{folder}/insurers.parquet").collect()]
    group = {r["id"]: r["group_id"] for r in registry_entity_groups(spark, folder).collect()}
    got = sorted(tuple(r) for r in match_insurers_by_name(spark, folder).collect())
    assert got == [(i, j, s, group[i] == group[j]) for i, j, s in all_pairs(names, 0.8)]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.75, 1.0])
def test_name_matches_at_other_thresholds(spark, threshold):
    rng = np.random.default_rng(int(threshold * 100))
    names = [(i, " ".join(rng.choice([*"abcdef", "É", "S.A.", "S/A", "--"], rng.integers(0, 7)))) for i in range(120)] + [(900, None)]
    got = match_names(spark.createDataFrame(names, "id long, razao_social string"), threshold).collect()
    assert sorted(tuple(r) for r in got) == list(all_pairs(names, threshold))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_rollup_breaks(spark, data_dir, size):
    folder, closing = f"{data_dir}/{size}", defaultdict(lambda: defaultdict(list))
    rows = {(r["source_file"], r["row_no"]): r for r in parse_ledger_values(spark.read.parquet(f"{folder}/ledger_lines.parquet")).collect()}
    for r in rows.values():
        if r["data"] and r["reg_ans"] is not None and r["cd_conta_contabil"]:
            place = r["reg_ans"], r["data"].year, (r["data"].month + 2) // 3
            closing[place][r["cd_conta_contabil"]].append(r["vl_saldo_final"])
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    expected = []
    for place, accounts in closing.items():
        children = defaultdict(list)
        for code in accounts:
            parents = [p for p in accounts if code.startswith(p) and p != code]
            if parents:
                children[max(parents, key=len)].append(total(accounts[code]))
        for parent, found in children.items():
            own, below = total(accounts[parent]), total(found)
            if own is not None and below is not None and own != below:
                expected.append((*place, parent, own, len(found), below, own - below))
    assert sorted(tuple(r) for r in account_rollup_breaks(spark, folder).collect()) == sorted(expected) and expected


def cost(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in np.unique(groups))


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_peer_groups(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    profiles = {r["reg_ans"]: r["profile"] for r in account_profiles(spark.read.parquet(f"{folder}/ledger_lines.parquet")).collect()}
    got = insurer_peer_groups(spark, folder).collect()
    assert {r["reg_ans"] for r in got} == set(profiles) and len(got) == len(profiles)
    points, groups = np.array([profiles[r["reg_ans"]] for r in got]), np.array([r["peer_group"] for r in got])
    assert np.allclose(points.sum(1), 1) and set(groups) == set(range(8))
    means = np.array([points[groups == g].mean(0) for g in range(8)])
    away = np.sqrt(((points[:, None] - means) ** 2).sum(2))
    own = away[np.arange(len(points)), groups]
    assert np.allclose(own, [r["distance"] for r in got], atol=1e-9) and (own <= 1.01 * away.min(1) + 1e-12).all()
    # Many local searches from random starts find nothing much better.
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(200):
        centres = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(30):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == g].mean(0) if (near == g).any() else centres[g] for g in range(8)])
        best = min(best, cost(points, near))
    assert cost(points, groups) <= 1.05 * best


def test_peer_groups_of_few_profiles(spark):
    rows = [("1", "a", "5"), ("1", "b", "-5"), (" 2", "a", "1"), ("2", "b", "1"), ("3", "a", "7"), ("4", "a", "0"), ("5", None, "3"), (None, "a", "3")]
    ledger = spark.createDataFrame(
        [("2024-01-01", k, c, None, None, v) for k, c, v in rows],
        "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string",
    )
    got = {r["reg_ans"]: (r["peer_group"], r["distance"]) for r in peer_groups(ledger).collect()}
    assert set(got) == {"1", "2", "3"} and got["1"] == got["2"] != got["3"] and {d for _, d in got.values()} == {0.0}
    assert peer_groups(ledger.limit(0)).collect() == []


def test_names_with_only_common_words_alike_are_not_compared(spark):
    # Names made up for the test: each has one word of its own and the same four.
    names = [(f"n{i}", [f"own{i}", "planos", "de", "saude", "ltda"]) for i in range(50)]
    assert candidate_pairs(spark.createDataFrame(names, "name string, words array<string>"), 0.8).count() == 0
