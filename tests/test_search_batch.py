"""Batch answering of many terms equals checking every term against every name."""

import re


from ledgerlens.operators.search import match_terms

# Names and terms made up for the test, with wildcards, quotes and accents.
NAMES = [
    (1, "Alfa Saúde Ltda", "ALFA"),
    (2, "Beta D'Ouro", None),
    (3, "Gama 100% Vida", "GAMA SAÚDE"),
    (4, "SAUDE TOTAL", "st"),
    (5, None, None),
    (6, "a\\b", "x_y"),
    (7, "Saúde", "Saúde"),
]
TERMS = ["saúde", "SAÚDE", "saude", "d'o", "a_f", "%", "_", "__________________", "100%", "\\", "a\\b",
         "x_y", "zz", "a", "S", "ga%sa", "  ", "lta"]


def brute(term, name):
    if name is None:
        return False
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.lower())
    return re.search(pattern, name.lower(), re.S) is not None


def test_match_terms_equals_brute_force(spark):
    registry = spark.createDataFrame(NAMES, "id long, razao_social string, nome_fantasia string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "filtro string")
    got = {(r["filtro"], r["id"]) for r in match_terms(terms, registry).collect()}
    expected = {(t, i) for t in TERMS for i, a, b in NAMES if brute(t, a) or brute(t, b)}
    assert got == expected


def test_only_wildcard_or_short_terms(spark):
    registry = spark.createDataFrame(NAMES, "id long, razao_social string, nome_fantasia string")
    for chosen in (["%", "__"], ["a", "st"]):
        terms = spark.createDataFrame([(t,) for t in chosen], "filtro string")
        got = {(r["filtro"], r["id"]) for r in match_terms(terms, registry).collect()}
        assert got == {(t, i) for t in chosen for i, a, b in NAMES if brute(t, a) or brute(t, b)}
