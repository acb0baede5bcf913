"""Suggestions compared with the distance to every wording; the small names and terms are made up for the test."""

import random
import re
import unicodedata

import pytest

from ledgerlens.operators.suggestions import suggest_terms
from ledgerlens.plans.search import search_registry, suggest_search_terms, zero_result_searches


def fold(text):
    marked = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in marked if not unicodedata.combining(c)).split())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(terms, names):
    texts = {}
    for name in filter(None, names):
        spans = [m.span() for m in re.finditer(r"\S+", name.lower())]
        for i in range(len(spans)):
            for j in range(i, len(spans)):
                text = name.lower()[spans[i][0]:spans[j][1]]
                texts.setdefault((fold(text), j - i + 1), set()).add(text)
    choices = [(form, words, min(found)) for (form, words), found in texts.items()]
    for term in terms:
        form = fold(term)
        found = [(distance(form, c), text) for c, words, text in choices if words <= len(form.split())]
        yield (term, *(min(found)[::-1] if form and found else (None, None)))


def test_small_names(spark):
    rng = random.Random(6)
    words = ["SAÚDE", "saude", "Vida", "plano", "de", "assistência", "X", "cooperativa", "médica", "bra-sil", "100%"]
    names = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 7))).replace(" ", rng.choice([" ", "  "])) for _ in range(40)]
    names += [None, "a" * 70 + " b"]

    def changed(text):
        letters = list(text)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "e", "z", " "])
        return "".join(letters)

    terms = {changed(" ".join(rng.choice(words).lower() for _ in range(rng.randrange(1, 5)))) for _ in range(150)}
    terms = sorted(terms | {" ", "q", "zzzzzzzzzzzzzzz", "\t VIDA  ", "a" * 68 + "c", "é" * 90} - {""})
    registry = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "id long, razao_social string, nome_fantasia string")
    missed = spark.createDataFrame([(t, 1) for t in terms], "filtro string, requests long")
    got = suggest_terms(missed, registry).collect()
    assert sorted((r["filtro"], r["suggestion"], r["distance"]) for r in got) == sorted(brute_force(terms, names))
    assert all((r["hits"] or 0) >= (r["suggestion"] is not None) for r in got)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_logged_terms(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    stored = spark.read.parquet(f"{folder}/insurers.parquet").select("razao_social", "nome_fantasia").collect()
    missed = {r["filtro"]: r["requests"] for r in zero_result_searches(spark, folder).collect()}
    got = suggest_search_terms(spark, folder).collect()
    assert {r["filtro"]: r["requests"] for r in got} == missed and len(got) == len(missed)
    expected = brute_force(missed, {name for row in stored for name in row})
    assert sorted((r["filtro"], r["suggestion"], r["distance"]) for r in got) == sorted(expected)
    for r in got[:5]:
        if r["suggestion"] is not None:
            assert r["hits"] == search_registry(spark, folder, r["suggestion"]).count() > 0
