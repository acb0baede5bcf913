import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgerlens.llm import periodic_runs
from ledgerlens.llm.periodic_runs import Grammar, collapse_runs, find_runs, run_summary


def brute_force(words):
    """(start, length, period) of all runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def summary(words):
    runs = brute_force(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    digests = "".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)
    return len(runs), *(best or [None] * 3), 1000 * best[1] // best[2] if best else None, *(hashlib.sha256(d.encode()).hexdigest() for d in digests)


def random_words(rng):
    """Words of few kinds, with stretches that repeat."""
    words = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        words += (part * rng.randrange(1, 9))[rng.randrange(3):]
    return words


@pytest.mark.parametrize("size", [1, 2, 50, 3000])
def test_common_extensions(size):
    rng = np.random.default_rng(size)
    words = np.repeat(rng.integers(0, 3, size), rng.integers(1, 4, size))
    words = np.append(np.tile(words, 3), 99)
    a, b = (rng.integers(0, len(words), 500) for _ in range(2))
    a, b = a[a != b], b[a != b]

    def common(i, j):
        n = 0
        while words[i + n] == words[j + n]:
            n += 1
        return n

    assert Grammar(words).common(a, b).tolist() == [common(i, j) for i, j in zip(a, b)]


def test_runs_are_those_of_brute_force(monkeypatch):
    rng = random.Random(2)
    for candidates in [7, 1 << 20] * 100:
        monkeypatch.setattr(periodic_runs, "CANDIDATES", candidates)
        texts = [random_words(rng) for _ in range(rng.randrange(1, 6))]
        words = np.array([ord(w) for t in texts for w in t], np.uint64)
        got = zip(*(x.tolist() for x in find_runs(words, np.cumsum([0, *map(len, texts)]))))
        assert list(got) == [(i, *run) for i, t in enumerate(texts) for run in brute_force(t)]


def test_documents(documents):
    rng = random.Random(3)
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "é b é b\né b é b", *(" ".join(random_words(rng)) for _ in range(40))]
    texts += ["x y z " * 1500, " ".join(str(i * i % 5077) for i in range(6000))]
    rows = [*enumerate(texts), (None, "a " * 9), (3, "again"), (3, "again")]
    got = [tuple(r) for r in run_summary(documents(rows)).collect()]
    known = {text: summary((text or "").split()) for _, text in rows}
    assert sorted(map(str, got)) == sorted(str((i, *known[text])) for i, text in rows)
    assert collapse_runs(documents([])).collect() == []
