import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_counts
from ledgerlens.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_all_documents, count_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def expected(tokenizer, rows, limit=2048):
    for doc_id, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        yield doc_id, len((text or "").encode()), n, n > limit


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_counts_are_those_of_the_library(spark, data_dir, tokenizer, size):
    folder = f"{data_dir}/{size}"
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in count_all_documents(spark, folder).collect())
    assert got == sorted(expected(tokenizer, rows))


def test_odd_texts(documents, tokenizer):
    # Made up for the test: strings of added tokens, unspaced and very long texts.
    texts = [None, "", " \n", "it's we'll O'Neil's", "end.<|endoftext|>Next <|startoftext|>", "漢字" * 5000, "x1,y2;" * 40000, "é ́a ΑΣ Σ."]
    rows = [*enumerate(texts), (3, "again"), (3, "again")]
    got = sorted(tuple(r) for r in count_tokens(documents(rows), tokenizer.to_str(), limit=5).collect())
    assert got == sorted(expected(tokenizer, rows, 5))
    assert count_tokens(documents([]), tokenizer.to_str()).collect() == []


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_random_texts_in_small_batches(monkeypatch, name):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 16)
    monkeypatch.setattr(token_counts, "REMEMBERED", 200)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    counter, random = TokenCounter(plain.to_str()), np.random.default_rng(5)
    signs = [*"ab Z9.,'!s<|>\n\t é à　漢¿\u0085̸́Σ-", "<|endoftext|>"]
    for _ in range(300):
        texts = ["".join(random.choice(signs, random.integers(30))) for _ in range(3)]
        offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
        counts = counter.count(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
        assert counts.tolist() == [len(plain.encode(t, add_special_tokens=False).ids) for t in texts], texts
