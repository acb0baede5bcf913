import heapq
import json
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.token_files import (
    CHECKPOINT,
    END_ID,
    TOKENIZER_FILE,
    CachedTokenizer,
    CanonicalCode,
    code_lengths,
    tokenize_all_documents,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def expected(tokenizer, rows):
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_files_hold_every_document(spark, data_dir, tokenizer, size):
    folder = f"{data_dir}/{size}"
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in tokenize_all_documents(spark, folder).collect())
    assert got == list(expected(tokenizer, rows))


def test_many_partitions_and_odd_texts(spark, documents, folder_of, tokenizer, monkeypatch):
    from ledgerlens.llm import token_files

    monkeypatch.setattr(token_files, "PARTITION_BYTES", 9000)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    texts = [None, "", " ", "it's we'll O'Neil's 'tis", "a  b 　c é, à . x  y", "<|endoftext|> a", "x" * 9000, "a  b\n\n c\t"]
    rows = [(5 * i, texts[i % len(texts)]) for i in range(60)]
    got = sorted(tuple(r) for r in tokenize_all_documents(spark, folder_of(documents=documents(rows))).collect())
    assert got == list(expected(tokenizer, rows))


def test_empty_table(spark, documents, folder_of):
    assert tokenize_all_documents(spark, folder_of(documents=documents([]))).collect() == []


def test_words_are_cut_only_where_the_tokenizer_cuts(tokenizer):
    cached = CachedTokenizer(tokenizer.to_str())
    random = np.random.default_rng(7)
    signs = list("ab Z9.,'!s\n\t é à　漢¿\u0085-")
    for _ in range(300):
        text = "".join(random.choice(signs, 40))
        raw = np.frombuffer(text.encode(), np.uint8)
        ids, counts = cached.encode(raw, np.array([0, len(raw)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids == ids[:counts[0]].tolist()


@pytest.mark.parametrize("options", [{}, {"lstrip": True, "rstrip": True}, {"single_word": True}])
def test_added_tokens_in_a_text_get_their_own_ids(tokenizer, options):
    definition = json.loads(tokenizer.to_str())
    definition["added_tokens"][0].update(options)
    definition = json.dumps(definition)
    plain, cached = Tokenizer.from_str(definition), CachedTokenizer(definition)
    random = np.random.default_rng(3)
    # Made up for the test: ends of texts in odd places.
    parts = ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", "end.", "Next", " ", "  ", "\n", "a", "é", ","]
    texts = ["end.<|endoftext|>Next", *("".join(random.choice(parts, 12)) for _ in range(300))]
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, counts = cached.encode(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert options or (50256 in expected[0] and counts[0] == 4)


def test_code_lengths_are_optimal_and_limited():
    counts = np.random.default_rng(1).integers(1, 10**6, 300) ** 2
    queue = [(int(c), i, 0) for i, c in enumerate(counts)]
    heapq.heapify(queue)
    cost = 0
    while len(queue) > 1:
        a, b = heapq.heappop(queue), heapq.heappop(queue)
        cost += a[0] + b[0]
        heapq.heappush(queue, (a[0] + b[0], a[1], 0))
    assert (counts * code_lengths(counts, 40)).sum() == cost
    steep = code_lengths(2 ** np.arange(40), 8)
    assert steep.max() == 8 and (0.5**steep).sum() == 1


@pytest.mark.parametrize("size", [1, 2, CHECKPOINT, CHECKPOINT + 1, 5000])
def test_bits_round_trip(size):
    random = np.random.default_rng(size)
    ids = (random.pareto(0.7, size) * 3).clip(0, 60000).astype(np.uint32)
    used, counts = np.unique(ids, return_counts=True)
    code = CanonicalCode(used.astype(np.int64), code_lengths(counts))
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, size).tolist() == ids.tolist()
