import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.pieces import MODEL_FILE, UnigramModel, default_model, double_array, encode_all_documents
from ledgerlens.llm.words import text_slices


def test_double_array_finds_exactly_its_words():
    words = [b"a", b"ab", b"abc", b"b", b"xyz", "é".encode(), b"a b"]
    base, check, word_at = double_array(words)

    def find(word):
        state = 0
        for byte in word:
            state, parent = base[state] + byte, state
            if check[state] != parent:
                return -1
        return word_at[state]

    assert [find(w) for w in words] == list(range(len(words)))
    assert [find(w) for w in (b"x", b"xyzz", b"c", b"aa", b"ba")] == [-1] * 5


def test_same_best_score_as_the_library_in_unigram_mode(data_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        definition = file.read()
    # Some scores are so low that the library's sums, in single precision, would lose all others.
    definition = definition.replace(np.float32(-1e9).tobytes(), np.float32(-4e4).tobytes())
    # One more field makes the library read the file as a unigram model, with the scores it holds.
    library = SentencePieceProcessor(model_proto=definition + b"\x12\x02\x18\x01")
    ours = default_model()
    scores = [library.get_score(i) for i in range(library.get_piece_size())]
    model = UnigramModel(ours.pieces, np.where(np.isnan(ours.scores), np.nan, scores), ours.byte_ids)
    table = ds.dataset(f"{data_dir}/sf0.001/documents.parquet").to_table(columns=["text"])
    texts = [text[:1000] for text in [*table["text"].to_pylist(), "a  b\n\t漢字 𝄞!", " ", "x"]]
    for _, data, offsets in text_slices(pa.table({"text": texts}).combine_chunks().to_batches()):
        ids, counts = model.encode(data, offsets)
        for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
            theirs = library.encode(text)
            # Scores are whole ranks here, so that different cuts can be equally good.
            assert np.nansum(model.scores[found]) == np.nansum(model.scores[theirs])


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_text_is_decoded_unchanged(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = encode_all_documents(spark, folder).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == texts
    assert all(r["n_pieces"] == len(r["piece_ids"]) for r in rows)


def test_odd_texts(spark, documents, folder_of):
    texts = ["", None, " ", "  a", "▁ marker", "\x00\n", "x" * 5000, "漢" * 300, "a " * 3000 + "\U0001F600"]
    folder = folder_of(documents=documents(list(enumerate(texts))))
    assert [r["text"] for r in encode_all_documents(spark, folder).orderBy("doc_id").collect()] == [t or "" for t in texts]


def test_long_text_without_spaces_takes_linear_time():
    model = default_model()
    characters = np.random.default_rng(3).integers(0x4E00, 0x9FFF, 340_000)
    data = np.frombuffer("".join(map(chr, characters)).encode(), np.uint8)
    began = time.process_time()
    ids, counts = model.encode(data, np.array([0, len(data)]))
    assert counts.tolist() == [len(ids)]
    assert time.process_time() - began < 90


def test_empty_table(spark, documents, folder_of):
    assert encode_all_documents(spark, folder_of(documents=documents([]))).collect() == []
