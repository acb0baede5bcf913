"""Rows without ids or values and columns with clashing names stop no operator."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    near_vectors,
    pieces,
    quality,
    repeated_passages,
    repeated_strings,
    token_files,
    warc,
)

CLASHING = ("digest", "kept", "size", "target", "shard", "component", "cluster", "registers", "hash", "pass", "name", "words")


def with_clashes(frame):
    return frame.withColumns({name: F.lit("x") for name in CLASHING})


def write_and_read_tokens(documents, path):
    token_files.write_token_files(documents, path, token_files_definition())
    return token_files.read_token_files(documents.sparkSession, path)


def token_files_definition():
    from tokenizers import Tokenizer, models

    return Tokenizer(models.BPE()).to_str()


OPERATORS = {
    "exact duplicates": lambda d, path: exact_duplicates.deduplicate_batch(d, path),
    "near duplicates": lambda d, path: near_duplicates.near_duplicates(d),
    "mix": lambda d, path: mixing.mix_sources(d),
    "mixed documents": lambda d, path: mixing.mixed_documents(d),
    "pieces": lambda d, path: pieces.encode_documents(d, pieces.default_model()),
    "quality": lambda d, path: quality.score(d, (np.zeros(quality.FEATURES), 0.0)),
    "good documents": lambda d, path: quality.good_documents(d, (np.zeros(quality.FEATURES), 0.0)),
    "repeated passages": lambda d, path: repeated_passages.remove_repeated_passages(d),
    "repeated strings": lambda d, path: repeated_strings.remove_repeated_strings(d),
    "token files": write_and_read_tokens,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, tmp_path, name):
    rows = [(1, "a b c " * 100, None, None, None), (None, "a b c " * 100, "en", "web", 5), (None, None, None, None, None), (2, "", "", "", 0)]
    documents = with_clashes(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    assert 1 in {r["doc_id"] for r in OPERATORS[name](documents, f"{tmp_path}/out").collect()}


def test_vectors_and_pages(spark, tmp_path):
    vectors = spark.createDataFrame([(1, [1.0], 1), (None, [1.0], 1), (None, None, None)], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(vectors.withColumns({n: F.lit("x") for n in CLASHING})).count() == 3
    pages = spark.createDataFrame([(1, None, "a"), (2, "u", None)], "page_id long, url string, html string")
    warc.write_archives(with_clashes(pages), f"{tmp_path}/w")
    assert warc.read_archives(spark, f"{tmp_path}/w").count() == 2
