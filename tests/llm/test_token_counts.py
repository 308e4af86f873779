import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support.frames import rows
from tillbook.llm.token_counts import Tokenizer, count_tokens

TEXTS = [
    None,
    "",
    " ",
    "Hello  world",
    "<s>a</s><|endoftext|>",
    "é\N{AUTOMOBILE}\x00\r\n",
]
TEXTS += ["ab " * 50_000]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def pieces(folder) -> Tokenizer:
    return Tokenizer.from_file(folder / "piece_bpe_32k.model")


def test_counts_match_each_library_and_are_cached_per_tokenizer(
    spark, folder, tmp_path
):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(folder / "piece_bpe_32k.model")
    )
    byte_level = tokenizers.Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    encoders = {
        "piece_bpe_32k.model": model.encode,
        "byte_bpe_50k.json": lambda text: byte_level.encode(
            text, add_special_tokens=False
        ).ids,
    }
    docs = documents(spark, enumerate(TEXTS))
    for name, encode in encoders.items():
        counts_df = count_tokens(
            docs, Tokenizer.from_file(folder / name), str(tmp_path)
        )
        assert rows(counts_df) == [
            (doc_id, len((text or "").encode()), len(encode(text or "")), False)
            for doc_id, text in enumerate(TEXTS)
        ]


@pytest.mark.usefixtures("as_if_large")
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, pieces, tmp_path, monkeypatch
):
    cache_path = str(tmp_path / "cache")
    docs = documents(spark, [(None, "one"), (1, "a b"), (1, "a b"), (2, "a b")])
    assert rows(count_tokens(docs, pieces, cache_path), "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
        (2, 2),
    ]
    assert spark.read.parquet(cache_path).count() == 2

    monkeypatch.setattr(Tokenizer, "counter", lambda self: lambda text: 99)
    second_run_df = count_tokens(
        documents(spark, [(7, "a b"), (8, "new"), (9, "new")]), pieces, cache_path
    )
    assert rows(second_run_df, "n_tokens", "cached") == [
        (2, True),
        (99, False),
        (99, False),
    ]
    assert spark.read.parquet(cache_path).count() == 3


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, pieces, tmp_path):
    docs = documents(spark, [(1, "a b")])
    count_tokens(docs, pieces, str(tmp_path))
    (cache_file,) = tmp_path.rglob("*.parquet")
    cache_file.with_name("again.parquet").write_bytes(cache_file.read_bytes())
    assert rows(count_tokens(docs, pieces, str(tmp_path))) == [(1, 3, 2, True)]


def test_texts_equal_after_normalisation_share_a_cache_entry(spark, pieces, tmp_path):
    docs = documents(spark, [(1, "a b"), (2, "  a b ")])
    assert rows(count_tokens(docs, pieces, str(tmp_path), F.trim), "n_tokens") == [
        (2,),
        (2,),
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_returns_no_counts(spark, pieces, tmp_path):
    assert rows(count_tokens(documents(spark, []), pieces, str(tmp_path))) == []


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="ends in"):
        Tokenizer.from_file("vocabulary.txt")
