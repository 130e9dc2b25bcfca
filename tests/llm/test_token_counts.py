"""Tests comparing chunked token counts with full-text encoding."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertrail.llm.encoders import encoder_factory
from ordertrail.llm.queries import TOKENIZER, token_counts
from ordertrail.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_documents,
)

pytestmark = pytest.mark.concurrent

_EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "ll",
    "s",
    "<|endoftext|>",
    "<|",
    "|>",
    "!",
    "😀",
    "12",
    "é",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_counts(docs: list[tuple], name: str) -> list[dict]:
    texts = [text or "" for _, text in docs]
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
        encoded = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    else:
        encoded = SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(
            texts
        )
    return [
        {"doc_id": doc_id, "n_bytes": len(text.encode()), "n_tokens": len(tokens)}
        for (doc_id, _), text, tokens in zip(docs, texts, encoded)
    ]


def test_sample_matches_full_text_encoding(spark, data):
    counts = compute_expected_token_counts(read_sample_documents(data), TOKENIZER)
    expected = [row | {"over_limit": row["n_tokens"] > 1024} for row in counts]
    assert_same_rows(rows(token_counts(spark, data)), expected)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_cases_match_full_text_encoding(spark, docs):
    counts_df = count_tokens(
        make_documents_df(spark, docs), get_tokenizer_path(TOKENIZER)
    )
    assert_same_rows(rows(counts_df), compute_expected_token_counts(docs, TOKENIZER))


@pytest.mark.parametrize(
    "name", [TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("chunk_chars", [128, 400])
def test_counts_are_exact_across_edge_case_chunk_boundaries(spark, name, chunk_chars):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*_EDGE_CASE_FRAGMENTS, "é", "word"], k=400))
        for _ in range(150)
    ]
    # Within these repeated-character runs the initial overlap contains no boundary, so it must widen.
    texts += [
        f"{generate_text(char, 30)}{char * 900}{generate_text(char, 30)}"
        for char in ("a", " ", "7", "漢", "\n")
    ]
    docs = [*enumerate(texts), (0, texts[0]), (154, texts[154])]
    counts_df = count_tokens(
        make_documents_df(spark, docs), get_tokenizer_path(name), chunk_chars, 32
    )
    assert_same_rows(rows(counts_df), compute_expected_token_counts(docs, name))


def test_per_word_counting_matches_full_text_encoding():
    rng = random.Random(2)
    fragments = [
        *_EDGE_CASE_FRAGMENTS,
        "\u00a0",
        "\u180e",
        "\u3000",
        "\x1c",
        "\x85",
        "\t",
        "_",
        "a b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    expected = [
        row["n_tokens"]
        for row in compute_expected_token_counts(list(enumerate(texts)), TOKENIZER)
    ]
    assert encoder_factory(get_tokenizer_path(TOKENIZER))().count(texts) == expected


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")
