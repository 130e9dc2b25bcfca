"""Tests comparing the column-wise BWT index with a suffix sort and repeat removal with brute force."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertrail.llm.batches import arrow_filesystem
from ordertrail.llm.bwt import END_SYMBOL, build_index, suffix_array
from ordertrail.llm.queries import repeated_spans
from ordertrail.llm.repeats import drop_repeats, remove_repeats
from tests.comparison import assert_same_rows, collect_as_dict, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_documents,
)


@settings(deadline=None, database=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from([1, 2, 3, 300]), max_size=12), max_size=6
    ),
    block_rows=st.sampled_from([1, 3, 7, 1000]),
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    folder = tmp_path_factory.mktemp("index")
    symbols = [np.array(string, np.uint16) for string in strings]
    index = build_index(symbols, arrow_filesystem(str(folder)), block_rows)
    assert not any(folder.iterdir())
    suffixes = sorted(
        (string[start:], string_id, start)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise([([],), *suffixes])
    ]
    assert index.bwt.tolist() == [
        [END_SYMBOL, *strings[string_id]][start] for _, string_id, start in suffixes
    ]
    assert index.lcp.tolist() == expected_lcp
    positions = suffix_array(index, np.array(list(map(len, strings)), int))
    assert list(zip(*positions)) == [suffix[1:] for suffix in suffixes]


def remove_repeats_reference(docs: list[tuple], window: int = 400) -> list[dict]:
    texts = [(text or "").encode() for _, text in docs]

    def hash_windows(text):
        starts = range(len(text) - window + 1)
        return [hashlib.md5(text[start : start + window]).digest() for start in starts]

    counts = Counter(digest for text in texts for digest in hash_windows(text))
    expected = []
    for (doc_id, _), text in zip(docs, texts):
        repeat_mask = bytearray(len(text))
        for start, digest in enumerate(hash_windows(text)):
            if counts[digest] > 1:
                repeat_mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return expected


@pytest.mark.concurrent
def test_sample_matches_brute_force_window_counts(spark, small_data):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in remove_repeats_reference(read_sample_documents(small_data))
    ]
    assert_same_rows(rows(repeated_spans(spark, small_data)), expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force_window_counts(spark, docs):
    assert_same_rows(
        rows(remove_repeats(make_documents_df(spark, docs))),
        remove_repeats_reference(docs),
    )


@pytest.mark.concurrent
def test_repeat_requires_full_window_within_one_document(spark):
    a, b, c = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in "abc"
    )
    texts = [
        f"1{a[:399]}1",
        f"2{a[:399]}2",
        f"3{b[:400]}3",
        f"4{b[:400]}4",
        c[:250],
        c[250:500],
        c,
    ]
    docs = list(enumerate([*texts, "xy" * 201, "z" * 400]))
    actual = rows(
        remove_repeats(
            make_documents_df(spark, docs).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert_same_rows(actual, remove_repeats_reference(docs))
    assert {row["doc_id"] for row in actual if row["spans"]} == {2, 3, 7}


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("window", "capacity"), [(400, 512), (400, 2), (24, 3), (1, 2)]
)
def test_handles_overlapping_passages_and_skewed_anchors(spark, window, capacity):
    rng = random.Random(window)
    passages = [generate_text(seed, 150) for seed in range(3)] + [
        "ab" * 400,
        "abcdefg" * 120,
    ]

    def generate_fragment():
        passage = rng.choice(passages)
        return passage[rng.randrange(400) :][: rng.randrange(900)] + generate_text(
            rng.random(), 3
        )

    docs = [
        (doc_id, generate_fragment() + generate_fragment() + generate_fragment())
        for doc_id in range(25)
    ]
    result_df = remove_repeats(make_documents_df(spark, docs), window, capacity)
    assert_same_rows(rows(result_df), remove_repeats_reference(docs, window))


@pytest.mark.concurrent
def test_drop_repeats_preserves_valid_utf8(spark):
    passage = generate_text("shared", 100)
    duplicate = generate_text("copy", 100)
    # The characters before the passage share their last UTF-8 byte; those after it share their first.
    texts = [
        f"one é{passage}é two",
        f"three ©{passage}ü four",
        f"{duplicate} ",
        duplicate,
        None,
        "",
        "clean",
    ]
    docs_df = make_documents_df(
        spark, [(*doc, -1) for doc in enumerate(texts)], ", n_chars long"
    )
    deduplicated_df = drop_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {0: "one  two", 1: "three  four", 4: None, 5: "", 6: "clean"}
    assert collect_as_dict(deduplicated_df, "doc_id", "text") == expected
    assert collect_as_dict(deduplicated_df, "doc_id", "n_chars") == {
        0: 8,
        1: 11,
        4: -1,
        5: -1,
        6: -1,
    }


def compute_expected_passages(docs: list[tuple], length: int = 51) -> list[dict]:
    def hash_ngrams(text):
        word_matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        words = text.split()
        boundaries = enumerate(zip(word_matches, word_matches[length - 1 :]))
        return [
            (hash(tuple(words[i : i + length])), first.start(), last.end())
            for i, (first, last) in boundaries
        ]

    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        ngram_hash for text in texts for ngram_hash, _, _ in hash_ngrams(text)
    )
    expected = []
    for (doc_id, _), text in zip(docs, texts):
        repeat_mask = bytearray(len(text))
        for ngram_hash, start, stop in hash_ngrams(text):
            if counts[ngram_hash] > 1:
                repeat_mask[start:stop] = b"x" * (stop - start)
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        expected.append({"doc_id": doc_id, "passages": spans})
    return expected


@pytest.mark.concurrent
def test_sample_passages_match_brute_force_ngram_counts(spark, small_data):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_passage_bytes": sum(
                span["stop"] - span["start"] for span in row["passages"]
            ),
            "n_passages": len(row["passages"]),
        }
        for row in compute_expected_passages(read_sample_documents(small_data))
    ]
    assert_same_rows(rows(repeated_spans(spark, small_data)), expected)


@pytest.mark.concurrent
@pytest.mark.parametrize(("length", "capacity"), [(51, 2), (4, 512)])
def test_reports_overlapping_word_passages_alongside_byte_spans(
    spark, length, capacity
):
    rng = random.Random(length)
    sources = [
        generate_text("source", 120).split(),
        list("ab" * 60),
        list(map(str, range(120))),
    ]

    def generate_fragment():
        words = rng.choice(sources)[rng.randrange(40) :][: rng.randrange(45, 70)]
        return rng.choice([" ", " ", "\t\n"]).join(words) + rng.choice(
            [" ", "é ", " \x00 "]
        )

    docs = [
        *[
            (doc_id, generate_fragment() + generate_fragment())
            for doc_id in range(20, 40)
        ],
        *EDGE_CASE_DOCUMENTS[:-1],
    ]
    actual = rows(
        remove_repeats(
            make_documents_df(spark, docs), 400, capacity, passage_words=length
        )
    )
    assert_same_rows(actual, compute_expected_passages(docs, length))
    assert_same_rows(actual, remove_repeats_reference(docs))
