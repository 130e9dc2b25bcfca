"""Tests comparing the sharded suffix tree with a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ordertrail.folders import Folder, shared_root
from ordertrail.llm.language_model import fit, score, tokenize
from ordertrail.llm.queries import language_model_scores
from tests.comparison import assert_same_rows, collect_as_dict, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_sample_documents,
)

pytestmark = pytest.mark.concurrent

END_TOKEN = b""


def get_context_token_pairs(text: str | None, depth: int):
    """Return a (context, token) pair for each token, with up to `depth` preceding tokens."""
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return [
        (tuple(tokens[max(0, i - depth) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


def get_suffixes(context: tuple) -> list[tuple]:
    return [context[start:] for start in range(len(context) + 1)]


class ReferenceContextTree:
    def __init__(self, texts, depth=4, min_share=0):
        self.depth = depth
        self.counts = defaultdict(Counter)
        self.totals = Counter()
        for context, token in (
            pair for text in texts for pair in get_context_token_pairs(text, depth)
        ):
            for suffix in get_suffixes(context):
                self.counts[suffix][token] += 1
                self.totals[suffix] += 1
        self.states = {()}
        for context, total in self.totals.items():
            is_candidate = context and total >= min_share * self.totals[()]
            if is_candidate and self.divergence(context) >= 0.01:
                self.states.update(get_suffixes(context))

    def chance(self, context, token, holdout_count=0):
        next_token_counts = self.counts[context]
        total = self.totals[context] - holdout_count
        count = next_token_counts[token] - holdout_count
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(next_token_counts) + 1))
        backoff_prob = self.chance(context[1:], token, holdout_count)
        n_distinct = len(next_token_counts) - (holdout_count and count == 0)
        return (
            (max(count - 0.9, 0) + 0.9 * n_distinct * backoff_prob) / total
            if total
            else backoff_prob
        )

    def divergence(self, context):
        gains = [
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        ]
        return sum(gains) / self.totals[context]

    def row(self, doc_id, text):
        state_token_pairs = [
            (
                next(
                    suffix for suffix in get_suffixes(context) if suffix in self.states
                ),
                token,
            )
            for context, token in get_context_token_pairs(text, self.depth)
        ]
        return {
            "doc_id": doc_id,
            "n_tokens": len(state_token_pairs),
            "n_known": sum(token in self.counts[()] for _, token in state_token_pairs),
            "train_tokens": self.totals[()],
            "base_score": math.fsum(
                math.log10(self.chance((), token)) for _, token in state_token_pairs
            ),
            "score": math.fsum(
                math.log10(self.chance(*pair)) for pair in state_token_pairs
            ),
        }


def test_sample_matches_reference_and_beats_baseline_on_holdout(spark, small_data):
    docs = read_sample_documents(small_data)
    is_holdout = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    reference = ReferenceContextTree(
        [text for doc_id, text in docs if not is_holdout[doc_id]]
    )
    scores = rows(language_model_scores(spark, small_data))
    assert_same_rows(
        scores, [reference.row(*doc) | {"held_out": is_holdout[doc[0]]} for doc in docs]
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scores if row["held_out"]) > 0
    )


@pytest.mark.parametrize(
    ("docs", "last_id"),
    [(EDGE_CASE_DOCUMENTS, 8), (EDGE_CASE_DOCUMENTS[:6], 0), ([], 0)],
    ids=["odd", "untrained", "empty"],
)
def test_edge_cases_match_reference(spark, docs, last_id):
    reference = ReferenceContextTree(
        [text for doc_id, text in docs if doc_id is not None and doc_id <= last_id]
    )
    chunks_df = tokenize(make_documents_df(spark, docs), col("doc_id") <= last_id)
    assert_same_rows(
        rows(score(fit(chunks_df), chunks_df)), [reference.row(*doc) for doc in docs]
    )


def test_learns_required_context_length_regardless_of_partitioning(spark):
    rng = random.Random(0)
    phrases = ["a x x left", "b x x right", *[f"noise{i}" for i in range(4)]]
    docs = [(doc_id, " ".join(rng.choices(phrases, k=60))) for doc_id in range(60)]
    reference = ReferenceContextTree([text for _, text in docs], min_share=0.02)
    assert (b"a", b"x", b"x") in reference.states and max(
        map(len, reference.states)
    ) == 3

    min_count = math.ceil(0.02 * reference.totals[()])
    model = fit(
        tokenize(make_documents_df(spark, docs).repartition(7), lit(True)),
        min_count=min_count,
    )
    assert model.tree.retained.sum() == len(reference.states)
    holdout_docs = [(1, "a x x left"), (2, "a x x right"), (3, "never seen")]
    scores_df = score(
        model, tokenize(make_documents_df(spark, holdout_docs), lit(False))
    )
    assert_same_rows(rows(scores_df), [reference.row(*doc) for doc in holdout_docs])
    score_by_id = collect_as_dict(scores_df, "doc_id", "score")
    assert score_by_id[1] > score_by_id[2] + 2


def test_learns_rare_context_in_large_corpus(spark):
    docs = [
        (1, "a b " * 150_000 + "rare pair a b " * 2),
        (2, "b rare pair"),
        (3, "b rare a"),
    ]
    reference = ReferenceContextTree([docs[0][1]])
    assert (b"rare",) in reference.states
    chunks_df = tokenize(make_documents_df(spark, docs), col("doc_id") == 1)
    scores_df = score(fit(chunks_df), chunks_df).filter("NOT training")
    assert_same_rows(rows(scores_df), [reference.row(*doc) for doc in docs[1:]])


@pytest.mark.parametrize("common_share", [0.002, 3], ids=["few common", "none common"])
def test_scores_are_independent_of_context_sharding(spark, small_data, common_share):
    docs = [*read_sample_documents(small_data), *EDGE_CASE_DOCUMENTS[:8]]
    reference = ReferenceContextTree([text for doc_id, text in docs if doc_id % 5])
    chunks_df = tokenize(make_documents_df(spark, docs), col("doc_id") % 5 != 0)
    model = fit(chunks_df, common_share=common_share)
    assert model.tree.retained.sum() < len(reference.states) / 2
    assert_same_rows(
        rows(score(model, chunks_df)), [reference.row(*doc) for doc in docs]
    )


def test_scoring_fitted_corpus_reuses_token_lookups(spark, small_data):
    docs_df = make_documents_df(spark, read_sample_documents(small_data))
    chunks_df = tokenize(docs_df, col("doc_id") % 5 != 0)
    model = fit(chunks_df, common_share=0.002)
    shared_folder = Folder(spark, shared_root(spark))
    _, size_before = shared_folder.extent()
    scores = rows(score(model, chunks_df))
    assert (
        shared_folder.extent()[1] - size_before
        < sum(row["n_tokens"] for row in scores) / 2
    )
    assert_same_rows(rows(score(model, chunks_df.select("*"))), scores)


def test_probabilities_sum_to_one_for_every_state():
    reference = ReferenceContextTree(["a b a b c", "a b a c", "b b b a", "a b a b c"])
    assert len(reference.states) > 3
    for state in reference.states:
        tokens = [*reference.counts[()], b"unknown"]
        assert sum(reference.chance(state, token) for token in tokens) == pytest.approx(
            1
        )
