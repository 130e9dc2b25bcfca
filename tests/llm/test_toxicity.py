"""Tests for the toxicity classifier's gradients, holdout accuracy and threshold calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ordertrail.llm.convnet import FORM_BITS, ConvNet, train
from ordertrail.llm.corpus import read_table
from ordertrail.llm.queries import toxicity_scores
from ordertrail.llm.toxicity import (
    calibrate,
    drop_toxic,
    fit_classifier,
    classify_toxicity,
)
from tests.comparison import column, collect_as_dict, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

pytestmark = pytest.mark.concurrent

# A made-up insult that appears in every fourth synthetic document.
INSULT = "grumblewort"
EXAMPLES = [
    (
        doc_id,
        f"{generate_text(doc_id, 20)} {INSULT * (doc_id % 4 == 0)} {generate_text(-doc_id, 20)}",
    )
    for doc_id in range(100, 300)
]
LABELS = [(doc_id, int(INSULT in text)) for doc_id, text in EXAMPLES]


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts, labels = list(rng.integers(0, 30, (8, 12))), np.arange(8) % 2
    untrained = train(texts, np.zeros(8, int))
    net = ConvNet(untrained.buckets, *[param.astype(float) for param in untrained[1:]])
    net.vectors[1:] = rng.normal(size=net.vectors[1:].shape)
    texts = list(map(net.rows_of, texts))

    def compute_loss():
        return -np.log(np.abs(1 - labels - net.scores(texts))).mean()

    argmax_rows, argmax_grads, *dense_grads = net.gradients(texts, labels)
    embedding_grads = np.zeros_like(net.vectors)
    np.add.at(embedding_grads, argmax_rows, argmax_grads)
    for param, grad in zip(net[1:], [embedding_grads, *dense_grads]):
        delta = 1e-7 * rng.normal(size=param.shape) * (param != 0)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )
        param -= delta


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(1)
    labels = np.arange(2400) % 2
    texts = rng.integers(2, 20, (len(labels), 8))
    for text, label, start in zip(texts, labels, rng.integers(0, 7, len(labels))):
        text[start : start + 2] = [label, 1 - label]
    net = train(list(texts[:2000]), labels[:2000], epochs=12)
    scores = net.scores(list(map(net.rows_of, texts[2000:])))
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.95


def test_distinguishes_multiple_toxic_tokens_from_a_single_one():
    rng = np.random.default_rng(2)
    labels = (np.arange(2500) % 5 == 0).astype(int)
    texts = rng.integers(100, 2000, (len(labels), 60))
    for text, label in zip(texts, labels):
        num_toxic = 4 if label else int(rng.random() < 0.1)
        text[rng.choice(60, num_toxic, replace=False)] = rng.choice(
            100, num_toxic, replace=False
        )
    texts = texts << FORM_BITS
    net = train(list(texts[:2000]), labels[:2000])
    scores = net.scores(list(map(net.rows_of, texts[2000:])))
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.98


def test_unseen_word_form_is_classified_by_its_stem(spark):
    inflected = [
        (doc_id, text.replace(INSULT, f"{INSULT}{doc_id}")) for doc_id, text in EXAMPLES
    ]
    unlabelled = [(1, f"{generate_text(1, 30)} {INSULT}ish"), (2, generate_text(2, 30))]
    classified_df = classify_toxicity(
        make_documents_df(spark, unlabelled + inflected),
        create_labels_df(spark, LABELS),
    )
    assert collect_as_dict(
        classified_df.filter("doc_id < 100"), "doc_id", "rejected"
    ) == {1: True, 2: False}


def test_holdout_recall_and_false_positive_rate_on_sample_data(spark, large_data):
    scores_df = toxicity_scores(spark, large_data)
    holdout_df = scores_df.filter("held_out").join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        holdout_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.01
    assert scores_df.count() == read_table(spark, large_data, "documents").count()


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    long_toxic_doc = (50, f"{generate_text('long', 60_000)} {INSULT.upper()}!!!")
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, long_toxic_doc, *EXAMPLES]
    ).withColumn("lang", lit(None))
    labels_df = create_labels_df(
        spark, [*LABELS, *LABELS[:9], (100, 0), (None, 1), (1, None), (999, 1)]
    )
    classified_rows = rows(classify_toxicity(docs_df, labels_df))
    assert len(classified_rows) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in classified_rows
    )
    toxic_ids = {50} | {doc_id for doc_id, label in LABELS if label}
    assert {row["doc_id"] for row in classified_rows if row["rejected"]} == toxic_ids

    filtered_df = drop_toxic(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert column(filtered_df, "doc_id") == [
        i for i in column(docs_df, "doc_id") if i not in toxic_ids
    ]


@pytest.mark.parametrize(
    ("docs", "labels"), [(EXAMPLES, []), ([], LABELS)], ids=["labels", "docs"]
)
def test_empty_input_table_rejects_no_documents(spark, docs, labels):
    classified_df = classify_toxicity(
        make_documents_df(spark, docs), create_labels_df(spark, labels)
    )
    assert column(classified_df, "rejected") == [False] * len(docs)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = make_documents_df(spark, EXAMPLES)
    labels_df = create_labels_df(spark, LABELS)
    first_model, second_model = (
        fit_classifier(docs_df.repartition(n), labels_df, max_rows=50) for n in (2, 5)
    )
    assert first_model.fitted_on.count() == 50
    assert all(map(np.array_equal, first_model.net, second_model.net))
    assert fit_classifier(docs_df, labels_df, max_words=410).fitted_on.count() == 10


def test_calibrates_threshold_per_language(spark):
    scores = {"en": (0.1, 0.9), "de": (0.705, 0.9), None: (0.1, 0.305)}
    examples = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ]
    scores_df = spark.createDataFrame(
        [*examples * 20, ("fr", 0.2, 1)], ["lang", "score", "toxic"]
    )
    assert collect_as_dict(calibrate(scores_df), "lang", "threshold") == {
        "en": 0.5,
        "de": 0.71,
        None: 0.3,
    }
