"""Score and filter toxic documents with a convolutional network (see `convnet`).

The network is trained on a bounded sample of labelled documents, using only their text. It then
scores the full text of every document on the executors. All labelled documents not used for
training are used to calibrate one threshold per language.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)

from ordertrail.llm.batches import (
    Batches,
    Columns,
    iter_numpy_views,
    map_batches,
    text_chunks,
)
from ordertrail.llm.convnet import FORM_BITS, ConvNet, train
from ordertrail.llm.corpus import (
    KEY_TYPE,
    document_key,
    keyed_texts,
    materialize_and_clean_shuffles,
    document_text,
    exclude_by_key,
)
from ordertrail.llm.words import Words, hash_words, split_words
from ordertrail.operators.ranking import first_per_key

MAX_FIT_ROWS = 30_000
MAX_FIT_WORDS = 16_000_000

# Truncating words to five letters acts as a language-independent stemmer (McNamee et al., 2009).
_STEM_LETTERS = 5
_STEM_BUCKETS = 2 ** (31 - FORM_BITS)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_CALIBRATION_MODULUS = 5
_SCORE_BINS = 100
_DEFAULT_THRESHOLD = 0.5
_TEXTS_PER_BATCH = 2**10


class Classifier(NamedTuple):
    """A trained network and the `doc_id` of each document in its training set."""

    net: ConvNet
    fitted_on: DataFrame


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, classifier: Classifier | None = None
) -> DataFrame:
    """Return `doc_id`, `lang`, `score` (0 to 1), `threshold` and `rejected` for each input row.

    `labels` needs `doc_id` and `toxic`. Labels with a null in either column are ignored, and
    conflicting labels resolve to toxic. Null and empty texts are scored as having no words. A null
    language is treated as a separate language, and duplicate rows are preserved. Unless both classes
    are labelled, every text gets the same score, which is below 0.5 if there are no labels at all.
    """
    predictions = _classify_documents(docs, labels, classifier)
    return predictions.select("key.doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, classifier: Classifier | None = None
) -> DataFrame:
    """Drop the documents that `classify_toxicity` rejects and return the rest unchanged."""
    return exclude_by_key(
        docs, _classify_documents(docs, labels, classifier).filter("rejected")
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_FIT_ROWS,
    max_words: int = MAX_FIT_WORDS,
) -> Classifier:
    """Train on a deterministic sample of at most `max_rows` full texts and `max_words` total words.

    A fifth of the labels is always held out for calibration, and identical texts are deduplicated.
    """
    sample_hash = xxhash64("doc_id").alias("draw")
    eligible = (
        _clean_labels(labels)
        .select("*", sample_hash)
        .filter(col("draw") % _CALIBRATION_MODULUS != 0)
    )
    sample = broadcast(eligible.orderBy("draw").limit(max_rows))
    texts = keyed_texts(docs).select("key.*", "text").join(sample, "doc_id")
    schema = "doc_id long, text_hash long, draw long, toxic int, words array<int>"
    hashed = materialize_and_clean_shuffles(map_batches(texts, _hash_examples, schema))

    deduplicated = first_per_key(
        hashed.filter(size("words") <= max_words), ["text_hash"], ["draw"]
    )
    sizes = deduplicated.select("draw", "text_hash", size("words").alias("size"))
    sizes = sizes.orderBy("draw", "text_hash").limit(max_rows).toArrow()
    within_budget = sizes.filter(np.cumsum(sizes["size"].to_numpy()) <= max_words)
    training_keys = broadcast(docs.sparkSession.createDataFrame(within_budget))
    examples = deduplicated.join(training_keys, "text_hash", "left_semi").toArrow()

    sequences = [
        text for chunk in examples["words"].chunks for text in iter_numpy_views(chunk)
    ]
    order = np.argsort(examples["text_hash"].to_numpy())
    net = train([sequences[i] for i in order], examples["toxic"].to_numpy()[order])
    training_docs = hashed.join(training_keys, "text_hash", "left_semi")
    return Classifier(net, training_docs.select("doc_id"))


def calibrate(examples: DataFrame, min_examples: int = 20) -> DataFrame:
    """Return the `threshold` that maximises F1 for each `lang`, given `score` and `toxic` columns.

    Ties go to the threshold closest to 0.5. Languages with fewer than `min_examples` of either
    class are omitted and fall back to the default threshold of 0.5.
    """
    bins = examples.groupBy("lang", floor(col("score") * _SCORE_BINS).alias("bin")).agg(
        F.sum("toxic").alias("toxic"), count("*").alias("rows")
    )
    candidates = bins.withColumn("cut", explode(sequence(lit(1), lit(_SCORE_BINS - 1))))
    rejected = (col("bin") >= col("cut")).cast("int")
    f1 = try_divide(
        2 * F.sum(rejected * col("toxic")),
        F.sum(rejected * col("rows")) + F.sum("toxic"),
    )
    minority_count = least(F.sum("toxic"), F.sum("rows") - F.sum("toxic"))
    metrics = candidates.groupBy("lang", "cut").agg(
        f1.alias("f1"), minority_count.alias("rarer")
    )
    threshold = col("cut") / _SCORE_BINS
    ranking_key = struct("f1", -F.abs(threshold - _DEFAULT_THRESHOLD), "cut")
    eligible = metrics.filter(col("rarer") >= min_examples)
    return eligible.groupBy("lang").agg(
        max_by(threshold, ranking_key).alias("threshold")
    )


def _classify_documents(
    docs: DataFrame, labels: DataFrame, classifier: Classifier | None
) -> DataFrame:
    net, training_ids = classifier or fit_classifier(docs, labels)
    lang = docs["lang"] if "lang" in docs.columns else lit(None)
    texts = docs.select(
        document_key(docs), lang.cast("string").alias("lang"), document_text(docs)
    )
    schema = f"key {KEY_TYPE}, lang string, score double"
    scores = materialize_and_clean_shuffles(
        map_batches(texts, partial(_score_batches, net=net), schema)
    )

    holdout_labels = _clean_labels(labels).join(training_ids, "doc_id", "left_anti")
    examples = scores.withColumn("doc_id", col("key.doc_id")).join(
        holdout_labels, "doc_id"
    )
    thresholds = materialize_and_clean_shuffles(calibrate(examples)).toDF(
        "language", "calibrated"
    )
    threshold = coalesce("calibrated", lit(_DEFAULT_THRESHOLD))
    joined = scores.join(thresholds, col("lang").eqNullSafe(col("language")), "left")
    return joined.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    non_null = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    return non_null.groupBy("doc_id").agg(
        F.max(col("toxic") != 0).cast("int").alias("toxic")
    )


def _tokenize_and_hash(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric words and hash each word's stem and full form."""
    words = split_words(texts).split_further(
        lambda word: _WORD_PATTERN.findall(word.decode(errors="replace").casefold())
    )
    stems = (
        hash_words(word[:_STEM_LETTERS].encode() for word in words.vocabulary)
        % _STEM_BUCKETS
    )
    forms = 1 + hash_words(map(str.encode, words.vocabulary)) % (2**FORM_BITS - 1)
    return words._replace(vocabulary=(stems << FORM_BITS | forms).astype(np.int32))


def _hash_examples(batches: Batches) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        words = _tokenize_and_hash(chunk["text"])
        offsets = np.cumulative_sum(words.lengths, include_initial=True)
        word_hashes = pa.ListArray.from_arrays(offsets, words.vocabulary[words.codes])
        yield dict(zip(chunk.column_names, chunk.columns), words=word_hashes)


def _score_batches(batches: Batches, net: ConvNet) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        words = _tokenize_and_hash(chunk["text"])
        texts = np.split(
            net.rows_of(words.vocabulary)[words.codes], np.cumsum(words.lengths)[:-1]
        )
        batch_starts = range(0, len(texts), _TEXTS_PER_BATCH)
        scores = [
            net.scores(texts[start : start + _TEXTS_PER_BATCH])
            for start in batch_starts
        ]
        yield {
            "key": chunk["key"],
            "lang": chunk["lang"],
            "score": np.concatenate(scores),
        }
