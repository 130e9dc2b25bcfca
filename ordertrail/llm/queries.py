"""Jobs that run the LLM data operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from ordertrail.llm import language_model, mixing
from ordertrail.llm.corpus import read_table
from ordertrail.llm.decontamination import find_contamination
from ordertrail.llm.repeats import PASSAGE_WORDS, remove_repeats
from ordertrail.llm.simhash import near_duplicate_groups
from ordertrail.llm.token_counts import count_tokens
from ordertrail.llm.top_k import is_finite, top_k
from ordertrail.llm.toxicity import classify_toxicity
from ordertrail.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, using `TOKENIZER` from `$TOKENIZER_DIR` by default."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, whether it holds benchmark items, and which."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    chunks = language_model.tokenize(
        read_table(spark, data_dir, "documents"), ~_is_held_out(10)
    )
    scores = language_model.score(language_model.fit(chunks), chunks)
    held_out = (~col("training")).alias("held_out")
    metric_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", held_out, *metric_columns)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated-span statistics for each document and a digest of its remaining bytes.

    Repeated passages of over 50 words are counted separately, as many are too short to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        _total_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_bytes("passages").alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of 80% of the ids."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    return classify_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The crawl names each page after its document, so the last number in a URL path is a `doc_id`.
    A page is labelled unwanted if that document is labelled toxic or low quality.
    """
    doc_id = regexp_extract("url", r"^[^?#]*/([0-9]+)[^/?#]*/?(?:[?#]|$)", 1).try_cast(
        "long"
    )
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    unwanted = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("unwanted")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(unwanted)
    return classify_urls(
        pages.join(labels, "doc_id", "left"), col("unwanted"), URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    copies = mixing.count_copies(sizes, training_mix(sizes))
    return copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def training_mix(sizes: DataFrame) -> DataFrame:
    """Build the training mix plan for the given document sizes."""
    weights = mixing.cyclic_weights(sizes, MIX_WEIGHTS)
    return mixing.plan_mix(sizes, weights, [MIX_BUDGET], MIX_MAX_PASSES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by fixed-point inner product."""
    embedding = col("embedding")
    fixed_point = transform(embedding, lambda x: floor(x.cast("double") * 1024))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", when(is_finite(embedding), fixed_point).alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _total_span_bytes(spans_column: str) -> Column:
    return aggregate(
        spans_column, lit(0), lambda acc, span: acc + (span.stop - span.start)
    ).cast("long")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
