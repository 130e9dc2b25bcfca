"""Build a training mix from raw documents. Each stage consumes the previous stage's full output."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.llm import mixing
from ordertrail.llm.corpus import read_table, materialize_and_clean_shuffles
from ordertrail.llm.decontamination import drop_contaminated
from ordertrail.llm.queries import MIX_BUDGET, training_mix
from ordertrail.llm.repeats import PASSAGE_WORDS, drop_repeats
from ordertrail.llm.simhash import drop_near_duplicates
from ordertrail.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 400+ bytes or over 50 words; drop documents left empty."""
    return drop_repeats(docs, passage_words=PASSAGE_WORDS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word budget."""
    return mixing.sample_mix(
        docs, training_mix(mixing.compute_document_sizes(docs)), MIX_BUDGET
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
