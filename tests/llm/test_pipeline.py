"""Pipeline tests on synthetic corpora with one known case for each stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from ordertrail.llm.corpus import read_table, materialize_and_clean_shuffles
from tests.comparison import column, collect_as_dict
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.llm.test_toxicity import EXAMPLES, LABELS, create_labels_df

pytestmark = pytest.mark.concurrent

BENCHMARK_ITEM = generate_text("benchmark item", 30)


def write_corpus(spark, folder, docs, labels):
    extra_columns = {"lang": lit("en"), "source": (col("doc_id") % 3).cast("string")}
    docs_df = make_documents_df(spark, docs).withColumns(
        extra_columns | {"n_chars": length("text")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_labels_df(spark, labels).write.parquet(f"{folder}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_only_expected_documents(spark, folder):
    original = generate_text("original", 3_000)
    passage = generate_text("passage", 90)
    cases = [
        (1, original),
        (2, f"{original} more"),
        (3, f"{generate_text(3, 200)}.{passage}"),
        (4, f"{passage}:{generate_text(4, 200)}"),
        (5, f"{generate_text(5, 50)} {BENCHMARK_ITEM}"),
    ]
    write_corpus(spark, folder, [*cases, *EXAMPLES], LABELS)
    docs_df = input_df = read_table(spark, folder, "documents")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize_and_clean_shuffles(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids_by_stage[name] = set(column(previous_df, "doc_id")) - set(
            column(docs_df, "doc_id")
        )
    assert removed_ids_by_stage == {
        "toxicity": {doc_id for doc_id, toxic in LABELS if toxic},
        "near_duplicates": {2},
        "repeated_passages": set(),
        "decontamination": {5},
    }
    texts = collect_as_dict(docs_df, "doc_id", "text")
    assert [texts[1], texts[3], texts[4]] == [
        original,
        f"{generate_text(3, 200)}.",
        f":{generate_text(4, 200)}",
    ]

    copies = Counter(
        column(corpus_pipeline.source_mixing(spark, docs_df, folder), "doc_id")
    )
    assert set(copies) <= set(texts) and max(copies.values()) == 2


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(
    spark, folder
):
    at_limit, over_limit = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ab", (50, 51))
    )
    wrapped = over_limit.replace("0 ", "0\r\n")
    texts = [
        f"one {over_limit} two",
        f"three {wrapped} four",
        over_limit,
        f"x {at_limit} y",
        f"z {at_limit} w",
    ]
    deduplicated_df = corpus_pipeline.repeated_passages(
        spark, make_documents_df(spark, enumerate(texts)), folder
    )
    expected = {0: "one  two", 1: "three  four", 3: texts[3], 4: texts[4]}
    assert collect_as_dict(deduplicated_df, "doc_id", "text") == expected


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases(spark, folder, docs):
    write_corpus(spark, folder, docs, [])
    mix_df = corpus_pipeline.run(spark, folder)
    assert mix_df.dtypes == read_table(spark, folder, "documents").dtypes
    # Texts with no words deduplicate to the first one; the single-letter run is removed as a repeat.
    assert set(column(mix_df, "doc_id")) == {doc_id for doc_id, _ in docs} - {2, 3, -9}
