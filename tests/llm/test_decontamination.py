"""Finding copied and re-parameterised benchmark items. The questions are made up for the tests."""

import re

import pyarrow.parquet as pq
import pytest

from ordertrail.llm.decontamination import drop_contaminated, find_contamination
from ordertrail.llm.queries import benchmark_contamination
from tests.comparison import column, collect_as_dict, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_documents,
)

pytestmark = pytest.mark.concurrent

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the old market and then gives {1} exactly {4} apples from the basket. "
    "How far has {5} walked before meeting {6} there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mary", 5, "km", 3, "Tom", "Mary")
SHORT_QUESTION = "which river flows through the capital?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "yes or no"),
    (4, None),
    (5, ""),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_detects_variants_with_consistent_slot_values(spark):
    passages = {
        "copy": ORIGINAL_QUESTION,
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", " \n"),
        "plain": re.sub(r"[.?]", "", ORIGINAL_QUESTION.lower()),
        "part": " ".join(ORIGINAL_QUESTION.split()[4:17]),
        "short item": f"Which{SHORT_QUESTION[5:]}",
        "new values": QUESTION_TEMPLATE.format(
            "Anna", "Bo", "1,200.5", "miles", "twelve", "Anna", "Bo"
        ),
        "one name split": QUESTION_TEMPLATE.format(
            "Anna", "Bo", 7, "km", 3, "Carl", "Bo"
        ),
        "two names merged": QUESTION_TEMPLATE.format(
            "Anna", "Anna", 7, "km", 3, "Anna", "Anna"
        ),
        "wrong types": QUESTION_TEMPLATE.format(
            "Anna", 4, "Bo", "far", "km", "Anna", 4
        ),
        "too little": " ".join(ORIGINAL_QUESTION.split()[4:16]),
        "tiny item": "yes or no",
    }
    texts = [
        f"{generate_text(name, 30)} {text} {generate_text(text, 30)}"
        for name, text in passages.items()
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    matches_by_case = {
        list(passages)[row["doc_id"]]: tuple(row.values())[2:]
        for row in rows(result_df.filter("contaminated"))
    }
    assert matches_by_case == {
        "copy": ([1], 27, False),
        "shouted": ([1], 27, False),
        "plain": ([1], 27, False),
        "part": ([1], 13, False),
        "short item": ([2], 6, False),
        "new values": ([1], 27, True),
    }


def test_matches_do_not_cross_document_boundaries(spark):
    words = SHORT_QUESTION.split()
    halves_df = make_documents_df(
        spark, enumerate([" ".join(words[:3]), " ".join(words[3:])])
    )
    sorted_df = halves_df.coalesce(1).sortWithinPartitions("doc_id")
    assert not any(
        column(
            find_contamination(sorted_df, make_benchmark_df(spark, BENCHMARK_ITEMS)),
            "contaminated",
        )
    )


def test_sample_matches_reference_ngram_search(spark, data):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = pq.read_table(f"{data}/benchmark.parquet").to_pylist()
    item_id_by_ngram = {
        ngram: item["item_id"]
        for item in items
        for ngram in extract_ngrams(item["text"])
    }
    expected = {
        doc_id: sorted(
            {
                item_id_by_ngram[ngram]
                for ngram in extract_ngrams(text)
                if ngram in item_id_by_ngram
            }
        )
        for doc_id, text in read_sample_documents(data)
    }
    assert any(expected.values())
    assert (
        collect_as_dict(benchmark_contamination(spark, data), "doc_id", "item_ids")
        == expected
    )


def test_drops_only_contaminated_rows_from_edge_case_table(spark):
    contaminated_docs = [
        (None, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (20, f"{generate_text('long', 100_000)} {SHORT_QUESTION}"),
    ] * 2
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *contaminated_docs])
    benchmark_df = make_benchmark_df(
        spark, [(None, ORIGINAL_QUESTION), *BENCHMARK_ITEMS[2:]]
    )
    contamination_flags = column(
        find_contamination(docs_df, benchmark_df), "contaminated"
    )
    assert contamination_flags == [False] * len(EDGE_CASE_DOCUMENTS) + [True] * len(
        contaminated_docs
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert column(clean_df, "text") == column(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "text"
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([(1, SHORT_QUESTION)], []), ([], BENCHMARK_ITEMS)]
)
def test_empty_input_reports_no_contamination(spark, docs, items):
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert column(result_df, "contaminated") == [False] * len(docs)
