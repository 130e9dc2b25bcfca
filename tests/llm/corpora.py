"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """key row hash size score spans rest first fingerprint copies threshold budget
    training rejected n_bytes item offset host path shape label tile place problems""".split()

_SYLLABLES = "ba ko ri tu ne sa mé lo gi da fu ße vi po".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` lowercase words deterministically from `seed`."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one  TWO"),
    (6, "É é x \x00 😀\x1c y z <|endoftext|>"),
    (7, generate_text("repeated row", 90)),
    (7, generate_text("repeated row", 90)),
    (8, generate_text("shared id", 80)),
    (8, generate_text("same id, other text", 80)),
    (None, generate_text("no id", 70)),
    (None, None),
    (-9, "a" * 3_000),
    (2**62, generate_text("very long", 150_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with id, text, `extra_schema` and clashing columns."""
    df = spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    return with_clashing_columns(df.repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with clashing or dotted names, which operators must neither read nor fail on."""
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def read_sample_documents(data_dir: str) -> list[tuple]:
    """Read the sample documents in `data_dir` as `(doc_id, text)` tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
