"""Parallel reader for CSV files of any size with multiline quoted fields.

Spark's CSV reader either breaks up multiline records or reads each file in a single task. This
module reads files as lines, in blocks (input splits). Quote state transitions are aggregated per
block to determine whether each block starts inside a quoted field. Only blocks that contain part of
a multiline record are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordertrail.functions.csv_text import ends_in_quotes, split_fields
from ordertrail.operators.frames import materialize, materialize_all, union_by_name

_BLOCK_KEY = ["file", "block"]


def read_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[int, list[str]]]:
    """Return each record's `text` and `layout` (header hash), and the column names per layout.

    Each file's first line is its header. Lines end in LF or CRLF, and blank lines are skipped.
    """
    lines = materialize(_read_lines(spark, path))
    block_states = materialize(_compute_block_states(lines))
    # Both broadcast tables are small: only a few values per block or file.
    block_lines = lines.join(broadcast(block_states), _BLOCK_KEY)
    is_header = (col("block") == 0) & col("line_no").eqNullSafe(col("first_line"))
    text = when(col("text").endswith("\r"), left("text", length("text") - 1))
    text = text.otherwise(col("text")).alias("text")

    header_cols = [xxhash64(text).alias("layout"), split_fields(text).alias("names")]
    headers, fragments = materialize_all(
        block_lines.filter(is_header).select("file", *header_cols),
        _pieces(block_lines.filter("has_breaks")),
    )
    is_partial = col("continues") | col("is_open")
    record_dfs = [
        block_lines.filter("NOT has_breaks"),
        fragments.filter(~is_partial),
        _merge_split_records(fragments.filter(is_partial)),
    ]
    records = union_by_name(record_dfs).filter(~is_header & _has_content())
    with_layout = records.join(broadcast(headers.drop("names")), "file").select(
        text, "layout"
    )
    return with_layout, dict(
        map(tuple, headers.select("layout", "names").distinct().collect())
    )


def _has_content() -> Column:
    return col("text").rlike(r"\S")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and flag whether each `sets` the quote state, `flips` it or has no effect."""
    text = col("value")
    opens_quote = text.contains('"') & ends_in_quotes(text)
    keeps_quote_open = ~text.contains('"') | ends_in_quotes(concat(lit('"'), text))
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        text.alias("text"),
        opens_quote.alias("opens"),
        keeps_quote_open.alias("stays_open"),
    )
    transition_cols = {
        "line_no": monotonically_increasing_id(),
        "sets": when(col("opens") == col("stays_open"), col("opens")),
        "flips": col("opens") & ~col("stays_open"),
    }
    return lines.withColumns(transition_cols).drop("opens", "stays_open")


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Flag whether each line or block starts (`continues`) and ends (`is_open`) inside quotes."""
    with_parity = transitions.withColumn(
        "flipped", count_if("flips").over(window) % 2 == 1
    )
    base_state = last(col("sets") != col("flipped"), ignorenulls=True).over(window)
    with_state = with_parity.withColumn(
        "is_open", coalesce(base_state, initial_state) != col("flipped")
    )
    return with_state.withColumn(
        "continues", coalesce(lag("is_open").over(window), initial_state)
    )


def _compute_block_states(lines: DataFrame) -> DataFrame:
    reset_line_no = when(isnotnull("sets"), col("line_no"))
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        F.min(when(_has_content(), col("line_no"))).alias("first_line"),
        coalesce(F.max(reset_line_no), lit(-1)).alias("set_at"),
        max_by("sets", reset_line_no).alias("sets"),
        collect_list(when(col("flips"), col("line_no"))).alias("flipped_at"),
        bool_or(coalesce("sets", "flips")).alias("opens"),
    )
    flips_state = (
        size(F.filter("flipped_at", lambda line_no: line_no > col("set_at"))) % 2 == 1
    )
    transitions = blocks.withColumns(
        {"sets": col("sets") != flips_state, "flips": flips_state}
    )
    return _with_quote_state(
        transitions, Window.partitionBy("file").orderBy("block"), lit(False)
    ).select(
        *_BLOCK_KEY,
        "first_line",
        col("continues").alias("begins_in_quotes"),
        (col("continues") | col("opens")).alias("has_breaks"),
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Concatenate each record's lines into one fragment per block."""
    window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    return _concat_record_parts(
        _with_quote_state(lines, window, col("begins_in_quotes")), window, _BLOCK_KEY
    )


def _merge_split_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that cross block boundaries. Each block has at most two such fragments."""
    return _concat_record_parts(
        fragments, Window.partitionBy("file").orderBy("block", "line_no"), ["file"]
    )


def _concat_record_parts(
    parts: DataFrame, window: WindowSpec, group_cols: list[str]
) -> DataFrame:
    numbered = parts.withColumn("record_no", count_if(~col("continues")).over(window))
    part = struct("block", "line_no", "first_line", "continues", "is_open", "text")
    sorted_parts = sort_array(collect_list(part)).alias("all")
    grouped = numbered.groupBy(*group_cols, "record_no").agg(sorted_parts)
    record = col("all")[0].withField("text", array_join("all.text", "\n"))
    record = record.withField("is_open", element_at("all.is_open", -1))
    return grouped.select("file", record.alias("whole")).select("file", "whole.*")
