"""Remove boilerplate lines shared by many documents of a host, such as menus and legal footers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    xxhash64,
)

from riskmesh.llm.corpus import deduplicate_by_id, collapse_white_space, select_texts
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for removing frequent lines and rejecting documents that lose too much text.

    A line is removed if it appears in more than `max_documents` documents of its host. A line
    shorter than `long_line_chars` has few words and can repeat by chance on a large host, so it
    must also appear in more than `max_document_share` of the host's documents. A document is
    rejected if it loses more than `max_lost_share` of its characters. Lengths are measured on
    normalised lines.
    """

    max_documents: int = 4
    max_document_share: float = 0.005
    max_lost_share: float = 0.5
    long_line_chars: int = 20


def normalise_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0 to ignore dates and counters."""
    return lower(trim(regexp_replace(collapse_white_space(line), "[0-9]+", "0")))


def flag_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Return `removed_lines` (0-based), `line_chars`, `lost_chars` and `depleted` per `doc_id`.

    Only 64-bit hashes of lines are shuffled. A line counts once per document, and partial
    aggregation spreads the counting for frequent lines and large hosts across many tasks.

    Blank lines are never removed, and a null or blank text is flagged `depleted`. A null host forms
    its own group. Null ids are dropped, and duplicate ids keep the text that sorts first. Extra
    columns are ignored.
    """
    texts = select_texts(deduplicate_by_id(documents), xxhash64(host).alias("host"))
    lines = materialize(
        texts.select(
            "doc_id", "host", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", normalise_line(col("line")))
        .selectExpr(
            "doc_id",
            "host",
            "line_no",
            "xxhash64(line) AS hash",
            "length(line) AS chars",
        )
    )
    hosts = materialize(
        lines.filter("line_no = 0").groupBy("host").agg(count("*").alias("size"))
    )
    repeated_lines = materialize(
        lines.filter("chars > 0")
        .groupBy("host", "hash", (col("chars") >= limits.long_line_chars).alias("long"))
        .agg(count_distinct("doc_id").alias("documents"))
        .filter(col("documents") > limits.max_documents)
    )
    frequent_lines = materialize(
        lookup_join(repeated_lines, hosts, ["host"], "inner")
        .filter(
            col("long") | (col("documents") > col("size") * limits.max_document_share)
        )
        .select("host", "hash", lit(True).alias("frequent"))
    )
    removed = col("lost_chars")
    total = col("line_chars")
    return (
        lookup_join(lines, frequent_lines, ["host", "hash"])
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(if(frequent, line_no, NULL))) AS removed_lines"
            ),
            expr("sum(chars) AS line_chars"),
            expr("sum(if(frequent, chars, 0)) AS lost_chars"),
        )
        .withColumn(
            "depleted", (removed == total) | (removed > total * limits.max_lost_share)
        )
    )


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Drop the lines and documents flagged by `flag_frequent_lines`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    retained_docs = flag_frequent_lines(documents, host, limits).filter("NOT depleted")
    rows = select_texts(documents, struct("*").alias("row")).join(
        retained_docs, "doc_id"
    )
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    text = array_join(
        expr(f"transform({retained_indices}, line_no -> lines[line_no])"), "\n"
    )
    return (
        rows.withColumn("lines", split("text", "\n"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
