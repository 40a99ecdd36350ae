"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
shared directory, so losing an executor only requires retrying that executor's tasks.

Every stage processes texts without truncation and returns empty output for empty input. All stages
except the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from barflow.cluster import materialize
from barflow.llm.datasets import read_corpus
from barflow.llm.decontamination import drop_contaminated
from barflow.llm.jaccard import JaccardJoin
from barflow.llm.line_dedup import weighted_line_minhash, remove_boilerplate_lines
from barflow.llm.packing import pack_documents
from barflow.llm.queries import PACKED_END_ID, SEQUENCE_TOKENS, TOXIC_FROM
from barflow.llm.rows import unique_column_name
from barflow.llm.tokenizing import get_tokenizer_path
from barflow.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null or empty texts are kept unless toxic is the majority class. Rows are scored on their text
    alone, so duplicate rows get the same result and null IDs have no effect.
    """
    model = ToxicityModel.fit(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return docs.filter(model.verdict()["score"] < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source, and recompute `n_chars`.

    Duplicate rows, copies and revisions of an article count as one page, so the article reaches the next stage intact.
    A document is dropped only if line removal leaves it blank. Texts that were already null or blank are kept as is.
    """
    removed_count_column = unique_column_name(docs, "n_removed_lines")
    cleaned_docs = remove_boilerplate_lines(
        docs,
        "source",
        count_as=removed_count_column,
        page=weighted_line_minhash("text"),
    )
    filtered_docs = cleaned_docs.filter(
        (col(removed_count_column) == 0) | col("text").rlike(r"\S")
    ).drop(removed_count_column)
    return filtered_docs.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates.

    Blank texts and rows with a null ID are not clustered. All rows that share the lowest ID are kept.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. An empty benchmark drops nothing.

    Null or blank texts are kept. Duplicate rows get the same result; rows that share only an ID are checked separately.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token IDs and positions in the packed sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows and rows with a null ID are all packed.
    """
    return pack_documents(docs, get_tokenizer_path(), PACKED_END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
