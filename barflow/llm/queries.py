"""Queries that run each corpus operator with its production settings on a full dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from barflow.cluster import new_scratch_path
from barflow.llm.datasets import read_corpus
from barflow.llm.decontamination import find_benchmark_overlap
from barflow.llm.jaccard import JaccardJoin
from barflow.llm.line_dedup import remove_boilerplate_lines
from barflow.llm.neighbours import GraphIndex
from barflow.llm.packing import pack_documents
from barflow.llm.pseudo_likelihood import MaskedModel
from barflow.llm.quality import QualityFilter
from barflow.llm.site_styles import extract_main_text
from barflow.llm.token_files import TokenFiles
from barflow.llm.tokenizing import get_tokenizer_path
from barflow.llm.toxicity import ToxicityModel

QUERY_EVERY, N_NEIGHBOURS = 50, 5
STORED_END_ID = 0
PACKED_END_ID, SEQUENCE_TOKENS = 2, 1024
N_FOLDS, TOXIC_FROM = 5, 0.5


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the 5 nearest neighbours of every 50th vector, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each document's offset, length and token id checksum."""
    files = TokenFiles.write(
        read_corpus(spark, data_dir, "documents"),
        new_scratch_path(spark),
        get_tokenizer_path(),
        STORED_END_ID,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return each document chunk with a checksum of its token ids."""
    chunks_df = pack_documents(
        read_corpus(spark, data_dir, "documents"),
        get_tokenizer_path(),
        PACKED_END_ID,
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and use it to score each document."""
    documents = read_corpus(spark, data_dir, "documents")
    return MaskedModel.fit(documents).score(documents)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, and score every document."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    model = ToxicityModel.fit(documents, labels.filter(~is_held_out))
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.verdict().alias("verdict")
    )
    predicted_label = (col("verdict.score") >= TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id",
        "held_out",
        "verdict.score",
        predicted_label.alias("predicted"),
        size("verdict.passages").alias("n_passages"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(read_corpus(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and include a digest of the matching item ids."""
    overlap_df = find_benchmark_overlap(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that are repeated across documents from the same source."""
    cleaned_df = remove_boilerplate_lines(
        read_corpus(spark, data_dir, "documents"), "source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_removed_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, and flag documents that fail the base rules or are outliers for their language and source."""
    results_df = QualityFilter().judge(read_corpus(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")
