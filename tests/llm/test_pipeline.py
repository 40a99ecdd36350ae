"""The toxic words here are nonsense, made up for the test."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from barflow.cluster import materialize
from barflow.llm.arrays import split_batches
from barflow.llm.datasets import read_corpus
from tests.llm.support import EDGE_CASE_ROWS, prose, table


def write_corpus(
    spark, data_dir, rows: list[tuple], toxic_ids: set[int], benchmark_rows: list[tuple]
) -> str:
    document_rows = [
        (doc_id, text, None, None if doc_id in (None, 900) else "site", -1)
        for doc_id, text in rows
    ]
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    table(spark, document_rows, **column_types).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    label_rows = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id, _ in rows
        if doc_id is not None and doc_id < 200
    ]
    table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(12)
    texts, benchmark_text, toxic_ids = (
        {doc_id: prose(rng, 80) for doc_id in range(220)},
        prose(rng, 20),
        set(range(0, 220, 5)),
    )
    texts |= {
        doc_id: f"{prose(rng, 20)} grok {prose(rng, 5)} blarg" for doc_id in toxic_ids
    }
    texts |= {doc_id: f"{texts[doc_id]}\nSubscribe today" for doc_id in range(1, 60, 5)}
    texts |= {
        300: "Subscribe today",
        301: texts[2],
        302: texts[3] + " more",
        303: f"{prose(rng, 50)} {benchmark_text}",
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *EDGE_CASE_ROWS],
        toxic_ids,
        [(1, benchmark_text)],
    )

    docs_df, removed_ids_per_stage = read_corpus(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        removed_ids_per_stage.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in docs_df.collect()}
        )
    assert removed_ids_per_stage == [toxic_ids, {300}, {301, 302}, {303}]
    assert all(
        "Subscribe" not in row.text and row.n_chars == len(row.text)
        for row in docs_df.dropna(subset="text").collect()
    )
    first_pieces_df = corpus_pipeline.pack(spark, docs_df, data_dir).filter("piece = 0")
    assert (
        first_pieces_df.count() == len(texts) + len(EDGE_CASE_ROWS) - len(toxic_ids) - 4
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_corpus_without_labels_or_words_passes_through(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, set(), [])
    ).count() == len(rows)


def test_deduplication_keeps_one_article_revision_intact(spark, tmp_path):
    rng = random.Random(13)
    article = "\n".join(prose(rng, 60) for _ in range(4))
    rows = [(i, f"Home\n{prose(rng, 80)}") for i in range(200)]
    rows += [(200 + i, f"Home\n{article}\nUpdated {i}") for i in range(3)]
    data_dir = write_corpus(spark, tmp_path, rows, set(), [])
    cleaned_df = materialize(
        corpus_pipeline.drop_boilerplate(
            spark, read_corpus(spark, data_dir, "documents"), data_dir
        )
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, data_dir)
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        doc_id: text.removeprefix("Home\n") for doc_id, text in rows[:201]
    }


def test_task_releases_freed_memory_to_os():
    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    for _ in split_batches([pa.record_batch({"text": ["one"]})]):
        # The retained blocks fragment the heap, so the allocator holds the freed memory until explicitly trimmed.
        blocks = [b"x" * 50_000 + bytes(i % 2) for i in range(4000)]
        peak_rss_mb = get_rss_mb()
        blocks = blocks[::50]
    assert get_rss_mb() < peak_rss_mb - 100
