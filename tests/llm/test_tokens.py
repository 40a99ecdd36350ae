"""Tests for tokenization, token files and sequence packing, using direct tokenizer calls as the reference."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import direct_codes, queries
from barflow.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from barflow.llm.token_files import TokenFiles
from barflow.llm.tokenizing import CachingEncoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, prose

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "Z",
    "7",
    "é",
    "×",
    " ",
    " ",
    "日",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return CachingEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8"),
        "<u2",
        remembered_pieces=20,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (doc_id, prose(rng, rng.randrange(90)))
        for doc_id in rng.sample(range(-50, 500), 200)
    ] + EDGE_CASE_ROWS


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(
    forgetful_encoder, plain_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizer_types_encode_unsplit_text():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Two  sentences, here.\nAnd there."
    ids, _ = CachingEncoder(Path(path).read_text(encoding="utf-8"), "<u2").encode(
        pa.array([text])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    ("n_ids", "vocabulary"),
    [(0, 1), (1, 1), (512, 300), (5000, 4000), (400_000, 100_000)],
)
def test_direct_codes_round_trip_with_sequential_and_random_access(n_ids, vocabulary):
    rng = np.random.default_rng(n_ids)
    ids = rng.integers(vocabulary, size=n_ids)
    codes = direct_codes.DirectCodes(direct_codes.encode(ids))
    positions = rng.permutation(n_ids)[:20_000]
    assert np.array_equal(codes.to_numpy(), ids)
    assert np.array_equal(codes.take(positions), ids[positions])
    with pytest.raises(IndexError):
        codes.take([n_ids])


def test_direct_codes_compress_text_below_two_bytes_per_token(
    sample_dir, forgetful_encoder
):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()[
        :200
    ]
    ids, _ = forgetful_encoder.encode(texts)
    assert len(direct_codes.encode(ids)) < 1.7 * len(ids)


def test_token_files_store_all_rows_in_order_and_support_random_access(
    spark, settings, tmp_path, rows, plain_ids
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = TokenFiles.write(
        documents(spark, rows),
        str(tmp_path / "tokens"),
        get_tokenizer_path(),
        0,
        segment_tokens=700,
    )
    stored = sorted(files.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert Counter(zip((row.doc_id for row in stored), map(tuple, ids))) == Counter(
        (doc_id, (*plain_ids(text), 0)) for doc_id, text in rows
    )
    assert [row.start + row.n_tokens for row in stored[:-1]] == [
        row.start for row in stored[1:]
    ]

    all_tokens = [token for document in ids for token in document]
    positions = [
        0,
        0,
        len(all_tokens) - 1,
        len(all_tokens),
        -1,
        None,
        *range(1, len(all_tokens), 97),
    ]
    actual = files.tokens_at(
        spark.createDataFrame(pa.table({"position": positions}))
    ).collect()
    assert sorted(actual) == [
        (pos, all_tokens[pos])
        for pos in sorted(set(positions) - {None, -1, len(all_tokens)})
    ]


def test_best_fit_packer_matches_linear_scan():
    rng, packer, free_space = random.Random(2), BestFitPacker(100), []
    for length in sorted((rng.randint(1, 100) for _ in range(2000)), reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=100)
        sequence, offset = packer.place(length)
        free_space += [100] * (sequence == len(free_space))
        assert free_space[sequence] == best_fit == 100 - offset
        free_space[sequence] -= length


def test_packed_chunks_reconstruct_documents_and_fill_sequences_without_gaps(
    spark, rows, plain_ids
):
    packed_df = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(),
        2,
        capacity=128,
        documents_per_shard=80,
    )
    chunks, expected = packed_df.collect(), Counter()
    for doc_id, text in rows:
        ids = (*plain_ids(text), 2)
        ends = range(len(ids) % 128 or 128, len(ids) + 1, 128)
        expected.update(
            (doc_id, index, max(0, end - 128), ids[max(0, end - 128) : end])
            for index, end in enumerate(ends)
        )
    assert (
        Counter(
            (c.doc_id, c.piece, c.start, tuple(np.frombuffer(c.ids, "<u4").tolist()))
            for c in chunks
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            4 * chunk.offset
            == len(sequences[chunk.sequence_id])
            <= 4 * (128 - chunk.length)
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 128 + 12
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        TokenFiles.write(
            documents(spark, []), str(tmp_path / "none"), get_tokenizer_path(), 0
        )
        .documents()
        .isEmpty()
    )
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 2, 16).isEmpty()


def test_queries_report_checksums_of_32_bit_ids(spark, sample_dir, plain_ids):
    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    ids_by_doc = {row["doc_id"]: plain_ids(row["text"]) for row in docs}

    def checksum(token_ids: list[int]) -> int:
        return zlib.crc32(np.array(token_ids, "<u4"))

    stored = queries.token_files(spark, sample_dir).collect()
    assert {row.doc_id: row.ids_crc32 for row in stored} == {
        doc_id: checksum([*ids, 0]) for doc_id, ids in ids_by_doc.items()
    }
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        c.ids_crc32
        == checksum([*ids_by_doc[c.doc_id], 2][c.start : c.start + c.length])
        for c in chunks
    )
    assert (
        len({chunk.sequence_id for chunk in chunks})
        <= 1.005 * sum(row.n_tokens for row in stored) / 1024 + 1
    )
