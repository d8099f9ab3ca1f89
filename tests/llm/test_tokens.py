"""Test token shards and word-table encoding against direct tokenizer output."""

import hashlib
import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm import queries
from presswatch.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from presswatch.llm.token_files import read_token_shards, write_token_shards
from presswatch.llm.vocabularies import (
    TextEncoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from presswatch.llm.word_table import decode_documents, encode_documents, pack_words
from presswatch.session import configure_session
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    query_corpus,
    make_documents,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    "x" * 3000,
    *(generate_text(seed, 40) for seed in range(20)),
    *EDGE_CASE_TEXTS,
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "a",
    "The",
    "1",
    "'s",
    ".",
    "é",
    "\xa0",
    " ",
    "　",
    "\x1c",
    "漢",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [",", "×", "í", "Ωд", "\u037e", "\u0482"]


@pytest.fixture(scope="module")
def by_bytes():
    return load_tokenizer(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER).read_text("utf-8")
    )


@pytest.fixture(scope="module")
def by_words():
    return load_tokenizer(
        resolve_tokenizer_path(queries.WORD_TOKENIZER).read_text("utf-8")
    )


@pytest.fixture(scope="module")
def encoders(by_bytes, by_words):
    return [
        (tokenizer, TextEncoder(tokenizer, np.dtype("<u4")))
        for tokenizer in (by_bytes, by_words)
    ]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_distinct_pieces_matches_full_text_encoding(encoders, texts):
    for tokenizer, encoder in encoders:
        assert encoder.encode(pa.array(texts)) == [
            packed(encode_text(tokenizer, text)) for text in texts
        ]


def test_encoder_matches_tokenizer_for_low_code_points(encoders):
    tokenizer, encoder = encoders[0]
    texts = [f"s{chr(code_point)}s  {chr(code_point)}." for code_point in range(0x1100)]
    assert encoder.encode(pa.array(texts)) == [
        packed(encode_text(tokenizer, text)) for text in texts
    ]


@pytest.fixture
def seekable():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in (generate_text(1, 200).encode(), b"", b"last"):
        writer.add(content)
    writer.finish(b"a note")
    return bytearray(stream.getvalue())


def test_standard_zstd_decompressor_reads_seekable_file(seekable):
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(seekable), read_across_frames=True
    )
    assert reader.read() == generate_text(1, 200).encode() + b"last"


def test_corruption_is_detected_and_intact_frames_remain_readable(seekable):
    # Simulate corruption: flip a bit in the first frame and another in the second frame's checksum.
    seekable[40] ^= 1
    seekable[-9 - 2 * 12 - 1] ^= 1
    reader = SeekableReader(io.BytesIO(seekable))
    assert (reader.frame(2), reader.note()) == (b"last", b"a note")
    for frame_idx in (0, 1):
        with pytest.raises(CorruptFileError):
            reader.frame(frame_idx)
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(seekable[:-3]))


def test_shards_round_trip_all_or_selected_documents(tight, by_bytes, tmp_path):
    output_dir = str(tmp_path / "token shards")
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    doc_ids = list(range(len(TEXTS) - 6, -6, -1))
    docs_df = make_documents(
        tight, [*TEXTS, TEXTS[3], "lost"], doc_id=[*doc_ids, doc_ids[3], None]
    )
    assert write_token_shards(docs_df, output_dir, tokenizer_path, end_id=0).count() > 1
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "token shards/shards/unfinished.zst").write_bytes(b"half")

    expected, start = [], 0
    for doc_id, text in sorted(zip(doc_ids, TEXTS)):
        ids = [*encode_text(by_bytes, text), 0]
        expected.append(
            {"doc_id": doc_id, "start": start, "ids": ids, "packed": packed(ids)}
        )
        start += len(ids)
    assert by_id(read_token_shards(tight, output_dir)) == expected
    assert by_id(read_token_shards(tight, output_dir, [20, -5, 999])) == [
        expected[0],
        expected[25],
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, output_dir, tokenizer_path, end_id=0)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "\x01", "\u0301", "Σ"]), max_size=4
        ).map("".join),
        max_size=6,
    )
)
def test_batch_encoding_matches_per_word_encoding(by_words, words):
    assert pack_words(by_words, words, np.dtype("<u4")) == [
        packed(encode_text(by_words, word)) for word in words
    ]


def test_rare_word_order_is_preserved_across_arrow_batches(spark, by_words):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [generate_text(0, 400), "\t \t\t rare \x01 \r", "", generate_text(1, 90)]
    rows = by_id(
        encode_documents(
            make_documents(session, texts),
            resolve_tokenizer_path(queries.WORD_TOKENIZER),
            20,
        )
    )
    assert [row["ids"] for row in rows] == [
        encode_text(by_words, text) for text in texts
    ]


@pytest.mark.parametrize("most_words", [0, 30, 1_000_000])
def test_word_table_round_trip_matches_tokenizer(tight, by_words, most_words):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    docs_df = make_documents(
        tight, [*TEXTS, TEXTS[3], "lost"], doc_id=[*range(len(TEXTS)), 3, None]
    )
    rows = by_id(
        decode_documents(
            encode_documents(docs_df, tokenizer_path, most_words), tokenizer_path
        )
    )
    expected_ids = [encode_text(by_words, text) for text in TEXTS]
    assert [row["packed"] for row in rows] == list(map(packed, expected_ids))
    assert [row["decoded"] for row in rows] == by_words.decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_decoding_preserves_duplicate_rows_and_skips_unknown_ids(spark):
    encoded = [(1, [0, 999_999, None, 1])] * 2 + [(2, None), (None, [])]
    encoded_df = spark.createDataFrame(encoded, "doc_id int, ids array<int>")
    decoded = by_id(
        decode_documents(
            encoded_df.coalesce(1), resolve_tokenizer_path(queries.WORD_TOKENIZER)
        )
    )
    assert [row["decoded"] for row in decoded] == ['! "', '! "', "", ""]


def test_word_table_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="drops white space"):
        encode_documents(
            make_documents(spark, ["a"]), resolve_tokenizer_path(queries.BYTE_TOKENIZER)
        )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert by_id(queries.token_shard_contents(spark, tmp_path)) == []
    assert by_id(queries.word_bpe_round_trip(spark, tmp_path)) == []


def test_checksums_match_tokenizer_on_sample_data(spark, data_root, by_bytes, by_words):
    sample_dir = data_root / "sf0.001"
    texts = query_corpus(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    checksums = [
        zlib.crc32(packed([*encode_text(by_bytes, text), 0])) for text in texts
    ]
    assert [
        row["ids_crc32"]
        for row in by_id(queries.token_shard_contents(spark, sample_dir))
    ] == checksums
    digests = [
        hashlib.sha256(packed(encode_text(by_words, text))).hexdigest()
        for text in texts
    ]
    assert [
        row["ids_sha256"]
        for row in by_id(queries.word_bpe_round_trip(spark, sample_dir))
    ] == digests
