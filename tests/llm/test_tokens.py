"""Test encoding, packing and token files against full-text encoding by the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from rinkcast.llm import tokens
from rinkcast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from rinkcast.llm.planes import BIT_PLANES, BYTE_PLANES
from rinkcast.llm.token_files import (
    read_chunk_index,
    read_token_range,
    read_tokens,
    write_tokens,
)
from rinkcast.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import documents, random_text
from tests.support import assert_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [*"aZ9 .,'!-×\n\t\r\x1c\x85 ́  　éΣİ中😀", "'s", "  ", "<|endoftext|>"]

RNG = random.Random(2)
ROWS = [
    (None, "no id"),
    *((doc_id, random_text(RNG, RNG.randint(1, 40))) for doc_id in range(150)),
    *[
        (150, None),
        (151, ""),
        (152, "twice"),
        (152, "twice"),
        (153, random_text(RNG, 3000)),
    ],
]


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_ID_BYTES", 50_000)
    path = get_tokenizer_path(name)
    encoder = Encoder(spark, path, 7)
    tokenizer = Tokenizer.from_file(path)
    edge_cases = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    alphabetic = st.text(
        st.characters(max_codepoint=0x530, categories=["L"], include_characters=" ")
    )

    @given(
        st.lists(
            st.none() | st.text() | edge_cases | alphabetic, min_size=1, max_size=6
        )
    )
    @settings(deadline=None, max_examples=400)
    def assert_matches_reference(texts):
        assert encode(encoder, texts) == [
            reference_token_ids(tokenizer, text, 7) for text in texts
        ]

    assert_matches_reference()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(spark, str(tmp_path / "prefixed.json"), 0)
    assert encode(encoder, ["one, two."]) == [
        reference_token_ids(tokenizer, "one, two.", 0)
    ]


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    path = get_tokenizer_path(TOKENIZER_FILES[0])
    text = "a <|endoftext|> b"
    assert 50256 in encode(Encoder(spark, path, 0), [text])[0]
    assert 50256 not in encode(Encoder(spark, path, 0, special_as_text=True), [text])[0]


def test_packed_sequences_contain_each_piece_once_without_gaps(spark, many_partitions):
    path = get_tokenizer_path(TOKENIZER_FILES[1])
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in ROWS:
        ids = reference_token_ids(tokenizer, text, 1)
        pieces = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        expected += [
            (doc_id, n, 64 * n, len(ids), as_bytes(ids)) for n, ids in enumerate(pieces)
        ]

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, ROWS), Encoder(spark, path, 1), 64), 64
    )
    rows = packed_df.collect()
    assert_rows([row[:5] for row in rows], expected)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    n_tokens = sum(row.length for row in rows)
    assert sum(len(sequence.ids) for sequence in sequences.values()) == 4 * n_tokens
    assert max(sequence.length for sequence in sequences.values()) == 64
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) < 1.03 * n_tokens / 64
    )


@pytest.mark.parametrize(
    ("plane_bits", "block_ids"), [(BYTE_PLANES, 50), (BIT_PLANES, 1000)]
)
def test_token_files_round_trip(
    spark, many_partitions, configure, tmp_path, plane_bits, block_ids
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    path = get_tokenizer_path(TOKENIZER_FILES[0])
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    n_tokens = 0
    for doc_id, text in ROWS:
        ids = reference_token_ids(tokenizer, text, 0)
        expected.append((doc_id, n_tokens, len(ids), as_bytes(ids)))
        n_tokens += len(ids)

    write_tokens(
        documents(spark, ROWS),
        output_dir,
        Encoder(spark, path, 0),
        block_ids,
        plane_bits,
    )
    assert_rows(read_tokens(spark, output_dir), expected)
    index = read_chunk_index(spark, output_dir).orderBy("start").collect()
    end_offsets = [chunk.start + chunk.n_ids for chunk in index]
    assert [0, *end_offsets] == [*(chunk.start for chunk in index), n_tokens]
    for chunk in pq.read_table(f"{output_dir}/chunks").to_pylist():
        assert len(chunk["blocks"]) == -(-chunk["n_ids"] // block_ids)
    expected_in_range = [
        row for row in expected if row[1] >= 1000 and row[1] + row[2] <= 3000
    ]
    assert_rows(read_token_range(spark, output_dir, 1000, 3000), expected_in_range)


def test_empty_input_produces_no_pieces_and_empty_files(spark, tmp_path):
    docs = documents(spark, [])
    encoder = Encoder(spark, get_tokenizer_path(TOKENIZER_FILES[0]), 0)
    assert pack_pieces(tokenize_into_pieces(docs, encoder)).collect() == []
    write_tokens(docs, str(tmp_path), encoder)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 10).collect() == []
