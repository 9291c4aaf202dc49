"""Tests that streaming Viterbi token IDs match SentencePiece and decode to the original text."""

import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_random_words,
    read_document_rows,
    with_conflicting_columns,
)
from trayline.llm.pieces import PieceModel
from trayline.llm.queries import tokenized_documents
from trayline.llm.tokenizing import DEFAULT_MODEL, decode_documents, encode_documents


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


def encode_to_ids(model, text):
    return memoryview(model.encode(text)).cast("i").tolist()


def build_unigram_model_file(scores, byte_count=256):
    """Serialize a synthetic model: scored pieces, then byte pieces, with no space normalization."""
    pieces = [(text, score, 1) for text, score in scores.items()]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(byte_count)]
    entries = (
        bytes([10, len(text)])
        + text.encode()
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in pieces
    )
    normalizer = bytes([26, 4, 24, 0, 32, 0])
    return b"".join(bytes([10, len(entry)]) + entry for entry in entries) + normalizer


def test_corpus_token_ids_match_sentencepiece(spark, medium_dir, library):
    texts = {row[0]: row[1] for row in read_document_rows(medium_dir)}
    rows = tokenized_documents(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, token_ids, n_tokens, round_trips in rows:
        assert token_ids == library.encode(texts[doc_id])
        assert n_tokens == len(token_ids) and round_trips


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters="▁")) | st.text(" ae-=.\n")
)
def test_arbitrary_text_token_ids_match_sentencepiece(model, library, text):
    assert encode_to_ids(model, text) == library.encode(text)


@pytest.mark.parametrize(
    "unit", ["a", " ", "-", "ab", "".join(generate_random_words(1, 50))]
)
def test_viterbi_emits_tokens_incrementally_for_long_input(model, library, unit):
    text = (unit * 5001)[:5001]
    chunks = list(model.viterbi(" " + text))
    assert sum(chunks, []) == library.encode(text)
    assert max(map(len, chunks)) <= 4 * model.window


def test_full_caches_do_not_change_token_ids(model_file, library, monkeypatch):
    monkeypatch.setattr("trayline.llm.pieces.MEMO_SIZE", 8)
    monkeypatch.setattr("trayline.llm.pieces.MEMO_PAIRS", 500)
    text = " ".join(generate_random_words(1, 300) * 2)
    assert encode_to_ids(PieceModel(model_file), text) == library.encode(text)


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(1)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
    ]
    scores = {piece: -rng.randint(1, 40) / 4 for piece in pieces}
    model = PieceModel(build_unigram_model_file(scores))
    vocab = list(scores)
    for length in range(1, 200, 3):
        text = "".join(rng.choices("ab", k=length))
        best = [0.0]
        for end in range(1, length + 1):
            suffixes = (piece for piece in scores if text.endswith(piece, 0, end))
            best.append(
                max(best[end - len(piece)] + scores[piece] for piece in suffixes)
            )
        tokens = [vocab[token_id] for token_id in encode_to_ids(model, text)]
        assert "".join(tokens) == text and sum(map(scores.get, tokens)) == best[-1]


def test_unigram_mode_scores_match_sentencepiece(model_file):
    # The appended protobuf fields set the model type and disable the leading space, whose score
    # of -1e9 would cause precision loss in SentencePiece's float32 sums.
    unigram_proto = model_file + bytes([18, 2, 24, 1, 26, 4, 24, 0, 32, 0])
    model = PieceModel(unigram_proto)
    library = SentencePieceProcessor(model_proto=unigram_proto)
    for seed in range(200):
        text = "the" + "".join(generate_random_words(seed, 12))
        actual = encode_to_ids(model, text)
        expected = library.encode(text)
        assert sum(map(library.get_score, actual)) == sum(
            map(library.get_score, expected)
        )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(build_unigram_model_file({"a": -1.0}, byte_count=0))


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    rows = decode_documents(encoded_df.withColumnRenamed("text", "original")).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(row.round_trips and row.text == (row.original or "") for row in rows)
    assert_columns_preserved(encoded_df)
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_invalid_ids_decode_to_replacement_characters(spark, library):
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_arrays = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [-1, None, 10**6, utf8_lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(list(zip(id_arrays)), "token_ids array<int>")
    assert [row.text for row in decode_documents(encoded_df).collect()] == [
        None,
        "",
        "hi",
        "�" * 4,
    ]
