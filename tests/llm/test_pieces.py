"""Test the Viterbi encoder against the SentencePiece library and verify lossless round trips."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chartverse.llm.piece_model import SPACE_MARK, load_piece_model
from chartverse.llm.pieces import (
    decode_batch,
    decode_pieces,
    encode_batch,
    encode_pieces,
)
from chartverse.llm.queries import sentencepiece_round_trip
from chartverse.llm.tables import piece_model_path
from tests.compare import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    index_by_id,
    make_docs_df,
    prose,
    stored,
    with_colliding_columns,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "    ",
        "the",
        "ing",
        "tion",
        "a",
        "s",
        "--",
        "==",
        ".",
        "\r\n",
        "при",
        "日本",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=40).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture
def proto():
    return ModelProto.FromString(Path(piece_model_path()).read_bytes())


def saved(proto, directory):
    path = directory / "changed.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


@given(TEXTS)
def test_piece_ids_match_sentencepiece(model, library, texts):
    texts = [text.replace(SPACE_MARK, " ") for text in texts]
    assert encode_batch(model, pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_of_adjacent_vocabulary_pieces_matches_sentencepiece(model, library):
    pieces = [
        library.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        for piece_id in range(len(library))
    ]
    texts = [left + right.strip() for left, right in zip(pieces, pieces[1:])]
    assert encode_batch(model, pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("positions", [1, 7])
def test_block_boundaries_do_not_affect_piece_ids(
    model, library, monkeypatch, positions
):
    monkeypatch.setattr("chartverse.llm.pieces.POSITIONS_AT_ONCE", positions)
    texts = ["the international stations", "", "привет 日本語", prose(0, 30)]
    assert encode_batch(model, pa.array(texts)).to_pylist() == library.encode(texts)


@given(TEXTS)
def test_round_trip_is_lossless(model, texts):
    texts = [*texts, f"{SPACE_MARK}a {SPACE_MARK}", "<s></s><unk><0x41>"]
    assert (
        decode_batch(model, encode_batch(model, pa.array(texts)))
        .cast(pa.string())
        .to_pylist()
        == texts
    )


def test_unigram_model_selects_highest_scoring_path(proto, tmp_path, sample_dir):
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -4 - piece_id % 97 / 8
    path = saved(proto, tmp_path)
    unigram = load_piece_model(path)
    texts = [doc.text for doc in stored(sample_dir, "documents")[:100]]
    actual = encode_batch(unigram, pa.array(texts))
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert [unigram.scores[ids].sum() for ids in actual.to_pylist()] == [
        unigram.scores[ids].sum() for ids in expected
    ]
    assert decode_batch(unigram, actual).cast(pa.string()).to_pylist() == texts


def test_selects_best_segmentation_and_breaks_ties_by_shorter_last_piece(
    proto, tmp_path
):
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -2 - piece_id % 2
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)}

    def iter_segmentations(text):
        if not text:
            yield []
        for end in (
            end for end in range(1, len(text) + 1) if text[:end] in piece_to_id
        ):
            yield from (
                [piece_to_id[text[:end]], *rest]
                for rest in iter_segmentations(text[end:])
            )

    def sort_key(path):
        pieces = [proto.pieces[piece_id] for piece_id in reversed(path)]
        return -sum(piece.score for piece in pieces), [
            len(piece.piece) for piece in pieces
        ]

    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aest", repeat=length)
    ]
    ranked_paths = [
        sorted(iter_segmentations(SPACE_MARK + word), key=sort_key) for word in words
    ]
    assert (
        sum(
            sort_key(best)[0] == sort_key(second)[0]
            for best, second, *_ in ranked_paths
        )
        > 1000
    )
    actual = encode_batch(load_piece_model(saved(proto, tmp_path)), pa.array(words))
    assert actual.to_pylist() == [paths[0] for paths in ranked_paths]


def test_loads_model_from_uri(spark, model):
    assert (
        load_piece_model(Path(piece_model_path()).absolute().as_uri()).surfaces
        == model.surfaces
    )


def test_rejects_model_with_lossy_normalisation(proto, tmp_path):
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalises text"):
        load_piece_model(saved(proto, tmp_path))


def test_handles_edge_case_and_long_texts(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "a" * 5000, "語" * 50_000, prose(0, 800_000), "one"]
    docs_df = with_colliding_columns(
        make_docs_df(spark, [(None, text) for text in texts])
    )
    decoded_df = decode_pieces(encode_pieces(docs_df, model), model)
    rows = collect_records(decoded_df)
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == (row.text or "")
        assert len(row.decoded) > 100_000 or row.piece_ids == library.encode(
            row.decoded
        )
    assert_colliding_columns_preserved(decoded_df.drop("piece_ids", "decoded"))
    assert (
        decode_pieces(encode_pieces(make_docs_df(spark, []), model), model).collect()
        == []
    )


def test_decoding_handles_null_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = [
        None,
        [],
        [1, word_id, 2],
        [word_id, -1, None, 10**6],
        [word_id, lead_byte_id],
    ]
    rows_by_id = index_by_id(
        decode_pieces(
            spark.createDataFrame(enumerate(ids), "doc_id long, piece_ids array<int>"),
            model,
        )
    )
    assert [rows_by_id[doc_id].decoded for doc_id in range(5)] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "word�",
    ]


def test_sample_documents_match_sentencepiece(spark, sample_dir, library):
    rows_by_id = index_by_id(sentencepiece_round_trip(spark, sample_dir))
    for doc in stored(sample_dir, "documents"):
        row = rows_by_id[doc.doc_id]
        expected_ids = library.encode(doc.text)
        assert (row.piece_ids, row.n_pieces, row.round_trip) == (
            expected_ids,
            len(expected_ids),
            True,
        )
