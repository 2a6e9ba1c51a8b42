"""SentencePiece encoding (batched Viterbi search) and decoding.

The distinct words in a batch are grouped by length, and each group's lattice is searched in one vectorized pass.
Substring hashes are looked up in the sorted piece keys, and one argmax per position gives every word's backpointer.

A unigram model selects the path with the highest total score. Byte-pair encoding (BPE) scores are merge ranks, so
maximizing their total does not reproduce the merge result. The BPE search therefore also rejects adjacent pieces
whose boundary a merge would cross. Exactly one path remains, which is the model's tokenization (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8, size

from chartverse.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from chartverse.llm.frames import with_batch_column, limit_batch_bytes
from chartverse.llm.piece_model import (
    CHARACTER_CLASSES,
    EMPTY_HASH,
    NO_PIECE,
    PieceModel,
)
from chartverse.llm.words import HASH_MULTIPLIER, to_code_points

POSITIONS_AT_ONCE = 250_000
CACHE_SLOTS = 1_000_003


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``piece_ids`` column encoding the full ``text``. Null or empty text gives an empty array.

    Out-of-vocabulary characters fall back to their UTF-8 bytes. So does a literal U+2581, which SentencePiece treats
    as a space. This is the only difference from SentencePiece's ids, and it makes decoding lossless for every text.

    Unigram ties are broken in favour of the shortest last piece, then the piece before it, and so on; BPE models have
    no ties. Runtime is linear in text length, but a long run with no split points is processed on its own, at about
    20,000 characters per second. All rows are preserved, including duplicates, and empty input gives empty output.
    An existing ``piece_ids`` column is overwritten.
    """
    return with_batch_column(
        docs, "piece_ids", "array<int>", partial(encode_batch, model)
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column. A null array gives an empty string.

    Control pieces are dropped, null or unknown ids decode to the model's unknown token, and invalid UTF-8 becomes
    U+FFFD. All rows are preserved, and an existing ``decoded`` column is overwritten.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(model, ids)

    decoded = arrow_udf(decode, "binary")(coalesce("piece_ids", array()))
    return limit_batch_bytes(df).withColumn(
        "decoded", make_valid_utf8(decoded.cast("string"))
    )


def tokenize_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row and check whether decoding its ids reproduces the text.

    Returns ``doc_id``, ``piece_ids``, ``round_trip`` and ``n_pieces``; other input columns are dropped. Encoding and
    decoding run in one Python worker, which uses half the memory of chaining the two operators.
    """

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = encode_batch(model, texts)
        round_trip = pc.equal(decode_batch(model, ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["piece_ids", "round_trip"]
        )

    tokenized = with_batch_column(
        docs, "tokenized", "piece_ids array<int>, round_trip boolean", encode_and_verify
    )
    return tokenized.select("doc_id", "tokenized.*").withColumn(
        "n_pieces", size("piece_ids")
    )


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    if model.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
    word_offsets, words = _pretokenize(model, texts)
    starts, counts, ids = _encode_words(model, words.dictionary)
    codes = words.indices.to_numpy()
    return list_array(
        sizes_to_offsets(counts[codes])[word_offsets],
        ids[concat_ranges(starts[codes], counts[codes])],
    )


def decode_batch(model: PieceModel, ids: pa.ListArray) -> pa.BinaryArray:
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    offsets, data = binary_buffers(model.surfaces.take(valid_ids))
    texts = binary_array(
        offsets[sizes_to_offsets(ids.value_lengths().to_numpy())], data
    )
    if not model.adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _pretokenize(
    model: PieceModel, texts: pa.Array
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split between characters that are never adjacent in a piece. This also handles scripts without spaces."""
    text_offsets, code_points = to_code_points(texts)
    splits = np.ones(len(code_points) + 1, bool)
    for start in range(0, len(code_points), POSITIONS_AT_ONCE):
        classes = model.classes.take(
            code_points[start : start + POSITIONS_AT_ONCE + 1], mode="clip"
        )
        splits[start + 1 : start + len(classes)] = ~model.joinable.take(
            classes[:-1] * CHARACTER_CLASSES + classes[1:]
        )
    splits[text_offsets] = True
    boundaries = np.flatnonzero(splits)
    return (
        np.searchsorted(boundaries, text_offsets),
        binary_array(4 * boundaries, code_points).dictionary_encode(),
    )


def _encode_words(
    model: PieceModel, words: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode UTF-32 words, returning per-word start offsets, per-word piece counts and the flattened piece ids."""
    offsets, data = binary_buffers(words)
    code_points = np.frombuffer(data, "<u4")
    starts = offsets[:-1] // 4
    lengths = np.diff(offsets) // 4
    order = np.argsort(lengths)
    group_offsets = run_offsets(
        lengths[order], sizes_to_offsets(lengths[order])[:-1] // POSITIONS_AT_ONCE
    )
    pair_cache = _PiecePairCache(model) if model.merges else None
    id_starts, counts = np.zeros((2, len(words)), np.int64)
    ids = [np.zeros(0, np.int32)]
    for group in np.split(order, group_offsets)[1:-1]:
        chars = code_points[starts[group] + np.arange(lengths[group[0]])[:, None]]
        counts[group], piece_ids = (
            _viterbi(model, chars, pair_cache)
            if len(chars) > 1
            else _encode_single_characters(model, chars[0])
        )
        ids.append(piece_ids)
    id_starts[order] = sizes_to_offsets(counts[order])[:-1]
    return id_starts, counts, np.concatenate(ids, dtype=np.int32)


def _encode_single_characters(
    model: PieceModel, code_points: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Encode single-character words with byte fallback. Every out-of-vocabulary character forms such a word."""
    pieces = model.pieces_of(
        (code_points.astype(np.uint64) + EMPTY_HASH) * HASH_MULTIPLIER
    )
    ids = [
        model.byte_ids[list(chr(code_point).encode())] if piece == NO_PIECE else [piece]
        for code_point, piece in zip(code_points, pieces)
    ]
    return [len(piece_ids) for piece_ids in ids], np.concatenate(ids)


def _build_lattice(model: PieceModel, chars: np.ndarray) -> np.ndarray:
    """Build a lattice where ``[size - 1, end - 1, word]`` holds that substring's piece id, or ``NO_PIECE``."""
    code_points = chars.ravel()
    stride = chars.shape[1]
    positions = np.arange(len(code_points))
    hashes = np.full(len(code_points), EMPTY_HASH, np.uint64)
    layers = []
    while len(positions):
        hashes = (hashes + code_points[positions]) * HASH_MULTIPLIER
        key_indices = model.keys.find(hashes)
        layers.append(np.full(len(code_points), NO_PIECE, np.int32))
        layers[-1][positions] = model.key_pieces[key_indices]
        extendable = np.flatnonzero(
            (key_indices >= 0) & (positions + stride < len(code_points))
        )
        positions = positions[extendable] + stride
        hashes = hashes[extendable]
    return np.stack(layers).reshape(-1, *chars.shape)


def _viterbi(
    model: PieceModel, chars: np.ndarray, pair_cache: _PiecePairCache | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece counts and piece ids of equal-length words, each given as a column of code points."""
    lattice = _build_lattice(model, chars)
    length = len(chars)
    words = np.arange(chars.shape[1])
    best_scores = np.zeros((length + 1, len(words)))
    last_piece, backpointers = np.zeros((2, *best_scores.shape), np.int32)
    for end in range(1, length + 1):
        pieces = lattice[:end, end - 1]
        scores = best_scores[end - len(pieces) : end][::-1] + model.scores[pieces]
        if pair_cache:
            layer, word = np.nonzero(pieces[: end - 1] != NO_PIECE)
            invalid = ~pair_cache.stay_apart(
                last_piece[end - 1 - layer, word], pieces[layer, word]
            )
            scores[layer[invalid], word[invalid]] = -np.inf
        layer = scores.argmax(axis=0)
        best_scores[end], last_piece[end], backpointers[end] = (
            scores[layer, words],
            pieces[layer, words],
            end - 1 - layer,
        )

    on_path = np.zeros(best_scores.shape, bool)
    ends = np.full(len(words), length)
    while len(words):
        on_path[ends, words] = True
        ends = backpointers[ends, words]
        words, ends = words[ends > 0], ends[ends > 0]
    return on_path.sum(axis=0), last_piece.T[on_path.T]


class _PiecePairCache:
    """A fixed-size, direct-mapped cache of ``PieceModel.stay_apart`` results, since piece pairs recur often."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._entries = np.full(CACHE_SLOTS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left.astype(np.int64) << 30) + right
        slots = pair_keys % CACHE_SLOTS
        entries = self._entries[slots]
        if (misses := entries >> 1 != pair_keys).any():
            entries[misses] = (pair_keys[misses] << 1) + self._model.stay_apart(
                left[misses], right[misses]
            )
            self._entries[slots[misses]] = entries[misses]
        return entries & 1 == 1
