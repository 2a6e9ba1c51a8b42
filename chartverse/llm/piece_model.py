"""A SentencePiece vocabulary as sorted arrays that whole batches of substrings can probe."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chartverse.llm.arrays import SortedHashes, sizes_to_offsets
from chartverse.llm.words import HASH_MULTIPLIER
from chartverse.sources.folders import Folder

SPACE_MARK = "▁"
NO_PIECE = -1
EMPTY_HASH = 1

# Characters are folded into this many classes to tabulate which of them are ever neighbours within a piece.
CHARACTER_CLASSES = 1024


@dataclass(frozen=True)
class MergeSteps:
    """How byte-pair encoding builds each piece from its characters.

    The steps of piece ``p`` begin at ``first[p]``. A step gives the symbols then at both edges, as hashes, and
    the score of the next merge. A piece's last step has the score minus infinity.
    """

    first: np.ndarray
    head_hashes: np.ndarray
    head_powers: np.ndarray
    tail_hashes: np.ndarray
    next_scores: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """``keys`` holds the sorted hashes of all pieces and of their prefixes, and ``key_pieces`` their ids.

    ``key_pieces`` ends with ``NO_PIECE`` for a hash that is no key, and ``scores`` with minus infinity for
    ``NO_PIECE``. ``merges`` is set only for a byte-pair model.
    """

    surfaces: pa.BinaryArray
    scores: np.ndarray
    keys: SortedHashes
    key_pieces: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    adds_space: bool
    classes: np.ndarray
    joinable: np.ndarray
    merges: MergeSteps | None

    def pieces_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.key_pieces[self.keys.find(hashes)]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether byte-pair encoding builds both neighbours without ever merging across their border."""
        steps = self.merges
        apart = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = steps.first[left]
        right = steps.first[right]
        while len(pairs):
            border = (steps.tail_hashes[left] - EMPTY_HASH) * steps.head_powers[
                right
            ] + steps.head_hashes[right]
            across = self.scores[self.pieces_of(border)]
            in_left = steps.next_scores[left]
            in_right = steps.next_scores[right]
            # The best score merges first, and among equal ones the leftmost.
            crossed = (across > in_left) & (across >= in_right)
            apart[pairs[crossed]] = False
            going = ~crossed & np.isfinite(np.maximum(in_left, in_right))
            left = (left + (in_left >= in_right))[going]
            right = (right + (in_left < in_right))[going]
            pairs = pairs[going]
        return apart


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or byte-pair model file. Only lossless models are accepted.

    A ``path`` with a scheme is read through the running session's file systems, and any other from the local disk.
    """
    folder, _, name = path.rpartition("/")
    is_shared = bool(urlsplit(path).scheme)
    content = (
        Folder(SparkSession.active(), folder).read_bytes(name)
        if is_shared
        else Path(path).read_bytes()
    )
    proto = ModelProto.FromString(content)
    _validate_lossless(proto)
    kinds = ModelProto.SentencePiece
    ids, surfaces, byte_ids = {}, [b""] * len(proto.pieces), np.zeros(256, np.int32)
    surfaces[proto.trainer_spec.unk_id] = proto.trainer_spec.unk_surface.encode()
    for number, entry in enumerate(proto.pieces):
        if entry.type == kinds.NORMAL:
            ids[text := entry.piece.replace(SPACE_MARK, " ")] = number
            surfaces[number] = text.encode()
        elif entry.type == kinds.BYTE:
            byte_ids[value := int(entry.piece[1:-1], 16)] = number
            surfaces[number] = bytes([value])
    scores = np.array([entry.score for entry in proto.pieces] + [-np.inf])

    merges = None
    if proto.trainer_spec.model_type == TrainerSpec.BPE:
        merges, ids = _merge_steps(ids, scores)
    prefixes = {text[:end] for text in ids for end in range(1, len(text) + 1)}
    keys, key_pieces = zip(
        *sorted((_hash(prefix), ids.get(prefix, NO_PIECE)) for prefix in prefixes)
    )
    classes, joinable = _neighbour_table(ids)
    return PieceModel(
        surfaces=pa.array(surfaces, pa.binary()),
        scores=scores,
        keys=SortedHashes(np.array(keys, np.uint64)),
        key_pieces=np.array([*key_pieces, NO_PIECE], np.int32),
        byte_ids=byte_ids,
        unknown_id=proto.trainer_spec.unk_id,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
        classes=classes,
        joinable=joinable,
        merges=merges,
    )


def _validate_lossless(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    texts = {entry.piece for entry in proto.pieces if entry.type == entry.NORMAL}
    faults = {
        "is neither unigram nor byte-pair": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "has user-defined pieces": any(
            entry.type == entry.USER_DEFINED for entry in proto.pieces
        ),
        "has pieces of characters that it lacks": not texts.issuperset("".join(texts)),
    }
    if found := [fault for fault, applies in faults.items() if applies]:
        raise ValueError(f"unsupported model: it {' and '.join(found)}")


def _hash(text: str) -> int:
    value, step = EMPTY_HASH, int(HASH_MULTIPLIER)
    for character in text:
        value = (value + ord(character)) * step % 2**64
    return value


def _merge_steps(
    ids: dict[str, int], scores: np.ndarray
) -> tuple[MergeSteps, dict[str, int]]:
    """The steps of all pieces, and those of the pieces that merging really arrives at."""
    score_of = dict(zip(ids, scores[list(ids.values())].tolist()))
    histories = {text: list(_merge_history(text, score_of)) for text in ids}
    first = np.zeros(len(scores), np.int64)
    first[list(ids.values())] = sizes_to_offsets(
        [len(history) for history in histories.values()]
    )[:-1]
    heads, tails, next_scores = zip(
        *(step for history in histories.values() for step in history)
    )
    hash_of = {text: _hash(text) for text in ids}
    steps = MergeSteps(
        first=first,
        head_hashes=np.array([hash_of[head] for head in heads], np.uint64),
        head_powers=HASH_MULTIPLIER
        ** np.array([len(head) for head in heads], np.uint64),
        tail_hashes=np.array([hash_of[tail] for tail in tails], np.uint64),
        next_scores=np.array(next_scores),
    )
    return steps, {
        text: number for text, number in ids.items() if histories[text][-1][0] == text
    }


def _merge_history(
    text: str, score_of: dict[str, float]
) -> Iterator[tuple[str, str, float]]:
    symbols = list(text)
    while True:
        scores = [
            score_of.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best = max(scores, default=-np.inf)
        yield symbols[0], symbols[-1], best
        if best == -np.inf:
            return
        place = scores.index(best)
        symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]


def _neighbour_table(ids: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The class of each code point, and which classes may be neighbours. Class 0 has no neighbours."""
    pairs = np.array(
        [*{(ord(left), ord(right)) for text in ids for left, right in pairwise(text)}],
        int,
    )
    points = np.unique(pairs)
    classes = np.zeros(points.max(initial=0) + 2, np.int32)
    classes[points] = 1 + np.arange(len(points)) % (CHARACTER_CLASSES - 1)
    joinable = np.zeros((CHARACTER_CLASSES, CHARACTER_CLASSES), bool)
    joinable[tuple(classes[pairs.reshape(-1, 2)].T)] = True
    return classes, joinable
