"""SentencePiece vocabulary loading and streaming Viterbi tokenization.

The pieces that occur in a text form a lattice over its character boundaries. The best path to each
boundary is stored as a backpointer. A later piece can only start within the last ``window``
boundaries, where ``window`` is the maximum piece length. Once the paths to all of those converge on
one boundary, the pieces before it are final, so they are emitted and dropped from the buffer.

In a unigram model, the transition score is the piece's score. A BPE model has ranks instead of
scores, but a sequence is a valid encoding if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A transition therefore
scores 0 if that holds and -inf otherwise, and the only valid path has the ids used in training.
"""

import re
import struct
from array import array
from collections.abc import Callable, Collection, Iterator
from itertools import cycle
from math import inf

import ahocorasick

# Encoding cache limits: maximum segment length in characters, and maximum number of entries.
MEMO_LENGTH, MEMO_SIZE = 48, 400_000

# Maximum number of cached transition scores, one per pair of pieces.
MEMO_PAIRS = 500_000

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADDS_SPACE, _REMOVES_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PIECE = -1


class PieceModel:
    """A unigram or BPE model that has byte fallback and leaves texts unnormalised.

    Other models cannot give every text back, and are refused with a ``ValueError``.
    """

    def __init__(self, model_proto: bytes):
        fields = list(_iter_protobuf_fields(model_proto))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_REMOVES_SPACES, True)
            or kinds.count(_BYTE) != 256
            or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                "The model must be a lossless unigram or BPE one, with byte fallback"
            )

        self.prefix = " " if normalizer.get(_ADDS_SPACE, True) else ""
        self._texts = [
            piece[_TEXT].decode().replace(_SPACE_MARKER, " ") for piece in pieces
        ]
        self._scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        self.spellings = list(map(_decode_piece, self._texts, kinds))
        self._ids = {
            self._texts[i]: i for i, kind in enumerate(kinds) if kind == _NORMAL
        }
        self._byte_ids = {
            self.spellings[i][0]: i for i, kind in enumerate(kinds) if kind == _BYTE
        }
        self.window = max(map(len, self._ids))

        is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self._gain = self._merge_gain if is_bpe else self._unigram_gain
        self._unbeatable = 0.0 if is_bpe else inf
        self._gains = {
            piece_id: _ScoreGainCache(self, piece_id) for piece_id in self._ids.values()
        }
        self._pairs_worked_out = 0
        self._lengths = list(map(len, self._texts))
        self._lattice = ahocorasick.Automaton()
        for text, piece_id in self._ids.items():
            self._lattice.add_word(text, (len(text), piece_id, self._gains[piece_id]))
        self._lattice.make_automaton()
        self._stretches = _build_pretokenizer_pattern(self._ids)
        self._remembered = _EncodingCache(self._encode_stretch)

    def encode(self, text: str) -> bytes:
        """Encode a text as packed 32-bit token ids.

        All paths converge at a boundary that no piece can span, so the segments between such
        boundaries are encoded independently, and common segments are cached.
        """
        segments = self._stretches.findall(self.prefix + text) if text else ()
        return b"".join(map(self._remembered.__getitem__, segments))

    def viterbi(self, segment: str) -> Iterator[list[int]]:
        """Yield the best path's ids for in-vocabulary text, in chunks as they become final."""
        # Best path score and last piece id for each boundary, starting at the last committed one.
        scores, backpointers = [0.0], [_NO_PIECE]
        offset = 1
        last_end = 0
        next_check = 2 * self.window
        best_score, upper_bound = -inf, self._unbeatable
        for match_end, (length, piece_id, transition_scores) in self._lattice.iter(
            segment
        ):
            end = match_end + offset
            if end == last_end:
                if best_score < upper_bound:
                    score = (
                        scores[end - length]
                        + transition_scores[backpointers[end - length]]
                    )
                    if score > best_score:
                        scores[end], backpointers[end], best_score = (
                            score,
                            piece_id,
                            score,
                        )
                continue
            best_score = (
                scores[end - length] + transition_scores[backpointers[end - length]]
            )
            if end > next_check:
                commit_pos = self._meeting_point(backpointers)
                yield self._trace(backpointers, commit_pos)
                del scores[:commit_pos], backpointers[:commit_pos]
                # Delay the next check by as many steps as this one took, to keep runtime linear.
                offset, end, next_check = (
                    offset - commit_pos,
                    end - commit_pos,
                    2 * (end - commit_pos),
                )
            last_end = end
            scores.append(best_score)
            backpointers.append(piece_id)
        yield self._trace(backpointers, last_end)

    def gain(self, previous: int, piece_id: int) -> float:
        """Score the transition from ``previous`` to ``piece_id``, clearing the cache when full."""
        self._pairs_worked_out += 1
        if self._pairs_worked_out % MEMO_PAIRS == 0:
            for transition_scores in self._gains.values():
                transition_scores.clear()
        return self._gain(previous, piece_id)

    def _meeting_point(self, backpointers: list[int]) -> int:
        """Return the last boundary shared by the best paths to every boundary in the window."""
        frontier = set(range(len(backpointers) - self.window, len(backpointers)))
        while len(frontier) > 1:
            frontier.remove(latest := max(frontier))
            frontier.add(latest - self._lengths[backpointers[latest]])
        return frontier.pop()

    def _trace(self, backpointers: list[int], end: int) -> list[int]:
        path, lengths = [], self._lengths
        while end:
            path.append(piece_id := backpointers[end])
            end -= lengths[piece_id]
        return path[::-1]

    def _encode_stretch(self, segment: str) -> bytes:
        ids = array("i")
        if segment[0] in self._ids:
            for chunk in self.viterbi(segment):
                ids.extend(chunk)
        else:
            ids.extend(self._byte_ids[byte] for byte in segment.encode())
        return ids.tobytes()

    def _unigram_gain(self, previous: int, piece_id: int) -> float:
        return self._scores[piece_id]

    def _merge_gain(self, previous: int, piece_id: int) -> float:
        """Return 0 if BPE encodes the two pieces' combined text as the same pieces, else -inf."""
        expected = [self._texts[i] for i in (previous, piece_id) if i != _NO_PIECE]
        symbols = list("".join(expected))
        while merges := [
            (-self._scores[self._ids[pair]], pos)
            for pos, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in self._ids
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return 0.0 if symbols == expected else -inf


class _EncodingCache(dict):
    """Lazily populated cache of token ids per segment.

    Common segments tend to appear early, so the newest entries are evicted first. The whole cache
    is cleared periodically in case the input distribution has changed.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._shares_to_keep = cycle([0.75] * 31 + [0])

    def __missing__(self, segment: str) -> bytes:
        if len(segment) > MEMO_LENGTH:
            return self._encode(segment)
        if len(self) >= MEMO_SIZE:
            target_size = MEMO_SIZE * next(self._shares_to_keep)
            while len(self) > target_size:
                self.popitem()
        return self.setdefault(segment, self._encode(segment))


class _ScoreGainCache(dict):
    """Lazily populated cache of transition scores into one piece, keyed by previous piece id."""

    __slots__ = ("_model", "_piece")

    def __init__(self, model: PieceModel, piece_id: int):
        self._model, self._piece = model, piece_id

    def __missing__(self, previous: int) -> float:
        self[previous] = self._model.gain(previous, self._piece)
        return self[previous]


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text only at boundaries that no piece can span.

    Characters that share a piece belong to one *script*, and a segment stays within a script. If
    spaces only occur at the start of pieces, they belong to no script and prefix a segment.
    """
    prefix = (
        " "
        if " " in pieces and not any(" " in piece.lstrip(" ") for piece in pieces)
        else ""
    )
    scripts: list[set[str]] = []
    for piece in (piece.lstrip(prefix) for piece in pieces):
        if len(piece) > 1 and not any(script.issuperset(piece) for script in scripts):
            merged = set(piece).union(
                *(script for script in scripts if not script.isdisjoint(piece))
            )
            scripts = [
                merged,
                *(script for script in scripts if script.isdisjoint(piece)),
            ]
    script_patterns = [
        f"[{re.escape(''.join(script))}]+"
        for script in sorted(scripts, key=len, reverse=True)
    ]
    char_pattern = (
        f"[{re.escape(''.join(piece for piece in pieces if len(piece) == 1))}]"
    )
    return re.compile(
        f"{prefix and ' *'}(?:{'|'.join([*script_patterns, char_pattern])})|.",
        re.DOTALL,
    )


def _decode_piece(text: str, kind: int) -> bytes:
    """Decode a piece to the bytes it represents."""
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: "\N{REPLACEMENT CHARACTER}", _CONTROL: ""}[
        kind
    ].encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
