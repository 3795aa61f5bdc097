"""Parse a SentencePiece model file and expose its vocabulary as an Arrow table."""

import struct
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa

from cartcast.errors import ModelError

SPACE_MARK = "▁"

# A merge priority packs the rank above `POSITION_BITS` bits for the position in the word. Each
# merge is encoded as two priorities: that of the step in which it is applied, then its own.
POSITION_BITS = 10
_PRIORITY_BITS = 31
POSITION_INCREMENT = 1 << _PRIORITY_BITS | 1

# A completed piece is encoded as a merge that sorts after all others, with its id as the rank.
FINISHED = 1 << 2 * _PRIORITY_BITS
NO_PIECE = (1 << _PRIORITY_BITS - POSITION_BITS) - 1

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# The unknown piece's surface form, and its penalty relative to the lowest-scoring piece.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by id, with `SPACE_MARK` replaced by spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    leading_space: bool = True

    @classmethod
    def from_bytes(cls, content: bytes) -> "PieceModel":
        """Parse a lossless unigram or BPE model. Raise `ModelError` for any other model."""
        model = _parse_protobuf_fields(content)
        trainer = _parse_protobuf_fields(b"".join(model[2]))
        normalizer = _parse_protobuf_fields(b"".join(model[3]))
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        kinds = tuple(_last_or_default(entry[3], NORMAL) for entry in entries)
        model_type = _last_or_default(trainer[3], _UNIGRAM)
        unsupported = {
            "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": not _last_or_default(trainer[35], False),
            "white space as a suffix": _last_or_default(trainer[24], False),
            "Unicode normalisation": _last_or_default(normalizer[2], b""),
            "collapsed white space": _last_or_default(normalizer[4], True),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ModelError(f"the SentencePiece model has {', '.join(reasons)}")
        return cls(
            pieces=tuple(
                entry[1][-1].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", _last_or_default(entry[2], bytes(4)))[0]
                for entry in entries
            ),
            kinds=kinds,
            is_bpe=model_type == _BPE,
            leading_space=bool(_last_or_default(normalizer[3], True)),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }

    def ranks(self) -> dict[str, int]:
        """Return each normal piece's dense rank by descending score, where 0 is the best."""
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(self.scores), reverse=True))
        }
        return {
            piece: rank_by_score[self.scores[i]]
            for piece, i in self.ids_of(NORMAL).items()
        }

    def byte_ids(self) -> list[int]:
        """Return the fallback id of each byte value, used for out-of-vocabulary characters."""
        ids = self.ids_of(BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]

    def unknown_cost(self) -> float:
        return _UNKNOWN_PENALTY - min(
            self.scores[i] for i in self.ids_of(NORMAL).values()
        )

    def piece_table(self) -> pa.Table:
        """Build a (piece, id, cost) table whose minimum-cost segmentation matches the model's.

        A unigram piece's cost is its negative log-probability. A BPE piece's cost is the list of
        merges that build it, followed by its `FINISHED` entry. BPE always applies the best-ranked,
        leftmost available merge, so its segmentation has the lexicographically smallest sorted list.
        """
        ids = self.ids_of(NORMAL)
        if self.is_bpe:
            ranks = self.ranks()
            costs = pa.array(
                [_compute_bpe_merges(piece, i, ranks) for piece, i in ids.items()]
            )
        else:
            costs = pa.array([-self.scores[i] for i in ids.values()], pa.float64())
        table = {
            "piece": list(ids),
            "id": pa.array(ids.values(), pa.int32()),
            "cost": costs,
        }
        return pa.table(table).drop_null()

    def surfaces(self) -> pa.Array:
        """Return the decoded bytes for each id, plus a final entry for out-of-range ids."""
        special_surfaces = {UNKNOWN: _UNKNOWN_SURFACE, CONTROL: ""}
        surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        return pa.array([*surfaces, _UNKNOWN_SURFACE.encode()], pa.binary())


def _compute_bpe_merges(
    piece: str, piece_id: int, ranks: dict[str, int]
) -> list[int] | None:
    """Return the BPE merges that build `piece` from its characters, or None if unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    step_priority = 0
    while len(boundaries) > 2:
        pairs = (piece[start:stop] for start, stop in zip(boundaries, boundaries[2:]))
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            return None
        rank, i = min(candidates)
        priority = rank << POSITION_BITS | boundaries[i]
        # A merge that outranks its prerequisite is applied in the same step as that prerequisite.
        step_priority = max(step_priority, priority)
        merges.append(step_priority << _PRIORITY_BITS | priority)
        del boundaries[i + 1]
    return [*merges, FINISHED | piece_id << POSITION_BITS]


def _last_or_default(values: list, default: object) -> object:
    return values[-1] if values else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
