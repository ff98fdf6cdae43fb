"""Length-delimited records with masked CRC-32C checksums, as in TFRecord files.

Each record consists of the payload length (8 bytes), the length checksum (4), the payload, and
the payload checksum (4). All integers are little-endian.
"""

import numpy as np

from ratewake.llm.arrays import lengths_to_offsets, ranges

HEADER_BYTES, TRAILER_BYTES = 12, 4

_CASTAGNOLI_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_LANE_BYTES = 64


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(_CASTAGNOLI_POLYNOMIAL)
    return table


def _apply_shift(shift_table: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Apply a linear map, given as one lookup table per byte, to 32-bit CRC states."""
    state_bytes = (
        np.ascontiguousarray(states, "<u4").view(np.uint8).reshape(*states.shape, 4)
    )
    return np.bitwise_xor.reduce(
        [shift_table[byte].take(state_bytes[..., byte]) for byte in range(4)]
    )


def _build_zero_shift_tables() -> list[np.ndarray]:
    """Build lookup tables where entry ``n`` advances a CRC state over ``2 ** n`` zero bytes."""
    values = np.arange(256, dtype=np.uint32)
    tables = [np.array([_build_crc_table(), values, values << 8, values << 16])]
    for _ in range(40):
        tables.append(_apply_shift(tables[-1], tables[-1]))
    return tables


_ZERO_SHIFT_TABLES = _build_zero_shift_tables()


def _advance_over_zeros(states: np.ndarray, zero_counts: np.ndarray) -> np.ndarray:
    for power in range(int(zero_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(zero_counts >> power & 1)
        states[indices] = _apply_shift(_ZERO_SHIFT_TABLES[power], states[indices])
    return states


def crc32c(messages: list[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    Because a CRC is linear, all messages are split into lanes that are processed in parallel, four
    bytes at a time. Each lane's state is then advanced over the remaining length of its message.
    """
    sizes = np.array([len(message) for message in messages], np.int64)
    lane_counts = sizes // _LANE_BYTES + 1
    padded = b"".join(
        bytes(_LANE_BYTES - len(message) % _LANE_BYTES) + message
        for message in messages
    )
    states = np.zeros(lane_counts.sum(), np.uint32)
    for word in np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4).T:
        states = _apply_shift(_ZERO_SHIFT_TABLES[2], states ^ word)
    states = _advance_over_zeros(
        states, -_LANE_BYTES * ranges(1 - lane_counts, lane_counts)
    )
    initial = _advance_over_zeros(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    return ~(
        np.bitwise_xor.reduceat(states, lengths_to_offsets(lane_counts)[:-1]) ^ initial
    )


def _masked_checksums(messages: list[bytes]) -> list[bytes]:
    """Compute masked CRCs, so checksums embedded in a payload do not weaken its own checksum."""
    crc = crc32c(messages)
    masked = (crc >> 15 | crc << 17) + np.uint32(_MASK_DELTA)
    return [value.to_bytes(4, "little") for value in masked.tolist()]


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Encode each payload as a length-delimited record with checksums."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def unframe_records(records: list[bytes]) -> list[bytes]:
    """Validate each record's length and both checksums, and return the payloads."""
    payloads = [record[HEADER_BYTES:-TRAILER_BYTES] for record in records]
    if frame_records(payloads) != records:
        raise CorruptRecordError("a record does not match its length or checksums")
    return payloads
