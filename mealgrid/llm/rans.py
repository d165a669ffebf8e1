"""Static, interleaved range asymmetric numeral system (rANS) coding (Duda, 2013; Giesen, 2014).

Symbols are split into equal-length blocks that share a frequency table. Within a block they are
assigned round-robin to ``LANES`` coders, which write to a single stream of 32-bit words. The final
coder states form the block's checkpoint; given that and the table, a block decodes independently.
Each step is vectorised across all lanes of all blocks.
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np

from mealgrid.llm.arrays import lengths_to_offsets

LANES = 64
# A table has at least 2 ** 4 slots per symbol: enough to approach the entropy, while still fitting in cache.
_SPARE_BITS = 4
_WORD_BITS = 32
_MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the original symbols."""


@dataclass(frozen=True)
class FrequencyTable:
    """The distinct ``symbols`` in ascending order and their ``frequencies``, normalised to sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, message: np.ndarray) -> "FrequencyTable":
        """Build a table from a non-empty message, scaling counts so that every symbol has a frequency of at least 1."""
        counts = np.bincount(message)
        symbols = np.flatnonzero(counts)
        n_slots = 1 << (len(symbols).bit_length() + _SPARE_BITS)
        frequencies = np.maximum(
            counts[symbols] * (n_slots - len(symbols)) // len(message), 1
        )
        frequencies = frequencies * n_slots // frequencies.sum()
        frequencies[
            np.argsort(-frequencies, kind="stable")[: n_slots - frequencies.sum()]
        ] += 1
        return cls(symbols.astype(np.int32), frequencies.astype(np.int32))

    @property
    def precision(self) -> int:
        """The precision in bits: log2 of the total frequency."""
        return int(self.frequencies.sum()).bit_length() - 1


def balanced_block_length(symbols: int, target_length: int) -> int:
    """Return a block length, a multiple of ``LANES``, that splits a message evenly into blocks near ``target_length``."""
    return LANES * math.ceil(symbols / (math.ceil(symbols / target_length) * LANES))


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))


def encode(message: np.ndarray, table: FrequencyTable, block_length: int) -> list[dict]:
    """Encode a message as blocks of ``checkpoint``, ``words`` and ``checksum``, padding with the final symbol."""
    blocks = np.pad(message, (0, -len(message) % block_length), "edge").reshape(
        -1, block_length // LANES, LANES
    )
    frequency_by_symbol = np.zeros(table.symbols[-1] + 1, np.int64)
    frequency_by_symbol[table.symbols] = table.frequencies
    cumulative_frequencies = lengths_to_offsets(frequency_by_symbol)
    precision = table.precision
    by_step = np.ascontiguousarray(blocks.swapaxes(0, 1))
    states = np.full((len(blocks), LANES), _MIN_STATE, "<i8")
    words = np.empty(by_step.shape, "<u4")
    is_emitted = np.empty(by_step.shape, bool)
    # rANS is last-in, first-out, so encode in reverse to let the decoder read forwards.
    for step in reversed(range(len(by_step))):
        symbols = by_step[step].astype(np.intp)
        frequencies = frequency_by_symbol.take(symbols)
        needs_renorm = states >> (63 - precision) >= frequencies
        words[step], is_emitted[step] = states, needs_renorm
        quotients, remainders = np.divmod(
            states >> (needs_renorm * _WORD_BITS), frequencies
        )
        states = (
            (quotients << precision) + remainders + cumulative_frequencies.take(symbols)
        )
    return [
        {
            "checkpoint": state.tobytes(),
            "words": stream.compress(mask.ravel()).tobytes(),
            "checksum": _checksum(symbols),
        }
        for state, stream, mask, symbols in zip(
            states, words.swapaxes(0, 1), is_emitted.swapaxes(0, 1), blocks
        )
    ]


def decode(blocks: list[dict], table: FrequencyTable, block_length: int) -> np.ndarray:
    """Decode and concatenate any non-empty subset of a message's blocks. Raises :class:`CorruptBlockError` if corrupt."""
    if any(
        len(block["checkpoint"]) != 8 * LANES or len(block["words"]) % 4
        for block in blocks
    ):
        raise CorruptBlockError("a block is cut short")
    entry_by_slot = np.repeat(
        np.arange(len(table.symbols), dtype=np.min_scalar_type(len(table.symbols))),
        table.frequencies,
    )
    frequencies = table.frequencies.astype(np.int64)
    precision = table.precision
    cumulative_frequencies = lengths_to_offsets(frequencies)
    states = np.frombuffer(b"".join(block["checkpoint"] for block in blocks), "<i8")
    words = np.frombuffer(
        b"".join(block["words"] for block in blocks) or bytes(4), "<u4"
    )
    cursors = lengths_to_offsets(
        np.array([len(block["words"]) // 4 for block in blocks])
    )[:-1]
    by_step = np.empty((block_length // LANES, len(states)), np.int32)
    for symbols in by_step:
        slots = states & ((1 << precision) - 1)
        entries = entry_by_slot.take(slots).astype(np.intp)
        symbols[:] = table.symbols.take(entries)
        states = (
            frequencies.take(entries) * (states >> precision)
            + slots
            - cumulative_frequencies.take(entries)
        )
        # Renormalise: lanes below the minimum state read the next words from their block's stream, in lane order.
        renorm_lanes = np.flatnonzero(states < _MIN_STATE)
        words_read = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
        cursors += words_read
        positions = np.repeat(cursors - np.cumsum(words_read), words_read) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
            positions, mode="clip"
        )
    decoded = np.ascontiguousarray(
        by_step.reshape(len(by_step), len(blocks), LANES).swapaxes(0, 1)
    )
    if (states != _MIN_STATE).any() or [block["checksum"] for block in blocks] != list(
        map(_checksum, decoded)
    ):
        raise CorruptBlockError("a block does not match its checksum")
    return decoded.ravel()
