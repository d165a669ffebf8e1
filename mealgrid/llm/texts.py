"""Size-bounded text batching and vectorised word tokenisation with NumPy."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mealgrid.llm.arrays import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 20


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into slices of at most ``max_bytes``. An oversized text is kept whole in its own slice."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``max_bytes``."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_slices(batch["text"], max_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about ``max_bytes``."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_batches, result_type)(text_col)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges into ``data`` (the concatenated texts, with A-Z lowercased).

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = ALPHANUMERIC) -> "Words":
        """Split texts into maximal runs of ``word_bytes``, which must exclude the line feed. Nulls have no words."""
        lines = Ragged.from_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
            )
        )
        # Pad the buffer so that every word can be read eight bytes at a time.
        data = lines.values.tobytes().lower() + b"\n" * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            lines.offsets[:-1],
            starts,
            ends,
            np.searchsorted(starts, lines.offsets),
        )

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        words_and_separators = Ragged(
            np.frombuffer(self.data, np.uint8), boundaries
        ).to_bytes()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``stem_bytes`` bytes if given."""
        lengths = (
            self.ends - self.starts
            if stem_bytes is None
            else np.minimum(self.ends - self.starts, stem_bytes)
        )
        hashes = self._hash_eight(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_hashes = self._hash_eight(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each start offset, together with the number of bytes remaining in the word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        remaining = remaining.astype(np.uint64)
        word_blocks = uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8))
        return mix_hash64(word_blocks + remaining * 0x9E3779B97F4A7C15)
