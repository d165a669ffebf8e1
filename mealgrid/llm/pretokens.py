"""Pre-tokenisation: split texts at boundaries no token can span, so each distinct piece is tokenised once per batch."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from mealgrid.llm.arrays import Ragged, lengths_to_offsets
from mealgrid.llm.texts import text_slices

# Larger batches deduplicate better: a smaller fraction of their pre-tokens is distinct.
PRETOKEN_BATCH_BYTES = 32 << 20


def read_tokenizer(name: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def _in_range(data: np.ndarray, bounds: bytes) -> np.ndarray:
    return (data >= bounds[0]) & (data <= bounds[1])


def find_pretoken_boundaries(text: Ragged) -> np.ndarray:
    """Return the start byte offset of each pre-token, followed by the end offset of the last one.

    Texts are split before a space or line feed that follows a visible character, between such a line feed
    and an uppercase A-Z, and between a lowercase Latin letter and punctuation in the range ``!`` to ``/``.
    """
    padded = np.concatenate((np.zeros(3, np.uint8), text.values, np.zeros(1, np.uint8)))
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace and SentencePiece's space marker all start with C2, E1, E2 or E3.
    follows_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ~_in_range(prev3, b"\xe1\xe3")
    is_boundary = follows_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:] |= (
        is_boundary[:-1] & (prev1[1:] == ord("\n")) & _in_range(current[1:], b"AZ")
    )
    # The letters à to ö are encoded as C3 A0 to C3 B6.
    is_boundary |= _in_range(current, b"!/") & (
        _in_range(prev1, b"az") | (prev2 == 0xC3) & _in_range(prev1, b"\xa0\xb6")
    )
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def any_token_spans_boundary(tokens: list[str]) -> bool:
    """Return whether any of the tokens spans a pre-token boundary."""
    text = Ragged.from_bytes(pa.array(tokens, pa.string()))
    return not np.isin(find_pretoken_boundaries(text), text.offsets).all()


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts. ``by_text`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    by_text: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "PreTokens":
        """Pre-tokenise one or more complete, valid UTF-8 texts. A null or empty text has no pre-tokens."""
        pretokens, counts = [], []
        for batch_slice in text_slices(texts):
            text = Ragged.from_bytes(texts[batch_slice])
            boundaries = find_pretoken_boundaries(text)
            pretokens.append(Ragged(text.values, boundaries).to_bytes())
            counts.append(np.diff(np.searchsorted(boundaries, text.offsets)))
        encoded = pa.concat_arrays(pretokens).dictionary_encode()
        by_text = Ragged(
            encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(counts))
        )
        return cls(encoded.dictionary.cast(pa.string()), by_text)
