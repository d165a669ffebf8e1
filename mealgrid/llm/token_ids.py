"""Encode texts to the same token IDs as the ``tokenizers`` library while minimising time spent in it.

For a byte-level BPE tokenizer, each distinct pre-token in a large batch is encoded once. Most are plain
words that the pre-tokenizer regex would not split. These are passed to the BPE model in bulk, joined
by a separator byte that is never merged. Any other kind of tokenizer receives whole texts.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mealgrid.llm.arrays import Ragged, list_column
from mealgrid.llm.pretokens import PreTokens, any_token_spans_boundary
from mealgrid.llm.texts import text_slices

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# The word separator (the NUL byte) and its representation in a byte-level vocabulary.
_FENCE, _FENCE_TOKEN = "\0", "Ā"
# The library is fastest when a string's token metadata fits in the CPU cache.
_WORDS_PER_STRING = 48
_BYTES_PER_CALL = 4096


def supports_pretoken_splitting(tokenizer_json: str) -> bool:
    """Return whether encoding pre-tokens separately is guaranteed to match encoding the whole text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and [token for token in model["vocab"] if _FENCE_TOKEN in token]
        == [_FENCE_TOKEN]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(f"{token['content'].strip()}a".isalpha() for token in added_tokens)
        and not any_token_spans_boundary([token["content"] for token in added_tokens])
    )


class TextEncoder:
    """A tokenizer for Arrow columns, with special tokens, truncation and padding disabled."""

    def __init__(self, tokenizer_json: str, by_pretoken: bool):
        self._by_pretoken = by_pretoken
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplitting = Tokenizer(self._tokenizer.model)
        self._unsplitting.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Encode a large batch, yielding small row slices with their token IDs. Null texts produce no tokens."""
        if not self._by_pretoken:
            for row_slice in text_slices(texts):
                yield row_slice, Ragged.from_bytes(
                    self._packed(texts[row_slice].fill_null("")), "<i4"
                )
            return
        pretokens = PreTokens.of(texts)
        is_word = pc.match_substring_regex(pretokens.distinct, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = pretokens.distinct.filter(is_word)
        non_words = pretokens.distinct.filter(~is_word)
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        packed_ids = pa.concat_arrays(
            [self._packed_words(words), self._packed(non_words)]
        ).take(indices)
        for row_slice in text_slices(texts):
            offsets = pretokens.by_text.offsets[row_slice.start : row_slice.stop + 1]
            ids = Ragged.from_bytes(
                packed_ids.take(pretokens.by_text.values[offsets[0] : offsets[-1]]),
                "<i4",
            )
            yield row_slice, Ragged(ids.values, ids.offsets[offsets - offsets[0]])

    def _packed(self, strings: pa.Array) -> pa.Array:
        """Encode strings into a binary column of packed 32-bit token IDs."""
        packed_ids = [pa.array([], pa.binary())]
        for row_slice in text_slices(strings, _BYTES_PER_CALL):
            batch = strings[row_slice].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = Ragged.from_rows(
                np.array(encoding.ids, "<i4"),
                np.array(encoding.word_ids, int),
                len(batch),
            )
            packed_ids.append(ids.to_bytes())
        return pa.concat_arrays(packed_ids)

    def _packed_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words in separator-joined groups, returning the same format as :meth:`_packed`."""
        groups = list_column(
            np.append(np.arange(0, len(words), _WORDS_PER_STRING), len(words)), words
        )
        id_list = []
        for joined in pc.binary_join(groups, _FENCE).to_pylist():
            id_list += self._unsplitting.encode_batch_fast(
                [joined + _FENCE], add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, "<i4")
        is_separator = ids == self._tokenizer.token_to_id(_FENCE_TOKEN)
        return (
            Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1))
            .where(~is_separator)
            .to_bytes()
        )
