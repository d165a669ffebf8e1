"""Token counting for SentencePiece BPE models, with merges vectorised across all pre-tokens in a batch.

Pre-tokens are stored as one ragged array of symbols. Each pass merges the lowest-ranked pair in every
sequence and drops sequences with no merges left. The number of remaining symbols is the token count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mealgrid.llm.arrays import Ragged, find_in_sorted, lengths_to_offsets
from mealgrid.llm.pretokens import (
    PRETOKEN_BATCH_BYTES,
    PreTokens,
    read_tokenizer,
    any_token_spans_boundary,
)
from mealgrid.llm.texts import map_texts, text_slices

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)
# A sequence needs one pass per merge, so the cost is quadratic in its length.
_MAX_VECTORIZED_MERGE_LENGTH = 1024
_MERGE_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class MergeRules:
    """A BPE vocabulary as lookup arrays: code point to symbol, and symbol pair to merge rank and result.

    ``ranks`` and ``results`` have one more entry than ``pairs``: a sentinel for pairs that never merge.
    ``neighbours`` holds the code point pairs that are adjacent in at least one piece.
    """

    symbols: np.ndarray
    unknown: int
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> "MergeRules":
        """Build rules from piece scores. Two pieces merge if they concatenate to a third; higher scores merge first."""
        ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        rank_by_id = np.unique(-np.array(list(scores.values())), return_inverse=True)[1]
        merges = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pairs, results = np.array(merges, np.int64).reshape(-1, 2).T
        id_by_code_point = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        symbols = np.full(max(id_by_code_point) + 2, len(ids), np.int64)
        symbols[list(id_by_code_point)] = list(id_by_code_point.values())
        neighbours = np.unique(
            [
                ord(left) << 32 | ord(right)
                for piece in ids
                for left, right in pairwise(piece)
            ]
        )
        ranks = np.append(rank_by_id[results], _NO_MERGE)
        return cls(
            symbols, len(ids), pairs.copy(), ranks, np.append(results, 0), neighbours
        )

    def count(
        self, pretokens: list[str], count_long_run: Callable[[str], int] | None = None
    ) -> np.ndarray:
        """Count the tokens in each pre-token. Out-of-vocabulary characters count as one token per UTF-8 byte.

        Pre-tokens are split into runs wherever no piece contains the two adjacent characters. Very long
        runs are delegated to ``count_long_run``, if provided.
        """
        text = "".join(pretokens).replace(" ", _SPACE_MARK)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        )
        is_boundary = np.pad(
            find_in_sorted(self.neighbours, code_points[:-1] << 32 | code_points[1:])
            < 0,
            1,
        )
        is_boundary[offsets] = True
        runs = Ragged(
            self.symbols.take(code_points, mode="clip"), np.flatnonzero(is_boundary)
        )

        is_long = (runs.lengths > _MAX_VECTORIZED_MERGE_LENGTH) & (
            count_long_run is not None
        )
        counts = np.empty(len(runs), np.int64)
        vectorized_runs = runs.take(~is_long)
        counts[~is_long] = self._survivors(
            vectorized_runs.values, vectorized_runs.lengths
        )
        counts[is_long] = [
            count_long_run(text[slice(*runs.offsets[run : run + 2])])
            for run in np.flatnonzero(is_long)
        ]
        extra_bytes = (runs.values == self.unknown) * sum(
            code_points >= threshold for threshold in _UTF8_STEPS
        )
        return (
            Ragged(counts, np.searchsorted(runs.offsets, offsets)).sums()
            + Ragged(extra_bytes, offsets).sums()
        )

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return find_in_sorted(self.pairs, left << 32 | right)

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges."""
        # Terminate each sequence with the unknown symbol to prevent merges across sequences.
        symbols = np.insert(symbols, np.cumsum(lengths), self.unknown)
        rules = self._rule(symbols, np.roll(symbols, -1))
        counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            spans = counts[active] + 1
            # Pack the position into the low bits so that rank ties go to the leftmost pair.
            best = np.minimum.reduceat(
                self.ranks[rules] << 32 | np.arange(len(rules)),
                lengths_to_offsets(spans)[:-1],
            )
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.results[rules[positions]]
            rules[positions - 1] = self._rule(
                symbols[positions - 1], symbols[positions]
            )
            rules[positions] = self._rule(symbols[positions], symbols[positions + 2])
            keep_mask = np.repeat(can_merge, spans)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            rules = rules[keep_mask]
            active = active[can_merge]
            counts[active] -= 1
        return counts


def _extract_merge_rules(model: SentencePieceProcessor) -> MergeRules:
    """Extract a model's merge rules. Raises ``ValueError`` if it is not a supported BPE model."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    rules = MergeRules.from_scores(scores)
    probe = " Unnormalised  ﬁne\ttokenisation \U0010fffd "
    if (
        model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        or rules.count([f" {probe}"])[0] != len(model.encode(probe))
        or any_token_spans_boundary(
            [piece.replace(_SPACE_MARK, " ") for piece in scores]
        )
    ):
        raise ValueError(
            "expected a BPE model with byte fallback, no normalisation and no pieces across words"
        )
    return rules


def with_token_counts(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    Rows are counted independently, without a shuffle, so duplicates are preserved. A null or empty text
    has 0 tokens, and strings such as ``<s>`` are treated as plain text. An existing ``n_tokens`` column
    is replaced. Mergeable runs of over 1,024 characters, such as a line of dashes, fall back to the
    model itself and are still counted exactly.
    """
    model = SentencePieceProcessor(model_proto=read_tokenizer(model_file))
    rules = _extract_merge_rules(model)
    # The model prepends a space to its input. An out-of-vocabulary sentinel stops it from merging with the run.
    sentinel = "\U0010fffd"
    n_sentinel_tokens = len(model.encode(sentinel))

    def count_long_run(run: str) -> int:
        return len(model.encode(sentinel + run)) - n_sentinel_tokens

    def count_tokens(texts: pa.Array) -> pa.Array:
        pretokens = PreTokens.of(texts)
        slices = text_slices(pretokens.distinct, _MERGE_BATCH_BYTES)
        batch_counts = (
            rules.count(pretokens.distinct[batch_slice].to_pylist(), count_long_run)
            for batch_slice in slices
        )
        counts = np.concatenate([np.empty(0, np.int64), *batch_counts])
        return pa.array(
            Ragged(counts[pretokens.by_text.values], pretokens.by_text.offsets).sums()
        )

    prefixed_text = F.concat(
        F.lit(" "), F.nullif(F.make_valid_utf8(text_col), F.lit(""))
    )
    return docs.withColumn(
        "n_tokens", map_texts(count_tokens, prefixed_text, "long", PRETOKEN_BATCH_BYTES)
    )
