"""Benchmark decontamination using a positional inverted index of the training texts.

The index is partitioned by document, as in a search engine. Each segment covers a few megabytes
of text and stores a postings list of positions for every term. Frequent terms and heavily duplicated
passages therefore cause no skew, postings are never shuffled during indexing or search, and a
persisted index can be reused for later benchmarks without rescanning the texts.

A phrase query starts from its rarest term: those postings, minus the term's offset in the phrase,
are the candidate start positions, which the remaining terms filter in order of increasing frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.arrays import (
    Ragged,
    bounded_slices,
    list_column,
    lengths_to_offsets,
    single_row_list_column,
    is_run_start,
    concat_ranges,
    struct_column,
)
from mealgrid.llm.tables import LARGE_ROW_PARQUET_OPTIONS
from mealgrid.llm.texts import Words, split_text_batches
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.scratch import materialize, new_scratch_folder

# Word positions run consecutively across a segment's documents. `positions` stores them as little-endian
# 32-bit integers grouped by term, and `term_counts` holds the length of each term's postings list.
_SEGMENT_SCHEMA = "doc_ids array<long>, doc_words array<long>, terms binary, term_counts array<int>, positions binary"
_MATCHES_SCHEMA = """segment long, place long, doc_id long, n_words long,
    matches array<struct<start: long, end: long, item_id: string>>"""
_CANDIDATE_BATCH_SIZE = 1 << 19
_NO_TERM = -1


def build_phrase_index(
    docs: DataFrame, path: str | None = None, *, segment_bytes: int = 2 << 20
) -> DataFrame:
    """Index each full ``text``, write the index to a new directory (scratch storage by default) and return it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row is
    a separate document, regardless of its ``doc_id``. Null text has no words, and a text larger than
    ``segment_bytes`` gets its own segment. Other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, segment_bytes):
            words = Words.of(batch["text"])
            terms = words.spellings().dictionary_encode()
            term_ids = terms.indices.to_numpy().astype(np.int64)
            postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
            yield pa.record_batch(
                {
                    "doc_ids": single_row_list_column(batch["doc_id"]),
                    "doc_words": single_row_list_column(np.diff(words.offsets)),
                    "terms": pc.binary_join(
                        single_row_list_column(terms.dictionary), b" "
                    ),
                    "term_counts": single_row_list_column(
                        np.bincount(term_ids).astype(np.int32)
                    ),
                    "positions": [postings.astype("<u4").tobytes()],
                }
            )

    path = path or new_scratch_folder(docs.sparkSession, "phrase-index").path
    index = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build_segments, _SEGMENT_SCHEMA
    )
    index.withColumn("segment", F.monotonically_increasing_id()).write.options(
        **LARGE_ROW_PARQUET_OPTIONS
    ).parquet(path)
    return open_phrase_index(docs.sparkSession, path)


def open_phrase_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`build_phrase_index`."""
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(path)


@dataclass(frozen=True)
class _Windows:
    """Benchmark n-grams. Row ``i`` of ``words`` is a window of ``item_ids[items[i]]``, as ``vocabulary`` indices."""

    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, width: int) -> "_Windows":
        """Build sliding windows of ``width`` words per item; a shorter item is one window padded with ``_NO_TERM``."""
        words = Words.of(benchmark["text"].combine_chunks())
        terms = words.spellings().dictionary_encode()
        lengths = np.diff(words.offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        items = np.repeat(np.arange(len(lengths)), counts)
        positions = concat_ranges(words.offsets[:-1], counts)[:, None] + np.arange(
            width
        )
        term_ids = terms.indices.to_numpy().take(positions, mode="clip")
        term_ids[np.arange(width) >= lengths[items, None]] = _NO_TERM
        return cls(
            terms.dictionary, term_ids, items, benchmark["item_id"].combine_chunks()
        )


class _Segment:
    """An index segment deserialised for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_starts = lengths_to_offsets(row["doc_words"].flatten().to_numpy())
        counts = row["term_counts"].flatten().to_numpy()
        self._terms = pc.split_pattern(row["terms"], b" ").flatten()
        self._postings = Ragged(
            Ragged.from_bytes(row["positions"], "<i4").values,
            lengths_to_offsets(counts),
        )
        self._keys = np.append(
            self._postings.rows << 32 | self._postings.values, np.iinfo(np.int64).max
        )

    def _next_position(
        self, terms: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if none."""
        base_keys = np.maximum(terms, 0) << 32
        return (
            self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
            - base_keys
        )

    def occurrences(
        self, windows: _Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item index, start and end position of every window match, in batches of bounded size."""
        segment_term_ids = (
            pc.index_in(windows.vocabulary, self._terms).fill_null(_NO_TERM).to_numpy()
        )
        phrases = np.append(segment_term_ids, _NO_TERM)[windows.words]
        candidate_ids = np.flatnonzero(
            ((phrases == _NO_TERM) == (windows.words == _NO_TERM)).all(axis=1)
        )
        counts = np.append(self._postings.lengths, len(self._keys))[
            phrases[candidate_ids]
        ]
        for batch in bounded_slices(
            counts.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            window_ids = candidate_ids[batch]
            phrase_ids, starts, ends = self._intersect(
                phrases[window_ids], np.argsort(counts[batch], axis=1), slop
            )
            yield windows.items[window_ids[phrase_ids]], starts, ends

    def _intersect(
        self, phrases: np.ndarray, term_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return each match's phrase index, start and end. ``term_order`` lists term offsets, rarest term first."""
        anchor_offsets = term_order[:, 0]
        anchors = self._postings.take(phrases[np.arange(len(phrases)), anchor_offsets])
        starts = (anchors.values - anchor_offsets[anchors.rows])[:, None] - np.arange(
            slop + 1
        )
        phrase_ids, starts = np.divmod(
            np.unique((anchors.rows[:, None] << 32 | starts)[starts >= 0]), 1 << 32
        )
        for offsets in term_order.T[1:]:
            terms = phrases[phrase_ids, offsets[phrase_ids]]
            expected_pos = starts + offsets[phrase_ids]
            is_match = (terms == _NO_TERM) | (
                self._next_position(terms, expected_pos) <= expected_pos + slop
            )
            phrase_ids = phrase_ids[is_match]
            starts = starts[is_match]

        # Every term is now within slop of its expected position. Also enforce term order and document boundaries.
        max_ends = starts + (phrases != _NO_TERM).sum(axis=1)[phrase_ids] + slop
        max_ends = np.minimum(
            max_ends, self.doc_starts[np.searchsorted(self.doc_starts, starts, "right")]
        )
        ends = starts
        for terms in phrases[phrase_ids].T:
            ends = np.where(
                terms == _NO_TERM,
                ends,
                np.minimum(self._next_position(terms, ends), max_ends) + 1,
            )
        is_match = (self._next_position(phrases[phrase_ids, 0], starts) == starts) & (
            ends <= max_ends
        )
        return phrase_ids[is_match], starts[is_match], ends[is_match]


def _merge_overlaps(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping intervals per item and return an array with three rows: item, start and end."""
    order = np.lexsort((starts, items))
    lows = (items << 32 | starts)[order]
    highs = np.maximum.accumulate((items << 32 | ends)[order])
    is_start = is_run_start(items[order])
    is_start[1:] |= lows[1:] >= highs[:-1]
    return np.stack(
        (
            lows[is_start] >> 32,
            lows[is_start] & 0xFFFFFFFF,
            highs[np.roll(is_start, -1)] & 0xFFFFFFFF,
        )
    )


def _search_segment(
    row: pa.RecordBatch, windows: _Windows, slop: int
) -> pa.RecordBatch:
    """Search a segment and return one row per document with its matches."""
    segment = _Segment(row)
    spans = [
        np.empty((3, 0), np.int64),
        *(_merge_overlaps(*batch) for batch in segment.occurrences(windows, slop)),
    ]
    merged = _merge_overlaps(*np.concatenate(spans, axis=1))
    items, starts, ends = merged[:, np.argsort(merged[1])]
    offsets = np.searchsorted(starts, segment.doc_starts)
    doc_starts = np.repeat(segment.doc_starts[:-1], np.diff(offsets))
    matches = struct_column(
        start=starts - doc_starts,
        end=ends - doc_starts,
        item_id=windows.item_ids.take(items),
    )
    doc_ids = row["doc_ids"].flatten()
    return pa.record_batch(
        {
            "segment": pa.repeat(row["segment"][0], len(doc_ids)),
            "place": np.arange(len(doc_ids)),
            "doc_id": doc_ids,
            "n_words": row["doc_words"].flatten(),
            "matches": list_column(offsets, matches),
        }
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(matches, F.expr("struct(0L AS words, 0L AS end)"), add_match)[
        "words"
    ]


def find_benchmark_passages(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return every indexed document with the passages it shares with ``benchmark`` (``item_id``, ``text``).

    Each item is split into sliding windows of ``window`` words; a shorter item is a single window, and
    an item with no words is skipped. With ``slop`` 0 a window must match exactly. Otherwise its words
    must occur in order with at most ``slop`` intervening words in total.

    The output columns are ``doc_id``; ``n_words``; ``matches``, the 0-based word ranges ``[start, end)``
    matched by each ``item_id``; ``n_hit``, the number of words covered by any match; and ``item_ids``,
    distinct and sorted as strings. An item with a null id counts towards ``n_hit`` but is omitted from
    ``item_ids``. Duplicate items have no effect, duplicate documents each keep their row, and an empty
    benchmark produces no matches.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, with one index scan per block.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and slop cannot be negative"
        )
    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    num_blocks = max(
        1,
        math.ceil(
            items_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
            / block_bytes
        ),
    )

    def search_block(block: int) -> DataFrame:
        block_df = items_df.where(
            f"text <> '' AND pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        )
        windows = _Windows.of(block_df.distinct().toArrow(), window)

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _search_segment(batch.slice(row, 1), windows, slop)
                    for row in range(len(batch))
                )

        return index.mapInArrow(search_segments, _MATCHES_SCHEMA)

    matches_df = search_block(0)
    if num_blocks > 1:
        # Materializing a block's hits frees its windows. Only the first block emits documents without matches.
        hit_dfs = (
            materialize(search_block(block).where("size(matches) > 0"))
            for block in range(1, num_blocks)
        )
        by_document = reduce(DataFrame.union, hit_dfs, matches_df).groupBy(
            "segment", "place", "doc_id", "n_words"
        )
        matches_df = by_document.agg(
            F.flatten(F.collect_list("matches")).alias("matches")
        )
    return matches_df.select(
        "doc_id", "n_words", F.array_sort("matches").alias("matches")
    ).withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "item_ids": F.array_sort(
                F.array_distinct(F.array_compact("matches.item_id"))
            ),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows whose text matches any benchmark window, keeping all columns.

    Each row is checked on its own text, even if its ``doc_id`` is null or duplicated. Null and empty texts are kept.
    """
    row_key = F.xxhash64("doc_id", "text").alias("doc_id")
    scratch_dir = new_scratch_folder(docs.sparkSession, "phrase-index")
    index = build_phrase_index(docs.select(row_key, "text"), scratch_dir.path)
    hits_df = find_benchmark_passages(index, benchmark, window=window, slop=slop).where(
        "n_hit > 0"
    )
    contaminated_df = materialize(hits_df.select("doc_id").distinct())
    scratch_dir.remove()
    keyed_df = docs.select(row_key, F.struct("*").alias("row"))
    return lookup_join(keyed_df, contaminated_df, ["doc_id"], "left_anti").select(
        "row.*"
    )
