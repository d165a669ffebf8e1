"""Word shingle sets and neighbourhoods (blocking keys) for finding candidate pairs of similar documents.

Almost all document pairs share no shingles and have a Jaccard distance of exactly 1. Pivots cannot
distinguish such documents, so a metric join needs a blocking step first. Prefix filtering does this
without false negatives: with all shingles in one global order, rarest first, two sufficiently similar
sets must share a shingle in their prefixes. Each shingle maps to the neighbourhood of the first document
containing it, so a group of near-duplicates has one or two neighbourhoods rather than one per shingle.

Document frequencies are computed in three stages, each working on a bounded part of the corpus: count
shingles per document chunk, sum the partial counts per shingle bucket, and join the shared shingles
back to each chunk. Even a shingle that occurs in every document costs only one entry per chunk.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.arrays import (
    Ragged,
    find_in_sorted,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix_hash64,
)
from mealgrid.llm.texts import NOT_WHITE_SPACE, Words, text_slices
from mealgrid.operators.sizing import shuffle_partitions

_CHUNK_BYTES = 6 << 20
# The binary columns are packed arrays with one entry per shingle.
_SHINGLE_COUNTS_SCHEMA = (
    "bucket long, chunk long, keys binary, counts binary, holders binary"
)
_SHARED_SHINGLES_SCHEMA = (
    "chunk long, bucket long, keys binary, rarities binary, holders binary"
)
_SHINGLE_SETS_SCHEMA = "node long, digest binary, copies long, size long, items array<long>, neighbourhoods array<long>"


def _batch_shingles(texts: pa.Array, width: int) -> Ragged:
    words = Words.of(texts, NOT_WHITE_SPACE)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that shingles never span texts and a short text still yields one shingle.
    offsets = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = words.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[shift : shift + len(hashes)]
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingles = Ragged(
        mix_hash64(hashes[concat_ranges(offsets[:-1], counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )
    for start, stop in pairwise(shingles.offsets.tolist()):
        shingles.values[start:stop].sort()
    return shingles.where(is_run_start(shingles.rows, shingles.values))


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles. A shorter text forms a single shingle."""
    batches = [_batch_shingles(texts[rows], width) for rows in text_slices(texts)] or [
        _batch_shingles(texts, width)
    ]
    lengths = np.concatenate([batch.lengths for batch in batches])
    return Ragged(
        np.concatenate([batch.values for batch in batches]), lengths_to_offsets(lengths)
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """The three stages of shingle counting.

    Shingles are counted by a truncated key: the bucket plus 32 more hash bits. A collision only
    overestimates frequency, which can add a neighbourhood but never removes one.
    """

    width: int
    threshold: Fraction
    buckets: int

    def _shingles(self, chunk: pa.Table) -> tuple[Ragged, np.ndarray]:
        sets = shingle_sets(chunk["text"].combine_chunks(), self.width)
        return sets, (sets.values >> 32) % self.buckets << 32 | sets.values & 0xFFFFFFFF

    def tally(self, chunk: pa.Table) -> pa.Table:
        """Compute each shingle's document frequency within a chunk, and the first document containing it."""
        # Sort so that document indices are deterministic across task retries.
        sets, keys = self._shingles(chunk.sort_by("digest"))
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        keys = keys[order[run_starts]]
        counts = np.diff(run_starts, append=len(order))
        first_docs = np.minimum.reduceat(sets.rows[order], run_starts)
        # Sorting each bucket by first document creates runs that compress well in the shuffle.
        order = np.argsort(keys >> 32 << 32 | first_docs)
        run_starts = np.flatnonzero(is_run_start(keys >> 32))
        offsets = np.append(run_starts, len(keys))
        packed = {"keys": keys, "counts": counts, "holders": first_docs}
        return pa.table(
            {
                "bucket": keys[run_starts] >> 32,
                "chunk": pa.repeat(chunk["chunk"][0], len(run_starts)),
            }
            | {
                name: Ragged(values[order].astype("<u4"), offsets).to_bytes()
                for name, values in packed.items()
            }
        )

    def add_up(self, partial_counts: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts; return each chunk's shared shingles with log frequency and first document."""
        keys, counts, first_docs = (
            Ragged.from_bytes(partial_counts[name], "<u4")
            for name in ("keys", "counts", "holders")
        )
        distinct_keys, key_indices = np.unique(keys.values, return_inverse=True)
        doc_frequencies = np.bincount(key_indices, counts.values)[key_indices]
        is_shared = doc_frequencies > 1
        shared_keys = keys.where(is_shared)
        key_indices = key_indices[is_shared]
        global_first_docs = np.full(len(distinct_keys), np.iinfo(np.int64).max, "<i8")
        chunk_first_docs = (
            partial_counts["chunk"].to_numpy()[shared_keys.rows] << 32
            | first_docs.values[is_shared]
        )
        np.minimum.at(global_first_docs, key_indices, chunk_first_docs)
        # A coarse log scale keeps a passage's shingles adjacent in sort order, even if its copies were edited.
        log_frequencies = np.log2(doc_frequencies[is_shared]).astype(np.uint8)
        return pa.table(
            {
                "chunk": partial_counts["chunk"],
                "bucket": partial_counts["bucket"],
                "keys": shared_keys.to_bytes(),
                "rarities": Ragged(log_frequencies, shared_keys.offsets).to_bytes(),
                "holders": Ragged(
                    global_first_docs[key_indices], shared_keys.offsets
                ).to_bytes(),
            }
        ).filter(shared_keys.lengths > 0)

    def locate(self, chunk: pa.Table, shared: pa.Table) -> pa.Table:
        """Return each document's set size and neighbourhoods, plus its shared shingles if it has a neighbourhood."""
        sets, keys = self._shingles(chunk)
        shared_keys = Ragged.from_bytes(shared["keys"], "<u4")
        shared_keys = (
            shared["bucket"].to_numpy()[shared_keys.rows] << 32 | shared_keys.values
        )
        key_order = np.argsort(shared_keys)
        indices = find_in_sorted(shared_keys[key_order], keys)

        # A match must contain at least `min_overlap` of a document's shingles, and only shared shingles can count.
        min_overlap = -(
            -sets.lengths * self.threshold.numerator // self.threshold.denominator
        )
        prefix_lengths = np.maximum(
            Ragged(indices >= 0, sets.offsets).sums() - np.maximum(min_overlap, 1) + 1,
            0,
        )
        keep_mask = (indices >= 0) & np.repeat(prefix_lengths > 0, sets.lengths)
        items = sets.where(keep_mask)
        indices = key_order[indices[keep_mask]]

        log_frequencies = Ragged.from_bytes(shared["rarities"]).values[indices]
        first_docs = Ragged.from_bytes(shared["holders"], "<i8").values[indices]
        prefix_indices = np.lexsort((first_docs, log_frequencies, items.rows))[
            concat_ranges(items.offsets[:-1], prefix_lengths)
        ]
        blocking_keys = Ragged(
            first_docs[prefix_indices], lengths_to_offsets(prefix_lengths)
        )
        return pa.table(
            {name: chunk[name] for name in ("node", "digest", "copies")}
            | {"size": sets.lengths, "items": items.to_lists()}
            | {
                "neighbourhoods": blocking_keys.where(
                    is_run_start(blocking_keys.rows, blocking_keys.values)
                ).to_lists()
            }
        )


def build_sets_with_neighbourhoods(
    texts: DataFrame,
    selected: DataFrame,
    text_bytes: int,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build shingle sets for the ``texts`` (``node``, ``digest``, ``text``) listed in ``selected`` with their ``copies``.

    Each output row also has a set ``size`` and ``neighbourhoods``; any two documents that meet the Jaccard
    threshold share a neighbourhood. ``items`` holds the shingles that also occur in other documents,
    and is empty if the document has too few of them to match any other.
    """
    parallelism = min(
        texts.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(texts)
    )
    n_chunks = max(math.ceil(text_bytes / _CHUNK_BYTES), parallelism)
    counter = _ShingleCounter(width, threshold, buckets=n_chunks)
    # Union the selected ids with the texts, so one shuffle covers the filtering and both passes over each chunk.
    by_chunk = (
        texts.unionByName(selected, allowMissingColumns=True)
        .withColumn("chunk", F.pmod(F.xxhash64("node"), F.lit(n_chunks)))
        .repartition(shuffle_partitions(texts), "chunk")
        .groupBy("chunk", "node", "digest")
        .agg(F.max("text").alias("text"), F.max("copies").alias("copies"))
        .where("copies IS NOT NULL")
        .groupBy("chunk")
    )
    partial_counts = by_chunk.applyInArrow(
        lambda chunk: counter.tally(chunk), _SHINGLE_COUNTS_SCHEMA
    )
    shared = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: counter.add_up(bucket), _SHARED_SHINGLES_SCHEMA
    )
    cogrouped = by_chunk.cogroup(shared.groupBy("chunk"))
    sets = cogrouped.applyInArrow(
        lambda chunk, shingles: counter.locate(chunk, shingles), _SHINGLE_SETS_SCHEMA
    )
    return sets.withColumn("neighbourhoods", F.array_distinct("neighbourhoods"))
