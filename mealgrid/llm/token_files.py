"""Entropy-coded token ID storage that supports parallel full scans and range reads.

A token folder holds two Parquet tables, so Spark's commit protocol protects the output from
failed and retried tasks:

``segments``
    One file per partition, sorted by ``doc_id``. Each row holds consecutive whole documents: their IDs
    and lengths, a frequency table, and the rANS blocks that share it, each with a checkpoint and checksum.
``parts``
    The starting token offset of each partition. Written last, so its presence marks the folder as complete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.arrays import Ragged, lengths_to_offsets, single_row_list_column
from mealgrid.llm.pretokens import PRETOKEN_BATCH_BYTES, read_tokenizer
from mealgrid.llm.rans import FrequencyTable, decode, encode, balanced_block_length
from mealgrid.llm.tables import LARGE_ROW_PARQUET_OPTIONS
from mealgrid.llm.texts import split_text_batches
from mealgrid.llm.token_ids import TextEncoder, supports_pretoken_splitting
from mealgrid.operators.sizing import shuffle_partitions

_SEGMENT_SCHEMA = """part int, tokens_before long, tokens long, doc_ids array<long>, doc_tokens array<long>,
    symbols array<int>, frequencies array<int>, block_length long,
    blocks array<struct<checkpoint: binary, words: binary, checksum: long>>"""
_BLOCK_TYPE = pa.struct(
    {"checkpoint": pa.binary(), "words": pa.binary(), "checksum": pa.int64()}
)
_PART_SCHEMA = "part int, part_start long"


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    by_pretoken: bool,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Yield small batches of ``doc_id`` and ``ids``, appending ``end_id`` to each document."""
    encoder = TextEncoder(tokenizer_json, by_pretoken)
    for batch in split_text_batches(batches, PRETOKEN_BATCH_BYTES):
        for row_slice, ids in encoder.encode(batch["text"]):
            terminated_ids = Ragged(
                np.insert(ids.values, ids.offsets[1:], end_id),
                lengths_to_offsets(ids.lengths + 1),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": terminated_ids.to_lists()}
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_tokens: int
) -> Iterator[pa.Table]:
    """Combine tokenised batches into tables of at least ``min_tokens`` tokens. The last may be smaller."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_tokens += len(batch["ids"].values)
        if buffered_tokens >= min_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_segments(
    segments: Iterable[pa.Table], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encode the segments of one partition, each with its own frequency table."""
    tokens_before = 0
    for segment in segments:
        ids = Ragged.from_lists(segment["ids"])
        freq_table = FrequencyTable.of(ids.values)
        block_length = balanced_block_length(len(ids.values), block_tokens)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "tokens_before": [tokens_before],
                "tokens": [len(ids.values)],
                "doc_ids": single_row_list_column(segment["doc_id"].combine_chunks()),
                "doc_tokens": single_row_list_column(ids.lengths),
                "symbols": single_row_list_column(freq_table.symbols),
                "frequencies": single_row_list_column(freq_table.frequencies),
                "block_length": [block_length],
                "blocks": single_row_list_column(
                    pa.array(encode(ids.values, freq_table, block_length), _BLOCK_TYPE)
                ),
            }
        )
        tokens_before += len(ids.values)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    block_tokens: int = 1 << 15,
    segment_tokens: int = 1 << 21,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id``, and write the IDs to a new folder, sorted by ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. No special tokens are added. A null or empty
    text produces only ``end_id``. Rows with a null ``doc_id`` sort last, and rows with duplicate IDs
    are all written, ordered by text hash. Other columns are ignored. Empty input produces a folder
    that reads back as empty.
    """
    tokenizer_json = read_tokenizer(tokenizer_file).decode()
    by_pretoken = supports_pretoken_splitting(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_segments(
            _coalesce_batches(
                _tokenize_batches(batches, tokenizer_json, by_pretoken, end_id),
                segment_tokens,
            ),
            block_tokens,
        )

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange(
        shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
        **LARGE_ROW_PARQUET_OPTIONS
    ).parquet(f"{folder}/segments")

    segments = docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(
        f"{folder}/segments"
    )
    partition_sizes = segments.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    part_start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments and add each one's global token offset as ``start``."""
    # Small enough to broadcast: one row per written partition.
    partition_offsets = (
        spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts").hint("broadcast")
    )
    segments = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{folder}/segments")
        .join(partition_offsets, "part")
    )
    return segments.withColumn("start", F.col("part_start") + F.col("tokens_before"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_range(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    """Return a segment's tokens in ``[start, stop)``, decoding only the blocks that overlap the range."""
    freq_table = FrequencyTable(
        segment["symbols"].values.to_numpy(), segment["frequencies"].values.to_numpy()
    )
    block_length = segment["block_length"].as_py()
    blocks = segment["blocks"].values[
        start // block_length : (stop - 1) // block_length + 1
    ]
    return decode(blocks.to_pylist(), freq_table, block_length)[start % block_length :][
        : stop - start
    ]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a token folder as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian unsigned
    32-bit integers, including the end token. A block checksum mismatch fails the job.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = _decode_range(segment, 0, segment["tokens"].as_py()).astype("<u4")
            lengths = segment["doc_tokens"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": Ragged(ids, offsets).to_bytes(),
                }
            )

    return _read_segments_with_offsets(spark, folder).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and binary ``ids`` per overlapping segment."""

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offset = segment["start"].as_py()
            ids = _decode_range(
                segment,
                max(start - offset, 0),
                min(stop - offset, segment["tokens"].as_py()),
            )
            yield pa.record_batch(
                {"start": [max(start, offset)], "ids": [ids.astype("<u4").tobytes()]}
            )

    overlapping_segments = _read_segments_with_offsets(spark, folder).where(
        f"greatest(start, {start}) < least(start + tokens, {stop})"
    )
    return overlapping_segments.mapInArrow(decode_ranges, "start long, ids binary")
