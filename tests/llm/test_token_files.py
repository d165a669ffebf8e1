import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mealgrid.llm.queries import stored_token_ids
from mealgrid.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode,
    encode,
    balanced_block_length,
)
from mealgrid.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from mealgrid.llm.token_ids import TextEncoder, supports_pretoken_splitting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir, to_tuples

BYTE_BPE = "byte_bpe_50k.json"


def tokenize_with_reference(docs, tokenizer_file=BYTE_BPE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    ids_by_doc = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in docs
    ]
    starts = accumulate(map(len, ids_by_doc), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(docs, starts, ids_by_doc)
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=90),
    st.integers(1, 40),
)
def test_blocks_round_trip(symbols, repeats):
    message = np.tile(symbols, repeats)
    table = FrequencyTable.of(message)
    length = balanced_block_length(len(message), 500)
    assert (
        decode(encode(message, table, length), table, length)[: len(message)].tolist()
        == message.tolist()
    )


def test_blocks_compress_near_entropy_and_decode_independently():
    message = np.random.default_rng(0).zipf(1.3, 8 * 32768) % 50_000
    table = FrequencyTable.of(message)
    blocks = encode(message, table, 32768)
    entropy_bytes = -np.log2(np.bincount(message)[message] / len(message)).sum() / 8
    assert (
        sum(len(block["words"]) + len(block["checkpoint"]) for block in blocks)
        < 1.03 * entropy_bytes
    )
    assert (decode([blocks[5]], table, 32768) == message[5 * 32768 : 6 * 32768]).all()


@pytest.mark.parametrize("part", ["words", "checkpoint"])
def test_detects_corrupt_blocks(part):
    message = np.random.default_rng(0).integers(0, 1000, 4096)
    table = FrequencyTable.of(message)
    [block] = encode(message, table, 4096)
    # Deliberately corrupt the block by flipping one bit or truncating it.
    for corrupted in (bytes([block[part][0] ^ 1]) + block[part][1:], block[part][:-3]):
        with pytest.raises(CorruptBlockError):
            decode([block | {part: corrupted}], table, 4096)


def test_pretoken_encoding_matches_reference_on_random_texts():
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    fragments = [
        *"abAZ   \n\n\r\t.,'!/*:sé×öÉяɏ1\0\u00a0\u2003\u0085\u3000語",
        "<|endoftext|>",
        "'ll",
        " the",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    assert supports_pretoken_splitting(tokenizer.to_str())
    encoded = TextEncoder(tokenizer.to_str(), by_pretoken=True).encode(pa.array(texts))
    actual = [
        ids for _, batch_ids in encoded for ids in batch_ids.to_lists().to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_stored_sample_tokens_match_reference_tokenizer(spark, tmp_path):
    result = stored_token_ids(spark, sample_dir("sf0.01"), str(tmp_path / "tokens"))
    expected = tokenize_with_reference(
        sorted(read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    )
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert_same_rows(result, [(*row[:3], zlib.crc32(row[3])) for row in expected])
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.3 * sum(
        row[2] for row in expected
    )


@pytest.mark.parametrize("tokenizer_file", [BYTE_BPE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_and_support_range_reads(
    spark, tmp_path, tokenizer_file
):
    rng = random.Random(2)
    fragments = [*"ab  \n\r\t.,'sé1\u00a0\u2003\u0085", "<|endoftext|>", "'ll"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "some words, " * 100_000]
    docs = [(-7, "twice"), (-7, "twice"), *enumerate(texts), (None, "no id")]
    shuffled_df = with_conflicting_columns(
        make_dataframe(spark, rng.sample(docs, len(docs))), "ids", "part", "start"
    )
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        shuffled_df, output_dir, tokenizer_file, block_tokens=1000, segment_tokens=5000
    )

    expected = tokenize_with_reference(docs, tokenizer_file)
    assert_same_rows(read_token_files(spark, output_dir), expected)
    chunks = sorted(to_tuples(read_token_range(spark, output_dir, 1234, 45_678)))
    assert (
        b"".join(ids for _, ids in chunks)
        == b"".join(row[3] for row in expected)[4 * 1234 : 4 * 45_678]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, tmp_path, rows):
    write_token_files(make_dataframe(spark, rows), str(tmp_path / "tokens"), BYTE_BPE)
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "tokens")), tokenize_with_reference(rows)
    )
