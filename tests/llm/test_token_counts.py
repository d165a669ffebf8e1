import random

import pytest
from sentencepiece import SentencePieceProcessor

from mealgrid.llm import token_counts
from mealgrid.llm.queries import document_token_counts
from mealgrid.llm.token_counts import MergeRules, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    read_sample_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, sample_dir

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def count():
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(MODEL))
    return lambda text: len(tokenizer.encode(text or ""))


def test_merges_highest_scoring_pair_first_with_leftmost_tiebreak():
    rules = MergeRules.from_scores(
        {"a": -9, "b": -9, "c": -9, "bc": -1, "ab": -2, "aa": -3, "aab": -4}
    )
    assert rules.count(["abc", "aab", "aaa", "aaabc", "é", "a🙂b"]).tolist() == [
        2,
        1,
        2,
        3,
        2,
        6,
    ]


@pytest.mark.parametrize("batch_bytes", [200_000, token_counts.PRETOKEN_BATCH_BYTES])
def test_sample_counts_match_sentencepiece_across_batch_sizes(
    spark, count, monkeypatch, batch_bytes
):
    monkeypatch.setattr(token_counts, "PRETOKEN_BATCH_BYTES", batch_bytes)
    result = document_token_counts(spark, sample_dir("sf0.01"))
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert "Exchange" not in physical_plan(result)
    docs = read_sample_rows("sf0.01", "documents", "doc_id", "text")
    assert_same_rows(
        result,
        [
            (doc_id, len(text.encode()), count(text), count(text) > 4096)
            for doc_id, text in docs
        ],
    )


def test_counts_edge_case_random_and_long_texts(spark, count):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("abA the  \n\r.,;'é▁語🧪\u00a0-=0", k=rng.randrange(80)))
        for _ in range(2000)
    ]
    long_texts = [
        "a" * 300_000,
        " " * 50_000,
        "x" + " " * 1000 + "y",
        "ab." + "=" * 2000,
        "some words, " * 150_000,
    ]
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts, *long_texts]
    ]
    result = with_token_counts(
        with_conflicting_columns(make_dataframe(spark, rows), "n_tokens"), MODEL
    )
    assert_same_rows(result, [(None, text, count(text)) for _, text in rows])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_same_rows(
        with_token_counts(make_dataframe(spark, rows), MODEL),
        [(*row, 0) for row in rows],
    )
