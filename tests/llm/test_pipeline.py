import random

import pytest

import corpus_pipeline
from mealgrid.llm.queries import LANGUAGE_WEIGHTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    apply_random_edits,
    make_dataframe,
    random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_tuples

TOXIC = set(range(0, 200, 10))
NEAR_COPIES = {200, 201}
LEAKED = {202}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(8)
    languages = rng.choices(["en", "de"], [9, 1], k=200)
    words = [random_words(rng, 80, language, 100) for language in languages]
    for doc_id in TOXIC:
        # Inject a placeholder for a toxic word.
        words[doc_id][40] = "blarg"
    benchmark_text = " ".join(random_words(rng, 15, "en", 100))
    injected_texts = [
        " ".join(words[1]),
        apply_random_edits(rng, words[2], 1),
        " ".join([*random_words(rng, 50, "en", 100), benchmark_text]),
    ]
    texts = zip(
        [*map(" ".join, words), *injected_texts, None, ""],
        [*languages, "en", "en", "en", None, None],
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, language, None, None)
            for doc_id, (text, language) in enumerate(texts)
        ],
        labels=[(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(150)],
        benchmark=[(1, benchmark_text)],
    )


def test_stages_remove_expected_rows_and_match_end_to_end_run(
    spark, corpus_dir, tmp_path
):
    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        input_docs, docs = docs, spark.createDataFrame(
            stage(spark, docs, corpus_dir).toArrow()
        ).coalesce(2)
        removed_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert removed_ids.pop("mixing")
    assert removed_ids == {
        "toxicity": TOXIC,
        "near_duplicates": NEAR_COPIES,
        "decontamination": LEAKED,
        "sharding": set(),
    }
    german_share = LANGUAGE_WEIGHTS["de"] / (
        LANGUAGE_WEIGHTS["de"] + LANGUAGE_WEIGHTS["en"]
    )
    assert docs.where("lang = 'de'").count() / docs.count() == pytest.approx(
        german_share, abs=0.06
    )
    corpus_pipeline.main([corpus_dir, str(tmp_path / "shards")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns),
        to_tuples(docs),
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_preserve_edge_case_rows_and_extra_columns(
    spark, corpus_dir, name, stage
):
    rows = [
        (*row, None, None, None)
        for row in [*enumerate([*EDGE_CASE_TEXTS, "en1 " * 400_000]), (None, None)]
    ]
    extra_columns = ("score", "row", "rate", "component_id", "n_hit")
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, rows[4]], TABLES["documents"]), *extra_columns
    )
    expected = rows if name == "near_duplicates" else [*rows, rows[4]]
    assert_same_rows(
        stage(spark, docs, corpus_dir).select(docs.columns),
        [(*row, *["mine"] * 5) for row in expected],
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
