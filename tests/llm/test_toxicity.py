import random
import zlib

import pytest

from mealgrid.llm.queries import toxicity_scores
from mealgrid.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sample_dir, to_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["blarg", "snerf", "grünk"]


def make_labelled_texts(count):
    rng = random.Random(6)
    for doc_id in range(count):
        sentences = [random_words(rng, 8, vocabulary=80) for _ in range(6)]
        is_toxic = doc_id % 4 == 0
        if is_toxic:
            rng.choice(sentences).insert(3, rng.choice(INSULTS))
        yield doc_id, ". ".join(map(" ".join, sentences)), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_texts(400),
        (400, None, 1),
        (401, "unlabelled", None),
        (None, "no id", 1),
    ]
    training_df = make_dataframe(
        spark, [*rows, *rows[:20]], "doc_id long, text string, toxic int"
    )
    return train_toxicity_model(
        training_df, training_df, max_documents=350, max_bytes=60_000
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    text = "Él w1 w2. W3 été, GRÜNK w4!\nw5 w6? snerf"
    [row] = score_toxicity(make_dataframe(spark, [(1, text)]), model).collect()
    assert row.score > 0.9
    assert [text[sentence.start : sentence.end] for sentence in row.sentences] == [
        "W3 été, GRÜNK w4",
        "snerf",
    ]


def test_document_length_does_not_affect_classification(spark, model):
    clean_text = "w1 w2 w3. " * 200_000
    rows = [*enumerate([*EDGE_CASE_TEXTS, clean_text]), (None, "w1"), (None, "w1")]
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, (99, f"{clean_text} w7 blarg")]),
        "score",
        "sentences",
    )
    assert [
        row.doc_id
        for row in score_toxicity(docs, model).drop("text").collect()
        if row.score >= 0.5
    ] == [99]
    non_toxic_df = drop_toxic(docs, model).select("doc_id", "score")
    assert to_tuples(non_toxic_df) == [(doc_id, "mine") for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(1, 0)], 1 / 5), ([(1, 1)], 3 / 5)]
)
def test_score_is_constant_with_at_most_one_label(spark, labels, score):
    docs = make_dataframe(spark, [(1, "text")])
    fitted_model = train_toxicity_model(
        docs, make_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert score_toxicity(docs, fitted_model).first().score == pytest.approx(score)


def test_score_matches_base_rate_without_predictive_features(spark):
    docs = make_dataframe(spark, [(1, "a"), (2, "b"), (3, ""), (4, "d")])
    fitted_model = train_toxicity_model(
        docs, make_dataframe(spark, [(1, 1), (2, 0), (3, 0), (4, 0)], LABELS_SCHEMA)
    )
    assert score_toxicity(docs, fitted_model).first().score == pytest.approx(
        0.25, abs=0.01
    )


def test_empty_tables(spark, tmp_path):
    assert toxicity_scores(spark, write_corpus(tmp_path)).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = list(make_labelled_texts(300))
    labels = [
        (doc_id, 1, toxic if zlib.crc32(str(doc_id).encode()) % 5 == 0 else 0)
        for doc_id, _, toxic in rows
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(*row[:2], None, None, None) for row in rows],
        labels=labels,
    )
    assert toxicity_scores(spark, data_dir).select("score").distinct().count() == 1


def test_held_out_recall_and_precision_on_sample_data(spark):
    result = toxicity_scores(spark, sample_dir("sf0.1")).drop("sentences")
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.9
    )
