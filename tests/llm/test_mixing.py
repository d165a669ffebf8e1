import random
from collections import Counter

import pytest

from mealgrid.llm.domains import train_domain_model
from mealgrid.llm.mixing import fit_mixture, resample, with_rates
from mealgrid.llm.queries import LANGUAGE_WEIGHTS, mixing_rates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, sample_dir

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
TARGET_WEIGHTS = {"web": 2, "code": 1, "books": 1}


def count_domain_tokens(rows, weight_col):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: row[weight_col] * row.tokens * share
                for domain, share in row.posterior.items()
            }
        )
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = rng.choices(list(TARGET_WEIGHTS), [14, 3, 3], k=3000)
    single_domain = [
        (" ".join(random_words(rng, rng.randrange(5, 60), source, 20)), source)
        for source in sources
    ]
    mixed_domain = [
        (
            " ".join(
                random_words(rng, 20, "web", 20) + random_words(rng, 20, "code", 20)
            ),
            None,
        )
        for _ in range(500)
    ]
    edge_cases = [(text, None) for text in EDGE_CASE_TEXTS]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*single_domain, *mixed_domain, *edge_cases])
    ]
    return with_conflicting_columns(
        make_dataframe(
            spark, [*rows, rows[0], (None, "web1", "web")], SOURCED_DOCS_SCHEMA
        ),
        "rate",
        "row",
        "membership",
    )


@pytest.fixture(scope="module")
def model(docs):
    return train_domain_model(docs, "source")


def test_expected_tokens_match_targets_with_mixed_domain_documents(docs, model):
    mixture = fit_mixture(
        docs, model, TARGET_WEIGHTS | {"absent": 5}, total_tokens=100_000
    )
    rows = with_rates(docs, mixture).collect()
    assert sum(0.05 < row.posterior["code"] < 0.95 for row in rows) > 400
    target_tokens = {"web": 50_000, "code": 25_000, "books": 25_000}
    assert count_domain_tokens(rows, "rate") == pytest.approx(target_tokens, rel=1e-3)
    assert count_domain_tokens(rows, "rate") == pytest.approx(mixture.expected)
    assert count_domain_tokens(rows, "copies") == pytest.approx(target_tokens, rel=0.06)
    expected_rows = [
        (row.doc_id, row.text, row.source, "mine", "mine", "mine")
        for row in rows
        for _ in range(row.copies)
    ]
    assert_same_rows(resample(docs.repartition(3), mixture), expected_rows)


def test_rates_stay_bounded_when_targets_are_infeasible(docs, model):
    mixture = fit_mixture(docs, model, {"books": 1}, total_tokens=10**6, max_rate=2)
    rates = {
        (row.source, round(row.rate, 2))
        for row in with_rates(docs, mixture).where("doc_id < 3000").collect()
    }
    assert rates == {("books", 2), ("web", 0), ("code", 0)}
    assert mixture.expected["books"] < mixture.wanted["books"]


def test_converges_quickly_for_overlapping_domains(spark):
    rng = random.Random(8)
    rows = [
        (
            doc_id,
            " ".join(
                random_words(rng, 30, "common", 50)
                + random_words(rng, rng.randrange(2), source, 5)
            ),
            source,
        )
        for doc_id, source in enumerate(["web", "code"] * 1000)
    ]
    docs = make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    mixture = fit_mixture(
        docs, train_domain_model(docs, "source"), {"web": 0.6, "code": 0.4}
    )
    assert (
        mixture.expected == pytest.approx(mixture.wanted, rel=1e-3)
        and len(mixture.steps) < 10
    )


def test_keeps_all_rows_when_corpus_has_no_labels(spark):
    rows = [(1, "word " * 500_000, None), (2, None, None)]
    docs = make_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    assert_same_rows(
        resample(
            docs, fit_mixture(docs, train_domain_model(docs, "source"), TARGET_WEIGHTS)
        ),
        rows,
    )


def test_rejects_too_many_domains(docs):
    with pytest.raises(ValueError, match="more than 2"):
        train_domain_model(docs, "source", max_domains=2)


def test_empty_table(spark, tmp_path):
    assert mixing_rates(spark, write_corpus(tmp_path)).collect() == []


def test_sample_languages_are_classified_and_match_target_weights(spark):
    rows = mixing_rates(spark, sample_dir("sf0.01")).collect()
    assert sum(
        max(row.posterior, key=row.posterior.get) == row.lang for row in rows
    ) > 0.97 * len(rows)
    total_tokens = sum(row.tokens for row in rows)
    shares = {
        domain: tokens / total_tokens
        for domain, tokens in count_domain_tokens(rows, "rate").items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=1e-3)
