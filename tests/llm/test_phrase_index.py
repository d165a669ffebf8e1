import random
import re

import pytest

from mealgrid.llm.phrase_index import (
    build_phrase_index,
    drop_contaminated,
    find_benchmark_passages,
    open_phrase_index,
)
from mealgrid.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLES,
    assert_matches_sql,
    make_dataframe,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, sample_dir, to_tuples

BENCHMARK_SCHEMA = TABLES["benchmark"]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def match_phrase(words, phrase, slop):
    covered = set()
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        candidates = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in candidates if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            covered.update(range(start, positions[-1] + 1))
    return covered


def brute_force(docs, items, window, slop):
    phrases = [
        (str(item_id), words[pos : pos + window])
        for item_id, text in items
        if (words := tokenize(text))
        for pos in range(max(len(words) - window + 1, 1))
    ]
    for doc_id, text in docs:
        hits = [
            (item_id, covered)
            for item_id, phrase in phrases
            if (covered := match_phrase(tokenize(text), phrase, slop))
        ]
        yield doc_id, len(tokenize(text)), len(
            {pos for _, covered in hits for pos in covered}
        ), sorted(dict(hits))


def test_sample_matches_crosscheck_sql(spark):
    assert_matches_sql(spark, benchmark_overlap, sample_dir("sf0.01"))


@pytest.mark.parametrize(
    ("slop", "block_bytes"), [(0, 1 << 20), (2, 1 << 20), (1, 300)]
)
def test_phrase_and_proximity_search_match_brute_force(spark, slop, block_bytes):
    rng = random.Random(slop)
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    " ".join(random_words(rng, rng.randrange(40), "w", 6))
                    for _ in range(150)
                ),
            ]
        )
    )
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(", ".join(random_words(rng, 3 + size, "W", 7)) for size in range(12)),
            ]
        )
    )
    docs = [*docs, docs[-1], (None, docs[-2][1])]
    items = [*items, items[-1]]
    index = build_phrase_index(
        with_conflicting_columns(make_dataframe(spark, docs), "segment", "matches"),
        segment_bytes=1500,
    )
    result = find_benchmark_passages(
        index,
        make_dataframe(spark, items, BENCHMARK_SCHEMA),
        window=4,
        slop=slop,
        block_bytes=block_bytes,
    )
    assert_same_rows(result.drop("matches"), brute_force(docs, items, 4, slop))


def test_persisted_index_finds_matches_without_shuffle(spark, tmp_path):
    docs = [
        (1, "one two"),
        (2, "three. One-two THREE four; one and two three"),
        (3, "la " * 1_000_000),
    ]
    build_phrase_index(make_dataframe(spark, docs), str(tmp_path / "index"))
    items = make_dataframe(
        spark,
        [(10, "one two three"), (9, "two three four"), (None, "la la la la")],
        BENCHMARK_SCHEMA,
    )
    result = find_benchmark_passages(
        open_phrase_index(spark, str(tmp_path / "index")), items
    )
    assert "Exchange" not in physical_plan(result)
    assert sorted(to_tuples(result)) == [
        (1, 2, [], 0, []),
        (
            2,
            9,
            [
                {"start": 1, "end": 4, "item_id": "10"},
                {"start": 2, "end": 5, "item_id": "9"},
            ],
            4,
            ["10", "9"],
        ),
        (
            3,
            1_000_000,
            [{"start": 0, "end": 1_000_000, "item_id": None}],
            1_000_000,
            [],
        ),
    ]


@pytest.mark.parametrize(
    ("docs", "items", "kept"),
    [
        (
            [(1, "a leak"), (1, "clean"), (None, "leak"), (None, "")],
            [(1, "leak")],
            [(1, "clean"), (None, "")],
        ),
        ([(1, "text")], [], [(1, "text")]),
        ([(1, None)], [(1, "leak")], [(1, None)]),
        ([], [(1, "leak")], []),
    ],
)
def test_drops_contaminated_rows_by_text_not_id(spark, docs, items, kept):
    result = drop_contaminated(
        with_conflicting_columns(make_dataframe(spark, docs), "row"),
        make_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    assert_same_rows(result, [(*row, "mine") for row in kept])
