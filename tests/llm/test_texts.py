import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mealgrid.llm.arrays import Ragged, bounded_slices
from mealgrid.llm.texts import NOT_WHITE_SPACE, Words
from tests.llm.corpus import EDGE_CASE_TEXTS


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 .\n", max_size=60)
        | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=6,
    )
)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], NOT_WHITE_SPACE)
    expected_by_text = [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]
    expected_words = [word for text_words in expected_by_text for word in text_words]
    assert np.diff(words.offsets).tolist() == list(map(len, expected_by_text))
    assert words.spellings().to_pylist() == expected_words
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_chunk_order():
    first, second = "a" * 8, "b" * 8
    assert (
        len(
            set(
                Words.of(
                    pa.array([f"{first}{second} {second}{first} {first}{second}b"])
                ).hashes()
            )
        )
        == 3
    )


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_rows_sum_to_zero():
    assert Ragged.from_lists(pa.array([[], [1, 2], [], [4], []])).sums().tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
