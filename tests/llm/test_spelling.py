import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain_versions
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tickloom.llm import spelling
from tickloom.llm.fm_index import WordIndex


def make_occurrences_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string")


def collect_spelling_groups(df, **options):
    return sorted(map(tuple, spelling.group_spellings(df, **options).collect()))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\0é😀", min_size=1, max_size=6), min_size=1, max_size=60, unique=True
    ),
    st.randoms(),
)
def test_index_finds_each_substitution_and_deletion_once_for_any_split(words, rng):
    split_points = [
        sorted({0, len(word), *rng.choices(range(len(word)), k=2)}) for word in words
    ]
    queries = [
        (word_id, *bounds)
        for word_id, points in enumerate(split_points)
        for bounds in zip(points, points[1:])
    ]
    actual = [
        pair
        for batch in WordIndex(words).search(*np.array(queries).T)
        for pair in zip(*batch)
    ]

    def is_neighbor(word, other):
        is_substitution = (
            len(word) == len(other) and sum(a != b for a, b in zip(word, other)) == 1
        )
        return is_substitution or any(
            word[:i] + word[i + 1 :] == other for i in range(len(word))
        )

    assert sorted(actual) == [
        (a, b)
        for (a, left), (b, right) in product(enumerate(words), repeat=2)
        if is_neighbor(left, right)
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_letters": 2_000, "crowd": 6}], ids=["default", "tiny tasks"]
)
def test_groups_match_reference_implementation(spark, sizes):
    rng = random.Random(0)
    vocabulary = sorted(
        {"".join(rng.choices("abÿ😀", k=rng.randint(1, 8))) for _ in range(900)}
    )
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 4, 9, 20]))
    ] + [None, "", "", ""]
    thresholds = {"min_length": 1, "min_count": 2, "ratio": 2}

    expected = plain_versions.reference_spelling_groups(words, **thresholds)
    assert (
        collect_spelling_groups(
            with_conflicting_columns(make_occurrences_df(spark, words)),
            **thresholds,
            **sizes,
        )
        == expected
    )
    assert any(form and form != root for _, form, root, *_ in expected)


def test_forms_ties_and_roots_match_hand_computed_values(spark):
    counts = {
        "colour": 125,
        "colours": 25,
        "colourz": 5,
        "coloursx": 5,
        "dolour": 26,
        "rarely": 4,
        "short": 900,
    }
    counts |= {"abcdeZ": 50, "abcdea": 50, "abcdeé": 10}
    counts_df = spark.createDataFrame(list(counts.items()), "term string, n bigint")
    assert collect_spelling_groups(counts_df, word="term", count=F.col("n")) == [
        ("abcdeZ", None, "abcdeZ", 50, 2, None),
        ("abcdea", None, "abcdea", 50, 2, None),
        ("abcdeé", "abcdeZ", "abcdeZ", 10, 2, 50),
        ("colour", None, "colour", 125, 3, None),
        ("colours", "colour", "colour", 25, 3, 125),
        ("coloursx", "colours", "colour", 5, 1, 25),
        ("colourz", "colour", "colour", 5, 2, 125),
        ("dolour", None, "dolour", 26, 1, None),
    ]
    with pytest.raises(ValueError, match="ratio"):
        spelling.group_spellings(counts_df, "term", ratio=1)


def test_block_size_is_bounded_for_words_with_a_common_prefix(spark):
    words = [("commonly" + "".join(suffix), 1) for suffix in product("abc", repeat=7)]
    keyed_df = spelling._assign_blocking_keys(
        spark.createDataFrame(words, "word string, n bigint"), crowd=100
    )
    max_block_size, total_rows = (
        keyed_df.groupBy("key").count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_block_size <= 100 and total_rows <= 7 * len(words)


def test_handles_edge_case_texts_long_words_and_empty_input(spark):
    long_word = "ab" * 1_500
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLES1Écoles_éCOLES×",
        long_word,
        long_word,
        long_word[:-1],
    ]
    words_df = spelling.extract_words(
        with_conflicting_columns(documents(spark, texts)), min_length=6
    )
    assert collect_spelling_groups(words_df, min_count=1, ratio=2) == [
        ("a" * 30_000, None, "a" * 30_000, 1, 0, None),
        (long_word[:-1], long_word, long_word, 1, 1, 2),
        (long_word, None, long_word, 2, 1, None),
        ("Écoles", None, "Écoles", 2, 0, None),
        ("écoles×", None, "écoles×", 1, 0, None),
    ]
    assert collect_spelling_groups(spelling.extract_words(documents(spark, []))) == []
