import random

import numpy as np
import pytest

from tablevec.llm.quality import drop_low_quality, fit_quality_model, grade_documents
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    random_words,
    with_conflicting_columns,
)

MARKER_WORD_BY_GRADE = {1: "awful", 2: "weak", 4: "sound", 5: "superb"}


def text_of(grade, seed):
    words = (
        random_words(60 + seed % 50, seed, vocabulary=300)
        + [MARKER_WORD_BY_GRADE[grade]] * 3
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    grades = list(MARKER_WORD_BY_GRADE) * 150
    documents_df = make_documents_df(
        spark, [text_of(grade, seed) for seed, grade in enumerate(grades)] + [None]
    )
    edge_case_ratings = [(0, 1), (1, None), (None, 5), (600, 1), (9999, 3)]
    return fit_quality_model(
        documents_df,
        make_ratings_df(spark, [*enumerate(grades), *edge_case_ratings]),
        max_rows=400,
    )


def test_predicts_grades_of_unseen_texts(spark, model):
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert (np.diff(model.thresholds) > 0).all()
    rows = [
        (grade, text_of(grade, seed))
        for grade in MARKER_WORD_BY_GRADE
        for seed in range(1000, 1025)
    ]
    for row in grade_documents(
        make_documents_df(spark, rows), model, min_grade=3
    ).collect():
        assert row.expected_grade == pytest.approx(row.doc_id, abs=0.3)
        assert row.kept == (row.doc_id >= 3) == (row.tail_probability >= 0.5)


def test_handles_edge_case_rows(spark, model):
    good_text = text_of(5, 2000)
    retained_rows = [
        (None, good_text),
        (1, good_text),
        (1, good_text),
        (2, " ".join(text_of(5, n) for n in range(4000))),
    ]
    dropped_rows = [(3, None), (4, ""), (5, " ?! "), (1, text_of(1, 2000))]
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            make_documents_df(spark, retained_rows + dropped_rows)
        ),
        model,
        min_grade=4,
    )
    assert collect_id_text_pairs(filtered_df) == sort_rows(retained_rows)
    assert_extra_columns_unchanged(filtered_df)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 1)], (1, 0, False))]
)
def test_handles_too_few_ratings(spark, ratings, expected):
    documents_df = make_documents_df(spark, ["some words", None])
    model = fit_quality_model(documents_df, make_ratings_df(spark, ratings))
    assert {
        row[2:] for row in grade_documents(documents_df, model, min_grade=2).collect()
    } == {expected}
