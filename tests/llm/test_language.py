import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablevec.llm.language import fit_language_model, identify_languages, train_network
from tests.llm.corpora import make_documents_df, with_conflicting_columns

# Synthetic languages: two use the same letters in a different order, and one uses a different script.
SYLLABLES = {
    "up": ["abc", "bcd", "cda"],
    "down": ["cba", "dcb", "adc"],
    "greek": ["αβ", "γδ", "ε"],
}


def random_sentence(language, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_sentence(language, 40, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "up"), ("123", "digits"), ("abc", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, labelled
):
    model = fit_language_model(labelled, steps=150)
    cases = {random_sentence(language, 5, 99): language for language in SYLLABLES}
    cases[random_sentence("greek", 9, 98).upper()] = "greek"
    cases[
        random_sentence("up", 2000, 1) + " " + random_sentence("down", 300_000, 1)
    ] = "down"
    cases |= {None: "und", "": "und", " 12 + 3 😀": "und"}
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in [*cases, ""]])
    )
    predictions = identify_languages(documents_df, model).collect()
    assert len(predictions) == len(cases) + 1
    assert {row.text: row.lang_pred for row in predictions} == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_model_is_independent_of_partitioning(labelled):
    model_a, model_b = (
        fit_language_model(labelled.repartition(n), 40, steps=5) for n in (1, 7)
    )
    assert model_a.languages == ["down", "greek", "up"]
    assert all(
        np.array_equal(a, b) for a, b in zip(model_a.weights(), model_b.weights())
    )


def test_model_fitted_without_labels_predicts_undetermined(labelled):
    model = fit_language_model(labelled.withColumn("lang", lit(None)))
    assert {row.lang_pred for row in identify_languages(labelled, model).collect()} == {
        "und"
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (6, 128), np.uint8)
    labels = np.arange(6) % 3
    model = train_network(["a", "b", "c"], windows, labels, steps=0)
    param_names = ["embedding", "filters", "filter_bias", "output", "output_bias"]
    model = replace(
        model, **{name: getattr(model, name).astype(float) for name in param_names}
    )

    def compute_loss():
        pooled = model._responses(model._patches(windows)).max(axis=0)
        return -np.log(model._classify(pooled)[1][np.arange(6), labels]).mean()

    for weights, gradient in zip(model.weights(), model.gradients(windows, labels)):
        index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )
