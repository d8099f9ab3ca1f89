"""Tests for language identification: codewords, decoding, and accuracy on held-out documents."""

import numpy as np
import pytest

from presswatch.llm import queries
from presswatch.llm.language import (
    LanguageModel,
    design_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    query_corpus,
    make_documents,
    generate_text,
)

# Eight synthetic languages; adjacent languages share half their syllables.
SYLLABLES = [consonant + vowel for consonant in "ktmsлдβ" for vowel in "aiouéя"]
LANGUAGES = {f"l{i}": SYLLABLES[4 * i : 4 * i + 8] for i in range(8)}


def decoder(codewords, reliability):
    return LanguageModel(
        [],
        codewords,
        reliability / reliability.sum(axis=1, keepdims=True),
        np.zeros(0),
        np.zeros(0),
    )


@pytest.mark.parametrize("count", [4, 6, 7, 40])
def test_corrects_any_single_bit_error(count):
    codewords = design_codewords(count)
    bit_flips = 1 - 2 * np.eye(codewords.shape[1])
    for language, codeword in enumerate(codewords):
        assert (
            decoder(codewords, np.ones_like(codewords))
            .decode(3 * codeword * bit_flips)
            .argmax(1)
            == language
        ).all()


def test_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[1.0, -2.0]])
    assert decoder(codewords, np.ones((2, 2))).decode(margins).argmax() == 1
    assert (
        decoder(codewords, np.array([[9.0, 1.0], [9.0, 1.0]])).decode(margins).argmax()
        == 0
    )


def test_classifies_monolingual_mixed_and_edge_case_texts(spark):
    labels = [*LANGUAGES] * 60
    texts = [
        generate_text(seed, 60, LANGUAGES[name]) for seed, name in enumerate(labels)
    ]
    documents = make_documents(
        spark, [*texts, None, "123", "unlabelled"], lang=[*labels, "l0", "digits", None]
    )
    model = fit_language_model(documents.union(documents))
    assert model.languages == list(LANGUAGES)

    monolingual_texts = [
        generate_text(-1, 30, syllables) for syllables in LANGUAGES.values()
    ]
    misleading_prefix_text = generate_text(1, 200, LANGUAGES["l0"]) + generate_text(
        2, 300_000, LANGUAGES["l5"]
    )
    rows = by_id(
        identify_languages(
            make_documents(spark, [*monolingual_texts, misleading_prefix_text]), model
        )
    )
    assert [(row["lang_pred"], row["ambiguous"]) for row in rows] == [
        (name, False) for name in (*LANGUAGES, "l5")
    ]

    mixed_texts = [
        generate_text(1, n_words, LANGUAGES["l0"])
        + generate_text(2, 200 - n_words, LANGUAGES["l4"])
        for n_words in range(200)
    ]
    assert any(
        row["ambiguous"]
        for row in by_id(identify_languages(make_documents(spark, mixed_texts), model))
    )

    edge_case_rows = by_id(
        identify_languages(
            make_documents(
                spark, ["12 ², _", *EDGE_CASE_TEXTS], doc_id=[*range(8), None]
            ),
            model,
        )
    )
    assert [row["lang_pred"] == "und" for row in edge_case_rows] == [True] * 4 + [
        False
    ] * 5
    assert all(0 <= row["score"] <= 1 for row in edge_case_rows)


@pytest.mark.parametrize(
    ("label", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_fits_with_single_language_or_no_labels(spark, label, expected):
    documents = make_documents(spark, ["some text"], lang=[label])
    model = fit_language_model(documents)
    assert [
        (row["lang_pred"], row["score"])
        for row in by_id(identify_languages(documents, model))
    ] == [expected]
    assert by_id(identify_languages(documents.limit(0), model)) == []


def test_held_out_accuracy_on_sample_data(plain):
    labels = query_corpus(plain.folder, "SELECT lang FROM documents ORDER BY doc_id")[
        "lang"
    ].to_pylist()
    rows = by_id(queries.language_predictions(plain.spark, plain.folder))
    is_correct = [
        row["lang_pred"] == lang
        for row, lang in zip(rows, labels, strict=True)
        if row["held_out"]
    ]
    assert 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.97
