"""Test PII patterns against reference regexes, the CRF against brute force, and the tagger on held-out examples.

All personal data in this module is synthetic.
"""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from presswatch.llm import queries
from presswatch.llm.crf import ChainCrf
from presswatch.llm.pii import find_pii, fit_tagger, find_pattern_spans, redact_pii
from presswatch.llm.pii_examples import generate_annotated_examples
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    by_id,
    query_corpus,
    make_documents,
    generate_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_annotated_examples(spark))


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    luhn_sum = sum(
        map(
            int,
            "".join(
                str(int(digit) << position % 2)
                for position, digit in enumerate(reversed(digits))
            ),
        )
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "1.",
        "0255.",
        "256.",
        "4111",
        "4111 1111",
        "7",
        "-",
        " ",
        "+",
        "(",
        "é",
        "٣",
    ]
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(4000)):
        matches = (
            (kind, match)
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
        )
        expected = [
            (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
        ]
        assert find_pattern_spans(text) == expected
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == set(PATTERNS)


def test_patterns_avoid_excessive_backtracking_on_long_input():
    assert find_pattern_spans(f"{'a' * 300_000} @ {'1' * 300_000}.1.1.1") == []


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3, 2])
    crf = ChainCrf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (2, lengths.sum()))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in np.split(crf.weights[features].sum(axis=0), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        path_scores = emissions[range(len(emissions)), paths].sum(1) + crf.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_labels += list(paths[path_scores.argmax()])
        marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        for transition in pairwise(paths.T):
            np.add.at(transition_counts, transition, path_probs)
    assert list(crf.viterbi(features, lengths)) == best_labels
    for actual, expected in zip(
        crf.marginals(features, lengths), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_tagger_f1_on_held_out_examples(spark, tagger):
    examples = generate_annotated_examples(spark, seed=1).collect()
    predicted = {
        (i, *span)
        for i, spans in enumerate(tagger.tag([example.text for example in examples]))
        for span in spans
    }
    expected = {
        (i, span.kind, span.start, span.end)
        for i, example in enumerate(examples)
        for span in example.spans
    }
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.93


def test_tags_are_independent_of_batching(tagger):
    texts = [
        "call 555-0100",
        "1.2",
        "3.4 Dr",
        "Jane Doe",
        "",
        "a@",
        "b.org +1 (555) 555-0100",
    ]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_redaction_masks_only_pii(spark, tagger):
    expected_redactions = {
        "😀 write to jo.9@mail.example.com or 10.0.0.255 now": "😀 write to [EMAIL] or [IP] now",
        "ask Dr. Jane Doe at 12 Elm Street today": "ask Dr. [NAME] at [ADDRESS] today",
        "with 1234567812345678 and (555) 555-0100 there": "with [CARD] and [PHONE] there",
        generate_text(0, 20_000).replace("\n", " ")
        + " +1 555 555 0100": generate_text(0, 20_000).replace("\n", " ")
        + " [PHONE]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Apache License, Version 2.0.",
        "on 2024-07-15 it cost $12.50, up 30% since 1999.",
    ]
    clean_texts += [
        "A " * 40,
        "part QX447BD7EW7YT2LM9Z and 9233A8ECF7C5B09FE59497 arrived",
    ]
    documents = make_documents(
        spark,
        [*expected_redactions, *clean_texts],
        doc_id=[*range(len(expected_redactions) + len(clean_texts) - 1), None],
    )
    redacted = redact_pii(documents, tagger)
    assert [row["text"] for row in by_id(redacted)] == [
        *expected_redactions.values(),
        *clean_texts,
    ]
    assert set(redacted.columns) == {"doc_id", "text", "pii", *CLASHING_COLUMNS} - {
        "Pii"
    }
    assert find_pii(documents.union(documents), tagger).count() == 2 * documents.count()
    assert by_id(find_pii(documents.limit(0), tagger)) == []


def test_tagger_fitted_on_empty_input_finds_no_spans(spark):
    assert fit_tagger(generate_annotated_examples(spark).limit(0)).tag(
        ["Dr. Jane Doe"]
    ) == [[]]


def test_sample_documents_without_digits_or_emails_have_no_spans(plain):
    texts = query_corpus(plain.folder, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    rows = by_id(queries.personal_data_spans(plain.spark, plain.folder))
    assert [row["n_email"] for row in rows] == [text.count("@") for text in texts]
    assert not any(
        row["spans"]
        for row, text in zip(rows, texts)
        if not re.search("[0-9]{2}|@", text)
    )
