"""Test quality rule counts against a Python reference and the likelihood ratio against held-out labels."""

import random
import re
from collections import Counter

import pytest

from presswatch.llm import queries
from presswatch.llm.corpus import read_corpus_table
from presswatch.llm.quality import fit_log_ratios, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    split_words,
)


def rule_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 20 or 100 * n_repeated > 30 * len(words),
    }


def test_only_rules_apply_without_trusted_documents(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx\r\n",
        generate_text(0, 19),
        generate_text(0, 20),
        generate_text(1, 30_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "#\n"], [5, 4, 1], k=rng.randint(5, 90)))
        for _ in range(100)
    ]
    docs_df = make_documents(
        spark, texts, doc_id=[*range(len(texts) - 1), None], n_words=texts
    )
    for row, text in zip(
        by_id(evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))),
        texts,
        strict=True,
    ):
        assert row == row | rule_counts(text)
        assert (row["log_ratio"], row["kept"]) == (0, not row["base_failed"])


def test_log_ratio_is_length_normalized(spark):
    noisy_texts = [
        generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(10)
    ]
    docs_df = make_documents(
        spark, [*(generate_text(seed, 200) for seed in range(40)), *noisy_texts]
    )
    ratios = fit_log_ratios(docs_df.union(docs_df), docs_df.where("doc_id < 20"))
    rows = by_id(
        evaluate_quality(
            make_documents(
                spark, [generate_text(99, 200), noisy_texts[0], " ".join(noisy_texts)]
            ),
            ratios,
        )
    )
    assert [row["kept"] for row in rows] == [True, False, False]
    assert rows[1]["log_ratio"] == pytest.approx(rows[2]["log_ratio"], rel=0.1)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert by_id(evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df))) == []


def test_predictions_match_held_out_labels(plain):
    docs_df, labels_df = (
        read_corpus_table(plain.spark, plain.folder, name)
        for name in ("documents", "labels")
    )
    scored_df = queries.evaluate_quality_from_labels(
        docs_df, labels_df.where("doc_id % 2 = 0")
    ).where("NOT base_failed")
    keep_rate = (
        scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_scoring_plan_has_no_python_udf_or_shuffle(plain, capsys):
    queries.quality_verdicts(plain.spark, plain.folder).explain()
    assert not re.search("Python|Arrow|Exchange|from_json", capsys.readouterr().out)
