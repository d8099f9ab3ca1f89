"""Test the secret scan against Python regular expressions and a brute-force entropy calculation.

All credentials in this module are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from presswatch.llm import queries
from presswatch.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, generate_text

RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    " : ",
    '"',
    "AKIA",
    "Q7ZX9W4M",
    "0af3c19b",
    "0af3c19be",
    " ",
    "😀",
    "\n",
]


def reference_spans(text):
    matches = (
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "😀 passwd:abcdef " * 3000,
        generate_text(0, 20_000),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        by_id(queries.secret_spans(spark, tmp_path)), texts, strict=True
    ):
        expected = reference_spans(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in RULES
        )


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(8, 40)))
        for _ in range(100)
    ]
    rows = by_id(
        make_documents(spark, texts).select(
            "doc_id", max_window_entropy(F.col("text"), "abcdefgh", 8).alias("bits")
        )
    )
    expected = [
        max(entropy(text[start : start + 8]) for start in range(len(text) - 7))
        for text in texts
    ]
    assert [row["bits"] for row in rows] == pytest.approx(expected)


def test_detects_random_keys_across_character_classes(spark):
    rng = random.Random(2)
    keys = [
        (char_class.name, "".join(rng.choices(char_class.alphabet, k=32)))
        for char_class in CHARACTER_CLASSES
        for _ in range(100)
    ]
    rows = by_id(
        find_secrets(make_documents(spark, [f"é😀 {key}." for _, key in keys]))
    )
    hits = [
        {"kind": f"entropy_{name}", "start": 3, "end": 35} in row["secrets"]
        for (name, _), row in zip(keys, rows)
    ]
    assert sum(hits) >= 0.95 * len(keys)


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    [row] = by_id(
        find_secrets(
            make_documents(spark, ["x" * 300 + "q8Zr3LmW0vKd7TnB5yHc" + "x" * 300])
        )
    )
    assert row["secrets"] == [{"kind": "entropy_base64", "start": 0, "end": 620}]


def test_allow_list_suppresses_false_positives(spark):
    texts = [
        "thequickbrownfoxjumpsover",
        "QuickBrownFoxJumps2Over/lazy",
        "q8Zr3LmW0vKd7TnB5yHcEXAMPLE",
    ]
    docs_df = make_documents(spark, texts, doc_id=[1, 1, None], secrets=texts)
    assert [row["secrets"] for row in by_id(find_secrets(docs_df))] == [[]] * 3
    assert all(row["secrets"] for row in by_id(find_secrets(docs_df, allow_list=())))
    assert by_id(find_secrets(docs_df.limit(0))) == []


def test_scan_plan_has_no_python_udf_or_shuffle(plain, capsys):
    queries.secret_spans(plain.spark, plain.folder).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
