"""Test substring deduplication and maximal repeat detection against brute-force references."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm import queries
from presswatch.llm.ragged import flatten_bytes
from presswatch.llm.repeats import remove_repeats, find_repeat_groups
from presswatch.llm.segments import split_segments
from presswatch.llm.suffix_array import build_suffix_array, maximal_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    query_corpus,
    make_documents,
    generate_text,
)


def remove_repeats_reference(texts, length):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        removed = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", repeat_mask)
        ]
        kept = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield {"doc_id": doc_id, "n_bytes": len(data), "removed": removed, "kept": kept}


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\0", min_size=3, max_size=12),
        st.integers(1, 2),
        min_size=1,
        max_size=5,
    )
)
def test_maximal_repeats_match_brute_force(copy_counts):
    strings = list(copy_counts)
    occurrences_by_substring = defaultdict(set)
    for string_idx, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences_by_substring[string[start:end]].add(
                    (string_idx, start, end - start)
                )

    def is_maximal_on_side(occurrences, get_neighbour):
        neighbours = [
            get_neighbour(strings[i], pos, size)
            for i, pos, size in occurrences
            for _ in range(copy_counts[strings[i]])
        ]
        return len(neighbours) > 1 and ("" in neighbours or len(set(neighbours)) > 1)

    expected = [
        sorted(group)
        for group in occurrences_by_substring.values()
        if is_maximal_on_side(group, lambda s, pos, _: s[:pos][-1:])
        and is_maximal_on_side(group, lambda s, pos, size: s[pos + size :][:1])
    ]
    data, offsets = flatten_bytes(pa.array(strings))
    repeats = maximal_repeats(
        build_suffix_array(data, offsets, np.diff(offsets) - 2),
        np.array([*copy_counts.values()]),
        3,
    )
    groups = defaultdict(list)
    for group_id, *occurrence in zip(*repeats):
        groups[group_id].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == sorted(expected)


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        generate_text(0, 9000),
        "",
        "a" * 300,
        "short",
        generate_text(1, 7) + generate_text(0, 9000),
        "",
    ]
    anchors, windows = {}, []
    for text_idx, start, size, anchor in zip(
        *split_segments(*flatten_bytes(pa.array(texts)), 40)
    ):
        assert size < 80
        for pos in range(start, start + size - 39):
            windows.append((text_idx, pos))
            assert anchors.setdefault(texts[text_idx][pos : pos + 40], anchor) == anchor
    assert windows == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 39)
    ]


def edge_case_texts():
    rng = random.Random(0)
    passage = generate_text(1, 70)
    yield from EDGE_CASE_TEXTS * 2
    yield from (
        generate_text(2, 20_000),
        "a" * 5000,
        "ab" * 700 + "c" + "ab" * 90,
        "é" * 50,
        "ũ" + "é" * 50,
        "\0" * 130,
    )
    yield from (passage[:99] + "!", passage[:100] + "?", passage + passage)
    yield from (
        f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 9)}"
        for seed in range(10, 40)
    )
    yield from ("".join(rng.choices("ab", [30, 1], k=400)) for _ in range(20))
    yield generate_text(2, 20_000).replace("thth", "X")


@pytest.mark.parametrize(("length", "most_segments"), [(100, 2048), (100, 3), (12, 50)])
def test_remove_repeats_matches_brute_force(tight, length, most_segments):
    texts = list(edge_case_texts())
    assert by_id(
        remove_repeats(make_documents(tight, texts), length, most_segments)
    ) == [*remove_repeats_reference(texts, length)]


def test_groups_all_occurrences_of_shared_passage(spark):
    passage = generate_text(3, 200)
    texts = [f"1{passage}2", generate_text(4, 50), f"33{passage}4{passage}", passage]
    rows = find_repeat_groups(make_documents(spark, texts)).collect()
    assert {row[:4] for row in rows} == {(0, 1, len(passage), 4)}
    assert sorted(row[4:] for row in rows) == [
        (0, 1),
        (2, 2),
        (2, len(passage) + 3),
        (3, 0),
    ]


def test_deduplicates_rows_and_drops_null_ids(spark):
    rows = by_id(
        remove_repeats(
            make_documents(spark, [generate_text(5, 60)] * 3, doc_id=[7, 7, None])
        )
    )
    assert [(row["doc_id"], row["removed"]) for row in rows] == [(7, [])]


def test_empty_input_returns_no_rows(spark):
    assert by_id(remove_repeats(make_documents(spark, []))) == []


def test_report_matches_reference_on_sample_data(spark, data_root):
    texts = query_corpus(
        data_root / "sf0.001", "SELECT text FROM documents ORDER BY doc_id"
    )["text"].to_pylist()
    report = by_id(queries.repeated_passages(spark, data_root / "sf0.001"))
    expected = [
        (row["n_bytes"] - len(row["kept"]), len(row["removed"]))
        for row in remove_repeats_reference(texts, 100)
    ]
    assert [(row["n_removed"], row["n_spans"]) for row in report] == expected
