"""Secret detection with regex patterns and sliding-window entropy, using built-in Spark functions.

Each row is processed independently, so the scan needs no shuffle and is not affected by key skew.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.corpus import text_or_empty
from presswatch.llm.expressions import bind_once, locate_matches, with_struct_fields

BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"^(?:[a-z_/+-]++|[A-Z_/+-]++|[0-9_/+-]++)$",  # single-case words, and numbers
    r"^(?:[A-Za-z][a-z]{2,}+|[0-9]{1,4}+(?![0-9])|[_/+-])++$",  # identifiers and paths made of words
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i:example|placeholder|abcdefgh|12345678)",  # documentation placeholders
)


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the entropy threshold, in bits per character, at which a window is considered random."""

    name: str
    alphabet: str
    min_bits: float


# Ordered from narrowest to widest. Over 90% of random 20-character windows reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 3.0),
    CharacterClass("base36", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 3.75),
)


def _build_character_class_pattern(*alphabets: str) -> str:
    return f"[{re.escape(''.join(dict.fromkeys(''.join(alphabets))))}]"


def max_window_entropy(value: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a string.

    The string must have at least `window_size` characters. A window's entropy is log2(w) - sum(c log2 c) / w over its
    character counts c. Each step updates the counts of the outgoing and incoming characters and adjusts the sum
    incrementally.
    """
    terms = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    term_deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def build_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("mass"), min_term_sum.alias("lowest")
        )

    def find_min_term_sum(codes: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            counts = acc["counts"]
            incoming = F.get(codes, index)
            outgoing = F.get(codes, index - window_size)
            decrement = F.coalesce(
                F.get(term_deltas, F.get(counts, outgoing) - 1), F.lit(0.0)
            )
            increment = F.get(
                term_deltas,
                F.get(counts, incoming) - incoming.eqNullSafe(outgoing).cast("int"),
            )
            term_sum = acc["mass"] - decrement + increment

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - code.eqNullSafe(outgoing).cast("int")
                )

            min_term_sum = F.least(
                acc["lowest"], F.when(index >= window_size - 1, term_sum)
            )
            return build_state(
                F.transform(counts, update_count), term_sum, min_term_sum
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(terms[window_size]),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, advance_window
        )["lowest"]

    char_codes = F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(alphabet), character) - 1
    )
    return (
        math.log2(window_size) - bind_once(char_codes, find_min_term_sum) / window_size
    )


def _as_spans(
    matches: Column, kind: str, rank: int, offset: Column | int = 0
) -> Column:
    """Convert matches to span structs that sort by start, then by the rank of their kind."""

    def to_span(match: Column) -> Column:
        start = (match["start"] + offset).alias("start")
        end = (match["end"] + offset).alias("end")
        return F.struct(
            start, F.lit(rank).alias("rank"), end, F.lit(kind).alias("kind")
        )

    return F.transform(matches, to_span)


def _base_spans(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], BASE_PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    matches_by_kind = {
        kind: locate_matches(text, pattern) for kind, pattern in BASE_PATTERNS.items()
    }
    matches_by_kind["assign"] = F.filter(matches_by_kind["assign"], has_long_value)
    return F.concat(
        *(
            _as_spans(matches, kind, rank)
            for rank, (kind, matches) in enumerate(matches_by_kind.items())
        )
    )


def _entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    window_size: int,
    allow_list: Sequence[str],
) -> Column:
    def find_class_spans(candidate: Column, index: int) -> Column:
        char_class = classes[index]
        narrower_pattern = "|".join(
            f"{_build_character_class_pattern(other.alphabet)}++"
            for other in classes[:index]
        )

        def is_high_entropy(run: Column) -> Column:
            is_narrowest_class = ~run["value"].rlike(f"^(?:{narrower_pattern})$")
            return is_narrowest_class & (
                max_window_entropy(run["value"], char_class.alphabet, window_size)
                >= char_class.min_bits
            )

        runs = F.filter(
            locate_matches(
                candidate["value"],
                f"{_build_character_class_pattern(char_class.alphabet)}{{{window_size},}}",
            ),
            is_high_entropy,
        )
        return _as_spans(
            runs,
            f"entropy_{char_class.name}",
            len(BASE_PATTERNS) + index,
            candidate["start"],
        )

    def find_candidate_spans(candidate: Column) -> Column:
        return F.concat(
            *(find_class_spans(candidate, index) for index in range(len(classes)))
        )

    candidates = locate_matches(
        text,
        f"{_build_character_class_pattern(*(char_class.alphabet for char_class in classes))}{{{window_size},}}",
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(allow_pattern)
        )
    return F.flatten(F.transform(candidates, find_candidate_spans))


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window_size: int = 20,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column: an array of spans with `kind`, `start` and `end` (code point offsets, end exclusive).

    Matches of `BASE_PATTERNS` are always reported. In addition, a string of at least `window_size` characters from
    any of the `classes` is a candidate, unless it contains a match for a Java regex in `allow_list`. Within a
    candidate, each run of one class is reported in full as `entropy_<class>` if any of its windows reaches the class's
    entropy threshold. A run that matches several classes is evaluated against the first. Spans may overlap, and are
    ordered by start, then by kind. Null or empty text yields no spans.
    """
    spans = F.concat(
        _base_spans(text_or_empty()),
        _entropy_spans(text_or_empty(), classes, window_size, allow_list),
    )
    sorted_spans = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return with_struct_fields(documents, F.struct(sorted_spans.alias("secrets")))
