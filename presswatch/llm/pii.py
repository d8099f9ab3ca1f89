"""PII detection and redaction using validated regex patterns and a conditional random field (CRF).

Regex rules detect PII with a verifiable format. The CRF uses word-shape features (see `word_shapes`) to detect the
rest: names, street addresses, local phone numbers, and card-like numbers that fail validation. Both run as part of
the scan, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.corpus import map_texts, text_or_empty
from presswatch.llm.crf import ChainCrf, fit_crf
from presswatch.llm.word_shapes import FEATURE_COUNT, tokenise

_SPANS_SCHEMA = "pii array<struct<kind:string, start:long, end:long>>"


class Span(NamedTuple):
    """A PII span of a given kind. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in match.split("."))
    )


def _is_card(match: str) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to its pattern and validator. The optional domain and the lookbehind do not affect the results;
# they stop the regex engine from retrying at every position of a long run of letters or digits.
BASE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda match: "@" in match,
    ),
    "ip": (r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each base rule's leftmost non-overlapping matches that pass validation, ordered by kind, then start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger where label 0 is non-PII text and the remaining labels correspond to `kinds`."""

    kinds: list[str]
    field: ChainCrf

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Decode each text line by line and return its spans of consecutive tokens with the same PII label."""
        tokens = tokenise(texts)
        labels = self.field.viterbi(tokens.features, tokens.line_lengths)
        labels[np.cumsum(tokens.line_lengths) - 1] = 0
        boundaries = np.flatnonzero(np.diff(labels, prepend=0))
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for run_start, run_end in zip(boundaries, boundaries[1:]):
            if labels[run_start]:
                text_index = (
                    np.searchsorted(
                        tokens.text_starts, tokens.start[run_start], "right"
                    )
                    - 1
                )
                start, end = (
                    int(pos - tokens.text_starts[text_index])
                    for pos in (tokens.start[run_start], tokens.end[run_end - 1])
                )
                spans_by_text[text_index].append(
                    Span(self.kinds[labels[run_start] - 1], start, end)
                )
        return spans_by_text


def fit_tagger(labelled_df: DataFrame, max_training_rows: int = 5000) -> PiiTagger:
    """Train a tagger on sentences or short passages of `text` annotated with `spans` (`kind`, `start`, `end`).

    Training uses the `max_training_rows` distinct rows with the lowest hash. Null spans are ignored. If the table has
    no spans, the resulting tagger detects nothing.
    """
    examples = labelled_df.select(text_or_empty().alias("text"), "spans").distinct()
    rows = (
        examples.orderBy(F.xxhash64("text"), "text", "spans")
        .limit(max_training_rows)
        .collect()
    )
    tokens = tokenise([row.text for row in rows])
    spans = [
        Span(
            span.kind,
            text_start + span.start,
            text_start + min(span.end, len(row.text)),
        )
        for row, text_start in zip(rows, tokens.text_starts)
        for span in row.spans or ()
        if span and None not in span
    ]
    kinds = sorted({span.kind for span in spans})
    labels = np.zeros(len(tokens.start), np.int64)
    for kind, *bounds in spans:
        labels[slice(*np.searchsorted(tokens.start, bounds))] = kinds.index(kind) + 1
    return PiiTagger(
        kinds,
        fit_crf(
            tokens.features,
            tokens.line_lengths,
            labels,
            (FEATURE_COUNT, len(kinds) + 1),
        ),
    )


def _find_all_spans(texts: pa.Array, tagger: PiiTagger) -> list[list[Span]]:
    def combine_spans(
        text: str, may_match: bool, tagger_spans: list[Span]
    ) -> list[Span]:
        base_spans = find_pattern_spans(text) if may_match else []
        is_covered = np.zeros(len(text), bool)
        for span in base_spans:
            is_covered[span.start : span.end] = True
        extra_spans = (
            span for span in tagger_spans if not is_covered[span.start : span.end].all()
        )
        return base_spans + sorted(
            span._replace(kind=f"likely_{span.kind}") for span in extra_spans
        )

    text_list = texts.to_pylist()
    return list(
        map(
            combine_spans,
            text_list,
            pc.match_substring_regex(texts, "[0-9@]").to_pylist(),
            tagger.tag(text_list),
        )
    )


def find_pii(
    documents: DataFrame, tagger: PiiTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus `pii`, an array of spans (`kind`, `start`, `end`) with code point offsets.

    Matches of `BASE_RULES` come first and are always included. Tagger spans follow as `likely_<kind>`, ordered by kind
    and start, unless fully covered by rule matches. Spans may overlap. Null or empty text yields no spans.
    """
    return map_texts(
        documents, lambda texts: [_find_all_spans(texts, tagger)], _SPANS_SCHEMA, keep
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [
                text[position : span.start],
                f"[{span.kind.removeprefix('likely_').upper()}]",
            ]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def redact_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace the spans `find_pii` detects in `text` with placeholders such as `[EMAIL]`, and add the spans as `pii`.

    Overlapping spans share one placeholder, named after the first. Text without PII, including null, is unchanged.
    """

    def redact(texts: pa.Array) -> Iterable:
        spans_by_text = _find_all_spans(texts, tagger)
        return spans_by_text, [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ]

    redacted_df = map_texts(
        documents, redact, f"{_SPANS_SCHEMA}, _masked_text string", documents.columns
    )
    return redacted_df.withColumn("text", F.coalesce("_masked_text", "text")).drop(
        "_masked_text"
    )
