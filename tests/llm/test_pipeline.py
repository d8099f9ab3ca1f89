"""End-to-end pipeline tests on a corpus seeded with known data quality issues."""

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from presswatch.llm import queries
from presswatch.llm.vocabularies import load_tokenizer, resolve_tokenizer_path
from presswatch.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, generate_text

CLEAN_TEXTS = [generate_text(seed, 150 + seed) for seed in range(40)]
# The email address and the low-quality texts are synthetic.
DIRTY_TEXTS = [
    f"{generate_text(50, 150)} jo@example.com {generate_text(51, 5)}",
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} onan",
    *(generate_text(seed, 200).replace(" ", "### ") for seed in range(60, 66)),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [*CLEAN_TEXTS, *DIRTY_TEXTS, CLEAN_TEXTS[2], generate_text(70, 150)]
    sources = [("a", "b", "b", "b", None)[i % 5] for i in range(len(texts) - 2)]
    documents = make_documents(
        spark,
        texts,
        source=[*sources, sources[2], "a"],
        doc_id=[*range(len(sources)), 2, None],
    )
    documents.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.range(20).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(apply_stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, redacted, mixed, tokenized = map(by_id, stage_dfs)

    assert {row["doc_id"] for row in filtered} == {*range(43), None}
    assert [row["doc_id"] for row in deduplicated] == list(range(41))
    assert redacted[:40] == deduplicated[:40]
    expected_text = DIRTY_TEXTS[0].replace("jo@example.com", "[EMAIL]")
    assert (redacted[40]["text"], redacted[40]["n_chars"]) == (
        expected_text,
        len(expected_text),
    )

    planned_copies = {
        row["doc_id"]: row["copies"] for row in by_id(queries.plan_mix(stage_dfs[3]))
    }
    assert Counter(row["doc_id"] for row in mixed) == Counter(planned_copies) and set(
        planned_copies.values()
    ) == {1, 2}
    tokenizer = load_tokenizer(
        resolve_tokenizer_path(queries.WORD_TOKENIZER).read_text("utf-8")
    )
    for row, document in zip(tokenized, mixed, strict=True):
        token_ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        assert np.frombuffer(row["packed"], "<u4").tolist() == token_ids
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(tokenizer.decode(token_ids, False).encode()).hexdigest()
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, [], source=[]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
