"""Tests that every document operator returns one row per input row on edge-case inputs."""

import pytest
from pyspark.sql.functions import col

from dockhour.llm import (
    credentials,
    jobs,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    toxicity,
)
from tests.building import nulls_first, collect_sorted_rows
from tests.llm.building import edge_case_documents


def scored_for_toxicity(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"), "text", "label")
    settings = toxicity.ToxicitySettings(steps=1, texts_per_step=2)
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels, settings)
    )


def with_languages(docs):
    settings = language.LanguageSettings(steps=50)
    return language.identify_languages(
        docs, language.train_language_model(docs, settings)
    )


OPERATORS = [
    scored_for_toxicity,
    jobs.token_digests,
    credentials.find_secrets,
    quality.assess_quality,
    simhash.near_duplicate_groups,
    mixing.plan_mix,
    licenses.scan_licenses,
    with_languages,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_one_row_per_edge_case_document(spark, operator):
    docs = edge_case_documents(spark)
    rows = operator(docs).collect()
    assert sorted(
        ((row.doc_id,) for row in rows), key=nulls_first
    ) == collect_sorted_rows(docs, "doc_id")
    assert not any("clash" in row for row in rows)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(edge_case_documents(spark).limit(0)).collect() == []
