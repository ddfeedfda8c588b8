"""Tests for source mixing against hand-computed targets and a sort-based reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from dockhour.llm import mixing
from dockhour.llm.corpus import row_key
from tests.building import collect_sorted_rows
from tests.llm.building import documents, prose


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 14 + ["Zeta", "é", "é", "é", None, None, None, None]
    rows = [
        (n, prose(n, n * 7 % 40), "xx", sources[n % len(sources)]) for n in range(900)
    ]
    return documents(
        spark, [*rows, (900, None, "xx", "hollow"), (901, "one word", "xx", "tiny")]
    )


def test_weights_cycle_in_code_point_order():
    weights = mixing.cycling_weights(["b", None, "Z", "é", "a10"])
    assert weights == {"Z": 1, "a10": 2, "b": 3, "é": 1, None: 2}


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 870, "b": 120, "c": 10}
    weights = {"a": 1, "b": 2, "c": 3}
    assert mixing.source_targets(sizes, weights, 1, 3) == {"a": 610, "b": 360, "c": 30}
    assert mixing.source_targets(sizes, {"c": 1}, 1, 3) == {"a": 0, "b": 0, "c": 30}


def test_mix_plan_matches_sort_based_reference(corpus, many_tasks):
    sampling_key = mixing._exponential_key(
        row_key(corpus), mixing.prose_quality_weight(), mixing.SEED
    )
    keys_by_id = dict(corpus.select("doc_id", sampling_key).collect())
    sizes = {row.doc_id: len((row.text or "").split()) for row in corpus.collect()}
    plan = mixing.plan_mix(corpus).collect()
    cumulative_sizes = Counter()
    sampled_sizes = Counter()
    for row in sorted(plan, key=lambda row: keys_by_id[row.doc_id]):
        epochs, remainder = divmod(row.target, row.source_size or 1)
        assert row.size == sizes[row.doc_id]
        assert row.taken == row.size * (
            epochs + (cumulative_sizes[row.source] + row.size / 2 < remainder)
        )
        assert row.taken <= 3 * row.size
        cumulative_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = {row.source: row.target for row in plan}
    assert len(plan) == len(sizes) and sum(targets.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert (targets["tiny"], targets["hollow"]) == (6, 0)


def test_mix_repeats_rows_as_planned_regardless_of_partitioning(corpus):
    planned_copies = {
        row.doc_id: row.copies
        for row in mixing.plan_mix(corpus).collect()
        if row.copies
    }
    mixed_df = mixing.mix_sources(corpus.repartition(5))
    assert mixed_df.columns == corpus.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == planned_copies
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    plan = mixing.plan_mix(docs, share=0.05, quality=col("doc_id") % 2 * 3 + 1)
    (_, n_low_quality), (_, n_high_quality) = collect_sorted_rows(
        plan.groupBy(col("doc_id") % 2).sum("copies").toDF(*"ab")
    )
    assert (
        n_low_quality + n_high_quality == 2_000
        and n_high_quality / n_low_quality == pytest.approx(4, rel=0.15)
    )


def test_rejects_too_many_sources(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        mixing.plan_mix(corpus)
