"""Tests for text statistics against reference counts and robust estimates on known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from dockhour.literals import literal_table
from dockhour.llm import jobs, quality, robust
from tests.building import collect_sorted_rows
from tests.llm.building import documents, get_physical_plan, prose, make_documents

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    parts = ["a", "b", "A", "😀", "#", "<|", "      "]
    parts += [" ", " ", "\n", "\r\n", "\t", "\x0b\x0c"]
    texts = [None, "", "a", "a a", "a a a", "a a a a", " \n \n", "x\nx\nx\r\n"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(200)]
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    texts.append(" ".join(f"{rng.getrandbits(40):x}" for _ in range(300_000)))
    stats_df = quality.text_statistics(make_documents(spark, texts).repartition(2))
    actual = collect_sorted_rows(stats_df, "row_key.doc_id", *COUNT_COLUMNS)
    assert [row[1:] for row in actual] == [reference_counts(text) for text in texts]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(stats_df))


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_mcd_estimates_are_robust_to_one_third_outliers(spark, nothing_is_small):
    rng = np.random.default_rng(1)
    true_params = {
        "a": ([1, 2], [[1, 0.8], [0.8, 1]]),
        "b": ([-5, 0], [[4, -1], [-1, 1]]),
    }
    rows = [("lonely", [3.0, 3.0])]
    for group, (center, covariance) in true_params.items():
        inliers = rng.multivariate_normal(center, covariance, 4_000)
        outliers = rng.normal([9, -9], 0.5, (2_000, 2))
        rows += [(group, point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = literal_table(spark, rows, "group string, x array<double>")
    estimates = {
        row.group: row for row in robust.fit_mcd(points_df, [0.01, 0.01]).collect()
    }
    for group, (center, covariance) in true_params.items():
        estimated_covariance = np.linalg.inv(
            np.reshape(estimates[group].precision, (2, 2))
        )
        np.testing.assert_allclose(estimates[group].center, center, atol=0.1)
        np.testing.assert_allclose(estimated_covariance, covariance, rtol=0.15)
        assert estimates[group].log_det == pytest.approx(
            np.log(np.linalg.det(estimated_covariance))
        )
    assert estimates["lonely"].precision == pytest.approx([1e4, 0, 0, 1e4])


def test_quality_is_assessed_per_group(spark):
    def make_tabular_text(seed):
        return prose(seed).replace(" ", " | ")

    rows = [(n, prose(n, 60 + 10 * n), "xx", None) for n in range(40)]
    rows += [
        (40, prose(40, 30_000), "xx", None),
        rows[0],
        (None, prose("unnamed"), "xx", None),
    ]
    rows += [(n, make_tabular_text(n), "xx", "tables") for n in range(50, 70)]
    low_quality_rows = [
        (100, prose(1).upper()),
        (101, "too short"),
        (102, "again and " * 90),
        (103, None),
    ]
    low_quality_rows += [(n, make_tabular_text("copied")) for n in range(200, 300)]
    docs = documents(spark, rows + [(*row, "xx", None) for row in low_quality_rows])
    assert collect_sorted_rows(quality.drop_low_quality(docs)) == collect_sorted_rows(
        documents(spark, rows)
    )


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    verdicts_pdf = (
        jobs.quality_verdicts(spark, medium_dir).join(labels, "doc_id").toPandas()
    )
    retention_rates = (
        verdicts_pdf[~verdicts_pdf["base_failed"]].groupby("quality")["kept"].mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.15
