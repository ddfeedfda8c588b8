"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from dockhour.literals import literal_table
from dockhour.llm import simhash
from dockhour.llm.components import connected_components
from tests.building import collect_sorted_rows
from tests.llm.building import collect_sorted_by_id, documents, prose, make_documents

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def make_near_duplicate_chain(seed, n):
    """Yield n texts, each differing from the previous by one word, to form near-duplicate chains."""
    rng = random.Random(seed)
    words = prose(seed, 400).split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
        yield " ".join(words)


def test_near_duplicate_groups_match_brute_force(spark, nothing_is_small):
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE  two",
        "one two",
        "É a b",
        "é a b",
        "a\u00a0b c\x0bd",
    ]
    texts = [
        *edge_cases,
        *make_near_duplicate_chain(1, 30),
        *make_near_duplicate_chain(2, 30),
        *[prose(3)] * 35,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_component_roots(ids, edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 2
        for node, root in roots.items()
    )

    groups = collect_sorted_by_id(
        simhash.near_duplicate_groups(make_documents(spark, texts))
    )
    assert [row.fingerprint for row in groups] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert [row.component_id for row in groups] == list(roots.values())


def test_long_text_fingerprint_includes_all_shingle_batches(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 50)
    assert simhash.fingerprint(prose(4, 1_000)) & ALL_BITS == reference_fingerprint(
        prose(4, 1_000)
    )


def test_oversized_buckets_are_split_without_losing_pairs(spark, nothing_is_small):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
        for _ in range(500)
    ]
    fingerprints = sorted({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = literal_table(
        spark, enumerate(fingerprints), "node long, bits long"
    )
    expected = [
        (b, a)
        for a, b in combinations(range(len(fingerprints)), 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= 2
    ]
    assert collect_sorted_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, max_bucket=50).distinct()
    ) == sorted(expected)


def test_connected_components_handles_long_chain_and_star_graphs(
    spark, nothing_is_small, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rng = random.Random(6)
    chain = rng.sample(range(-100, 200), 300)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 650)], (7, 7)]
    rng.shuffle(edges)
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(literal_table(spark, edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (9, prose(1).upper()),
        (None, prose(1)),
        (7, prose(2)),
    ]
    rows += [(None, prose(3)), (None, prose(3)), (2, None), (3, "")]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [(*row, None, None) for row in rows])
    )
    expected = [(None, prose(3)), (2, None), (5, prose(1)), (7, prose(2))]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_rejects_max_bucket_below_minimum(spark):
    with pytest.raises(ValueError, match="max_bucket"):
        simhash.find_near_duplicate_pairs(
            literal_table(spark, [], "node long, bits long"), max_bucket=3
        )
