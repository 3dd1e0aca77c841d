import random
from fractions import Fraction
from itertools import combinations

import pytest

from peerlens.llm import jaccard, shingles
from peerlens.llm.components import connected_components
from peerlens.operators import lookup
from peerlens.runtime import create_small_df
from tests.helpers import physical_plan
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, replace_words, random_text


def reference_shingle_sets(texts, width):
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        yield frozenset(tuple(words[i : i + width]) for i in starts)


def reference_similar_pairs(shingle_sets, threshold):
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y):
            yield a, b, len(x & y) / len(x | y)


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate clusters of near-duplicate texts through successive small edits and truncations."""
    rng = random.Random(0)
    texts = [random_text(cluster, 25 + 20 * cluster) for cluster in range(6)]
    for _ in range(250):
        words = rng.choice(texts).split()[rng.randint(0, 2) :]
        texts.append(
            replace_words(
                " ".join(words), *rng.sample(range(len(words)), rng.randint(0, 2))
            )
        )
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(80)]
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\vb",
        "a b",
        "a\xa0b",
        "É b",
        "é b",
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similarity_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 8)
    texts = [
        *make_near_duplicate_texts(),
        random_text("long", 50_000),
        replace_words(random_text("long", 50_000), 7),
    ]
    shingle_sets = list(reference_shingle_sets(texts, width))
    components = reference_connected_components(
        len(texts), reference_similar_pairs(shingle_sets, threshold)
    )
    groups_df = jaccard.find_similarity_groups(
        documents(spark, texts), width, threshold
    )
    assert sorted(groups_df.collect()) == list(
        zip(range(len(texts)), map(len, shingle_sets), components)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = [*make_near_duplicate_texts(), " ".join("stuvwxyz12"), " ".join("stuvwxy")]
    shingle_sets = list(reference_shingle_sets(texts, 1))
    representatives = [
        shingle_sets.index(s) if s else doc_id for doc_id, s in enumerate(shingle_sets)
    ]
    expected = [
        pair
        for pair in reference_similar_pairs(shingle_sets, 0.7)
        if {*pair[:2]} <= set(representatives)
    ]
    pairs_df, membership_df = jaccard.find_similar_pairs(
        documents(spark, texts), 1, 0.7
    )
    assert sorted(pairs_df.collect()) == expected and expected[-1][2] == 0.7
    assert [
        row.representative for row in sorted(membership_df.collect())
    ] == representatives


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(spark, monkeypatch):
    base_text = random_text(0, 200)
    original_verify = jaccard._PrefixJoin.verify
    pair_counts = []

    def verify_and_count(join, pairs):
        verified_df = original_verify(join, pairs)
        pair_counts.append(verified_df.count())
        return verified_df

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", verify_and_count)
    texts = [
        base_text.replace(base_text.split()[i % 200], f"edit{i}", 1) for i in range(600)
    ]
    extra_rows = [
        (700, None),
        (701, "twice"),
        (701, "twice"),
        (702, "Twice"),
        (None, "no id"),
    ]
    docs = documents(spark, [*texts, *[texts[5]] * 50], *extra_rows)
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and sum(pair_counts) < 5 * len(texts)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 700, 701]


def test_deduplication_avoids_text_shuffle_and_matches_non_broadcast_fallback(
    spark, monkeypatch
):
    docs = spark.range(0, 30, 1, 3).selectExpr(
        "id AS doc_id", "concat('text ', id % 4) AS text"
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert "hashpartitioning" not in physical_plan(deduped_df)
    assert sorted(deduped_df.collect()) == [(i, f"text {i}") for i in range(4)]

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    skewed_df = docs.union(
        spark.range(0, 60, 1, 3).selectExpr("id % 2 * 5", "'text ' || id % 2")
    )
    assert sorted(jaccard.drop_near_duplicates(skewed_df).collect()) == sorted(
        deduped_df.collect()
    )


def test_skewed_doc_id_is_spread_across_blocks(spark, monkeypatch):
    docs = spark.range(0, 600, 1, 3).selectExpr(
        "if(id < 300, 0, id) doc_id", "'a b c' AS text"
    )
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 1000)
    blocks, _ = shingles._partition_into_blocks(docs)
    assert max(size for _, size in blocks.count().collect()) < 60
    shingle_sets = shingles.build_ordered_shingles(docs, 2, Fraction(4, 5)).collect()
    assert sorted(row[:3] for row in shingle_sets) == [
        (i * (i >= 300), 2, 0) for i in range(600)
    ]


def test_multi_hop_count_propagation_matches_single_hop(spark, monkeypatch):
    docs = documents(spark, make_near_duplicate_texts())
    single_hop_rows = sorted(
        shingles.build_ordered_shingles(docs, 3, Fraction(4, 5)).collect()
    )
    assert [len(shingles._plan_hops(n)) for n in (1, 8192, 8193, 10**7, 10**8)] == [
        1,
        1,
        2,
        2,
        3,
    ]
    monkeypatch.setattr(shingles, "FAN_OUT", 2)
    assert shingles._plan_hops(8) == [(2, 4), (4, 2), (8, 1)]
    assert (
        sorted(shingles.build_ordered_shingles(docs, 3, Fraction(4, 5)).collect())
        == single_hop_rows
    )


def test_long_randomly_ordered_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((nodes[90], neighbour) for neighbour in nodes[90:]),
    ]
    components = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert [
        components.get(node, node) for node in range(120)
    ] == reference_connected_components(120, edges)


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_similarity_groups(documents(spark, [])).isEmpty()
