import itertools
import random

import pytest

from nightsky.llm.components import find_component_roots
from nightsky.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def make_shingles(text, length):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_texts():
    """Generate near-threshold edits, sliding windows, texts with a shared passage and two-word-vocabulary texts."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "", "TWO\nWORDS", "É b", "é b"]
    for seed in range(8):
        base_words = generate_text(seed, rng.choice([30, 70, 150, 900])).split()
        for _ in range(18):
            words = base_words[
                : len(base_words)
                - rng.choice([0, 0, len(base_words) // 10, len(base_words) // 5])
            ]
            for _ in range(rng.randrange(2 + len(base_words) // 40)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
            texts.append(" ".join(words))
    chain_words = generate_text(99, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [f"{generate_text(50, 60)} {generate_text(100 + i, i)}" for i in range(30)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(4, 60))) for _ in range(40)]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


def brute_force_similar_pairs(texts, join):
    shingle_sets = {
        doc_id: make_shingles(text, join.shingle_words)
        for doc_id, text in texts.items()
    }
    pairs = itertools.combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    return shingle_sets, [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= join.min_percent * len(x | y)
    ]


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 90), JaccardJoin(5, 80, block_size=4, max_broadcast_ids=0)]
)
def test_components_match_brute_force(spark, join):
    texts = make_near_duplicate_texts()
    shingle_sets, edges = brute_force_similar_pairs(texts, join)
    component_ids = reference_connected_components(texts, edges)
    result = join.components(documents(spark, texts.items())).drop("class_id").collect()
    assert sorted(result) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], 1)
        for doc_id in texts
    ]


def test_finds_each_edge_between_classes_exactly_once(spark):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(3, 80, block_size=7)
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, join)
    edges, members = (
        df.collect() for df in join.links(documents(spark, texts.items()))
    )
    assert all(
        shingle_sets[doc_id] == shingle_sets[class_id] for doc_id, class_id in members
    )
    class_ids = dict(members)
    expected_edges = {
        tuple(sorted((class_ids[a], class_ids[b])))
        for a, b in similar_pairs
        if shingle_sets[a] != shingle_sets[b]
    }
    assert sorted(tuple(sorted(edge[:2])) for edge in edges) == sorted(expected_edges)
    assert all(
        jaccard
        == len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b, jaccard in edges
    )


def test_deduplicate_collapses_large_cluster_and_keeps_edge_case_rows(spark):
    near_duplicates = [
        (100 + i, f"{generate_text(7, 200)} ending{i // 2}") for i in range(1500)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        (30, generate_text(0, 59_000)),
        (31, generate_text(2)),
        (32, "short"),
        (32, generate_text(8)),
    ]
    deduplicated = (
        JaccardJoin().deduplicate(documents(spark, rows, clashing=True)).collect()
    )
    assert sorted(-1 if row.doc_id is None else row.doc_id for row in deduplicated) == [
        *range(-1, 9),
        20,
        21,
        31,
        32,
        100,
    ]
    assert next(row.text for row in deduplicated if row.doc_id == 32) == generate_text(
        8
    )
    assert_columns_preserved(deduplicated)


def test_templated_pages_are_connected_only_through_template_document(spark):
    pages = [
        (i, f"{generate_text(7, 170)} {generate_text(100 + i, 30)}")
        for i in range(1, 300)
    ]
    for rows, n_components in ((pages, 299), ([*pages, (0, generate_text(7, 170))], 1)):
        components_df = JaccardJoin().components(documents(spark, rows))
        assert components_df.select("component_id").distinct().count() == n_components


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).collect() == []


def test_randomly_ordered_path_graph_is_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    roots_df = find_component_roots(
        spark.createDataFrame(
            [*itertools.pairwise(nodes), (70, 70)], "a bigint, b bigint"
        )
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 60)]
