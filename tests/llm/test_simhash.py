"""Test SimHash fingerprints, similarity edges and connected components against brute force."""

import random
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fareweather.llm.components import connected_components
from fareweather.llm.pigeonring import ALL_BITS, build_chain_masks, link_fingerprints
from fareweather.llm.queries import near_duplicates
from fareweather.llm.simhash import drop_near_duplicates
from fareweather.sources.literals import literal_table
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

ROWS = [
    (n, f"{generate_text(n % 5, 500)} {generate_text(n, n % 9)}") for n in range(120)
] + [
    (200, "Two WORDS"),
    (201, "two\x0b\nwords"),
    (202, "TWO WORDS É"),
    (203, "a tie of two"),
    *EDGE_CASE_ROWS,
]


@cache
def _fingerprint(text: str | None) -> int:
    lowercased = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    normalized = lowercased.translate(dict.fromkeys(range(9, 14), " "))
    words = [word for word in normalized.split(" ") if word]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _connected_components(nodes: Iterable, edges: Iterable) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def _near_duplicate_groups(
    fingerprints: Iterable[int], distance: int
) -> set[frozenset]:
    fingerprints = set(fingerprints)
    pairs = combinations(fingerprints, 2)
    return _connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance],
    )


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    """Return each row's ID, fingerprint and the fingerprints in its near-duplicate group."""
    fingerprints = [_fingerprint(text) for _, text in rows]
    group_by_fingerprint = {
        fp: group for group in _near_duplicate_groups(fingerprints, 2) for fp in group
    }
    assert max(map(len, group_by_fingerprint.values())) > (5 if rows is ROWS else 0)
    return [
        (row[0], fp, group_by_fingerprint[fp])
        for row, fp in zip(rows, fingerprints, strict=True)
    ]


def _min_doc_id(expected: list[tuple], group: frozenset) -> int | None:
    return min(
        (doc_id for doc_id, fp, _ in expected if fp in group and doc_id is not None),
        default=None,
    )


def test_fingerprints_and_groups_match_brute_force(spark, folder_of, rows, expected):
    result_df = near_duplicates(spark, folder_of(documents=make_documents(spark, rows)))
    rows = [
        (doc_id, f"{fp:016x}", _min_doc_id(expected, group))
        for doc_id, fp, group in expected
    ]
    assert counted(result_df) == counted(rows)


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge, rows, expected):
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    group_by_fingerprint = {fp: group for _, fp, group in expected}
    actual = [
        (row.doc_id, group_by_fingerprint[_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    groups = set(group_by_fingerprint.values())
    assert counted(actual) == counted(
        (_min_doc_id(expected, group), group) for group in groups
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_chain_masks_cover_every_difference_within_hamming_distance(distance):
    all_chains = build_chain_masks(ALL_BITS, distance)
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all(
                (difference & mask).bit_count() <= threshold
                for threshold, mask in enumerate(chain)
            )
            for chain in all_chains
        )


@pytest.mark.parametrize(("distance", "bucket_limit"), [(2, 8), (3, 512)])
def test_skewed_buckets_preserve_connectivity(spark, distance, bucket_limit):
    rng = random.Random(distance)
    variable_bits = [1 << bit for bit in (*range(0, 21), 40, 62)] + [-(2**63)]
    fingerprints = {
        12345 << 24 ^ sum(rng.sample(variable_bits, rng.randint(3, 9)))
        for _ in range(1_200)
    }
    fingerprints_df = literal_table(spark, zip(fingerprints), "fingerprint bigint")
    edges = link_fingerprints(fingerprints_df, distance, bucket_limit).collect()
    groups = _near_duplicate_groups(fingerprints, distance)
    assert (
        _connected_components(fingerprints, edges) == groups
        and 50 < len(groups) < len(fingerprints) - 50
    )


def test_connected_components_of_path_star_and_sparse_graphs_across_blocks(
    spark, as_if_huge
):
    rng = random.Random(0)
    path = rng.sample(range(-2_000, 0), 600)
    edges = [
        *zip(path, path[1:]),
        *((0, leaf) for leaf in range(1, 500)),
        (7, 7),
        (1, 0),
    ]
    edges += [
        (rng.randrange(1_000, 2_000), rng.randrange(1_000, 2_000)) for _ in range(500)
    ]
    edges_df = literal_table(spark, edges, "node bigint, other bigint")
    results = connected_components(edges_df, block_links=400).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(results) == len(nodes)
    labels = {label for _, label in results}
    components = {
        frozenset(node for node, node_label in results if node_label == label)
        for label in labels
    }
    assert components == _connected_components(nodes, edges)
