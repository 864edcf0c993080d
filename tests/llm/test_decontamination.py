"""Test benchmark matching against a brute-force comparison of every window with every item."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fareweather.llm.decontamination import (
    HammingIndex,
    SimilarityConfig,
    drop_contaminated,
    find_benchmark_matches,
)
from fareweather.llm.queries import benchmark_contamination
from fareweather.sources.literals import literal_table
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, counted, make_documents, generate_text

ITEMS = [(n, generate_text(500 + n, 14 + 17 * (n % 5))) for n in range(8)]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "one"),
    (23, ITEMS[0][1]),
    ITEMS[1],
    (None, generate_text(600, 20)),
]


def _make_benchmark(spark, items):
    return literal_table(spark, items, "item_id bigint, text string")


def _shingle_weights(shingles) -> Counter:
    return Counter(
        {
            shingle: count * len("".join(shingle))
            for shingle, count in Counter(shingles).items()
        }
    )


def _fingerprint(weights: Counter) -> int:
    weighted_hashes = [
        (xxh64_intdigest(" ".join(shingle).encode()), weight)
        for shingle, weight in weights.items()
    ]
    bit_weights = (
        sum(weight for value, weight in weighted_hashes if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, weight in enumerate(bit_weights)
        if 2 * weight > weights.total()
    )


def _best_window(text: str, item: str, config: SimilarityConfig) -> tuple | None:
    shingles = list(config.shingles(text))
    item_shingles = list(config.shingles(item))
    matches = []
    target = _shingle_weights(item_shingles)
    for start in range(max(len(shingles) - len(item_shingles), 0) + 1):
        window = _shingle_weights(shingles[start : start + len(item_shingles)])
        similarity = (window & target).total() / (window | target).total()
        if similarity >= config.min_similarity:
            distance = (_fingerprint(window) ^ _fingerprint(target)).bit_count()
            matches += (
                [(start, distance, similarity)] if distance <= config.radius else []
            )
    return max(matches, key=lambda match: match[2], default=None)


@pytest.mark.parametrize(
    ("likeness", "shard_bytes"),
    [(SimilarityConfig(), 10**6), (SimilarityConfig(2, 7, 0.6), 3_000)],
)
def test_benchmark_matches_equal_brute_force(spark, likeness, shard_bytes):
    rng, rows = random.Random(0), []
    for doc_id in range(64):
        words = ITEMS[doc_id % 8][1].split()
        for _ in range(doc_id // 16):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        padding = [
            generate_text(doc_id + seed_offset, rng.choice([0, 0, 15]))
            for seed_offset in (0, 100)
        ]
        rows.append((doc_id, " ".join([padding[0], *words, padding[1]])))
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in rows
        for item_id, item in ITEMS
        if (match := _best_window(text, item, likeness))
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, rows),
        _make_benchmark(spark, ITEMS),
        likeness,
        shard_bytes,
    )
    assert counted(matches_df.drop("text_hash")) == counted(expected)
    assert sum(match[-1] < 1 for match in expected) > 5 and len(expected) < len(rows)


@pytest.mark.parametrize("radius", [0, 4, 5, 14])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    bit_flips = [rng.sample(range(64), radius + n % 2) for n in range(1_000)]
    queries = [
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    index = HammingIndex(np.arange(40) % 2, np.array(fingerprints, np.uint64), radius)
    assert index.near(np.zeros(1_000, np.int64), np.array(queries, np.uint64)) == [
        (i, item, (query ^ fingerprints[item]).bit_count())
        for i, query in enumerate(queries)
        for item in range(0, 40, 2)
        if (query ^ fingerprints[item]).bit_count() <= radius
    ]


CONTAMINATED_DOCS = [
    (1, f"{generate_text(1, 30_000)} {ITEMS[0][1].upper().replace(' ', ' — ')}"),
    (2, f"{ITEMS[3][1]}\n{ITEMS[1][1]}" * 40),
    (2, f"{ITEMS[3][1]}\n{ITEMS[1][1]}" * 40),
    (9006, EDGE_CASE_ITEMS[-1][1]),
    (None, ITEMS[4][1]),
]


def test_edge_case_documents_and_items_are_matched_by_text(spark, folder_of):
    docs = make_documents(spark, [*CONTAMINATED_DOCS, *EDGE_CASE_ROWS])
    items = _make_benchmark(spark, [*ITEMS, *EDGE_CASE_ITEMS])
    result_df = benchmark_contamination(
        spark, folder_of(documents=docs, benchmark=items)
    )
    contaminated = [(1, 1, 0), (2, 2, 1), (2, 2, 1), (9006, 1, None), (None, 1, 4)]
    assert counted(result_df) == counted(
        [(doc_id, True, count, item_id, 1.0) for doc_id, count, item_id in contaminated]
        + [(doc_id, False, 0, None, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 4_000])
@pytest.mark.parametrize(
    ("items", "kept"), [([*ITEMS, *EDGE_CASE_ITEMS], []), ([], CONTAMINATED_DOCS)]
)
def test_only_contaminated_rows_are_dropped(
    spark, as_if_huge, items, kept, shard_bytes
):
    docs = make_documents(spark, [*CONTAMINATED_DOCS, *EDGE_CASE_ROWS])
    clean_df = drop_contaminated(
        docs, _make_benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert counted(clean_df) == counted(make_documents(spark, [*kept, *EDGE_CASE_ROWS]))
    assert "Exchange" not in get_physical_plan(clean_df)


def test_preserves_malformed_text_and_extra_column_types(spark):
    # Deliberately append invalid UTF-8 bytes to each text.
    docs = make_documents(
        spark, [(1, ITEMS[0][1]), (2, generate_text(2, 30))]
    ).selectExpr(
        "doc_id",
        "concat(text, string(X'FFC3')) AS text",
        "timestamp'2023-07-01 12:00:00' AS `seen at`",
        "map('tags', array(1.5, NULL)) AS more",
    )
    clean_df = drop_contaminated(docs, _make_benchmark(spark, ITEMS))
    assert clean_df.dtypes == docs.dtypes
    input_df, result_df = (
        df.withColumn("text", df["text"].cast("binary")) for df in (docs, clean_df)
    )
    assert result_df.collect() == input_df.filter("doc_id = 2").collect()
