"""Check SimHash fingerprints, edges and near-duplicate groups against brute-force reference implementations."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from promptmeter.llm.jobs import near_duplicates
from promptmeter.llm.pigeonring import Ring, link_fingerprints
from promptmeter.llm.simhash import drop_near_duplicates, near_duplicate_groups
from promptmeter.session import session_settings
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows, sorted_rows


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def linked_groups(fingerprints, max_distance=3):
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def test_near_duplicates_match_reference_on_sample_and_edge_cases(
    spark, sample, folder
):
    documents = [
        *read_stored_rows(sample, "documents", "doc_id", "text"),
        *enumerate(
            [*EDGE_CASE_TEXTS, "a b c d", "A b\nc  D", generate_text(1, 300_000)], -100
        ),
        *[(-200 - extra, generate_text(2, 600 + 3 * extra)) for extra in range(30)],
        *[
            (None, "one"),
            (None, "nameless"),
            (7, "a second text of seven"),
            (-96, "one"),
        ],
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    components = linked_groups([value for _, value in fingerprints])

    def get_canonical_id(value):
        return min(
            {doc_id for doc_id, other in fingerprints if other in components[value]}
            - {None},
            default=None,
        )

    actual = rows(
        near_duplicates(
            spark, folder(documents=(documents, "doc_id long, text string"))
        )
    )
    assert Counter(actual) == Counter(
        (doc_id, f"{value:016x}", get_canonical_id(value))
        for doc_id, value in fingerprints
    )
    assert any(len(component) > 1 for component in components.values())


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 6, 15])
def test_ring_filter_accepts_exactly_the_pairs_within_hamming_distance(distance):
    ring, rng = Ring.of(distance), Random(distance)
    flip_counts = [
        rng.randint(max(distance - 2, 0), distance + 2) for _ in range(20_000)
    ]
    bit_flips = [
        *combinations(range(64), 3),
        *(rng.sample(range(64), count) for count in flip_counts),
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    accepted = np.zeros(len(bit_flips), bool)
    for table_index, key_mask in enumerate(ring.keys):
        candidates = np.flatnonzero(differences & key_mask == 0)
        accepted[
            candidates[
                ring.viable(
                    differences[candidates], np.full(len(candidates), table_index)
                )
            ]
        ] = True
    assert accepted.tolist() == [len(bits) <= distance for bits in bit_flips]


@pytest.mark.parametrize("block_size", [2048, 40], ids=["whole buckets", "tiles"])
def test_skewed_bucket_preserves_connectivity_without_emitting_all_pairs(
    spark, table, block_size
):
    rng = Random(2)
    skewed_bucket = {-(2**63) + rng.getrandbits(20) for _ in range(400)}
    clique = {2**40 * 0xABCDE + (1 << bit) for bit in range(40)}
    chain = {2**bits - 1 for bits in range(0, 63, 3)}
    fingerprints = sorted(skewed_bucket | clique | chain)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        edges = rows(
            link_fingerprints(
                table([(value,) for value in fingerprints], "fingerprint long"),
                3,
                block_size,
            )
        )
    assert reference_components(fingerprints, edges) == linked_groups(fingerprints)
    assert sum(node in clique for node, _ in edges) < 8 * len(clique)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(table):
    long_text = generate_text(1, 3_000)
    short_text = generate_text(2, 50)
    records = [
        (5, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (8, short_text),
        (8, short_text),
        (8, "same id"),
        (None, "no id"),
    ]
    documents_df = with_conflicting_columns(
        table([*records, (None, "no id"), (4, None), (3, " ")]), "fingerprint", "leader"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [
        (None, "no id"),
        (2, long_text + " more"),
        (3, " "),
        (8, short_text),
        (8, "same id"),
    ]
    assert Counter(rows(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(table):
    assert (
        sorted_rows(near_duplicate_groups(table([])))
        == sorted_rows(drop_near_duplicates(table([])))
        == []
    )
