import random
import re

import numpy as np
import pytest
import xxhash

from rxtrends.llm.queries import read_table, simhash_components
from rxtrends.llm.simhash import (
    drop_near_duplicates,
    find_connected_components,
    find_near_duplicate_groups,
    pivot_table,
    generate_candidate_pairs,
)
from rxtrends.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, prose


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(fingerprints, labels, max_distance=3):
    """Return the minimum label in each fingerprint's component, using all-pairs label propagation."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(labels)
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def make_nearby_fingerprints(rng, size, num_flippable_bits, max_flips):
    centre = rng.getrandbits(64)
    flippable_bits = rng.sample(range(64), num_flippable_bits)
    flips = (rng.sample(flippable_bits, rng.randint(0, max_flips)) for _ in range(size))
    return [centre ^ sum(1 << bit for bit in bits) for bits in flips]


def test_pivot_filter_keeps_all_close_pairs_and_prunes_most_others():
    rng = random.Random(2)
    fingerprints = np.array(
        [
            value
            for _ in range(20)
            for value in make_nearby_fingerprints(rng, 20, 64, 5)
        ],
        np.uint64,
    )
    batches = generate_candidate_pairs(
        np.zeros(len(fingerprints), np.int64), pivot_table(fingerprints), 3
    )
    candidate_pairs = {
        frozenset(pair) for batch in batches for pair in zip(*batch, strict=True)
    }
    is_close = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, 1)
    close_pairs = set(map(frozenset, np.argwhere(is_close)))
    assert close_pairs <= candidate_pairs
    assert len(candidate_pairs - close_pairs) < 0.005 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(
    "max_distance, max_cell_size", [(3, 2048), (3, 40), (0, 16), (5, 300)]
)
def test_components_match_brute_force_including_split_cells(
    spark, max_distance, max_cell_size
):
    rng = random.Random(3)
    chain = [(1 << 3 * n) - 1 for n in range(22)]
    small_groups = [
        value for _ in range(80) for value in make_nearby_fingerprints(rng, 4, 64, 4)
    ]
    fingerprints = [*chain, *small_groups, *make_nearby_fingerprints(rng, 900, 30, 7)]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_local_dataframe(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    roots = dict(
        find_connected_components(
            df, max_distance, max_cell_size=max_cell_size
        ).collect()
    )
    assert [roots.get(v, v) for v in signed] == find_component_roots(
        signed, signed, max_distance
    )


def make_edge_case_documents(spark):
    rng = random.Random(4)
    long_text = prose(rng, 40_000)
    short_text = prose(rng, 50)
    null_id_text = prose(rng, 50)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " end"),
        (8, None),
        (7, ""),
        (9, " \t\n"),
        (None, short_text),
    ]
    rows += [
        (11, short_text),
        (11, short_text),
        (11, "É two"),
        (12, "é TWO"),
        (None, null_id_text),
        (None, null_id_text),
    ]
    return make_documents_df(spark, rows), rows


def test_near_duplicate_groups_handle_edge_cases(spark):
    documents_df, rows = make_edge_case_documents(spark)
    groups = (
        [(3, 2)] * 2
        + [(7, 3)] * 3
        + [(11, 3)] * 3
        + [(11, 1), (12, 1)]
        + [(None, 2)] * 2
    )
    expected = [
        (i, reference_simhash(t), *g) for (i, t), g in zip(rows, groups, strict=True)
    ]
    actual = [
        (i, f % 2**64, *group)
        for i, f, *group in find_near_duplicate_groups(documents_df).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df, rows = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [rows[n] for n in (1, 3, 6, 8, 9, 10)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ids = [d.doc_id for d in documents]
    fingerprints = [reference_simhash(d.text) for d in documents]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        find_component_roots(fingerprints, ids),
        strict=True,
    )
    assert sorted(map(tuple, simhash_components(spark, sample_dir).collect())) == list(
        expected
    )
