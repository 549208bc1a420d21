"""Tests for SimHash near-deduplication with pigeonring filtering."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from payweave.llm.queries import simhash_duplicates
from payweave.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    filter_viable_chains,
)
from payweave.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    connected_component_labels,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_rows, make_df

BAND_MASKS = np.array([0xFFFF << shift for shift in (0, 16, 32, 48)], np.uint64)


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    similar_pairs = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_component_labels(len(fingerprints), similar_pairs)


def test_duplicate_groups_match_brute_force(spark, sample_dir, tmp_path):
    near_duplicates = [
        (5000 + n, f"{generate_text(300, 1)} {generate_text(8, n)}") for n in range(40)
    ]
    rows = [*EDGE_CASE_ROWS, *near_duplicates, *read_sample_rows(sample_dir)]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 3)
    assert any(
        fingerprints[root] != fingerprint
        for root, fingerprint in zip(groups, fingerprints)
    )
    expected = [
        (rows[n][0], f"{fingerprint:016x}", rows[groups[n]][0])
        for n, fingerprint in enumerate(fingerprints)
    ]
    data_dir = write_documents(tmp_path, rows, "fingerprint", "key")
    assert_rows(simhash_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(("distance", "block_rows"), [(0, 4096), (3, 150), (6, 4096)])
def test_hamming_links_preserve_components_even_with_split_buckets(
    spark, distance, block_rows
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(rng.choice([20, 64])), rng.randint(distance, distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted({*fingerprints, *(rng.getrandbits(18) for _ in range(400))})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = make_df(spark, "node bigint", [(node,) for node in signed_fingerprints])
    links = find_hamming_links(
        nodes_df, len(fingerprints), distance, block_rows
    ).collect()
    index_by_node = {node: index for index, node in enumerate(signed_fingerprints)}
    groups = connected_component_labels(
        len(fingerprints),
        ((index_by_node[src], index_by_node[dst]) for src, dst in links),
    )
    assert groups == reference_groups(fingerprints, distance)


def test_chain_filter_prunes_band_matches_exceeding_prefix_threshold():
    xor_diffs = np.array(
        [1 << 16 | 1 << 32 | 1 << 48, 3 << 16, 1 << 16 | 3 << 32, 1], np.uint64
    )
    assert filter_viable_chains(
        xor_diffs, np.zeros(4, int), BAND_MASKS, 3
    ).tolist() == [0]


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(spark, capsys):
    near_duplicates = [
        (20 + n, f"{generate_text(3000, 1)} ending{n}") for n in range(5)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *near_duplicates, (None, "ONE")]),
        "_key",
        "fingerprint",
    )
    deduped_df = drop_near_duplicates(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df.explain("formatted")
    assert len(re.findall(r"Exchange\nInput.* text#", capsys.readouterr().out)) == 1
    assert deduped_df.columns == docs.columns
    blank_duplicates = {(2, ""), (3, " \t\r\n\v\f "), (None, None)}
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [*set(EDGE_CASE_ROWS) - blank_duplicates, near_duplicates[0]],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert simhash_duplicates(spark, write_documents(tmp_path, [])).collect() == []
