"""Tests for finding candidate sources that share a window's seed and have a similar context."""

import random
from itertools import product

from payweave.llm import contexts
from payweave.llm.contexts import (
    BITSET_COLUMNS,
    TEXT_NUMBER_LIMIT,
    find_candidate_sources,
)
from tests.support import assert_rows


def test_join_and_tiled_search_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contexts, "_TILE_WINDOWS", 40)
    monkeypatch.setattr(contexts, "_TILE_CONTEXTS", 150)
    monkeypatch.setattr(contexts, "_PAIRS_AT_ONCE", 1000)
    rng = random.Random(0)

    def random_context() -> tuple[int, ...]:
        bits = (rng.randrange(-8, 8) << 60 for _ in BITSET_COLUMNS)
        return rng.randrange(60), rng.choice([-1, -1, -1, 0, 0, 0, 1, 2]), *bits

    source_contexts = [random_context() for _ in range(1000)]
    windows = [(*random_context(), rng.sample(range(60), n % 4), n) for n in range(300)]
    expected = {}
    for (text_number, seed, *window_bits, tried_sources, n), (
        source,
        source_seed,
        *source_bits,
    ) in product(windows, source_contexts):
        num_missing_bits = sum(
            ((a & ~b) % 2**64).bit_count() for a, b in zip(window_bits, source_bits)
        )
        if (
            seed == source_seed
            and source < text_number
            and source not in tried_sources
            and num_missing_bits <= 2
        ):
            rank, _ = expected.get((text_number, source), (2**63, n))
            expected[text_number, source] = (
                min(rank, num_missing_bits * TEXT_NUMBER_LIMIT + source),
                n,
            )

    window_bits_ddl, source_bits_ddl = (
        ", ".join(f"{prefix}{name} long" for name in BITSET_COLUMNS)
        for prefix in ("", "source_")
    )
    candidates = find_candidate_sources(
        spark.createDataFrame(
            windows,
            f"number long, seed long, {window_bits_ddl}, tried array<long>, n long",
        ),
        spark.createDataFrame(
            source_contexts, f"source long, seed long, {source_bits_ddl}"
        ),
        2,
        ["number", "source"],
        {"rank": "min", "n": "max"},
    )
    assert_rows(
        candidates, [(*pair, *aggregates) for pair, aggregates in expected.items()]
    )


def test_shuffle_size_scales_linearly_for_hot_seed(spark, monkeypatch):
    monkeypatch.setattr(contexts, "_TILE_WINDOWS", 100)
    monkeypatch.setattr(contexts, "_TILE_CONTEXTS", 100)
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_bytes(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr(
            "id", "7L", *(f"xxhash64(id, {n})" for n in range(4))
        )
        source_contexts = df.toDF(
            "source", "seed", *(f"source_{name}" for name in BITSET_COLUMNS)
        )
        windows = df.toDF("id", "seed", *BITSET_COLUMNS).selectExpr(
            "id + 1 AS number", "seed", *BITSET_COLUMNS, "array(-1L) AS tried"
        )
        bytes_before = get_total_shuffle_bytes()
        candidates = find_candidate_sources(
            windows, source_contexts, 10, ["number"], {"rank": "min"}
        )
        bytes_after = get_total_shuffle_bytes()
        assert_rows(candidates, [(n + 1, n) for n in range(num_rows)])
        return bytes_after - bytes_before

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert measure_shuffle_bytes(4000) < 6 * measure_shuffle_bytes(800)
