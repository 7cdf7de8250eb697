import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from ordermill.llm.cutting_stock import (
    find_best_patterns,
    solve_cutting_stock,
    solve_lp_relaxation,
    plan_splits,
)
from ordermill.llm.packing import assemble_sequences, pack
from ordermill.llm.queries import packed_pieces
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_documents,
    encode_text,
    write_table,
)
from tests.shops import create_dataframe


def assert_valid_packing(chunks, rows):
    """Assert that each token is in exactly one chunk and chunks fill sequences without gaps."""
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(encode_text(text, 1), "<u4")
        ids_by_start = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, n, len(chunk_ids), zlib.crc32(chunk_ids), len(ids))
            for n, chunk_ids in ids_by_start.items()
        ]
    assert collect_sorted_rows(chunk[:5] for chunk in chunks) == collect_sorted_rows(
        expected
    )

    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048


def enumerate_packing_patterns(sizes, capacity):
    patterns = np.array(list(product(*(range(capacity // size + 1) for size in sizes))))
    return patterns[patterns @ sizes <= capacity]


@pytest.mark.parametrize("seed", range(10))
def test_pricing_finds_the_best_pattern_for_each_size(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(np.arange(3, 25), 4, replace=False)
    prices = rng.uniform(-0.2, 1, 4)
    patterns = enumerate_packing_patterns(sizes, 24)
    candidates = find_best_patterns(sizes, prices, 24)
    assert (candidates @ sizes <= 24).all() and candidates.diagonal().all()
    best_values = [
        max(patterns[item_counts > 0] @ prices) for item_counts in patterns.T
    ]
    assert candidates @ prices == pytest.approx(best_values)


@pytest.mark.parametrize("seed", range(10))
def test_lp_relaxation_terminates_with_no_improving_pattern(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(np.arange(4, 30), 5, replace=False)
    counts = rng.integers(1, 999, 5)
    patterns, pattern_counts = solve_lp_relaxation(sizes, counts, 40, gap=0)
    assert pattern_counts.min() >= 0 and pattern_counts @ patterns == pytest.approx(
        counts
    )
    assert (
        max(
            enumerate_packing_patterns(sizes, 40)
            @ np.linalg.solve(patterns, np.ones(5))
        )
        < 1 + 1e-6
    )


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    """On this input, first-fit decreasing uses 11 bins for every 9 in the optimal plan."""
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert solve_cutting_stock(demand, 100) == {
        (51, 26, 23): 6000,
        (27, 27, 23, 23): 3000,
    }


@pytest.mark.parametrize("most", [1, 50, 10**11])
def test_plan_has_exactly_one_slot_per_item(most):
    rng = random.Random(most)
    demand = {size: rng.randint(1, most) for size in range(1, 65)}
    slot_counts = Counter()
    for pattern, pattern_count in solve_cutting_stock(demand, 64).items():
        assert sum(pattern) <= 64
        for size in pattern:
            slot_counts[size] += pattern_count
    assert slot_counts == demand


@pytest.mark.parametrize(
    "rows",
    [generate_documents(400) + make_edge_case_documents(), []],
    ids=["odd", "empty"],
)
def test_all_tokens_are_packed_with_little_padding(scattered, tmp_path, rows):
    chunks = packed_pieces(
        scattered, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    ).collect()
    assert_valid_packing(chunks, rows)
    total_capacity = 2048 * len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) >= 0.98 * total_capacity


def test_splits_are_planned_only_when_padding_is_excessive():
    assert plan_splits(solve_cutting_stock({60: 900, 40: 900}, 100), 100, 0.02) == []
    assert plan_splits(solve_cutting_stock({60: 1}, 100), 100, 0.02) == []
    assert plan_splits(solve_cutting_stock({60: 900}, 100), 100, 0.02)[0] == {
        60: (0.4, 40)
    }


@pytest.mark.parametrize("words", [1030, 1800])
def test_splits_documents_that_cannot_be_packed_together(spark, tmp_path, words):
    text = " ".join(random.Random(words).choices(["mill", "river", "flour"], k=words))
    ids = np.array(encode_text(text, 1), "<u4")
    rows = [(n, text, None, None) for n in range(600)]
    data_dir = write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    chunks = sorted(packed_pieces(spark, data_dir).collect())
    assert [chunk.start for chunk in chunks[1:]] == [
        (chunk.start + chunk.length) % len(ids) for chunk in chunks[:-1]
    ]
    assert all(c.ids_crc32 == zlib.crc32(ids[c.start :][: c.length]) for c in chunks)
    assert max(chunk.offset + chunk.length for chunk in chunks) <= 2048
    total_capacity = 2048 * len({chunk.sequence_id for chunk in chunks})
    assert (
        sum(chunk.length for chunk in chunks) == 600 * len(ids) >= 0.95 * total_capacity
    )


def test_small_chunks_pack_tightly_despite_rounding(spark):
    packed_df = pack(
        spark.range(20_000).selectExpr("id", "1 + id % 3 * (id % 7) AS length")
    )
    sequence_lengths = [
        length for _, length in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert packed_df.count() == 20_000 and max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, scattered):
    rows = [(n, 3 if n % 3 else n % 7 + 1) for n in range(300)]
    df = create_dataframe(spark, rows, "piece long, length long")
    repartitioned_df = create_dataframe(scattered, rows[::-1], df.schema).repartition(4)
    assert collect_sorted_rows(pack(df, capacity=10)) == collect_sorted_rows(
        pack(repartitioned_df, capacity=10)
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(create_dataframe(spark, [(length,)], "length long"), capacity=10)


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def to_bytes(*ids):
        return np.array(ids, "<u4").tobytes()

    chunks = [(0, 2, to_bytes(7)), (0, 0, to_bytes(5, 6)), (1, 0, to_bytes(1, 2, 3, 4))]
    packed_df = documents(
        spark, chunks, "sequence_id long, at long, ids binary"
    ).selectExpr("sequence_id", "at AS offset", "ids", "length(ids) DIV 4 AS length")
    assert collect_sorted_rows(assemble_sequences(packed_df, capacity=6, pad_id=9)) == [
        (0, to_bytes(5, 6, 7, 9, 9, 9), 3, [0, 2]),
        (1, to_bytes(1, 2, 3, 4), 4, [0]),
    ]
