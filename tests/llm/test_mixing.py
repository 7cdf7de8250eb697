import math
from collections import Counter
from fractions import Fraction

import pytest

from ordermill.llm.mixing import cyclic_weights, fixed_weights, mix, plan_mix
from ordermill.llm.queries import source_mix
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_documents,
    write_table,
)

ROWS = [
    *generate_documents(600),
    *make_edge_case_documents(),
    (2000, "", None, "wordless"),
]


def words(text):
    return len((text or "").encode().split())


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        scale = Fraction(sizes.total() - sum(capped.values()), sum(weights.values()))
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: float(weight * scale) for source, weight in weights.items()
            }
        capped, weights = capped | newly_capped, {
            s: w for s, w in weights.items() if s not in newly_capped
        }


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    data_dir = write_table(
        tmp_path_factory.mktemp("corpus"), "documents", ROWS, DOCUMENTS_SCHEMA
    )
    return source_mix(spark, data_dir).collect()


def test_targets_are_capped_and_excess_is_redistributed(plan):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += words(text)
    targets = compute_expected_targets(sizes)
    assert targets[None] == 3 * sizes[None]
    assert collect_sorted_rows(row[:2] for row in plan) == collect_sorted_rows(
        (doc_id, words(text)) for doc_id, text, *_ in ROWS
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)


def test_sampling_rates_meet_targets_with_bounded_rounding_error(plan):
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        target = rows[0].target
        max_size = max(row.size for row in rows if row.size < 1000)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4, abs=0.5
        )
        assert abs(sum(row.taken for row in rows) - target) <= max_size / 2 + 1
    assert all(abs(row.copies - row.rate) < 1 and 0 <= row.copies <= 3 for row in plan)
    assert all(row.taken == row.copies * row.size for row in plan)


def test_short_documents_offset_rounding_error_of_long_documents(scattered):
    sizes = [*[2, 3, 4, 5] * 150, 170, 260, 410]
    rows = [
        (2 * n + source_index, "word " * size, None, source)
        for n, size in enumerate(sizes)
        for source_index, source in enumerate("ab")
    ]
    plan = plan_mix(
        documents(scattered, rows), fixed_weights({"a": 5, "b": 2}), 1.5
    ).collect()
    for source in "ab":
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 2.5
    assert all(abs(row.copies - row.rate) < 1 for row in plan)


def test_rates_within_a_source_share_one_exponential_tilt(plan):
    """Given that the constraints are met, a shared tilt minimizes relative entropy."""
    rows = [row for row in plan if row.source == "é"]
    multipliers = [math.log(2 * row.rate / (3 - row.rate)) / row.size for row in rows]
    assert (
        multipliers == pytest.approx(multipliers[:1] * len(rows))
        and multipliers[0] != 0
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(scattered, plan):
    input_df = documents(scattered, ROWS[::-1])
    mixed_df = mix(input_df, cyclic_weights((1, 2, 3)))
    assert mixed_df.dtypes == input_df.dtypes
    sampled_rows = collect_sorted_rows(
        mixed_df.select("doc_id", "text", "lang", "source")
    )
    assert set(sampled_rows) <= set(ROWS)
    expected = ((row.doc_id, row.size) for row in plan for _ in range(row.copies))
    assert Counter(
        (doc_id, words(text)) for doc_id, text, *_ in sampled_rows
    ) == Counter(expected)


def test_fixed_weights_can_drop_a_source_and_downsample(spark):
    df = documents(spark, [(n, "word " * 10, None, "abc"[n % 3]) for n in range(240)])
    mixed_df = mix(df, fixed_weights({"a": 5, "b": 1}), share=0.5, max_copies=2)
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("a", 100),
        ("b", 20),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["empty", "wordless"]
)
def test_corpus_without_words_yields_no_samples(spark, rows):
    actual = plan_mix(documents(spark, rows), cyclic_weights((1, 2, 3))).collect()
    assert [row[:5] for row in actual] == [(1, 0, 0, 0.0, 0)] * len(rows)
