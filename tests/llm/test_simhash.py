import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ordermill.llm import pivot_search
from ordermill.llm.pivot_search import find_close_pairs, link_fingerprints
from ordermill.llm.queries import near_copies
from ordermill.llm.simhash import fingerprint
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_documents,
    generate_text,
    write_table,
)
from tests.shops import create_dataframe


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_brute_force(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_skewed_fingerprints():
    """Generate random fingerprints, a long chain, and a dense cluster with a third of all values."""
    rng = random.Random(10)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_values = [rng.getrandbits(64) for _ in range(500)]
    chain = [0]
    for _ in range(200):
        chain.append(flip_bits(chain[-1], 2))
    cluster = [flip_bits(2**64 - 1, rng.randint(0, 4)) for _ in range(800)]
    near_duplicates = [flip_bits(value, rng.randint(1, 4)) for value in random_values]
    return sorted({*random_values, *near_duplicates, *chain, *cluster})


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "one TWO",
        "a b c d",
        "É\x1ca\xa0b\vc\fd\re\x85f",
        "x y " * 40_000 + "z",
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 9])
def test_close_pairs_match_brute_force(monkeypatch, distance):
    monkeypatch.setattr(pivot_search, "_LEAF_ROWS", 32)
    values = generate_skewed_fingerprints()
    pairs = np.hstack(list(find_close_pairs(np.array(values, np.uint64), distance)))
    assert {(values[i], values[j]) for i, j in pairs.T} == find_pairs_brute_force(
        values, distance
    )


def test_partitioning_bounds_cell_size_and_preserves_components(scattered, monkeypatch):
    values = generate_skewed_fingerprints()
    cell_sizes = []
    map_groups = pivot_search.map_groups

    def map_groups_spy(cells_df, *args):
        cell_sizes.extend(
            size for _, size in cells_df.groupBy("cell").count().collect()
        )
        return map_groups(cells_df, *args)

    monkeypatch.setattr(pivot_search, "map_groups", map_groups_spy)
    signed_rows = [
        (value,) for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    edges_df = link_fingerprints(
        create_dataframe(scattered, signed_rows, "fingerprint long"), 2, cell_rows=400
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_brute_force(values, 2)
    )
    assert max(cell_sizes) <= 400


@pytest.mark.parametrize(
    "rows",
    [generate_documents(60) + make_edge_case_documents(), []],
    ids=["odd", "empty"],
)
def test_near_duplicate_groups_match_brute_force(scattered, tmp_path, rows):
    original = generate_text(random.Random(11), 1500)
    edited = [(2000 + n, original[40 * n :].upper(), None, None) for n in range(20)]
    rows = rows + edited * bool(rows)
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text, *_ in rows
    ]
    values = {value for _, value in doc_fingerprints}
    components = find_connected_components(values, find_pairs_brute_force(values, 2))
    assert max(map(len, components.values()), default=3) > 2

    def get_min_doc_id(value):
        return min(
            (
                n
                for n, v in doc_fingerprints
                if v in components[value] and n is not None
            ),
            default=None,
        )

    actual_df = near_copies(
        scattered, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        (n, f"{value:016x}", get_min_doc_id(value)) for n, value in doc_fingerprints
    )
