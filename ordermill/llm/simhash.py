"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Only fingerprints are shuffled, and they are deduplicated before the search, so heavily duplicated
texts add no search cost.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermill.llm.documents import row_key, apply_dedup_decisions
from ordermill.llm.pivot_search import MAX_SUPPORTED_DISTANCE, link_fingerprints
from ordermill.llm.workers import apply_text_udf
from ordermill.operators.components import connected_components
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.scratch import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = 50_000,
) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id), ``kept``
    (whether this is its canonical row) and the row ``key``. ``cell_rows`` only affects task size.
    Null and empty texts have fingerprint 0, which is matched like any other. ``component_id`` is
    null only if every id in the component is null. Rows with the same id and text get the same
    result. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and a distance lies in 0 to {MAX_SUPPORTED_DISTANCE}"
        )
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    hashed = apply_text_udf(
        documents.sparkSession, lambda text: (hash_text(text),), "bits long", "text"
    )
    fingerprints = materialize(
        documents.select(row_key(), hashed["bits"].alias("fingerprint")), "simhash"
    )

    edges = link_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance, cell_rows
    )
    components = connected_components(edges)
    members = fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    members = members.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    members = materialize(members, "members")
    release(fingerprints, edges, components)

    canonical_key = F.min_by(
        "key", F.struct(F.col("key.doc_id").isNull(), "key")
    ).alias("first")
    return members.join(
        prepare_for_skew_join(members.groupBy("root").agg(canonical_key)), "root"
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Remove near-duplicates, keeping the full row with the smallest ``doc_id`` in each group."""
    return apply_dedup_decisions(
        documents, group_near_duplicates(documents, shingle_words, max_distance)
    )
