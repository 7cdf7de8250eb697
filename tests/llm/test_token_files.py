import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from ordermill.llm import tokens
from ordermill.llm.queries import stored_tokens
from ordermill.llm.token_files import TokenShard, read_documents, write_token_files
from ordermill.llm.tokens import Vocabulary
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_documents,
    encode_text,
    write_table,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    rng = random.Random(9)
    # Characters that normalization composes, decomposes, reorders or treats as whitespace.
    fragments = [*"aeZ9'.   \t\n\0\x1c\x85\xa0 ̣́̈́क़İΣßÅ한하🛒", "'s"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)),
    ]
    batches = pa.table({"text": texts}).to_batches(900)
    actual = [
        doc_tokens.tolist()
        for _, ids, counts in Vocabulary.load(name, 2).encode(iter(batches))
        for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [encode_text(text, 2, name) for text in texts]


@pytest.mark.parametrize(
    "rows",
    [generate_documents(90) + make_edge_case_documents(), []],
    ids=["odd", "empty"],
)
def test_documents_round_trip_in_order_with_contiguous_offsets(
    scattered, tmp_path, rows
):
    data_dir = write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    actual = sorted(
        stored_tokens(scattered, data_dir).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, np.array(encode_text(text, 2), "<u4")) for doc_id, text, *_ in rows
    ]
    assert collect_sorted_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == collect_sorted_rows(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded
    )
    *expected_starts, _ = np.cumsum([0, *(row.n_tokens for row in actual)])
    assert [row.start for row in actual] == expected_starts
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_shards_support_zero_copy_random_access_after_task_retries(scattered, tmp_path):
    class FailOnceVocabulary(Vocabulary):
        def encode(self, batches):
            yield from super().encode(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")

    rows, eos_id = generate_documents(60), 70_000
    vocabulary = FailOnceVocabulary.load("word_bpe_49k.json", eos_id)
    manifest_df = write_token_files(
        documents(scattered, rows), str(tmp_path), vocabulary, 50
    )
    shard_entries = manifest_df.orderBy("place").collect()
    assert len(shard_entries) == 3 and len(list(tmp_path.glob("*.arrows"))) == 6
    assert read_documents(scattered, str(tmp_path)).count() == len(rows)

    token_stream = [
        token for _, text, *_ in rows for token in encode_text(text, eos_id)
    ]
    assert sum(entry.tokens for entry in shard_entries) == len(token_stream)
    for entry in shard_entries:
        allocated_bytes = pa.total_allocated_bytes()
        shard_tokens = token_stream[entry.first_token :][: entry.tokens]
        shard = TokenShard(entry.path)
        assert (
            len(shard) == entry.sequences
            and pa.total_allocated_bytes() <= allocated_bytes
        )
        for index in reversed(range(len(shard))):
            (ids, mask), expected_ids = shard[index], shard_tokens[50 * index :][:50]
            assert ids.to_numpy(zero_copy_only=True).tolist() == expected_ids + [0] * (
                50 - len(expected_ids)
            )
            assert mask.to_pylist() == [
                position < len(expected_ids) for position in range(50)
            ]
