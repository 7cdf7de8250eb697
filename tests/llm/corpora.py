"""Small test corpora. All languages, words and toxic terms are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ordermill.llm.tokens import Vocabulary
from tests.shops import create_arrow_table, create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ("ka", "ki", "ku", "ma", "mi", "mu", "na", "ni", "ya", "wa"),
    "bb": ("stro", "sch", "brel", "pfe", "ött", "erg", "lich", "dorf"),
    "cc": ("до", "ре", "ми", "фа", "соль", "ля", "си", "жу"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row kept rows size words origin copies copy width position content name identity "
    "fingerprint root cell score rejected found rank place piece length offset page payload shard"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    choices = rng.choices
    return " ".join(
        "".join(choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_documents(count: int, seed: int = 1) -> list[tuple]:
    """Generate documents of varied length in all languages, over a third from one source."""
    rng = random.Random(seed)
    rows = []
    for doc_id in range(count):
        lang = rng.choice(list(SYLLABLES))
        source = rng.choice("aabcé")
        rows.append(
            (
                doc_id,
                generate_text(rng, int(5 * 80 ** rng.random()), lang),
                lang,
                source,
            )
        )
    return rows


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate IDs and rows."""
    rng = random.Random(2)
    duplicate_row = (1005, generate_text(rng, 30), "aa", "a")
    return [
        (1000, None, "aa", "a"),
        (1001, "", None, None),
        (1002, " \t\n\v\f\r", "aa", "b"),
        (1003, "12 ½ 🛒 --", "bb", "b"),
        (1004, generate_text(rng, 40_000), "aa", "a"),
        duplicate_row,
        duplicate_row,
        (1005, generate_text(rng, 30), None, None),
        (None, generate_text(rng, 30), "aa", "c"),
        (None, duplicate_row[1], "aa", "c"),
        (None, None, None, None),
        (-(2**63), generate_text(rng, 2), "aa", None),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS``."""
    df = create_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_table(data_dir: Path, name: str, rows: Sequence[tuple], schema: str) -> str:
    """Write ``rows`` as a table of three Parquet files, adding ``CONFLICTING_COLUMNS``."""
    full_schema = StructType.fromDDL(
        ", ".join([schema, *(f"{column} string" for column in CONFLICTING_COLUMNS)])
    )
    rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    (table_dir := data_dir / f"{name}.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            create_arrow_table(rows[part::3], full_schema),
            table_dir / f"{part}.parquet",
        )
    return str(data_dir)


def encode_text(
    text: str | None, eos_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    """Return reference token IDs by tokenizing the whole text directly and appending ``eos_id``."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.load(name, 0).definition)
