"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "north": "th er on an re he in ed nd ha at wh ly ing".split(),
    "east": "sch ein ung ich keit ver ge pf tz ü ä ß".split(),
    "south": "ción ado que os as ll rr ñ mente ez ga í".split(),
}


def words(num_words: int, seed: int, lang: str = "north") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, lang: str = "north") -> str:
    """Generate one line of space-separated random words."""
    return " ".join(words(num_words, seed, lang))


# Null and duplicate IDs; null, empty, blank, duplicate and very long texts; unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, generate_text(80, 5)),
    (5, generate_text(80, 5)),
    (5, generate_text(70, 6)),
    (None, generate_text(60, 7)),
    (None, generate_text(60, 8)),
    (None, None),
    (-9, "İstanbul 😀 ǅ\x00\x1c\x85\xa0 \u2003x\ufeff 漢字 ÀB ab\n\n12 ½"),
    (2**62, generate_text(60_000, 9)),
    (10, "la " * 3000),
    (11, "x" * 20_001),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, language) rows."""
    return make_df(spark, SCHEMA, _to_document_rows(rows))


def write_documents(
    output_dir: Path, rows: Sequence[tuple], *extra_columns: str
) -> str:
    """Write a documents table with any extra string columns to Parquet and return the directory."""
    table = make_arrow_table(SCHEMA, _to_document_rows(rows))
    for name in extra_columns:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def read_sample_rows(data_dir: str) -> list[tuple]:
    """Read (id, text) rows from the documents table in a directory."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def connected_component_labels(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def _to_document_rows(rows: Sequence[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            next(iter(lang), None),
            None,
            None if text is None else len(text),
        )
        for doc_id, text, *lang in rows
    ]
