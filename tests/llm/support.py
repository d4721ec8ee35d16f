"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import create_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

_SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tü", ""]
VOCABULARY = sorted({"".join(parts) for parts in product(_SYLLABLES, repeat=3)} - {""})


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def write_corpus(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all four corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").to_view(name)
    return connection


def compute_reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, merging sets edge by edge."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def nulls_first(row: tuple) -> list:
    """Return a sort key that orders nulls first, matching Spark's ascending order."""
    return [(value is not None, value) for value in row]
