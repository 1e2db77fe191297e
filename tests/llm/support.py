"""Synthetic text, edge-case rows and brute-force helpers for testing the corpus operators."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.definitions import build_definition_query
from scoreloom.runtime import create_local_df
from tests.support import run_sql

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "hash",
    "key",
    "node",
    "size",
    "count",
    "doc",
    "lines",
    "position",
    "a.b",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_texts() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, duplicates, special characters and a very long text."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "\x00\u2028é漢字🙂",
        "It's 12,5 %\r\n\n  done ",
        make_random_text(1, 40_000),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[3],
        (5, "a text under a used id"),
        (None, "no id at all"),
        (-7, "low"),
    ]


def documents(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame from the rows, with extra columns to test for name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_local_df(
        spark,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
        f"{schema}, {extra_schema}",
    )


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against the corpus tables."""
    table_names = ("documents", "embeddings", "pages")
    tables = {
        table_name: pq.read_table(f"{data_dir}/{table_name}.parquet")
        for table_name in table_names
    }
    return run_sql(build_definition_query(name), data_dir, **tables)


def brute_force_components(ids, is_linked) -> dict[int, tuple[int, int]]:
    """Map each ID to (smallest ID in its connected component, degree) by comparing all pairs."""
    adjacency = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {node: (component_ids[node], len(adjacency[node])) for node in ids}
