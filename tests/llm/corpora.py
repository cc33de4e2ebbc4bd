"""Small test corpora. All words and texts here are synthetic."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from panelforge.sources.tables import create_small_df

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "ñe", "öl"]
VOCABULARY = [
    "".join(word) for n in (1, 2, 3) for word in itertools.product(SYLLABLES, repeat=n)
]
ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "ONE",
    "Één\u00a0twee  drie\x0bvier\n\nvijf \u2003 zes ",
    "één\u00a0twee drie vier vijf \u2003 zes",
    "null\x00byte and 😀 emoji, it's <|endoftext|> here",
]

# Possible input column names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """block carried_0 count draw fingerprint kept key length line lines node rank row score
    shard size slot source target words a.b""".split()


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate text by sampling words from a Zipf distribution."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=word_count))


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Apply ``edit_count`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(edit_count):
        position = rng.randrange(max(len(words), 1))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = rng.choices(VOCABULARY, k=num_added)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def create_documents_df(spark, rows: Iterable[tuple], partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows, with ``COLLIDING_COLUMNS`` appended."""
    schema = ", ".join(
        [
            "doc_id long, text string",
            *[f"`{name}` string" for name in COLLIDING_COLUMNS],
        ]
    )
    return create_small_df(
        spark, [(*row, *COLLIDING_COLUMNS) for row in rows], schema
    ).repartition(partitions)


def write_data_folder(
    spark, folder: Path, rows: list, labels: list, items: list
) -> str:
    """Write documents, toxicity labels and benchmark items as Parquet; return the folder path."""
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(spark, items, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(ids, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: (degrees[node], min(components[node])) for node in ids}
