"""Test benchmark decontamination against a brute-force n-gram scan."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from panelforge import limits
from panelforge.llm.decontamination import drop_contaminated, find_contamination
from panelforge.sources.tables import create_small_df
from tests.llm.corpora import (
    ASCII_LOWER,
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def generate_corpus_and_items() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    items = [
        generate_text(rng, word_count) for word_count in (40, 40, 14, 13, 12, 5, 3)
    ]
    items += [items[0], "Rare-Pair", "één\u00a0twee", "ha " * 20, "?!", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "rare pair",
        "RARE",
        "ha " * 12,
        "ha " * 30,
        items[3].split(" ", 1)[1],
    ]
    for item in items[:7] * 4:
        quoted = apply_random_edits(rng, item, rng.randint(0, 1)).replace(
            " ", rng.choice([" ", ", "])
        )
        texts.append(
            f"{generate_text(rng, rng.randint(0, 2))} {quoted} {generate_text(rng, 60)}"
        )
    texts += [
        f"{generate_text(rng, word_count)} {items[3]}"
        for word_count in (247, 248, 30_000)
    ]
    texts.append(f"{items[2]} {items[4]} and {items[1]}")
    return list(enumerate(texts)), list(enumerate(items))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(text):
        return re.findall(
            "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER)
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        list(zip(starts, ends)),
        contaminated,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 25_000, 0])
def test_finds_all_matches_in_two_scans_for_any_broadcast_limit(
    spark, set_conf, tiny_tasks, broadcast_bytes
):
    set_conf(limits.BROADCAST_BYTES.key, broadcast_bytes)
    (rows, items), rows_read = (
        generate_corpus_and_items(),
        spark.sparkContext.accumulator(0),
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_documents_df(spark, rows + rows[:12]).drop("a.b")
    docs = docs.mapInArrow(count_rows, docs.schema).withColumn("a.b", lit("a.b"))
    actual = find_contamination(docs, create_small_df(spark, items, ITEMS_SCHEMA))
    assert sorted(actual.collect()) == [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert rows_read.value == 2 * (len(rows) + 12)


def test_drop_contaminated_distinguishes_rows_with_null_ids(spark):
    rows = [
        (None, "clean"),
        (None, "clean"),
        (1, None),
        (None, "quoted item"),
        (1, "quoted item"),
    ]
    items = create_small_df(spark, [(None, "Quoted item")], ITEMS_SCHEMA)
    filtered_df = drop_contaminated(create_documents_df(spark, rows), items).orderBy(
        "doc_id"
    )
    assert filtered_df.collect() == [(*row, *COLLIDING_COLUMNS) for row in rows[:3]]


def test_handles_empty_tables(spark):
    empty_items = create_small_df(spark, [], ITEMS_SCHEMA)
    items = create_small_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    actual = find_contamination(create_documents_df(spark, [(1, "a b")]), empty_items)
    assert actual.collect() == [(1, 2, 0, [], [], False)]
    assert find_contamination(create_documents_df(spark, []), items).collect() == []
