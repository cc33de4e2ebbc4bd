"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from panelforge.llm import line_dedup, line_index
from panelforge.llm.line_dedup import drop_similar_lines, filter_similar_lines
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)


def generate_corpus() -> list[tuple]:
    rng = random.Random(3)
    originals = [generate_text(rng, rng.randint(1, 50)) for _ in range(150)]
    frequent_line = generate_text(rng, 30)
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(600)
    ]
    lines += [
        apply_random_edits(rng, frequent_line, rng.randint(0, 8)) for _ in range(300)
    ] + ["", " "] * 20
    rng.shuffle(lines)
    long_text = generate_text(rng, 30_000)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts += [*EDGE_CASE_TEXTS, long_text, apply_random_edits(rng, long_text, 50)]
    texts.append("p q r s\np q r s t\nT s s r q P\np q r u")
    rng.shuffle(texts)
    return [(5 * i - 40, text) for i, text in enumerate(texts)]


def brute_force_line_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in rows:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, words in enumerate(
            frozenset(words_of(line)) for line in lines
        ):
            if words and any(
                100 * len(words & prev) >= threshold_pct * len(words | prev)
                for prev in seen
            ):
                removed.append(line_number)
            seen.add(words)
        remaining = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result.append(
            (doc_id, text and remaining, *COLLIDING_COLUMNS, len(lines), removed)
        )
    return result


def test_removes_exactly_the_lines_with_an_earlier_match(spark):
    result_df = drop_similar_lines(create_documents_df(spark, generate_corpus()))
    assert sorted(result_df.collect()) == brute_force_line_dedup(generate_corpus(), 80)


def test_finds_all_matches_with_skewed_posting_lists(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(line_index, "CROWDED_IN_BATCH", 20)
    monkeypatch.setattr(line_index, "CROWDED_PARTNERS", 4)
    result_df = drop_similar_lines(
        create_documents_df(spark, generate_corpus(), 5), threshold=0.7
    )
    assert sorted(result_df.collect()) == brute_force_line_dedup(generate_corpus(), 70)


def test_filter_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b\na b"),
        (1, "a b\na b"),
        (2, "b a\n"),
        (3, "A b\nc"),
        (4, None),
        (None, "a b"),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("n_chars", lit(99))
    filtered_df = filter_similar_lines(docs_df, length_column="n_chars")
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.select("doc_id", "text", "n_chars").orderBy(
        "doc_id"
    ).collect() == [
        (None, "a b", 99),
        (1, "a b", 3),
        (1, "a b", 3),
        (3, "c", 1),
        (4, None, 99),
    ]


def test_finds_match_ranked_below_many_other_candidates(spark, monkeypatch):
    # Lines this long saturate their bitmaps, so the bitmaps cannot rank candidates by similarity.
    monkeypatch.setattr(line_dedup, "CANDIDATE_GROWTH", 3)
    rng = random.Random(5)
    texts = [" ".join(rng.sample(VOCABULARY, 1500)) for _ in range(12)]
    rows = list(
        enumerate(texts + [apply_random_edits(rng, text, 230) for text in texts])
    )
    assert sorted(
        drop_similar_lines(create_documents_df(spark, rows)).collect()
    ) == brute_force_line_dedup(rows, 80)


def test_filter_applies_max_loss_and_treats_texts_with_same_id_as_one_document(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c\nd"),
        (3, "a b c\ne f"),
        (4, "a b c\ng"),
        (4, "h\ng"),
    ]
    filtered_df = filter_similar_lines(
        create_documents_df(spark, rows), max_loss=0.75
    ).select("doc_id", "text")
    assert sorted(filtered_df.collect()) == [rows[0], (3, "e f"), *rows[3:]]


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(create_documents_df(spark, [])).collect() == []


def test_max_loss_ignores_boilerplate_and_repeats_within_a_document(spark):
    header = "h1 h2 h3 h4 h5"
    body = "b1 b2 b3 b4 b5 b6"
    repeated_line = "r1 r2 r3"
    texts = [
        f"{header}\n{body}",
        f"{header}\nshort",
        f"{body}\none quarter",
        f"{body}\nover a quarter",
        "\n".join([repeated_line] * 9),
        f"{header}\n ",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    filtered_df = filter_similar_lines(docs_df, max_loss=0.75, boilerplate_words=5)
    expected = {0: texts[0], 1: "short", 3: "over a quarter", 4: repeated_line}
    assert dict(filtered_df.select("doc_id", "text").collect()) == expected
