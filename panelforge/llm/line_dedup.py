"""Remove near-duplicates of earlier lines using an exact set-similarity join.

``line_index`` deduplicates identical lines and applies the prefix, positional and length filters.
This module verifies the remaining candidate pairs against the actual words. One earlier match is
enough to remove a line, so each line is first compared with one of the earliest lines in its
posting lists; this resolves a large cluster of near-duplicates with one comparison per line.
Unresolved lines are then compared with their closest candidates, more in each round, until one
matches or none remain. Long posting lists use a tiled join, so the work is distributed across tasks
even for a word that appears in every prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
)

from panelforge.llm.frames import (
    ascii_lower,
    alias_passthrough_columns,
    get_passthrough_column,
    select_id_and_text,
    restore_passthrough_columns,
)
from panelforge.llm.line_index import (
    BITMAP_COLUMNS,
    distinct_lines,
    build_candidate_entries,
)
from panelforge.llm.set_bounds import threshold_to_ratio
from panelforge.llm.tasks import repartition_if_small, store, stored_result
from panelforge.llm.tiles import tiled_join
from panelforge.operators.joins import salted_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LINE_KEY = ["doc_id", "line"]
EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line"]

# Initial candidate limit per unresolved line, and the factor by which it grows each round.
CANDIDATE_GROWTH = 16


def drop_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number; the earlier line
    may be in the same document and may itself be removed. Words are split on ASCII whitespace, and
    A-Z is lowercased. Every row is returned with all its columns, the deduplicated ``text``,
    ``n_lines`` and ``removed_lines`` (zero-based). The last two replace any existing columns with
    the same names.

    A null text stays null and has no lines. Lines without words are always kept, and long lines are
    not truncated. The threshold is inclusive. Rows with a null id cannot be ordered and are excluded
    from the comparison. Rows with the same id are treated as one document: a line number kept in
    any of them is kept in all of them. Empty input returns no rows.
    """
    output_columns = {name: col(name) for name in ("text", "n_lines", "removed_lines")}
    return _remove_matched_lines(docs, threshold).select(
        *restore_passthrough_columns(docs, **output_columns)
    )


def filter_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    length_column: str | None = None,
    max_loss: float = 1.0,
    boilerplate_words: int = 0,
) -> DataFrame:
    """Apply ``drop_similar_lines`` as a filter, without adding columns.

    Rows that lose all their words are dropped. So are mostly duplicated rows: those that lose at
    least the fraction ``max_loss`` of their words, and more than ``boilerplate_words`` words. A
    line repeated exactly within a text counts only once in this calculation. When a text changes,
    ``length_column``, if present, is updated to the new character count.
    """
    is_changed = F.size("removed_lines") > 0
    text = col("text")
    output_columns = {"text": text}
    if length_column in docs.columns:
        new_length = length(text).cast(docs.schema[length_column].dataType)
        original_length = get_passthrough_column(docs, length_column)
        output_columns[length_column] = when(is_changed, new_length).otherwise(
            original_length
        )
    n_remaining = _word_count(text)
    n_removed = _word_count(col("lost_text"))
    exceeds_max_loss = (n_removed > boilerplate_words) & (
        n_removed >= max_loss * (n_removed + n_remaining)
    )
    should_keep = when(
        is_changed, text.rlike(WORD_PATTERN) & ~exceeds_max_loss
    ).otherwise(True)
    filtered = _remove_matched_lines(docs, threshold).filter(should_keep)
    return filtered.select(*restore_passthrough_columns(docs, **output_columns))


def _remove_matched_lines(docs: DataFrame, threshold: float) -> DataFrame:
    kept_lines = _kept_lines(
        select_id_and_text(docs).dropna(subset="doc_id"), threshold_to_ratio(threshold)
    )
    rows = docs.select(*alias_passthrough_columns(docs), "doc_id").join(
        kept_lines.hint("merge"), "doc_id", "left"
    )
    text = get_passthrough_column(docs, "text")
    lines = col("lines")
    removed = col("removed_lines")

    line_numbers = sequence(lit(0), F.size(lines) - 1)
    not_kept = array_except(line_numbers, coalesce("kept", array()))
    duplicate_numbers = F.filter(
        not_kept, lambda number: get(lines, number).rlike(WORD_PATTERN)
    )
    numbers_to_remove = when(
        isnotnull("doc_id") & text.isNotNull(), duplicate_numbers
    ).otherwise(array())
    remaining_lines = transform(
        array_except(line_numbers, removed), lambda number: get(lines, number)
    )
    return (
        rows.withColumn("lines", split(text, "\n"))
        .withColumn("removed_lines", numbers_to_remove)
        .withColumns(
            {
                "text": when(
                    F.size(removed) > 0, array_join(remaining_lines, "\n")
                ).otherwise(text),
                "n_lines": coalesce(array_size(lines), lit(0)),
                "lost_text": array_join(array_except(lines, remaining_lines), "\n"),
            }
        )
    )


@stored_result
def _kept_lines(docs: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Return each document's ``kept`` line numbers: lines that have words and no earlier match."""
    lines = store(distinct_lines(repartition_if_small(docs), ratio), "lines")
    entries = store(build_candidate_entries(lines, ratio), "entries")
    texts = store(_fetch_line_texts(docs, entries), "line-texts")
    matched = _find_matched_lines(entries, texts, ratio)

    def collect_lines_by_doc(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.repartition("doc_id")
            .groupBy("doc_id")
            .agg(collect_list("line").alias(alias))
        )

    joined = collect_lines_by_doc(lines, "first").join(
        collect_lines_by_doc(matched, "matched"), "doc_id", "left"
    )
    kept_numbers = array_except("first", coalesce("matched", array()))
    return joined.select("doc_id", kept_numbers.alias("kept"))


def _find_matched_lines(
    entries: DataFrame, texts: DataFrame, ratio: tuple[int, int]
) -> DataFrame:
    """Return lines that match an earlier line. Each round shuffles and verifies only its candidates."""
    matched = _verified(
        store(_find_best_candidates(entries, ratio), "candidates"), texts, ratio
    )
    unresolved = entries.join(matched, LINE_KEY, "left_anti")
    last_checked_rank = 0
    max_rank = CANDIDATE_GROWTH
    distance_rank = dense_rank().over(
        Window.partitionBy(*LINE_KEY).orderBy("distance", *EARLIER_LINE_KEY)
    )
    while True:
        ranked = _find_candidate_pairs(unresolved, entries, ratio).withColumn(
            "turn", distance_rank
        )
        pairs = store(
            ranked.filter(
                col("turn").between(last_checked_rank + 1, max_rank)
            ).distinct(),
            "candidates",
        )
        new_matches = _verified(pairs, texts, ratio)
        matched = matched.union(new_matches)
        pending_lines = pairs.filter(col("turn") == max_rank).join(
            new_matches, LINE_KEY, "left_anti"
        )
        if pending_lines.isEmpty():
            return matched
        unresolved = entries.join(pending_lines, LINE_KEY, "left_semi")
        last_checked_rank = max_rank
        max_rank = max_rank * CANDIDATE_GROWTH


def _fetch_line_texts(docs: DataFrame, entries: DataFrame) -> DataFrame:
    lines_by_doc = (
        entries.select(*LINE_KEY).distinct().groupBy("doc_id").agg(collect_list("line"))
    )
    return (
        docs.join(lines_by_doc.toDF("doc_id", "wanted").hint("merge"), "doc_id")
        .withColumn("lines", split("text", "\n"))
        .withColumn("line", explode("wanted"))
        .select(*LINE_KEY, get("lines", col("line")).alias("text"))
    )


def _find_best_candidates(entries: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Pair each line with its closest candidate by bitmap distance.

    Only the earliest line of each size in each of its posting lists is considered.
    """
    first_entry = F.min(struct(*LINE_KEY, "reach", *BITMAP_COLUMNS)).alias("first")
    earliest_entries = (
        entries.groupBy("word", "size")
        .agg(first_entry)
        .select("word", "size", "first.*")
    )
    closest = F.min(struct("distance", *EARLIER_LINE_KEY)).alias("closest")
    best_candidates = (
        _find_candidate_pairs(entries, earliest_entries, ratio)
        .groupBy(*LINE_KEY)
        .agg(closest)
    )
    return best_candidates.select(*LINE_KEY, "closest.*")


def _find_candidate_pairs(
    probes: DataFrame, entries: DataFrame, ratio: tuple[int, int]
) -> DataFrame:
    """Pair each probe line with the earlier lines in its posting list that pass the filters."""
    earlier_entries = entries.toDF(
        *[n if n == "word" else f"earlier_{n}" for n in entries.columns]
    )
    size = col("size").cast("long")
    earlier_size = col("earlier_size")
    hamming_distance = sum(
        bit_count(col(b).bitwiseXOR(col(f"earlier_{b}"))) for b in BITMAP_COLUMNS
    )
    is_candidate = (
        (size <= col("earlier_reach"))
        & (earlier_size <= col("reach"))
        & (
            hamming_distance * sum(ratio)
            <= (ratio[1] - ratio[0]) * (size + earlier_size)
        )
        & (struct(*EARLIER_LINE_KEY) < struct(*LINE_KEY))
    )
    distance = (hamming_distance / (size + earlier_size)).alias("distance")
    return (
        tiled_join(probes, earlier_entries, ["word"])
        .filter(is_candidate)
        .select(*LINE_KEY, *EARLIER_LINE_KEY, distance)
    )


@stored_result
def _verified(pairs: DataFrame, texts: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Return the later line of each materialised pair whose exact similarity meets the threshold.

    The join is salted because many pairs may reference the same earlier line.
    """
    word_sets = (
        salted_join(
            pairs,
            texts.toDF(*EARLIER_LINE_KEY, "earlier_text"),
            EARLIER_LINE_KEY,
            "inner",
        )
        .join(texts, LINE_KEY)
        .select(
            *LINE_KEY,
            inline(array(struct(_word_set("text"), _word_set("earlier_text")))),
        )
    )
    intersection_size = F.size(array_intersect("text", "earlier_text")).cast("long")
    total_size = F.size("text").cast("long") + F.size("earlier_text")
    return word_sets.filter(
        sum(ratio) * intersection_size >= ratio[0] * total_size
    ).select(*LINE_KEY)


def _word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN))


def _word_set(name: str) -> Column:
    words = regexp_extract_all(ascii_lower(col(name)), lit(WORD_PATTERN), 0)
    return array_distinct(words).alias(name)
