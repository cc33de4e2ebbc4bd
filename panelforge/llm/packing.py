"""Pack documents into training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so one packing plan for the whole corpus is computed
from the length histogram, whose size depends only on the capacity. Each piece is then assigned to
a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from panelforge.llm.arrays import (
    lengths_to_offsets,
    pack_ragged,
    slice_by_weight,
    concat_ranges,
)
from panelforge.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from panelforge.llm.packing_plan import PackingPattern, plan_packing
from panelforge.llm.tasks import hash_group_id, shuffle_partitions, store
from panelforge.llm.tokenizing import map_encoded
from panelforge.sources.tables import create_small_df

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

BATCH_TOKENS = 500_000


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Split documents into pieces and return each with its token ids, sequence and offset."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, capacity, end_id, tokenizer_file), capacity
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds the capacity.

    Every piece except a document's first has exactly ``capacity`` tokens. Each row has ``doc_id``,
    ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed
    little-endian uint32). A null or empty text yields only the end token. Every input row is
    treated as a document, including duplicates and rows with a null id. Empty input gives an empty
    result. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"The capacity must be at least 1, not {capacity}")

    def split_batch(doc_ids, texts):
        text_lengths = texts.lengths()
        for rows in slice_by_weight(text_lengths + 1, BATCH_TOKENS):
            ids = np.insert(texts.ids(rows), np.cumsum(text_lengths[rows]), end_id)
            num_full, remainder = np.divmod(text_lengths[rows], capacity)
            piece = concat_ranges(0, num_full + 1)
            first_length = np.repeat(remainder + 1, num_full + 1)
            length = np.where(piece, capacity, first_length)
            yield {
                "doc_id": doc_ids[rows].take(
                    np.repeat(np.arange(len(num_full)), num_full + 1)
                ),
                "piece": piece,
                "start": np.where(piece, first_length + (piece - 1) * capacity, 0),
                "length": length,
                "ids": pack_ragged(
                    ids.astype("<u4", copy=False), lengths_to_offsets(length)
                ),
            }

    return map_encoded(docs, split_batch, PIECES_SCHEMA, tokenizer_file)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, aiming for the fewest sequences.

    Requires ``doc_id``, ``piece`` and ``length``. All input columns are passed through, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are
    assigned deterministically by their ids, and duplicates each get their own slot. Raises
    ``ValueError`` if any length is outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    # Lengths can be heavily skewed (e.g. full pieces), so salt the window key when ranking.
    salt = hash_group_id(shuffle_partitions(spark), "doc_id", "piece")
    salted = store(pieces, "pieces").select(
        *alias_passthrough_columns(pieces),
        "doc_id",
        "piece",
        "length",
        salt.alias("stripe"),
    )
    stripe_counts = salted.groupBy("length", "stripe").count()

    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in salted.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    slots = _build_slots(spark, plan_packing(counts))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    stripe_offsets = stripe_counts.select(
        "length", "stripe", (running_count - col("count")).alias("earlier")
    )
    stripe_window = Window.partitionBy("length", "stripe").orderBy("doc_id", "piece")
    ranked = salted.join(
        stripe_offsets.hint("shuffle_hash"), ["length", "stripe"]
    ).withColumn("rank", col("earlier") + row_number().over(stripe_window) - 1)
    rank_in_slot = col("rank") - col("first_rank")
    assigned = ranked.join(broadcast(slots), "length").filter(
        rank_in_slot.between(0, col("pieces") - 1)
    )
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("each")
    )
    offset = col("first_offset") + rank_in_slot % col("each") * col("length")
    return assigned.select(
        *restore_passthrough_columns(pieces, sequence_id=sequence_id, offset=offset)
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table mapping rank ranges to sequences, with one row per pattern and length.

    The ``each`` column is the number of such pieces per sequence. Every pattern exhausts a length
    or a group of identical sequences, so the capacity bounds the number of patterns.
    """
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, run in itertools.groupby(lengths):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * num_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
    columns = (
        "length",
        "first_rank",
        "pieces",
        "each",
        "first_sequence",
        "first_offset",
    )
    return create_small_df(spark, slots, ", ".join(f"{name} long" for name in columns))


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
