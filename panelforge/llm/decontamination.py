"""Detect benchmark passages in documents with a prefix-filtered set join, in pure Spark SQL.

Each item is split into windows of consecutive words, and each window is a set of short shingles. A
document can contain a window only if it contains all of its shingles. With the shingles ordered by
corpus frequency, the required prefix is therefore just the rarest one, which becomes the join key.
Its offset in the window determines the candidate start position; length and positional filters
discard starts that do not fit the document, and the rest are verified by exact word comparison.

The corpus is scanned twice, to count shingles and to probe, and its texts are never shuffled. If
the benchmark is too large to broadcast, only a Bloom filter is broadcast, and the words around the
shingles that pass it are shuffled to join with the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelforge import limits
from panelforge.llm.frames import (
    ascii_lower,
    alias_passthrough_columns,
    select_id_and_text,
    restore_passthrough_columns,
    row_key,
)
from panelforge.llm.tasks import repartition_if_small, store, stored_result
from panelforge.operators.joins import lookup_join, estimate_row_bytes, salted_join

# A word is a run of any characters except ASCII punctuation, whitespace and control characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Find which benchmark items (``item_id``, ``text``) each document overlaps, and where.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document word is a hit if it lies in any occurrence of a window. The result has ``doc_id``,
    ``n_words``, ``n_hit``, the sorted ``item_ids``, the merged ``spans`` of hits (``start``
    0-based, ``end`` exclusive) and ``contaminated``, which is true if there are hits and they make
    up at least ``hit_percent`` of the words. ``shingle_words`` affects only performance.

    Null and empty texts have no words, in either input, and texts are never truncated. An item with
    a null id produces hits but is omitted from ``item_ids``. Rows with the same id (including null)
    and text are deduplicated. An empty benchmark produces no hits. Other columns are ignored.
    """
    annotated = _annotate_contamination(
        docs, benchmark, window_words, hit_percent, shingle_words
    )
    return annotated.select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    annotated = _annotate_contamination(
        docs, benchmark, window_words, hit_percent, shingle_words
    )
    keyed = docs.select(*alias_passthrough_columns(docs), row_key().alias("key"))
    return keyed.join(annotated.filter("contaminated"), "key", "left_anti").select(
        *restore_passthrough_columns(docs)
    )


def _annotate_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    hit_percent: int,
    shingle_words: int,
) -> DataFrame:
    if min(window_words, shingle_words) < 1:
        raise ValueError("Windows and shingles need at least one word")
    corpus = repartition_if_small(select_id_and_text(docs)).select(
        row_key().alias("key"), _extract_words().alias("words")
    )
    windows = store(
        _build_benchmark_windows(benchmark, window_words, shingle_words), "windows"
    )

    row_bytes = (
        octet_length("window")
        + estimate_row_bytes(5)
        + col("length") * estimate_row_bytes(1)
    )
    total_bytes, widths = windows.agg(F.sum(row_bytes), collect_set("width")).first()
    if (total_bytes or 0) <= limits.BROADCAST_BYTES.of(docs.sparkSession):
        occurrences = _occurrences(corpus, windows, widths or [1])
    else:
        occurrences = _occurrences_by_shuffle(corpus, windows, widths, window_words)

    hits_by_doc = occurrences.groupBy("key", "n_words").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(array_distinct(flatten(collect_set("places")))).alias("hit"),
    )
    n_hit = size("hit").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))
    return hits_by_doc.withColumns(
        {
            "n_hit": n_hit,
            "spans": _positions_to_spans(col("hit")),
            "contaminated": contaminated,
        }
    )


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)


def _hash_shingle(start: Column, width: int) -> Column:
    return xxhash64(*[get("words", start + i) for i in range(width)])


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows. Those shorter than a shingle use one-word shingles."""
    length = least(size("words"), lit(window_words))
    return (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), size("words") - length + 1)))
        .select(
            "item_id",
            concat_ws(" ", F.slice("words", "start", length)).alias("window"),
            length.alias("length"),
            when(length >= shingle_words, shingle_words).otherwise(1).alias("width"),
        )
        .distinct()
    )


def _corpus_shingles(corpus: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per word and shingle width, within a single whole-stage codegen stage."""
    exploded = corpus.select("*", posexplode_outer("words").alias("place", "word"))
    shingles = [_hash_shingle(col("place"), width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else explode(array(*shingles))
    return exploded.withColumn("shingle", shingle)


def _window_shingles(windows: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each window to one row per ``shingle``, with its ``offset`` in the window."""
    offset, width = col("offset"), col("width")
    shingle = coalesce(*[when(width == w, _hash_shingle(offset, w)) for w in widths])
    return (
        windows.withColumn("words", split("window", " "))
        .withColumn("offset", explode(sequence(lit(0), col("length") - width)))
        .select("item_id", "window", "length", "offset", shingle.alias("shingle"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Return each window with its least frequent shingle in the corpus and that shingle's offset."""
    counts = store(corpus_shingles.groupBy("shingle").count(), "shingle-counts")
    sort_key = struct(
        coalesce("count", lit(0)), col("shingle").alias("prefix"), "offset"
    )
    return (
        lookup_join(shingles, counts, ["shingle"])
        .groupBy("item_id", "window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .select("item_id", "window", "length", "rarest.prefix", "rarest.offset")
    )


def _verify_window_match(
    n_words: Column, words_offset: Column
) -> tuple[Column, Column]:
    """Return whether a window matches at the start implied by its prefix, and its word positions.

    ``words`` may be a slice of the document that begins at ``words_offset``.
    """
    start = col("place") - col("offset")
    length = col("length")
    in_bounds = (length <= n_words) & start.between(0, n_words - length)
    is_match = concat_ws(
        " ", F.slice("words", start - words_offset + 1, length)
    ) == col("window")
    return when(in_bounds, is_match), sequence(start, start + length - 1).alias(
        "places"
    )


@stored_result
def _occurrences(corpus: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Return each window occurrence's positions (``places``), and at least one row per document."""
    shingles = _window_shingles(windows, widths)
    probes = _corpus_shingles(corpus, widths)
    distinct_shingles = broadcast(shingles.select("shingle").distinct())
    prefixes = broadcast(
        _select_prefix_shingles(shingles, probes.join(distinct_shingles, "shingle"))
    )
    is_match, positions = _verify_window_match(size("words"), lit(0))
    return (
        probes.join(prefixes, (col("shingle") == col("prefix")) & is_match, "left")
        .filter(isnotnull("length") | _is_document_start())
        .select(
            "key", size("words").cast("long").alias("n_words"), "item_id", positions
        )
    )


@stored_result
def _occurrences_by_shuffle(
    corpus: DataFrame, windows: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Like ``_occurrences``, without broadcasting the windows. Skewed prefixes are salted."""
    shingles = _window_shingles(windows, widths)
    probes = _corpus_shingles(corpus, widths)
    prefixes = store(
        _select_prefix_shingles(
            shingles, _add_bloom_filter_flag(probes, shingles).filter("passes")
        ),
        "prefixes",
    )
    passes = col("passes")
    words_offset = greatest(col("place") - (window_words - 1), lit(0))
    flagged = _add_bloom_filter_flag(
        probes, prefixes.withColumnRenamed("prefix", "shingle")
    )
    hits = flagged.filter(passes | _is_document_start()).select(
        "key",
        size("words").cast("long").alias("n_words"),
        "place",
        words_offset.alias("skipped"),
        when(passes, col("shingle")).alias("prefix"),
        when(passes, F.slice("words", words_offset + 1, 2 * window_words - 1)).alias(
            "words"
        ),
    )
    hits, (is_match, positions) = store(hits, "hits"), _verify_window_match(
        col("n_words"), col("skipped")
    )
    candidates = salted_join(
        hits.dropna(subset="prefix"), prefixes, ["prefix"], "inner"
    )
    matches = candidates.filter(is_match).select("key", "n_words", "item_id", positions)
    documents = hits.filter(_is_document_start()).select("key", "n_words")
    return matches.unionByName(documents, allowMissingColumns=True)


def _is_document_start() -> Column:
    return coalesce("place", lit(0)) == 0


def _add_bloom_filter_flag(probes: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add ``passes``, which is true for every ``shingle`` in ``shingles`` and a few false positives.

    The Bloom filter is a table of 64-bit words, sized to the broadcast limit. Each shingle sets
    three bits in one word.
    """
    n_slots = max(
        1, limits.BROADCAST_BYTES.of(probes.sparkSession) // estimate_row_bytes(2)
    )
    slot = pmod("shingle", lit(n_slots))
    mask = expr(
        " | ".join(f"shiftleft(1L, int(shingle >> {bit} & 63))" for bit in (40, 46, 52))
    )
    bloom = shingles.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
    joined = probes.withColumn("slot", slot).join(broadcast(bloom), "slot", "left")
    return joined.withColumn("passes", col("bits").bitwiseAND(mask) == mask)


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into half-open (``start``, ``end``) spans."""
    shifted = transform(positions, lambda pos: pos + 1)
    starts = array_except(positions, shifted)
    ends = array_except(shifted, positions)
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))
