"""Predefined queries, each applying one corpus operator to a full table in a data directory."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from panelforge.llm.decontamination import find_contamination
from panelforge.llm.embedding_dedup import link_embeddings
from panelforge.llm.frames import in_fold
from panelforge.llm.jaccard_join import jaccard_join
from panelforge.llm.language_model import score_documents
from panelforge.llm.line_dedup import drop_similar_lines
from panelforge.llm.neighbours import find_neighbours
from panelforge.llm.packing import split_into_pieces, assign_pieces_to_sequences
from panelforge.llm.periodic_runs import collapse_runs
from panelforge.llm.quality import fit_quality, grade_documents
from panelforge.llm.sharding import shuffle_into_shards
from panelforge.llm.tables import read_corpus_table
from panelforge.llm.tasks import stored_result
from panelforge.llm.token_alignment import align_tokens, group_digests
from panelforge.llm.token_counts import length_histogram
from panelforge.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, score_toxicity

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Compute each linked id's degree and component root from the symmetric edge list ``links`` (id, other).
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
linked AS (
    FROM (SELECT id, count(*) AS n_links FROM links GROUP BY id)
    JOIN (SELECT id, min(other) AS root FROM reached GROUP BY id) USING (id)
)"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    return drop_similar_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions and checksums."""
    pieces = split_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected quality rating and probability of a rating of at least 1.

    The ratings of a quarter of the documents are ``held_out`` for model evaluation.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return grade_documents(docs, model, min_grade=1).withColumn("held_out", held_out)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), in_fold(0, of=10)
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a uniform shuffle into 24 shards balanced by row count.

    Record size is the text length in bytes plus an 8-byte header. Shards are not derived from the
    id, so ``grown_shard``, the record's shard after adding one more shard, is always null.
    """
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=24
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT side, id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest([
        {{'start': at_word, 'passage': array_to_string(words[at_word:at_word + width - 1], ' ')}}
        FOR at_word IN range(1, len(words) - width + 2)], recursive := true)
    FROM texts, widths WHERE side = 'doc' OR width = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item,
        unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows doc JOIN windows item USING (passage) WHERE doc.side = 'doc' AND item.side = 'item'
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE side = 'doc'
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a token length histogram with totals, quantiles and retention at each length limit."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors linked by cosine similarity >= 0.93."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND if(len(a.v) = len(b.v), list_cosine_similarity(a.v, b.v), 0) >= 0.93
), {_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(root, vec_id) AS component_id,
    component_id = vec_id AS kept
FROM embeddings LEFT JOIN linked ON id = vec_id
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), count_links=False
    )


JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[at_word:at_word + 4], ' ')
        FOR at_word IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY id, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id,
    component_id = doc_id AS kept
FROM sets LEFT JOIN linked ON id = doc_id
"""


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and collapse each document's periodic word runs of four or more repetitions."""
    return collapse_runs(read_corpus_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_neighbours(embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its links are."""
    return _alignment_report(read_corpus_table(spark, data_dir, "documents"))


@stored_result
def _alignment_report(docs: DataFrame) -> DataFrame:
    aligned = align_tokens(docs)
    agreement = aligned.agreement(aligned.link_counts())
    return aligned.table.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        # Tokens are never empty, so each group ends in exactly one link.
        col("n_groups").alias("n_links"),
        *[agreement[name].alias(name) for name in ("n_best", "count_sum")],
        group_digests(aligned).alias("groups_sha256"),
    )
