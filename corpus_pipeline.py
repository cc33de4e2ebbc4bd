"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the input schema. Null
and empty texts pass every filter, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from panelforge.llm.decontamination import drop_contaminated
from panelforge.llm.frames import in_fold
from panelforge.llm.jaccard_join import drop_near_duplicates
from panelforge.llm.line_dedup import filter_similar_lines
from panelforge.llm.packing import pack_documents
from panelforge.llm.tables import read_corpus_table
from panelforge.llm.tasks import store, stored_result
from panelforge.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled data in ``sf_dir``.

    The ``toxicity_scores`` query uses the same classifier, so its held-out rows can be used for
    evaluation. A long text gets the score of its most toxic sentence. The threshold is inclusive,
    and duplicate rows are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(2, of=4))
    return drop_toxic(
        docs, fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, and drop documents that consist mostly of such lines.

    Once its shared lines are removed, a near-duplicate document would look unique to the next
    stage. A document is therefore dropped here if it loses all its words, or loses more than 50
    words that make up at least 75% of it. Short texts with a boilerplate header are kept, as are
    texts that only repeat their own lines. Long lines are compared without truncation. Duplicate
    rows count as one document and are all kept. If present, ``n_chars`` is updated for changed
    texts.
    """
    return filter_similar_lines(
        docs, length_column="n_chars", max_loss=0.75, boilerplate_words=50
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Long texts are compared without truncation, the similarity threshold is inclusive, and
    duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Long texts are searched without truncation, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and position in a sequence.

    Only texts longer than a sequence are split, and an empty text encodes to just the end token.
    Ties between chunks of equal length are broken by id, and duplicate rows are all packed.
    """
    packed = pack_documents(docs).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    return _all_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@stored_result
def _all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    spark, (*filter_stages, (_, final_stage)) = docs.sparkSession, STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
