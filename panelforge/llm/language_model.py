"""Score documents with a log-bilinear language model trained on the corpus itself.

The vocabulary is open. The most frequent words have their own symbols in the network. Every other
word maps to the symbol for its suffix and receives a share of that symbol's probability in
proportion to its count. Counts cover all words and are joined to the documents through
``key_counts``, so only the network, whose size is configured here, is ever broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from panelforge.llm.arrays import (
    hash_strings,
    column_to_numpy,
    lengths_to_offsets,
    pack_ragged,
    row_sums,
    unpack_ragged,
)
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.key_counts import KEY_COUNTS_SCHEMA, KeyCounter, unpack_key_totals
from panelforge.llm.log_bilinear import END_SYMBOL, LogBilinear, build_trigrams
from panelforge.llm.tasks import (
    VECTOR_PARTS_SCHEMA,
    group_docs_by_block,
    hash_group_id,
    repartition_and_group,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
    shuffle_partitions,
    store,
    stored_result,
    sum_vectors,
    split_vector,
)
from panelforge.llm.words import split_words

# Additive smoothing for the unigram model, applied to every count, including unseen words.
SMOOTHING = 0.1

# The end token is keyed by the hash of the empty string, which is never a word.
END_KEY = 0

SUFFIX_BYTES = 3


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Training runs for ``passes`` epochs. Each covers all training tokens in ``rounds`` rounds,
    regardless of corpus size. In each round, tasks train model replicas on shards of about
    ``share_tokens`` tokens, and the replicas are averaged. When assigning symbols to words,
    frequency ties are broken in favour of the smaller hash.
    """

    words: int = 1023
    endings: int = 1024
    dimensions: int = 16
    passes: int = 2
    rounds: int = 4
    share_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self):
        counts = (
            self.endings,
            self.dimensions,
            self.passes,
            self.rounds,
            self.share_tokens,
        )
        if min(counts) < 1 or self.words < 0:
            raise ValueError(f"Sizes and counts must be positive in {self}")

    @property
    def symbols(self) -> int:
        """Total number of symbols: the end token, the frequent words and the suffix buckets."""
        return 1 + self.words + self.endings

    @property
    def symbol_type(self) -> type:
        """An integer dtype wide enough for every symbol and its bitwise complement."""
        return np.int16 if self.symbols <= 2**15 else np.int32


def score_documents(
    docs: DataFrame, is_held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where ``is_held_out`` is false or null, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Tokens are
    identified by 64-bit hashes. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (the corpus-wide training token count),
    ``base_score`` and ``score`` (the text's log10 probability under a smoothed unigram model and
    under the network, respectively) and ``perplexity``. Both models are normalised over the same
    events: the training vocabulary plus one unseen word, to which they assign the same probability.

    A null or empty text consists of the end token only, and long texts are not truncated. Duplicate
    rows and rows with null ids are counted and scored like any other. With no training rows, every
    token is unseen and both scores are 0. Empty input returns no rows. Other columns are ignored,
    and the result does not depend on file layout or session configuration.
    """
    encoded = _encoded(
        select_id_and_text(docs, is_held_out.eqNullSafe(True).alias("held_out")),
        settings,
    )
    model = _train(
        encoded.filter(~col("held_out")).select("doc_id", "symbols"), settings
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model), model.normaliser_table())
    )

    def score_batch(batch):
        network = LogBilinear(**broadcast_model.value[0])
        normalisers = broadcast_model.value[1]
        signed_symbols, offsets = unpack_ragged(batch["symbols"], settings.symbol_type)
        log_lifts = network.log_lifts(
            build_trigrams(np.maximum(signed_symbols, ~signed_symbols)), normalisers
        )
        context_gain = row_sums(
            np.where(signed_symbols < 0, 0, log_lifts), offsets
        ) / math.log(10)
        columns = dict(zip(batch.column_names, batch.columns))
        yield {**columns, "score": column_to_numpy(batch["score"]) + context_gain}

    schema = encoded.drop("symbols").schema.toDDL()
    scored = map_texts(encoded, score_batch, schema, "symbols", limit=64 * 1024)
    return scored.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


@stored_result
def _encoded(docs: DataFrame, settings: ModelSettings) -> DataFrame:
    """Encode documents as ``symbols``, with token counts and a unigram ``score``.

    An unseen word is encoded as the bitwise complement of its suffix symbol and is used only as
    context.
    """
    blocks, block_count = group_docs_by_block(docs)
    counter = KeyCounter(block_count)

    def count_tokens(block):
        tokens = BlockTokens(block["text"])
        is_training = np.repeat(
            ~column_to_numpy(block["held_out"]), np.diff(tokens.offsets)
        )
        counts = np.bincount(tokens.places, is_training)
        yield counter.report(block["block"][0].as_py(), tokens.keys, counts)

    partial_counts = store(
        map_groups(blocks, count_tokens, KEY_COUNTS_SCHEMA), "word-reports"
    )
    vocabulary = store(counter.totals(partial_counts), "vocabulary")
    vocabulary_size, total_tokens = vocabulary.agg(
        count("*"), coalesce(F.sum("total"), lit(0))
    ).first()
    ranked_words = vocabulary.filter(col("key") != END_KEY).orderBy(
        desc("total"), "key"
    )
    frequent_keys = np.sort(
        column_to_numpy(ranked_words.limit(settings.words).toArrow()["key"]).view(
            np.uint64
        )
    )
    smoothed_total = total_tokens + SMOOTHING * (vocabulary_size + 1)
    unseen_prob = SMOOTHING / smoothed_total

    def encode_block(block, block_totals):
        tokens = BlockTokens(block["text"])
        counts = unpack_key_totals(block_totals, len(tokens.keys), usual=0)
        symbols = tokens.symbols(frequent_keys, settings)
        unigram_probs = np.where(
            counts, (1 - unseen_prob) * counts / max(total_tokens, 1), unseen_prob
        )
        signed_symbols = np.where(counts, symbols, ~symbols)
        yield {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": tokens.sums(counts > 0),
            "train_tokens": np.full(len(block), total_tokens),
            "base_score": tokens.sums(np.log10((counts + SMOOTHING) / smoothed_total)),
            "score": tokens.sums(np.log10(unigram_probs)),
            "symbols": pack_ragged(signed_symbols[tokens.places], tokens.offsets),
        }

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double, symbols binary"""
    totals_by_block = repartition_and_group(
        counter.answers(partial_counts, usual=0), "block"
    )
    return map_cogroups(blocks, totals_by_block, encode_block, schema)


class BlockTokens:
    """A block's tokens as indices (``places``) into sorted distinct ``keys``, with text offsets."""

    def __init__(self, texts: pa.Array):
        words, offsets = split_words(pc.ascii_lower(texts))
        data, byte_offsets = unpack_ragged(words, np.uint8)
        self.tokens = pack_ragged(
            data, np.insert(byte_offsets, offsets[1:], byte_offsets[offsets[1:]])
        )
        self.keys, self.places = np.unique(
            hash_strings(self.tokens), return_inverse=True
        )
        self.offsets = lengths_to_offsets(np.diff(offsets) + 1)

    def sums(self, values_by_key: np.ndarray) -> np.ndarray:
        """Sum the per-key values over the tokens of each text."""
        return row_sums(values_by_key[self.places], self.offsets)

    def symbols(self, frequent_keys: np.ndarray, settings: ModelSettings) -> np.ndarray:
        """Map each key to its symbol, given the sorted keys of the words with dedicated symbols."""
        token_indices = np.zeros(len(self.keys), np.int64)
        token_indices[self.places] = np.arange(len(self.places))
        suffix_hashes = hash_strings(
            pc.binary_slice(self.tokens.take(token_indices), -SUFFIX_BYTES, 2**30)
        )
        symbols = (1 + settings.words + suffix_hashes % settings.endings).astype(
            settings.symbol_type
        )
        is_frequent = np.isin(self.keys, frequent_keys, assume_unique=True)
        symbols[is_frequent] = 1 + np.searchsorted(
            frequent_keys, self.keys[is_frequent]
        )
        symbols[self.keys == END_KEY] = END_SYMBOL
        return symbols


def _train(train_docs: DataFrame, settings: ModelSettings) -> LogBilinear:
    def count_symbols(batch):
        symbols = unpack_ragged(batch["symbols"], settings.symbol_type)[0]
        yield split_vector(np.bincount(symbols, minlength=settings.symbols), 1)

    counts = sum_vectors(
        map_batches(train_docs, count_symbols, VECTOR_PARTS_SCHEMA), settings.symbols
    )
    if not counts.any():
        return LogBilinear.start(counts + 1, settings.dimensions, settings.seed)
    model = LogBilinear.start(counts, settings.dimensions, settings.seed)

    n_shards = math.ceil(counts.sum() / (settings.rounds * settings.share_tokens))
    for epoch in range(settings.passes):
        for round_index in range(settings.rounds):
            in_round = (
                hash_group_id(settings.rounds, lit(epoch), "doc_id", "symbols")
                == round_index
            )
            round_docs = train_docs.filter(in_round)
            seed = [settings.seed, epoch, round_index]
            model = _train_averaged_round(
                model, round_docs, n_shards, seed, settings.symbol_type
            )
    return model


def _train_averaged_round(
    model: LogBilinear,
    round_docs: DataFrame,
    n_shards: int,
    seed: list,
    symbol_type: type,
) -> LogBilinear:
    """Train a model replica on each shard and average the replicas, weighted by token count."""
    n_vector_parts = min(n_shards, shuffle_partitions(round_docs.sparkSession))

    def train_shard(shard):
        shard = shard.sort_by([("doc_id", "ascending"), ("symbols", "ascending")])
        symbols = unpack_ragged(shard["symbols"], symbol_type)[0]
        rng = np.random.default_rng([*seed, shard["share"][0].as_py()])
        state = model.trained(build_trigrams(symbols), rng).state
        yield split_vector(np.append(state, 1) * len(symbols), n_vector_parts)

    shards = repartition_and_group(
        round_docs.withColumn("share", hash_group_id(n_shards, "symbols", "doc_id")),
        "share",
    )
    weighted_sum = sum_vectors(
        map_groups(shards, train_shard, VECTOR_PARTS_SCHEMA), model.state.size + 1
    )
    if not weighted_sum[-1]:
        return model
    return replace(
        model,
        state=(weighted_sum[:-1] / weighted_sum[-1]).reshape(2, -1).astype(np.float32),
    )
