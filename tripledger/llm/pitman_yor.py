"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus.

The model is as large as the corpus, so it stays distributed. Documents are split into blocks once.
N-gram counts are then aggregated across blocks, as are the seating totals after each Gibbs sweep,
so each block receives only the statistics for its own n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import Batches, segment_sums, split_text_batches
from tripledger.llm.ngrams import Ngrams, Tokens
from tripledger.llm.pooling import (
    BLOCK_SCHEMA,
    Arrays,
    ShardExchange,
    make_block_row,
    pack,
    map_blocks,
)
from tripledger.llm.seating import (
    GUESTS,
    TABLES,
    FranchiseParams,
    count_dish_customers,
    aggregate_table_counts,
)
from tripledger.llm.staging import Stage, passing_tables, staged

SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Model settings. `discounts` and `strengths` have one entry per n-gram order, starting with unigrams.

    The sampler starts with one table per dish, which is equivalent to Kneser-Ney smoothing. After
    `burn_in` sweeps, predictions are averaged over `samples` consecutive seating arrangements.
    Bigram models converge within three sweeps; a trigram model can take a dozen.
    """

    discounts: tuple[float, ...] = (0.6, 0.8)
    strengths: tuple[float, ...] = (10.0, 10.0)
    burn_in: int = 3
    samples: int = 3
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not 0 < len(self.discounts) == len(self.strengths):
            raise InvalidArgument(
                "give one discount and one strength for each n-gram length"
            )
        if (
            not all(0 < discount < 1 for discount in self.discounts)
            or min(self.strengths) <= 0
        ):
            raise InvalidArgument(
                "discounts must lie between 0 and 1, and strengths above 0"
            )
        if self.burn_in < 1 or self.samples < 1:
            raise InvalidArgument("burn_in and samples must be positive")

    @property
    def order(self) -> int:
        return len(self.discounts)


def score_documents(
    docs: DataFrame, held_out: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the (`doc_id`, `text`) rows that are not `held_out`, then score all rows.

    A document's tokens are its words plus an end token. Returns `doc_id`, `held_out`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under an
    add-one unigram model), `score` (under this model) and `perplexity`. N-grams are not pruned.

    Null text is treated as empty and has only the end token. A long document gets its own block.
    Every row is counted and scored, including duplicates and rows with a null `doc_id`; identical
    texts get identical scores. A null `held_out` is treated as false. All scores are 0 if there
    are no training rows. Empty input gives empty output.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    encoded = input_df.mapInArrow(partial(_encode_blocks, model), "data binary")
    text_blocks = staged(
        encoded.select(xxhash64(monotonically_increasing_id()).alias("block"), "data")
    )
    pool = ShardExchange.of(text_blocks.count())
    counts = pool.sum([text_blocks], partial(_count_training_ngrams, model))

    dishes_schema = (
        "block long, repeated binary, first_seating binary, tokens long, words long"
    )
    with passing_tables(docs.sparkSession) as stage_temp:
        dishes = stage_temp(
            map_blocks(
                [text_blocks, counts],
                partial(_init_owned_dishes, model, pool),
                dishes_schema,
            )
        )
        train_tokens, vocab_size = (
            total or 0
            for total in dishes.select(F.sum("tokens"), F.sum("words")).first()
        )
        sampler = _GibbsSampler(
            model,
            FranchiseParams(model.discounts, model.strengths, 1 / (vocab_size + 1)),
            pool,
            train_tokens,
            vocab_size,
        )

        initial_seating = dishes.selectExpr("block", "first_seating AS data")
        initial_totals = pool.sum([initial_seating], tuple)
        retained_deltas = sampler.run(
            [dishes.select("block", "repeated"), initial_seating, initial_totals],
            stage_temp,
        )
        deltas = pool.sum([initial_seating.union(retained_deltas)], sampler.ask_or_tell)

    return map_blocks(
        [text_blocks, counts, initial_totals, deltas], sampler.score, SCORES_SCHEMA
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _encode_blocks(model: PitmanYor, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in split_text_batches(batches, model.block_bytes):
        columns = (
            block["doc_id"].fill_null(0),
            block["doc_id"].is_null(),
            block["held_out"],
        )
        data = pack(
            *Tokens.of(block["text"], model.order),
            *(column.to_numpy(False) for column in columns),
        )
        yield pa.record_batch({"data": [data]})


def _count_training_ngrams(
    model: PitmanYor, text: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    *token_arrays, _, _, held_out = text
    tokens = Tokens(*token_arrays)
    ngrams, top_order_ids = Ngrams.of(tokens, model.order)
    return (
        ngrams.keys,
        ngrams.occurrences(top_order_ids[np.repeat(~held_out, tokens.lengths)])[
            :, None
        ],
    )


def _init_owned_dishes(
    model: PitmanYor, pool: ShardExchange, block: int, text: Arrays, answer: Arrays
) -> pa.RecordBatch:
    """Initialize each dish the block owns with one table, and extract repeated dishes for resampling."""
    ngrams, _ = Ngrams.of(Tokens(*text[: len(Tokens._fields)]), model.order)
    counts, is_owned = pool.in_key_order(answer, ngrams.keys)
    counts = counts.ravel()
    owned_counts = counts * is_owned
    top_order = ngrams.of_length(model.order)
    unigrams = ngrams.of_length(1)
    totals = aggregate_table_counts(ngrams, is_owned)
    totals[:, GUESTS] += np.bincount(
        ngrams.context[top_order], owned_counts[top_order], len(totals)
    ).astype(np.int64)
    repeated, indices = ngrams.restricted(owned_counts > 1)
    return pa.record_batch(
        {
            "block": [block],
            "repeated": [
                pack(
                    *repeated,
                    counts[indices],
                    is_owned[indices],
                    indices[: repeated.shorter],
                )
            ],
            "first_seating": [pack(ngrams.keys[: ngrams.shorter], totals)],
            "tokens": [owned_counts[unigrams].sum()],
            "words": [is_owned[unigrams].sum()],
        }
    )


@dataclass(frozen=True)
class _GibbsSampler:
    """Per-block Gibbs sampling steps. A sweep's delta (or gain) is its totals minus the initial seating's."""

    model: PitmanYor
    franchise: FranchiseParams
    pool: ShardExchange
    train_tokens: int
    train_words: int

    @property
    def kept_sweeps(self) -> int:
        return self.model.samples + self.model.order

    def depth(self, sweep: int) -> int:
        """Return the highest order to resample. Final sweeps need only lower orders to complete the last sample."""
        return min(self.model.order, self.model.burn_in + self.kept_sweeps - sweep)

    def run(self, initial_dfs: list[DataFrame], stage: Stage) -> DataFrame:
        """Run all sweeps and return the deltas needed for scoring."""
        with passing_tables(initial_dfs[0].sparkSession) as stage_temp:
            initial_state = stage_temp(
                map_blocks(initial_dfs, self.start, BLOCK_SCHEMA)
            )
            deltas = []
            for sweep in range(1, self.model.burn_in + self.kept_sweeps):
                deltas.append(
                    self.pool.sum(
                        [initial_state, *deltas[-1:]],
                        partial(self.sweep, sweep),
                        stage_temp,
                    )
                )
            return stage(
                map_blocks(
                    [initial_state, *deltas[-self.kept_sweeps :]],
                    self.owned_gains,
                    BLOCK_SCHEMA,
                )
            )

    def start(
        self, block: int, repeated: Arrays, initial_seating: Arrays, answer: Arrays
    ) -> pa.RecordBatch:
        """Build a block's initial state, keeping totals only for the n-grams used by the sweeps."""
        totals, _ = self.pool.in_key_order(answer, initial_seating[0])
        return make_block_row(block, [*repeated, totals[repeated[-1]]])

    def sweep(
        self,
        sweep_index: int,
        initial_state: Arrays,
        previous_delta: Arrays | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        *ngram_arrays, counts, is_owned, _, totals = initial_state
        ngrams = Ngrams(*ngram_arrays)
        keys = ngrams.keys[: ngrams.shorter]
        if previous_delta:
            totals = totals + self.pool.in_key_order(previous_delta, keys)[0]
        table_counts = self.franchise.reseat(
            ngrams, counts, totals, sweep_index, self.depth(sweep_index)
        )
        return keys, aggregate_table_counts(ngrams, (table_counts - 1) * is_owned)

    def owned_gains(
        self, block: int, initial_state: Arrays, *responses: Arrays
    ) -> pa.RecordBatch:
        """Return the per-sweep deltas for the keys this block owns, as a new block with id `~block`."""
        ngrams = Ngrams(*initial_state[: len(Ngrams._fields)])
        keys = ngrams.keys[: ngrams.shorter]
        sweep_results = (
            self.pool.in_key_order(response, keys) for response in responses
        )
        deltas = np.stack(
            [delta * is_owned[:, None] for delta, is_owned in sweep_results], axis=1
        )
        has_delta = deltas.any(axis=(1, 2))
        return make_block_row(~block, [keys[has_delta], deltas[has_delta]])

    def ask_or_tell(self, block: Arrays) -> tuple[np.ndarray, np.ndarray]:
        """Emit deltas for an `owned_gains` block, or zeros for an initial seating block to look up its deltas."""
        keys, values = block
        shape = len(keys), self.kept_sweeps * values.shape[-1]
        return keys, (
            values.reshape(shape) if values.ndim == 3 else np.zeros(shape, np.int64)
        )

    def score(
        self, _: int, text: Arrays, count_response: Arrays, *seating_responses: Arrays
    ) -> pa.RecordBatch:
        *token_arrays, doc_ids, is_null_id, held_out = text
        tokens = Tokens(*token_arrays)
        ngrams, top_order_ids = Ngrams.of(tokens, self.model.order)
        counts = self.pool.in_key_order(count_response[:1], ngrams.keys)[0].ravel()
        keys = ngrams.keys[: ngrams.shorter]
        initial_totals, deltas = (
            self.pool.in_key_order(response[:1], keys)[0]
            for response in seating_responses
        )
        sweep_totals = initial_totals + deltas.reshape(
            len(keys), self.kept_sweeps, -1
        ).swapaxes(0, 1)
        probabilities = self._mean_prediction(ngrams, counts, sweep_totals)

        word_counts = counts[ngrams.of_length(1)]
        word_ids = tokens.stream[tokens.places(self.model.order)]
        base_log_probs = np.log10(
            (word_counts + 1) / (self.train_tokens + self.train_words + 1)
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=is_null_id),
                "held_out": held_out,
                "n_tokens": tokens.lengths,
                "n_known": segment_sums(
                    np.minimum(word_counts, 1)[word_ids], tokens.lengths
                ),
                "base_score": segment_sums(base_log_probs[word_ids], tokens.lengths),
                "score": segment_sums(
                    np.log10(probabilities)[top_order_ids], tokens.lengths
                ),
            }
        )

    def _mean_prediction(
        self, ngrams: Ngrams, counts: np.ndarray, sweep_totals: np.ndarray
    ) -> np.ndarray:
        """Replay the retained sweeps for all n-grams in the block and average their predictions.

        Tables sampled in one sweep become customers of the parent restaurants in the next. A
        complete seating arrangement therefore takes each lower order from one sweep later.
        """
        order = self.model.order
        samples = self.model.samples
        seatings: list[list] = [[] for _ in range(samples)]
        probability_sum = np.zeros(len(ngrams.keys))
        for step, (totals_before, totals_after) in enumerate(
            zip(sweep_totals, sweep_totals[1:])
        ):
            sweep = self.model.burn_in + step + 1
            table_counts = self.franchise.reseat(
                ngrams, counts, totals_before, sweep, self.depth(sweep)
            )
            customer_counts = count_dish_customers(ngrams, counts, totals_before)
            for length in range(max(1, order - step), self.depth(sweep) + 1):
                dishes = ngrams.of_length(length)
                level = (
                    customer_counts[dishes],
                    table_counts[dishes],
                    totals_before[:, GUESTS],
                    totals_after[:, TABLES],
                )
                seatings[step - order + length].insert(0, level)
            if step >= order - 1:
                probability_sum += self.franchise.predict(
                    ngrams, seatings[step - order + 1]
                )
                seatings[step - order + 1].clear()
        return probability_sum / samples
