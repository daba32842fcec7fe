import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records
from tripledger.errors import InvalidArgument
from tripledger.llm import pooling
from tripledger.llm.arrays import rehash
from tripledger.llm.pitman_yor import PitmanYor, score_documents
from tripledger.llm.seating import sample_gamma, sample_table_counts

SEEDS = rehash(np.arange(40_000, dtype=np.uint64), 0)
VOCABULARY = [f"w{i}" for i in range(25)]
FAST_MODEL = PitmanYor(burn_in=1, samples=1)


def chain_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(30):
        next_id = (3 * word_ids[-1] + word_ids[-2] % 2 + 1) % len(VOCABULARY)
        word_ids.append(
            next_id if rng.random() < 0.7 else rng.randrange(len(VOCABULARY))
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids[2:])


class SequentialFranchise:
    """Reference Chinese restaurant franchise Gibbs sampler that removes and reseats one customer at a time."""

    def __init__(self, model, base_prob):
        self.model = model
        self.base = base_prob
        self.chance = random.Random(0)
        self.tables = defaultdict(list)
        self.guests = Counter()
        self.all_tables = Counter()

    def fresh_weight(self, context, word):
        backoff_prob = self.probability(context[1:], word) if context else self.base
        level = len(context)
        return (
            self.model.strengths[level]
            + self.model.discounts[level] * self.all_tables[context]
        ) * backoff_prob

    def probability(self, context, word):
        discounted_count = sum(
            size - self.model.discounts[len(context)]
            for size in self.tables[context, word]
        )
        return (discounted_count + self.fresh_weight(context, word)) / (
            self.model.strengths[len(context)] + self.guests[context]
        )

    def move(self, context, word, delta):
        tables = self.tables[context, word]
        seating_weights = [
            size - self.model.discounts[len(context)] for size in tables
        ] + [self.fresh_weight(context, word)]
        tables.append(0)
        table_index = self.chance.choices(
            range(len(tables)), seating_weights if delta > 0 else tables
        )[0]
        tables[table_index] += delta
        self.guests[context] += delta
        if tables[table_index] == max(delta, 0):
            self.all_tables[context] += delta
            if context:
                self.move(context[1:], word, delta)
        tables[:] = filter(None, tables)

    def events(self, text):
        tokens = ["<start>"] * (self.model.order - 1) + text.split() + ["<end>"]
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*(tokens[i:] for i in range(self.model.order)))
        ]


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.3), (7, 2.0), (100, 0.01), (128, 60.0), (400, 5.0), (400, 900.0)],
)
def test_table_counts_follow_stirling_distribution(customers, rate):
    pmf = np.array([1.0])
    for n_seated in range(1, customers):
        pmf = np.append(
            pmf * (n_seated - 0.75 * np.arange(1, n_seated + 1)), 0
        ) + np.append(0, pmf * rate)
        pmf /= pmf.sum()
    mean = pmf @ np.arange(1, customers + 1)
    std = math.sqrt(pmf @ (np.arange(1, customers + 1) - mean) ** 2)
    samples = sample_table_counts(
        np.full(len(SEEDS), customers), np.full(len(SEEDS), rate), 0.75, SEEDS
    )
    tolerance = 0.03 if customers <= 128 else 0.3
    assert samples.mean() == pytest.approx(mean, abs=tolerance * std)
    assert samples.std() == pytest.approx(std, rel=0.1)


@pytest.mark.parametrize("shape", [0.2, 1.0, 50.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(SEEDS), shape), SEEDS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


@pytest.mark.parametrize(("fan_out", "levels"), [(256, 1), (3, 3)])
def test_exchange_returns_global_sums_to_each_block_with_one_owner_per_key(
    spark, monkeypatch, fan_out, levels
):
    monkeypatch.setattr(pooling, "MAX_FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    exchange = pooling.ShardExchange.of(20)
    partials_by_block = {
        block: (
            rng.choice(90, 40, replace=False).astype(np.uint64),
            rng.poisson(0.1, (40, 2)),
        )
        for block in SEEDS[:20].view(np.int64).tolist()
    }
    expected = np.zeros((90, 2), int)
    owner_counts = np.zeros(90, int)
    for keys, values in partials_by_block.values():
        expected[keys] += values

    blocks_df = table(
        spark,
        [
            (block, pooling.pack(*partials))
            for block, partials in partials_by_block.items()
        ],
        pooling.BLOCK_SCHEMA,
    )
    for block, response in exchange.sum([blocks_df], tuple).collect():
        keys, values = partials_by_block.pop(block)
        totals, owned = exchange.in_key_order(pooling.unpack(response), keys)
        assert (
            np.array_equal(totals, expected[keys]) and values[owned].any(axis=1).all()
        )
        owner_counts[keys] += owned
    assert (exchange.levels, partials_by_block, owner_counts.tolist()) == (
        levels,
        {},
        expected.any(axis=1).tolist(),
    )


@pytest.mark.parametrize(("order", "burn_in"), [(1, 3), (2, 3), (3, 12)])
def test_scores_match_sequential_sampler(spark, order, burn_in):
    model = PitmanYor(
        (0.5, 0.7, 0.8)[:order], (2.0, 3.0, 1.0)[:order], burn_in, block_bytes=8000
    )
    texts = list(map(chain_text, range(100)))
    results = collect_by_id(
        score_documents(documents(spark, texts), col("doc_id") >= 80, model)
    )

    sampler = SequentialFranchise(model, 1 / (len(VOCABULARY) + 2))
    train_events, held_out_events = (
        [event for text in split for event in sampler.events(text)]
        for split in (texts[:80], texts[80:])
    )
    predictions = []
    for sweep in range(12):
        for event in train_events:
            for delta in (-1, 1) if sweep else (1,):
                sampler.move(*event, delta)
        predictions.append([sampler.probability(*event) for event in held_out_events])
    expected = np.log10(np.mean(predictions[6:], axis=0)).sum()

    score, base_score = (
        sum(results[doc_id][column] for doc_id in range(80, 100))
        for column in ("score", "base_score")
    )
    assert score == pytest.approx(expected, rel=0.01)
    assert order == 1 or score > 0.8 * base_score


def test_scores_edge_case_rows_independently_of_block_size(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, "long"), "ONE", "never seen"]
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    is_held_out = when(col("text") == "never seen", True)
    results = collect_by_id(score_documents(docs_df, is_held_out, FAST_MODEL))
    token_counts = [len((text or "").encode().split()) + 1 for text in texts]
    assert [results[doc_id]["n_tokens"] for doc_id in range(len(texts))] == token_counts
    assert {row["train_tokens"] for row in results.values()} == {sum(token_counts[:-1])}
    assert (
        results[len(texts) - 1]["held_out"],
        results[len(texts) - 1]["n_known"],
    ) == (True, 1)
    assert results[0]["score"] == results[1]["score"] < 0
    assert results[texts.index("one")]["score"] == results[texts.index("ONE")]["score"]
    assert (
        collect_by_id(
            score_documents(
                docs_df, is_held_out, PitmanYor(burn_in=1, samples=1, block_bytes=600)
            )
        )
        == results
    )


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    docs_df = table(
        spark, [(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string"
    )
    results = records(score_documents(docs_df, lit(True), FAST_MODEL), "doc_id")
    assert [
        (row["doc_id"], row["train_tokens"], row["score"], row["base_score"])
        for row in results
    ] == [
        (None, 0, 0, 0),
        (1, 0, 0, 0),
        (1, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), lit(False), FAST_MODEL).count() == 0


def test_rejects_invalid_parameters():
    for invalid_params in (
        {"discounts": (0.5,)},
        {"discounts": (0.5, 1.0)},
        {"strengths": (0.0, 1.0)},
        {"samples": 0},
    ):
        with pytest.raises(InvalidArgument):
            PitmanYor(**invalid_params)
