import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_components
from tripledger.llm.arrays import iter_key_groups, iter_text_spans
from tripledger.llm.byte_bpe import ByteBpe
from tripledger.llm.linking import connected_components, union_find
from tripledger.llm.words import WORD_PATTERN, Words

FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85\xa0\u2003\u3000aB7é梦!',.", "  ", "'s", "<|endoftext|>", "w" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6
)
property_settings = settings(deadline=None, database=None, max_examples=200)


@property_settings
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    expected = [
        [word.encode().lower() for word in re.findall(WORD_PATTERN, text or "")]
        for text in texts + EDGE_CASE_TEXTS
    ]
    actual = Words.of(pa.array(texts + EDGE_CASE_TEXTS, pa.string()))
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_cached_segment_ids_match_reference_tokenizer(
    spark, tokenizer_json, library_ids
):
    encoder = ByteBpe.share(spark, tokenizer_json).encoder()

    @property_settings
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(library_ids, texts))

    assert_matches_reference()


def test_spans_cover_each_text_once_with_bounded_size():
    texts = pa.array(["a" * 700, None, "b" * 50_000, "", "c" * 700] * 20)
    spans = list(iter_text_spans(texts, 4000))
    assert sum((texts[span].to_pylist() for span in spans), []) == texts.to_pylist()
    assert max(span.stop - span.start for span in spans) <= 5


def test_key_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in iter_key_groups(batches, "key")] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]


@property_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_union_find_returns_min_id_per_component(edges):
    ids, roots = union_find(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(ids, roots)) == reference_components(sum(edges, ()), edges)


def test_connected_components_merges_long_chain_across_partitions(spark):
    edges_df = (
        spark.range(300)
        .selectExpr("id * 7 % 301 AS high", "(id + 1) * 7 % 301 AS low")
        .filter("high <> low")
    )
    expected = reference_components(range(301), edges_df.collect())
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }
