import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records
from tripledger.errors import InvalidArgument
from tripledger.llm.double_array import DoubleArray
from tripledger.llm.queries import PIECE_VOCABULARY
from tripledger.llm.segments import read_vocabulary
from tripledger.llm.unigram import (
    UnigramModel,
    encode_and_verify,
    with_decoded_text,
    with_piece_ids,
)

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_model_proto(
    scores: dict[str, float], byte_fallback: bool = True, squeezes_spaces: bool = False
) -> bytes:
    """Serialize a unigram model with a synthetic vocabulary as protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)),
    ]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    encoded_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    normalizer = encode_field(1, b"identity") + bytes([0x20, squeezes_spaces])
    return (
        b"".join(encoded_pieces)
        + encode_field(2, b"\x98\x02" + bytes([byte_fallback]))
        + encode_field(3, normalizer)
    )


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(read_vocabulary(PIECE_VOCABULARY))


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=5).map(
            bytes
        ),
        max_size=60,
    ),
    st.binary(max_size=3),
)
def test_trie_prefix_search_matches_brute_force(keys, separator):
    values = {key: i for i, key in enumerate(keys)}
    trie = DoubleArray.of(values)
    data = separator.join(keys)
    for start in range(len(data)):
        expected = sorted(
            (start + len(key), values[key])
            for key in keys
            if data.startswith(key, start)
        )
        assert trie.prefixes(data, start) == expected


@pytest.mark.parametrize(
    ("across_words", "squeezes"), [([], False), (["a▁ka", "▁ul▁"], True)]
)
def test_unigram_ids_match_sentencepiece(spark, across_words, squeezes):
    rng = random.Random(3)
    syllables = SYLLABLES["north"] + SYLLABLES["east"]
    pieces = {
        "▁",
        "▁▁",
        *"karstovi",
        *syllables,
        *(a + b for a in [*syllables, "▁"] for b in syllables),
        *across_words,
    }
    scores = {piece: -rng.randrange(1024, 8192) / 1024 for piece in sorted(pieces)}
    model_proto = build_model_proto(scores, squeezes_spaces=squeezes)
    texts = [
        generate_text(30, seed, language)
        for language in SYLLABLES
        for seed in range(30)
    ] + ["  ka\n\tul  梦 "]
    actual = records(
        with_piece_ids(documents(spark, texts), UnigramModel.load(model_proto)),
        "doc_id",
    )
    assert [row["ids"] for row in actual] == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_segmentation_maximizes_score(model):
    piece_ids = {
        surface: piece_id
        for piece_id, surface in enumerate(model.surfaces)
        if piece_id not in model.byte_ids
    }

    def compute_best_score(data):
        prefixes = [
            data[:end] for end in range(1, len(data) + 1) if data[:end] in piece_ids
        ]
        return max(
            (
                model.scores[piece_ids[prefix]]
                + compute_best_score(data[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for word in (" unbelievable", " the", "Straßenbahn", "    x"):
        actual_ids = model.best_pieces(word.encode())
        assert sum(model.scores[piece_id] for piece_id in actual_ids) == pytest.approx(
            compute_best_score(word.encode())
        )


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, "long", "east"), "\U0010ffff྿"]
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    rows_by_id = collect_by_id(
        with_decoded_text(with_piece_ids(docs_df, model), model, output="decoded")
    )
    assert [rows_by_id[doc_id]["decoded"] for doc_id in range(len(texts))] == texts
    verified = records(encode_and_verify(docs_df, model), "doc_id")
    assert [(row["ids"], row["round_trip"]) for row in verified] == [
        (rows_by_id[doc_id]["ids"], True) for doc_id in sorted(rows_by_id)
    ]
    assert (rows_by_id[0]["ids"], rows_by_id[1]["ids"]) == (None, [])
    assert rows_by_id[len(texts) - 1]["ids"][1:] == [
        model.byte_ids[byte] for byte in texts[-1].encode()
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary(PIECE_VOCABULARY)
    )
    assert [
        reference_tokenizer.decode(rows_by_id[doc_id]["ids"])
        for doc_id in range(1, len(texts))
    ] == texts[1:]


def test_decoding_handles_edge_case_ids_duplicate_rows_and_empty_input(spark, model):
    ids_df = table(
        spark,
        [([1, model.byte_ids[0xFF], 2],)] * 2
        + [([model.byte_ids[65], None, -1, 10**6, 0],)],
        "ids array<int>",
    )
    assert [row["text"] for row in records(with_decoded_text(ids_df, model))] == [
        "�",
        "�",
        "A" + " ⁇ " * 4,
    ]
    assert (
        with_decoded_text(with_piece_ids(documents(spark, []), model), model).collect()
        == []
    )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(InvalidArgument):
        UnigramModel.load(build_model_proto({"a": -1.5}, byte_fallback=False))
