from __future__ import annotations

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedloom.bounded import create_small_df
from feedloom.llm import queries, tokenizer
from feedloom.llm.backtracking import BacktrackingEncoder, BoundedCache, merge
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    stored,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    return SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(-4, 0)),
    st.text("abcd", max_size=40),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary_including_ties(
    merge_scores, text
):
    scores = {"a": 0, "b": 0, **merge_scores}
    assert BacktrackingEncoder(scores).encode(text) == merge(text, scores)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\r;)aeinst01") | st.integers(259, 31_999), max_size=12
    )
)
def test_encoding_and_decoding_match_sentencepiece(model, library, parts):
    text = "".join(
        library.id_to_piece(part) if isinstance(part, int) else part for part in parts
    )
    ids = model.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert model.decode(ids).to_pylist() == [library.decode(library.encode(text))]


def test_duplicate_texts_in_sliced_array_are_encoded_in_order(model, library):
    texts = ["a b", None, "a b", "", "ü x", "a b", "ü x", None]
    assert model.encode(pa.array(texts)[1:]).to_pylist() == [
        library.encode(text or "") for text in texts[1:]
    ]


def test_consecutive_spaces_with_tied_scores_match_sentencepiece(model, library):
    texts = [
        prefix + " " * n + suffix
        for n in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the", "\n", "7")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 280) | st.sampled_from([0, 1, 2, 35, 28_705]), max_size=8
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(library.decode, id_lists)
    )


def test_edge_case_long_and_duplicate_texts_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
        "<s> </s> <unk> <0x41>",
    ]
    encoded_df = tokenizer.encode(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    result = collect_by_id(tokenizer.decode(encoded_df, model), "ids", "decoded")
    assert result == {
        doc_id: (library.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    }


def test_handles_null_ids_out_of_vocabulary_ids_and_empty_tables(spark, model):
    ids_df = create_small_df(
        spark,
        [(0, None), (1, []), (2, [None, -1, 32_000])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_by_id(tokenizer.decode(ids_df, model), "decoded") == {
        0: "",
        1: "",
        2: " ⁇ " * 3,
    }
    assert tokenizer.encode_and_decode(make_documents(spark, []), model).collect() == []


def test_query_digests_match_sentencepiece(spark, small_dir, library):
    def compute_digests(text):
        ids = library.encode(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    expected = {
        doc_id: compute_digests(text)
        for doc_id, text in stored(small_dir, "documents", "text").items()
    }
    assert (
        collect_by_id(
            queries.token_digests(spark, small_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_word_cache_limits_size_and_key_length():
    cache = BoundedCache(str.upper, capacity=10, longest_key=3)
    assert [cache[word] for word in ("a", "a", "long word")] == [
        "A",
        "A",
        "LONG WORD",
    ] and list(cache) == ["a"]
    assert all(cache[str(number)] and len(cache) <= 10 for number in range(100))
