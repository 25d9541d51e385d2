from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.arrays import iter_slices
from feedloom.llm.words import WordSpans
from tests.llm.support import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é😀 \n\t", max_size=90), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_extracted_and_hashes_match_iff_words_are_equal(texts):
    spans = WordSpans(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    assert words == [word for text in texts for word in split_words(text)]
    assert spans.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = spans.hashes().tolist()
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(WordSpans(pa.array(variants)).hashes())) == 100


def test_slices_respect_size_limit_without_splitting_texts():
    batches = [
        batch.to_pylist() for batch in iter_slices(pa.array(EDGE_CASE_TEXTS * 2), 50)
    ]
    assert sum(batches, []) == EDGE_CASE_TEXTS * 2
    assert all(
        len(batch) == 1 or len("".join(filter(None, batch)).encode()) <= 50
        for batch in batches
    )
