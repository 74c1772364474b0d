"""Tests for text blocks, with word splitting checked against a reference regex."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from formtide.llm.tasks import with_text_columns
from formtide.llm.texts import TextBlock, iter_block_slices
from tests.llm.support import WORD, documents, get_query_plan, collect_records


@given(
    st.lists(
        st.none() | st.text("aZ é😀\t\n\v\xa0\0", max_size=12), min_size=1, max_size=8
    )
)
def test_words_do_not_cross_text_boundaries(texts):
    block = TextBlock.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = block.words()
    decoded_words = [
        word.decode() for word in words.distinct.take(words.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [WORD.findall(text or "") for text in texts]
    assert block.code_points().tolist() == [len(text or "") for text in texts]
    assert list(block.lowered()) == [(text or "").encode().lower() for text in texts]


def test_oversized_text_gets_separate_block():
    slices = iter_block_slices(np.array([4, 6, 0, 50, 1, 1]), limit=10)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_filter_on_derived_column_evaluates_udf_once(spark):
    docs_df = documents(spark, ["a b", None], **{"N": "clash", "odd.name": 1})
    counts_df = with_text_columns(
        docs_df, "text", "n long", lambda block: {"n": block.words().counts()}
    )
    filtered_df = counts_df.where("n > 0")
    assert collect_records(filtered_df) == [
        {"doc_id": 0, "text": "a b", "odd.name": 1, "n": 2}
    ]
    plan = get_query_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
