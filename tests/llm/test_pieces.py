from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import pieces
from starmart.llm.jobs import get_tokenizer_model_path
from starmart.llm.pieces import (
    PieceCodec,
    VocabularyMismatchError,
    decode_ids,
    encode_texts,
    merge_symbols,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, table
from tests.support import collect_sorted

FRAGMENTS = [
    " ",
    " " * 19,
    "▁",
    "\n",
    "\r",
    "the",
    "ing",
    "=" * 9,
    "<s>",
    "<0x41>",
    "語",
    "🙂",
    "é",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1
)
IDS = st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=get_tokenizer_model_path())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_tokenizer_model_path()).read_bytes())


def test_bpe_merges_lowest_rank_pair_first_and_breaks_ties_leftmost():
    assert merge_symbols("abc", {"ab": 1, "bc": 0}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": 0, "aaaa": 0}) == ["aaaa", "a"]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=200, deadline=None)
@given(IDS)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))) == [
        library.decode(x) for x in ids
    ]


def test_incorrect_merge_raises_vocabulary_mismatch(monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda segment, ranks: list(segment))
    with pytest.raises(VocabularyMismatchError):
        PieceCodec(Path(get_tokenizer_model_path()).read_bytes()).encode(
            pa.array(["the"])
        )


def test_encodes_every_edge_case_and_duplicate_row(spark, library):
    rows = [(None, "no key"), *enumerate(EDGE_CASE_TEXTS), *[(9, prose(1))] * 2]
    encoded_df = encode_texts(
        make_documents_df(spark, rows), get_tokenizer_model_path(), check_all=True
    )
    expected = [(key, library.encode(text or "")) for key, text in rows]
    assert collect_sorted(encoded_df) == [
        (key, ids, library.decode(ids)) for key, ids in expected
    ]
    assert (
        encode_texts(make_documents_df(spark, []), get_tokenizer_model_path()).collect()
        == []
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark, library):
    word_ids = library.encode("word")
    rows = [(1, None), (2, [None, *word_ids]), (3, [*word_ids, -1, 2**40])]
    ids_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int64()))
    expected = [(1, ""), (2, "word"), (3, library.decode([*word_ids, 0, 0]))]
    assert collect_sorted(decode_ids(ids_df, get_tokenizer_model_path())) == expected
