import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nightsky.llm import bpe
from nightsky.llm.transducer import MergeTable, StreamDecoder, Transducer
from nightsky.llm.word_cache import SPLIT_PATTERN, WordCache
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("aeihstl  \n\n\t'.,-=01é漢😀  　 \x85\x1c"), max_size=40
)


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    ("name", "max_states"), [("byte_bpe_50k", 10**6), ("byte_bpe_multi_50k", 20)]
)
def test_transducer_matches_tiktoken(name, max_states):
    ranks = bpe.read_ranks(tokenizer_path(f"{name}.tiktoken"))
    transducer = Transducer(MergeTable(ranks), max_states)
    reference = make_reference_encoding(ranks)

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(
        EDGE_CASE_TEXT_STRATEGY
        | st.text()
        | st.builds(str.__mul__, st.text("a-=.0", max_size=2), st.integers(1, 200))
    )
    def check(text):
        pieces = [piece.encode() for piece in regex.findall(SPLIT_PATTERN, text)]
        assert transducer.encode(
            pieces
        ).flatten().to_pylist() == reference.encode_ordinary(text)

    check()


def test_transducer_emits_tokens_with_bounded_lookahead(ranks):
    transducer = Transducer(MergeTable(ranks))
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    max_token_length = max(token_lengths.values())
    for piece in (
        b"a" * 5000,
        b"-" * 5000,
        generate_text(0, 1000).replace(" ", "").encode(),
    ):
        state, pending_bytes = np.array([0]), 0
        for byte in piece:
            state, _, emitted = transducer.step(state, np.array([byte]))
            pending_bytes += 1 - sum(map(token_lengths.get, emitted))
            assert pending_bytes <= 2 * max_token_length


def test_word_cache_matches_uncached_encoding(ranks):
    encode = make_reference_encoding(ranks).encode_ordinary
    cache = WordCache(lambda words: map(encode, words), max_words=50)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
    def check(texts):
        assert cache.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(encode, texts)
        )

    check()


def test_streaming_decode_matches_batch_decode(ranks):
    decoder = StreamDecoder(ranks)
    tokens = {rank: token for token, rank in ranks.items()}
    non_ascii_ids = [rank for token, rank in ranks.items() if not token.isascii()]
    utf8_boundary_ids = [
        ranks[bytes([byte])]
        for byte in b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xed\xf0\xf4\xf5"
    ]

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(non_ascii_ids) | st.sampled_from(utf8_boundary_ids),
                max_size=4,
            ),
            max_size=6,
        )
    )
    def check(chunks):
        text = "".join(
            decoder.feed(np.array(chunk, int)) for chunk in chunks
        ) + decoder.feed(np.zeros(0, int), True)
        assert text == b"".join(tokens[i] for chunk in chunks for i in chunk).decode(
            errors="replace"
        )

    check()
    assert [
        decoder.feed(np.array([ranks[bytes([byte])]])) for byte in "😀".encode()
    ] == ["", "", "", "😀"]


def test_edge_case_rows_round_trip(spark, ranks):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    encode = make_reference_encoding(ranks).encode_ordinary
    for result_df in (
        bpe.encode_and_decode(docs_df, ranks),
        bpe.decode(bpe.encode(docs_df, ranks), ranks),
    ):
        rows = result_df.collect()
        assert len(rows) == len(make_edge_case_rows())
        assert all(
            row.ids == encode(row.text or "") and row.decoded == (row.text or "")
            for row in rows
        )
        assert_columns_preserved(rows)
    assert bpe.encode_and_decode(documents(spark, []), ranks).collect() == []


def test_unknown_ids_decode_to_replacement_character(spark, ranks):
    ids_df = spark.createDataFrame(
        [(None,), ([None, -5, 10**6, ranks[b"a"]],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, ranks).collect()] == [
        "",
        "�" * 3 + "a",
    ]
