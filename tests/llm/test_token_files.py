import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightsky.llm import addressable_codes, token_files
from nightsky.llm.addressable_codes import CodeReader
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)


@settings(deadline=None)
@given(
    st.integers(0, 3000),
    st.sampled_from([addressable_codes.CHUNK_WIDTHS, (1, 2, 4, 8, 8, 8)]),
    st.randoms(),
)
def test_any_slice_of_ids_round_trips(count, widths, rng):
    np_rng = np.random.default_rng(count)
    ids = np_rng.integers(0, 1 << np_rng.integers(1, 32, count))
    content = b"before" + addressable_codes.encode(ids, widths)
    reader = CodeReader(
        lambda size, offset: content[offset : offset + size], len("before")
    )
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert reader.read(0, len(reader)).tolist() == ids.tolist()
    assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_random_access_reads_few_bytes():
    ids = np.random.default_rng(0).integers(0, 50_000, 1_000_000)
    content = addressable_codes.encode(ids)
    read_sizes = []
    reader = CodeReader(
        lambda size, offset: read_sizes.append(size) or content[offset : offset + size]
    )
    assert reader[987_654] == ids[987_654] and sum(read_sizes) < 200
    with pytest.raises(IndexError):
        reader[len(ids)]
    with pytest.raises(ValueError, match="8 bits"):
        addressable_codes.encode(np.array([256]), (4, 4))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, name):
    rows = [(100 - i, generate_text(i)) for i in range(40)] + make_edge_case_rows()
    path = str(tmp_path / "token files")
    token_files.write_tokens(
        documents(spark, rows, clashing=True),
        path,
        tokenizer_path(name),
        2,
        tokens_per_file=500,
    )
    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "token files" / "data" / "00000000-000000-lost.dac").write_bytes(
        b"DAC1"
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    token_stream, expected = [], []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0]
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert (
        sorted(
            token_files.read_tokens(spark, path).collect(), key=lambda row: row.start
        )
        == expected
    )
    assert token_files.read_manifest(spark, path).count() > 8

    positions_df = spark.range(-997, len(token_stream) + 2000, 997).toDF("position")
    assert dict(token_files.read_tokens_at(positions_df, path).collect()) == dict(
        list(enumerate(token_stream))[::997]
    )


def test_empty_corpus_writes_no_tokens_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path("byte_bpe_50k.json"),
        2,
    )
    token_files.write_tokens(*write_args)
    assert token_files.read_tokens(spark, write_args[1]).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_tokens(*write_args)
