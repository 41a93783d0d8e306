import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadlens.errors import MissingInputError
from loadlens.llm import queries, tokenizing
from loadlens.llm.planes import ShardLayout, ShardWriter, read_blocks
from loadlens.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,1aZé東🙂\x1c\x85\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "'s",
    "'ll",
    "  ",
    "the",
]


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_encoder_under_test(name):
    encoder = tokenizing.encoder_for(
        Path(queries.tokenizer_path(name)).read_text(encoding="utf-8")
    )

    def encode(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]

    return encode


@pytest.fixture(scope="module")
def encoders():
    return make_encoder_under_test(queries.BYTE_BPE), make_reference_encoder(
        queries.BYTE_BPE
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encode, reference_encode = encoders
    assert encode(texts) == [reference_encode(text) for text in texts]


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    encode, reference_encode = encoders
    monkeypatch.setattr(tokenizing, "_MAX_CACHE_BYTES", 2000)
    assert all(
        encode([generate_text(n, 300)]) == [reference_encode(generate_text(n, 300))]
        for n in range(5)
    )


def test_other_tokenizer_types_encode_whole_texts():
    assert make_encoder_under_test("word_bpe_49k.json")(EDGE_CASE_TEXTS) == list(
        map(make_reference_encoder("word_bpe_49k.json"), EDGE_CASE_TEXTS)
    )


def test_splits_ids_into_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0003], "<u2")
    assert ShardLayout(2, "byte", 8).split(ids) == [b"\x02\x03", b"\x01\x00"]
    assert ShardLayout(2, "bit", 8).split(ids) == [
        b"\x40",
        b"\xc0",
        *[b"\0"] * 6,
        b"\x80",
        *[b"\0"] * 7,
    ]


def test_read_blocks_raises_on_checksum_mismatch(tmp_path):
    uri = f"file:{tmp_path}/shard.bin"
    layout = ShardLayout(2, "byte", 4)
    writer = ShardWriter(uri, layout, level=1)
    writer.write(np.arange(10))
    chunks = writer.close()
    assert [block.tolist() for block in read_blocks(uri, layout, chunks[1:])] == [
        [4, 5, 6, 7],
        [8, 9],
    ]
    with pytest.raises(OSError, match="damaged"):
        list(read_blocks(uri, layout, [chunks[0] | {"offset": chunks[1]["offset"]}]))


@pytest.mark.parametrize(("planes", "end_id"), [("byte", 2), ("bit", 70_000)])
def test_round_trip_returns_all_documents_in_order(
    spark, tmp_path, encoders, planes, end_id
):
    rows = [
        *((n * 7 % 101, generate_text(n, n * 5)) for n in range(101)),
        *make_edge_case_rows(),
    ]
    output_dir = str(tmp_path / "my tokens")
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs,
        output_dir,
        queries.tokenizer_path(queries.BYTE_BPE),
        end_id,
        planes,
        1001,
        shard_ids=9000,
    )
    Path(output_dir, "shards", "left-by-a-lost-task.bin").write_bytes(b"no frame")
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    ids = [[*encoders[1](text), end_id] for _, text in rows]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert read_token_files(spark, output_dir).orderBy("start").collect() == list(
        expected
    )
    blocks = sorted(read_token_range(spark, output_dir, 2500, 31_000).collect())
    assert (
        blocks[0].start == 2500
        and sum((block.ids for block in blocks), []) == sum(ids, [])[2500:31_000]
    )


def test_handles_empty_table_and_rejects_missing_input_or_existing_output(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = queries.tokenizer_path(queries.BYTE_BPE)
    with pytest.raises(MissingInputError):
        read_token_files(spark, output_dir)
    write_token_files(documents(spark, []), output_dir, tokenizer_path, 2)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, tokenizer_path, 2)


def test_sample_checksums(spark, corpus_dir, corpus, encoders):
    actual = {
        row.doc_id: row.ids_crc32
        for row in queries.token_file_contents(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: zlib.crc32(np.array([*encoders[1](doc["text"]), 2], "<u4"))
        for doc_id, doc in corpus.items()
    }
