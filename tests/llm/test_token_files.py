"""Round-trip tests for token files, using the tokenizers library as the reference."""

from __future__ import annotations

import io
import math
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnwell.errors import ConfigurationError, SourceError
from churnwell.llm import queries
from churnwell.llm.elias_fano import EliasFano
from churnwell.llm.token_files import TokenShard, read_token_files, write_token_files
from churnwell.llm.tokenizer import Encoder, default_tokenizer_file
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    reference_token_ids,
    generate_text,
    read_texts,
)
from tests.made_up import make_df

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"à…'sa1.,!×÷ßÿ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"), end_id=0)


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=60).map(sorted),
    st.sampled_from([1, 50]),
)
def test_elias_fano_select_returns_all_values_after_round_trip(values, n_repeats):
    values = np.repeat(np.array(values, np.uint64), n_repeats)
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert (
        encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2_000, 100_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.3
    )
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_token_ids(encoder, texts):
    encoded = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded] == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(default_tokenizer_file()).with_name("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    encoded = Encoder(path.read_text(encoding="utf-8"), 70_000).encode(
        pa.array([text.encode() for text in texts])
    )
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [*encoding.ids, 70_000] for encoding in expected
    ]


def test_token_files_query_returns_reference_token_ids_in_order(
    spark, corpus_dir, as_if_large
):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts(corpus_dir).items()):
        ids = reference_token_ids(text.decode())
        expected.append(
            (doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_rows(queries.token_id_files(spark, corpus_dir), expected)


def test_shards_store_raw_ids_and_only_manifest_shards_are_read(spark, tmp_path):
    texts = [generate_text(seed, 40) for seed in range(30)]
    output_dir = tmp_path / "to kens%20"
    manifest = (
        write_token_files(documents(spark, texts), str(output_dir), shard_tokens=500)
        .orderBy("start")
        .collect()
    )
    stored = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.bin", "<u2") for shard in manifest]
    )
    assert len(manifest) > 3 and stored.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]
    ((doc_id, _, ids),) = TokenShard(str(output_dir / manifest[1].name)).read(1, 2)
    assert doc_id == manifest[0].n_docs + 1 and ids.tolist() == reference_token_ids(
        texts[doc_id]
    )

    (output_dir / "shard-0000000-000000-lost.bin").write_bytes(
        b"left by a lost executor"
    )
    assert read_token_files(spark, str(output_dir)).count() == 30
    with pytest.raises(ConfigurationError):
        write_token_files(documents(spark, texts), str(output_dir))
    (output_dir / f"{manifest[0].name}.bin").write_bytes(b"cut")
    with pytest.raises(SourceError):
        TokenShard(str(output_dir / manifest[0].name))


def test_round_trip_preserves_duplicate_rows_and_null_or_extreme_ids(spark, tmp_path):
    extremes = make_df(
        spark, [(-(2**63), "least"), (2**63 - 1, "most")], "doc_id long, text string"
    )
    docs = make_edge_case_df(spark, "twice", "id", "origin").unionByName(
        extremes, allowMissingColumns=True
    )
    write_token_files(docs, str(tmp_path))
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, -(2**63), 1, 1, 1, 2**63 - 1]
    assert_rows(
        [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows],
        [(row.doc_id, reference_token_ids(row.text or "")) for row in docs.collect()],
    )
