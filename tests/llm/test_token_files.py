"""Tests for tokenisation, entropy coding and token files: lossless round trips and corruption detection."""

from dataclasses import replace
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from payrisk.llm import rans, tokens
from payrisk.llm.token_files import read_token_files, write_token_files
from payrisk.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.sessions import LARGE_DATA_CONF, configured

WORD_TOKENIZER = "word_bpe_49k.json"


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(texts, eos_id, name=WORD_TOKENIZER):
    return [
        plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
        + [eos_id]
        for text in texts
    ]


def generate_skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count).astype(np.uint32) % 50_000


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 4000)
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(name), 2)
    for texts in (
        [*EDGE_CASE_TEXTS, generate_text(0)],
        [generate_text(0), generate_text(1)],
        [generate_text(1)],
        [None],
    ):
        ids, bounds = encoder(pa.array(texts, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])
        ] == encode_with_reference_tokenizer(texts, 2, name)


def test_simple_word_fast_path_preserves_token_ids(spark):
    encoder = DocumentEncoder(spark, resolve_tokenizer_path(WORD_TOKENIZER), 2)

    @settings(deadline=None, derandomize=True, database=None, max_examples=300)
    @given(st.text("astTÉéßÿЙя.,!?' 1\u0301×\xa0"))
    def assert_matches_reference(text):
        assert [
            encoder(pa.array([text]))[0].tolist()
        ] == encode_with_reference_tokenizer([text], 2)

    assert_matches_reference()


@pytest.mark.parametrize(
    "count",
    [1, rans.LANES + 1, rans.CHECKPOINT_IDS, rans.BLOCK_IDS, 2 * rans.BLOCK_IDS + 1],
)
def test_rans_round_trips_at_boundary_sizes(count):
    for ids in (
        generate_skewed_ids(count),
        np.full(count, 2**32 - 1, np.uint32),
        np.arange(count, dtype=np.uint32),
    ):
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy():
    ids = generate_skewed_ids(400_000)
    counts = np.unique(ids, return_counts=True)[1]
    encoded = rans.encode(ids)
    entropy = -(counts * np.log2(counts / len(ids))).sum()
    assert entropy < 8 * (encoded.words.nbytes + encoded.states.nbytes) < 1.03 * entropy


def test_corrupt_block_fails_without_affecting_other_blocks():
    ids = generate_skewed_ids(3 * rans.BLOCK_IDS - 5)
    encoded = rans.encode(ids)
    words = encoded.words.copy()
    words[encoded.offsets[rans.CHECKPOINTS_PER_BLOCK] + 9] ^= 1
    corrupted = replace(encoded, words=words)
    with pytest.raises(ValueError, match="block 1"):
        rans.decode(corrupted)
    assert np.array_equal(rans.decode(corrupted, 0, 1), ids[: rans.BLOCK_IDS])
    assert np.array_equal(rans.decode(corrupted, 2), ids[2 * rans.BLOCK_IDS :])


def test_documents_round_trip_in_id_order_across_files_and_frames(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(i) for i in range(60)), "twice", "twice"]
    doc_ids = [None, *range(-(2**62), 2**62, 2**56)][: len(texts) - 2] + [2**62] * 2
    with configured(spark, LARGE_DATA_CONF):
        docs = documents(spark, texts[::-1], doc_ids[::-1])
        write_token_files(
            docs, tmp_path, resolve_tokenizer_path(WORD_TOKENIZER), 2, frame_bytes=2000
        )
    files = list(tmp_path.glob("*.rans"))
    assert spark.read.parquet(str(tmp_path / "index")).count() > len(files) > 4

    expected = encode_with_reference_tokenizer(texts, 2)
    rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == doc_ids
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, resolve_tokenizer_path(WORD_TOKENIZER), 2)


@pytest.mark.parametrize("place", [30, -400])
def test_bit_flip_in_file_raises_checksum_error(spark, tmp_path, place):
    write_token_files(
        documents(spark, [generate_text(0, 2000)]),
        tmp_path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    (file,) = tmp_path.glob("*.rans")
    content = bytearray(file.read_bytes())
    content[place] ^= 0x80
    file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, tmp_path).collect()
