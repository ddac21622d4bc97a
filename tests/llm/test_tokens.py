"""Tests for tokenization, the wavelet matrix and the token store."""

import json
import random
import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import plans
from tallymill.llm.tasks import BoundedCache
from tallymill.llm.token_store import TokenStore
from tallymill.llm.tokens import Encoder, tokenizer_path
from tallymill.llm.wavelet import WaveletMatrix
from tests.compare import assert_rows_equal
from tests.frames import read_rows
from tests.llm.corpus import (
    BYTE_BPE,
    DOC_SCHEMA,
    WORD_BPE,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

# Whitespace variants, combining marks, and characters affected by normalization or lowercasing.
EDGE_CASE_TEXTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\xa0 ᠎  　̸́​",
    *"aAzZ09.,'<=>×÷ßéÉİΣςĠ한😀",
    *("  ", " ", " ", "'s", "'re", "'LL", "word", " the", "하", "</w>"),
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_fragment_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    encoder = Encoder(tokenizer_path(name), 7)
    for extra_fragments in ([], ["<|endoftext|>", "<|startoftext|>", "<|"], []):
        texts = [
            "".join(
                rng.choices(EDGE_CASE_TEXTS + extra_fragments, k=rng.randint(0, 25))
            )
            for _ in range(2500)
        ]
        assert encode_to_lists(encoder, texts) == reference_token_ids(name, texts, 7)
    assert encode_to_lists(encoder, ["", ""]) == [[7], [7]]


def test_custom_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(tokenizer_path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(config))
    texts = ["one,two three", "", "four"]
    assert encode_to_lists(Encoder(path, 7), texts) == reference_token_ids(
        str(path), texts, 7
    )


def test_bounded_cache_returns_all_results_when_full():
    cache = BoundedCache(
        lambda keys: pa.array([int(key) for key in keys.to_pylist()], pa.int64()),
        max_bytes=400,
    )
    for start in (0, 10, 5, 100, 0, 95):
        numbers = list(range(start, start + 20))
        assert cache(pa.array(map(str, numbers))).to_pylist() == numbers


@pytest.mark.parametrize(
    "length, kinds",
    [(1, 1), (511, 2), (512, 3), (3000, 256), (70_000, 257), (140_000, 10**5)],
)
def test_wavelet_matrix_queries_match_numpy(length, kinds):
    rng = np.random.default_rng(length)
    ids = (3 * rng.integers(kinds, size=length)).astype(np.uint32)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(original.alphabet, original.to_bytes(), length)
    positions = rng.integers(length, size=500)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in [1, *ids[positions[:10]]]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.sum(ids == token)
        assert matrix.count(token, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token
        )


def test_corpus_round_trips_through_token_files(spark, data_dir):
    docs = sorted(read_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    encoded_docs = reference_token_ids(BYTE_BPE, [doc["text"] for doc in docs], 2)
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, start in zip(docs, encoded_docs, starts)
    ]
    assert_rows_equal(plans.token_files(spark, data_dir), expected)


def test_sharded_store_supports_range_count_and_occurrence_queries(
    frame, tmp_path, as_if_large
):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id * 7 % 90)) for doc_id in range(60)
    ]
    store = TokenStore.write(
        frame(rows[::-1], DOC_SCHEMA),
        str(tmp_path / "s"),
        Encoder(tokenizer_path(BYTE_BPE), 2),
        250,
    )
    encoded_docs = reference_token_ids(BYTE_BPE, [text for _, text in rows], 2)
    flat_ids = list(chain(*encoded_docs))
    locations = [
        (doc_id, offset)
        for doc_id, ids in enumerate(encoded_docs)
        for offset in range(len(ids))
    ]
    assert len(list((tmp_path / "s").glob("*.zstd.parquet"))) > 30
    assert_rows_equal(store.tokens(200, 1500), list(enumerate(flat_ids))[200:1500])
    assert_rows_equal(
        store.counts([2, 13, 13, 50_000]),
        [(token, flat_ids.count(token)) for token in (2, 13, 50_000)],
    )
    assert_rows_equal(
        store.occurrences(13),
        [(pos, *locations[pos]) for pos, token in enumerate(flat_ids) if token == 13],
    )


def test_edge_cases_and_empty_input_round_trip(odd_docs, no_docs, tmp_path):
    encoder = Encoder(tokenizer_path(BYTE_BPE), 2)
    actual = (
        TokenStore.write(odd_docs, str(tmp_path / "odd"), encoder).documents().collect()
    )
    actual.sort(key=lambda row: row.start)
    expected = zip(
        [row[0] for row in make_edge_case_rows()],
        reference_token_ids(BYTE_BPE, [row[1] for row in make_edge_case_rows()], 2),
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in expected
    )
    assert [row.doc_id for row in actual[:3]] == [None, None, -(2**63)]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]
    assert (
        TokenStore.write(no_docs, str(tmp_path / "none"), encoder).documents().isEmpty()
    )
