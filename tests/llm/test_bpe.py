"""Tests for trie-based BPE encoding, using the tokenizers library as the reference."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from photolocus.llm import bpe, jobs, tokenizing
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    get_sample_dir,
    read_sample_rows,
    sha256,
)

TOKENIZERS = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
FRAGMENTS = [*" \n\t\xa0\u2003\x85',.7é\u0301", "  ", "'s", "aaa", "<|endoftext|>"]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizing.get_tokenizer_path(name))


@cache
def codec(name: str) -> bpe.BpeCodec:
    return bpe.BpeCodec(
        tokenizing.read_tokenizer_definition(tokenizing.get_tokenizer_path(name))
    )


def library_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def apply_merges_by_rank(word: str, merges: list[tuple[str, str]]) -> list[str]:
    symbols = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    return symbols


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_library(name, texts):
    ids = codec(name).encode(pa.array(texts))
    actual = zip(ids.to_pylist(), codec(name).decode(ids).to_pylist(), strict=True)
    assert list(actual) == [library_round_trip(name, text) for text in texts]


def test_fast_encoder_matches_library_on_latin_characters_and_samples():
    texts = [
        f"a{c}b {c}{c} 1{c}. {c}'s\n{c}  {c}<|endoftext|>"
        for c in map(chr, range(0x260))
    ]
    texts += [text for (text,) in read_sample_rows("documents", "text", scale="sf0.01")]
    for name in TOKENIZERS:
        encoder = tokenizing.library_encoder(
            tokenizing.read_tokenizer_definition(tokenizing.get_tokenizer_path(name))
        )
        expected = library(name).encode_batch_fast(texts, add_special_tokens=False)
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


@settings(deadline=None)
@given(st.randoms(), st.lists(st.text("ab", min_size=1, max_size=14)))
def test_encode_words_matches_rank_order_merging(rng, words):
    tokens, merges = ["a", "b"], []
    for _ in range(12):
        if "".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = [*ByteLevel.alphabet(), *tokens[2:]]
    encoded = bpe.MergeRules(
        {token: i for i, token in enumerate(vocab)}, merges
    ).encode_words(words)
    assert all(
        [vocab[i] for i in encoded[word]] == apply_merges_by_rank(word, merges)
        for word in words
    )


def test_token_digests_job_matches_library(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids, decoded = library_round_trip(jobs.WORD_TOKENIZER, text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert sort_rows(jobs.token_digests(spark, get_sample_dir())) == sort_rows(expected)


def test_encode_matches_library_on_edge_cases(spark):
    encoded_df = bpe.encode(
        documents(spark, EDGE_CASE_DOCUMENTS),
        tokenizing.get_tokenizer_path(jobs.WORD_TOKENIZER),
        True,
    )
    expected = [
        (doc_id, *library_round_trip(jobs.WORD_TOKENIZER, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(encoded_df) == sort_rows(expected)


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizing.get_tokenizer_path(jobs.BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), path), path
    )
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert bpe.encode(documents(spark, []), path).count() == 0


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark,
        [(1, [64, None, -1, 10**6, 65]), (2, None), (3, []), (4, [66])],
        "doc_id long, ids array<int>",
    )
    decoded_df = bpe.decode(df, tokenizing.get_tokenizer_path(jobs.BYTE_TOKENIZER))
    assert sort_rows(decoded_df) == [(1, "ab"), (2, ""), (3, ""), (4, "c")]


def test_chunk_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 40)
    encoder = tokenizing.ChunkEncoder(
        lambda chunks: [list(chunk.encode()) for chunk in chunks]
    )
    for text in ["a b", "b c d e f g a", None, "g b a"]:
        assert encoder.encode(pa.array([text], pa.string())).to_pylist() == [
            list((text or "").encode())
        ]


def test_rejects_tokenizer_that_needs_context_across_whitespace(tmp_path):
    definition = json.loads(library(jobs.BYTE_TOKENIZER).to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="white space"):
        tokenizing.read_tokenizer_definition(str(tmp_path / "prefixed.json"))
