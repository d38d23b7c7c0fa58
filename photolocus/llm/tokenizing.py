"""Tokenizer loading and batch tokenization with chunk-level caching.

Texts are split into chunks at the start of whitespace and between a word and a trailing comma or period.
Supported tokenizers never emit a token that crosses these boundaries, so a text's token IDs are the concatenation
of its chunks' IDs. Most chunks in a corpus are repeats, which makes caching effective.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Per-worker cache limit, in bytes of chunk text. Chunks that do not fit are re-encoded.
REMEMBERED_BYTES = 16 << 20
CHUNKS_PER_CALL = 50_000

# The byte-level pre-tokenization regex, and the Latin characters classified the same way in all Unicode versions.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LATIN_CHAR_RANGES = r"\t\n\r\x20-\x7e\xa1-\u024f"
_PROBE_TEXT = "One two,  three's \t4 56\n\n Seven\u00a0 é \nexample.com,the end. "
# UTF-8 continuation bytes, which never start a character.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _white_space_endings() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that may end a whitespace character."""
    endings = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = character.encode()
        endings[prefix[-1] if prefix else slice(None), last_byte] = True
    return endings


_WHITE_SPACE_ENDINGS = _white_space_endings()
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and each text's offsets into it. Null texts produce no chunks."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_idx] = ~_WHITE_SPACE_ENDINGS[
        data.take(space_idx - 2, mode="clip"), data.take(space_idx - 1, mode="clip")
    ]
    punct_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_start[punct_idx] = _IS_ASCII_LETTER[data.take(punct_idx - 1, mode="clip")]
    is_start[offsets - offsets[0]] = True
    starts = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(starts, offsets - offsets[0])


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default so each task uses one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON and validate that chunked and full-text encoding match on a probe text."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    probe = _PROBE_TEXT + "".join(
        f"{token.content} and "
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    chunks, _ = split_chunks(pa.array([probe]))
    full_encoding, *chunk_encodings = tokenizer.encode_batch(
        [probe, *chunks.to_pylist()], add_special_tokens=False
    )
    if full_encoding.ids != [
        token_id for encoding in chunk_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            f"The tokens of {path} depend on what lies beyond white space or punctuation"
        )
    return definition


class ChunkEncoder:
    """Caching text encoder that calls ``encode_chunks`` only for distinct, uncached chunks."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], list[list[int]]],
        remembered_bytes: int | None = None,
    ):
        self._encode_chunks = encode_chunks
        self._remembered_bytes = remembered_bytes or REMEMBERED_BYTES
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for a null text."""
        chunks, text_offsets = split_chunks(texts)
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        distinct = dict_encoded.dictionary
        new_ids = [
            pa.array(
                self._encode_chunks(
                    distinct[start : start + CHUNKS_PER_CALL].to_pylist()
                ),
                TOKEN_IDS_TYPE,
            )
            for start in range(n_cached, len(distinct), CHUNKS_PER_CALL)
        ]
        distinct_ids = pa.concat_arrays([self._ids, *new_ids])
        # Frequent chunks tend to appear early, so cache the first ones seen and never evict.
        if distinct.nbytes <= self._remembered_bytes:
            self._chunks, self._ids = distinct, distinct_ids
        ids = distinct_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with IDs in merge order to ``tiktoken``; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    alphabet = sorted(ByteLevel.alphabet())
    if (
        definition["normalizer"]
        or model["type"] != "BPE"
        or not pre_tokenizer.get("use_regex")
    ):
        return None
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    merged = ["".join(merge) for merge in model["merges"]]
    if tokens != alphabet + merged:
        return None
    # Printable bytes map to themselves; the other bytes map to the remaining symbols in order.
    symbol_to_byte = dict(
        zip(
            alphabet,
            sorted(range(256), key=lambda byte: chr(byte) not in alphabet),
            strict=True,
        )
    )
    ranks = {
        bytes(map(symbol_to_byte.get, token)): token_id
        for token, token_id in model["vocab"].items()
    }
    return tiktoken.Encoding(
        "twin", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _build_chunk_encoder(
    tokenizer: Tokenizer,
    tiktoken_enc: tiktoken.Encoding | None,
    remembered_bytes: int | None = None,
) -> ChunkEncoder:
    added_token_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    needs_fallback = re.compile(
        "|".join([f"[^{_LATIN_CHAR_RANGES}]", *added_token_patterns])
    ).search

    def encode(chunk: str) -> list[int]:
        if tiktoken_enc is None or len(chunk) > 100 or needs_fallback(chunk):
            return tokenizer.encode(chunk, add_special_tokens=False).ids
        return tiktoken_enc.encode_ordinary(chunk)

    return ChunkEncoder(lambda chunks: list(map(encode, chunks)), remembered_bytes)


def library_encoder(
    definition: str, remembered_bytes: int | None = None
) -> ChunkEncoder:
    """Build an encoder matching ``tokenizers``, using the faster ``tiktoken`` for short Latin chunks if possible."""
    return _build_chunk_encoder(
        load_tokenizer(definition),
        _build_tiktoken_encoding(json.loads(definition)),
        remembered_bytes,
    )


class OffsetEncoder:
    """Text encoder that also returns each token's start and end offsets, in code points.

    Byte-level tokens cover the text contiguously, so their offsets are cumulative sums of token lengths. Other
    tokenizers fall back to the library's offsets, which is several times slower.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        tiktoken_enc = _build_tiktoken_encoding(json.loads(definition))
        added = self._tokenizer.get_added_tokens_decoder()
        self._tiles = tiktoken_enc is not None and not any(
            token.lstrip or token.rstrip for token in added.values()
        )
        if self._tiles:
            self._encoder = _build_chunk_encoder(self._tokenizer, tiktoken_enc)
            ids = range(self._tokenizer.get_vocab_size())
            tokens = [
                (
                    added[i].content.encode()
                    if i in added
                    else tiktoken_enc.decode_single_token_bytes(i)
                )
                for i in ids
            ]
            self._n_begun = np.array(
                [len(token.translate(None, _CONTINUATION_BYTES)) for token in tokens],
                np.int32,
            )
            self._n_touched = self._n_begun + [
                token[0] in _CONTINUATION_BYTES for token in tokens
            ]

    def encode(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(ids, starts, ends)`` per text. A character split across tokens is included in each token's span."""
        if self._tiles:
            for ids in self._encoder.encode(
                pa.array(texts, pa.large_string())
            ).to_numpy(zero_copy_only=False):
                ends = self._n_begun[ids].cumsum(dtype=np.int32)
                yield ids, ends - self._n_touched[ids], ends
        else:
            for text in texts:
                encoding = self._tokenizer.encode(text, add_special_tokens=False)
                yield np.array(encoding.ids, np.int32), *np.array(
                    encoding.offsets, np.int32
                ).reshape(-1, 2).T
