"""Byte-pair encoding (BPE) that encodes each shared word prefix only once.

Every prefix of a valid BPE encoding is also valid, so a string's encoding is determined by the last token
of each of its prefixes. That token is the only one that ends at that position and is compatible with the
token before it. Distinct words are inserted into a trie, and a depth-first traversal derives each node's
last token from those of its ancestors. Each task encodes its own texts, so no shuffle is needed.

Token ids match those of the ``tokenizers`` library, which encoding uses only to normalise and pre-tokenize.
"""

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from photolocus.llm.batches import broadcast_per_worker, split_batch, split_text_batches
from photolocus.llm.tokenizing import (
    ChunkEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)

PAIR_CACHE_SIZE = 500_000
DECODE_BATCH_IDS = 2_000_000

_WORD_END = ""


class MergeRules:
    """A byte-level vocabulary and its merges. Tokens are represented as strings with one character per base symbol."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Iterable[tuple[str, str]],
        end_suffix: str = "",
    ):
        if any(
            symbol + suffix not in vocabulary
            for symbol in ByteLevel.alphabet()
            for suffix in ("", end_suffix)
        ):
            raise ValueError("The vocabulary must have a symbol for every byte")
        self._inner = {
            ord(symbol): chr(vocabulary[symbol]) for symbol in ByteLevel.alphabet()
        }
        self._final = {
            symbol: chr(vocabulary[symbol + end_suffix])
            for symbol in ByteLevel.alphabet()
        }
        self._ranks = {}
        self._origins = {}
        self._known_pairs = {}
        token_symbols = {
            ord(symbol): symbol
            for symbol in [*self._inner.values(), *self._final.values()]
        }
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError("Each merge must make a new token out of earlier ones")
            self._ranks[left, right], self._origins[merged] = rank, (rank, left, right)
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._lengths = {
            token: len(symbols) for token, symbols in token_symbols.items()
        }
        for token, (rank, left, right) in self._origins.items():
            if not (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                del token_symbols[token]
        self._endings = _build_suffix_token_index(
            {symbols: token for token, symbols in token_symbols.items()}
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens as they are built."""
        unmerged = (-1, None, None)
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins.get(left, unmerged)
            right_rank, right_head, _ = self._origins.get(right, unmerged)
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _last_token(self, suffix: str, path: dict[int, int], depth: int) -> int:
        for token, length in self._endings[suffix]:
            if length == depth:
                return token
            pair_key = path[depth - length] << 32 | token
            if (is_valid := self._known_pairs.get(pair_key)) is None:
                is_valid = self._known_pairs[pair_key] = self._stay_apart(
                    path[depth - length], token, len(self._ranks)
                )
            if is_valid:
                return token
        raise ValueError("The merges give a prefix no encoding")

    def _read_back(self, path: dict[int, int], depth: int) -> list[int]:
        tokens = []
        while depth:
            tokens.append(path[depth])
            depth -= self._lengths[path[depth]]
        return tokens[::-1]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Words must be non-empty."""
        trie = {}
        for word in words:
            node = trie
            for symbol in word[:-1].translate(self._inner) + self._final[word[-1]]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node[_WORD_END] = word
        if len(self._known_pairs) > PAIR_CACHE_SIZE:
            self._known_pairs.clear()

        encodings, path = {}, {}
        stack = [(node, symbol, 1) for symbol, node in trie.items()]
        while stack:
            node, suffix, depth = stack.pop()
            while suffix not in self._endings:
                suffix = suffix[1:]
            path[depth] = self._last_token(suffix, path, depth)
            for symbol, child in node.items():
                if symbol == _WORD_END:
                    encodings[child] = self._read_back(path, depth)
                else:
                    stack.append((child, suffix + symbol, depth + 1))
        return encodings


def _build_suffix_token_index(
    tokens: dict[str, int],
) -> dict[str, tuple[tuple[int, int], ...]]:
    """Map each token prefix to the ``(id, length)`` of every token that is a suffix of it, longest first."""
    index = {"": ()}
    for prefix in sorted(
        {symbols[: end + 1] for symbols in tokens for end in range(len(symbols))},
        key=len,
    ):
        suffix = prefix[1:]
        while suffix not in index:
            suffix = suffix[1:]
        index[prefix] = (
            ((tokens[prefix], len(prefix)), *index[suffix])
            if prefix in tokens
            else index[suffix]
        )
    return index


class BpeCodec:
    """Text encoder and decoder built from the JSON definition of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        tokenizer = load_tokenizer(definition)
        if model["type"] != "BPE" or any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        ):
            raise ValueError("Only plain BPE models are supported")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rules = MergeRules(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        self._specials = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self.encode = ChunkEncoder(self._encode_chunks).encode

    def _words(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words, replacing each special token with its id."""
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._specials:
                words.append(self._specials[part])
            else:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        chunk_words = [self._words(chunk) for chunk in chunks]
        ids_by_word = {
            special_id: [special_id] for special_id in self._specials.values()
        }
        ids_by_word |= self._rules.encode_words(
            {word for words in chunk_words for word in words} - ids_by_word.keys()
        )
        return [
            [token for word in words for token in ids_by_word[word]]
            for words in chunk_words
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        valid_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(valid_tokens, " ")
        return pa.array(
            (self._decoder.decode(row.as_py()) for row in valid_tokens), pa.string()
        )


def encode(
    documents_df: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row to ``(doc_id, ids)``, adding a ``decoded`` text column in the same pass if ``with_decoded`` is set.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or empty text yields
    no ids. Rows are encoded independently, so null doc ids and duplicate rows are preserved; other columns are dropped.
    Text is never truncated, and empty input returns an empty DataFrame.
    """
    get_codec = broadcast_per_worker(
        documents_df.sparkSession, BpeCodec, read_tokenizer_definition(tokenizer_path)
    )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", get_codec().decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return documents_df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_texts, schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``, keeping special tokens in the text.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the tokenizer has no decoder,
    tokens are joined with spaces. Empty input returns an empty DataFrame.
    """
    get_codec = broadcast_per_worker(
        encoded_df.sparkSession, BpeCodec, read_tokenizer_definition(tokenizer_path)
    )

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(
                batch, batch["ids"].value_lengths(), DECODE_BATCH_IDS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "text": get_codec().decode(sub_batch["ids"]),
                    }
                )

    input_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(decode_ids, "doc_id long, text string")
