"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
re-encoding the pair's text yields the same two tokens. The encoder therefore does not need to replay merges. It takes
the longest token matched by an Aho-Corasick automaton, tries shorter ones until one is compatible with the previous
token, and backtracks if none is. Dead-end positions are never retried, so the runtime is linear in the word length.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from tillhouse.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    lists_by_row,
    add_library_to_worker_path,
)
from tillhouse.llm.words import WHITE_SPACE_TABLE, Words

# Pre-tokenization pattern of supported tokenizer files: contractions, letters, single digits and other symbols.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ANY_WORD = regex.compile(_WORD)
_ASCII_WORD = re.compile(
    _WORD.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII
)

_RUN_CACHE_BYTES = 6 << 20
_WORD_CACHE_BYTES = 16 << 20
_PAIR_CACHE_SIZE = 1 << 18
_CACHE_CHUNKS = 64
# Base symbols are bytes. This offset is added to a word's last byte to form a distinct end-of-word symbol.
_WORD_END = 256
_TOKEN_IDS = pa.list_(pa.int32())


class Merges:
    """Ranked BPE merge rules with a backtracking encoder."""

    def __init__(self, symbols: dict[int, str], merges: list[tuple[int, int, int]]):
        """``symbols`` maps base token IDs to their text; ``merges`` lists (left, right, result) in priority order."""
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._rank = dict.fromkeys(symbols, -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._spelling = dict(symbols)
        for rank, (left, right, token) in enumerate(merges):
            # Skip unreachable tokens: a token that is not the encoding of its own text can never be emitted.
            if (
                left in self._rank
                and right in self._rank
                and self._stay_apart(left, right, rank)
            ):
                self._rank[token], self._parts[token] = rank, (left, right)
                self._spelling[token] = self._spelling[left] + self._spelling[right]
        token_by_text = {text: token for token, text in self._spelling.items()}
        self._size, self._shorter = [0] * (max(self._rank) + 1), [None] * (
            max(self._rank) + 1
        )
        for text, token in token_by_text.items():
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._size[token] = len(text)
            self._shorter[token] = next(
                (
                    token_by_text[prefix]
                    for prefix in prefixes
                    if prefix in token_by_text
                ),
                None,
            )
        self._compatible: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as token IDs."""
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            last_index - offset: token
            for last_index, (offset, token) in self._automaton.iter(word)
        }
        token_lengths = self._size
        longest_prefix = self._shorter
        pair_cache = self._compatible
        tokens, dead_ends, position, token = [], set(), 0, longest_match[0]
        while True:
            end = position + token_lengths[token]
            is_valid = end not in dead_ends
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get(tokens[-1] << 32 | token)) is None
            ):
                is_valid = self._fill_in(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                if end == len(word):
                    return tokens
                position, token = end, longest_match[end]
            elif (token := longest_prefix[token]) is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= token_lengths[token]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, text in self._spelling.items():
            automaton.add_word(text, (len(text) - 1, token))
        automaton.make_automaton()
        return automaton

    def _fill_in(self, left: int, right: int) -> bool:
        """Compute and cache a token pair's compatibility on demand. A full table would have billions of entries."""
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left << 32 | right] = self._stay_apart(
            left, right, len(self._rank_of_pair)
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        while self._rank_of_pair.get((left, right), rank_limit) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                # On equal rank, the leftmost merge is applied first.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class TokenCache:
    """A cache of token IDs by string, limited to about ``max_bytes``. On overflow, only the current hits are retained.

    Entries are stored in Arrow arrays, which use far less memory than Python objects and support vectorized lookups.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"string": pa.string(), "ids": _TOKEN_IDS}
        ).empty_table()

    def token_ids(
        self, strings: pa.Array, encode_misses: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token IDs for ``strings``, which must be distinct. Only cache misses go to ``encode_misses``."""
        input_indices = pc.index_in(self._known["string"], strings)
        hits = self._known.filter(input_indices.is_valid())
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(strings)), hit_indices)
        uncached_strings = strings.take(miss_indices)
        misses = pa.table(
            {"string": uncached_strings, "ids": encode_misses(uncached_strings)}
        )

        updated_cache = pa.concat_tables([self._known, misses])
        self._known = updated_cache if updated_cache.nbytes <= self._max_bytes else hits
        if self._known["ids"].num_chunks > _CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        return (
            pa.concat_tables([hits, misses])["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_indices, miss_indices)))
        )


class Tokenizer:
    """A lowercasing byte-level BPE tokenizer with end-of-word suffixes, loaded from a ``tokenizers`` library file."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        symbols = {}
        for byte, character in enumerate(_byte_alphabet()):
            symbols[vocabulary[character]] = chr(byte)
            symbols[vocabulary[character + suffix]] = chr(byte + _WORD_END)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            symbols,
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        bytes_by_id = {
            token: text.encode() for text, token in (vocabulary | self._added).items()
        }
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        self._offsets = sizes_to_offsets([len(data) for data in token_bytes])
        self._spellings = b"".join(token_bytes)
        self._known_runs = TokenCache(_RUN_CACHE_BYTES)
        self._known_words = TokenCache(_WORD_CACHE_BYTES)

    @classmethod
    def from_file(
        cls, name: str = "word_bpe_49k.json", directory: str | None = None
    ) -> "Tokenizer":
        """Load a tokenizer file from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special token strings in the text map to their special token IDs.

        Tokens never span whitespace, so each distinct run of non-whitespace characters is encoded only once.
        """
        runs = Words.split(texts, WHITE_SPACE_TABLE)
        ids_by_run = self._known_runs.token_ids(
            runs.vocabulary.cast(pa.string()), self._encode_runs
        )
        return _concat_lists(ids_by_run.take(runs.ids), runs.bounds)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to space-separated token strings, skipping null and unknown IDs."""
        n_tokens = len(self._offsets) - 1
        vocab = pa.LargeStringArray.from_buffers(
            n_tokens, pa.py_buffer(self._offsets), pa.py_buffer(self._spellings)
        )
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        row_indices = np.repeat(
            np.arange(len(token_ids)), token_ids.value_lengths().fill_null(0).to_numpy()
        )
        is_valid = (ids >= 0) & (ids < n_tokens)
        token_strings = lists_by_row(
            vocab.take(ids[is_valid]), row_indices[is_valid], len(token_ids)
        )
        return pc.binary_join(token_strings, pa.scalar(" ", pa.large_string()))

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        words = pa.array(
            map(self._cut, runs.to_numpy(False)), pa.list_(pa.string()), size=len(runs)
        )
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = self._known_words.token_ids(
            dict_encoded.dictionary, self._encode_words
        )
        return _concat_lists(
            ids_by_word.take(dict_encoded.indices), words.offsets.to_numpy()
        )

    def _cut(self, run: str) -> list[str]:
        """Pre-tokenize a run into words. Special tokens are marked with a leading space, which words never contain."""
        if run.isascii() and run.isalpha():
            return [run.lower()]
        words = []
        for part in self._added_pattern.split(run):
            words += [f" {part}"] if part in self._added else _words(part)
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._encode_word, words.to_numpy(False)), _TOKEN_IDS, size=len(words)
        )

    def _encode_word(self, word: str) -> list[int]:
        if word[0] == " ":
            return [self._added[word[1:]]]
        data = word.encode()
        return self._merges.encode(
            data[:-1].decode("latin-1") + chr(data[-1] + _WORD_END)
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` without inserting special tokens, truncating or padding. Whitespace-only text has no tokens."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return annotate(
        docs,
        lambda texts: {"token_ids": tokenizer_bc.value.encode(texts)},
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a space-separated ``decoded`` column. A null or empty list yields an empty string."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(token_ids).cast(pa.string())

    add_library_to_worker_path(df.sparkSession)
    return df.withColumn("decoded", arrow_udf(decode_ids, "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single UDF to avoid sending the token IDs back to Python."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        token_ids = tokenizer_bc.value.encode(texts)
        return {"token_ids": token_ids, "decoded": tokenizer_bc.value.decode(token_ids)}

    return annotate(docs, encode_and_decode, "token_ids array<int>, decoded string")


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _words(text: str) -> list[str]:
    """NFC-normalize, lowercase and split text. Lowercasing is per character, so the final-sigma rule never applies."""
    if text.isascii():
        return _ASCII_WORD.findall(text.lower())
    if any(map(_is_unassigned_in_unicode_3_2, text)):
        normalizer, pre_tokenizer = _unicode_rules()
        return [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]
    return _ANY_WORD.findall(
        unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    )


@cache
def _is_unassigned_in_unicode_3_2(character: str) -> bool:
    return unicodedata.ucd_3_2_0.category(character) == "Cn"


@cache
def _unicode_rules() -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
    """Return the ``tokenizers`` normalizer and pre-tokenizer for newer characters, on which Unicode versions differ."""
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    return normalizer, pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character. Visible characters map to themselves, the rest to U+0100 onwards."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(fallback_codes)
        )
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    def get_step_types(stage: str, key: str) -> list[str]:
        return [step["type"] for step in (config[stage] or {}).get(key, [])]

    model = config["model"]
    if not (
        get_step_types("normalizer", "normalizers") == ["NFC", "Replace", "Lowercase"]
        and get_step_types("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
        and config["pre_tokenizer"]["pretokenizers"][0]["pattern"] == {"Regex": _WORD}
        and config["decoder"] is None
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers with word ends and no decoder are supported"
        )
