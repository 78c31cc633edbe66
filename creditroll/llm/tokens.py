"""Encode texts as token ids with a byte-level BPE tokenizer from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creditroll.llm.arrays import lengths_to_offsets
from creditroll.llm.texts import binary_array, raw_bytes

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 500

# Lookup tables for word delimiter bytes and for the second-to-last bytes of non-ASCII whitespace characters.
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" \n.,!?"))
_MAY_PRECEDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and calls the tokenizer only on cache misses.

    The output matches the tokenizer's exactly, because texts are split only where a byte-level tokenizer also splits
    them. The encoder is created on the driver and holds the vocabulary, so executors do not need the file.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not splits_words
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer.")
        for token in config["added_tokens"]:
            if (
                token["lstrip"]
                or token["rstrip"]
                or _IS_WORD_DELIMITER[list(token["content"].encode())].any()
            ):
                raise ValueError(
                    f"The token {token['content']!r} of {path} reaches across words."
                )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as little-endian uint32 token ids, without adding special tokens."""
        data, offsets = raw_bytes(texts)
        word_offsets = _word_offsets(data, offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = raw_bytes(self._ids_of(words.dictionary).take(words.indices))
        return binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. When the cache is full, evict all entries not in ``words``."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = self._words.filter(
                positions >= 0
            ), self._ids.filter(positions >= 0)
            positions = positions[positions >= 0]
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._ask(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        return binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), raw_bytes(words)[1]
            ),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: between texts, before whitespace after non-whitespace, and before punctuation after a-z."""
    is_boundary = np.append(_IS_WORD_DELIMITER[data], True)
    positions = np.flatnonzero(is_boundary[:-1])
    prev = data[positions - 1]
    after_space = (prev <= ord(" ")) | (
        (prev >= 0x80) & _MAY_PRECEDE_SPACE[data.take(positions - 2, mode="clip")]
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary[positions] = np.where(
        data[positions] <= ord(" "), ~after_space, after_letter
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
