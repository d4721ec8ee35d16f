"""Task-local encoding of texts into token ids with a `tokenizers` vocabulary."""

import os
import struct
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.words import split_words

TOKEN_TYPE = np.dtype("<u4")

# Maximum number of words in a worker's token id cache, which takes about 60 MB when full.
MAX_REMEMBERED_WORDS = 345_000

_MAX_REMEMBERED_WORD_BYTES = 32
_TEXTS_PER_CALL = 64

# A simple word consists of these letters, followed by any of these punctuation marks.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(0x80), range(0xC0, 0x100))))
)
_PUNCTUATION = "!#$%&*,.:;?"

_PROBE = " ".join(
    [
        " It's  A\ttest,\nof 12\r\nÉtés\x0b\u0301ΟΔΟΣ\x0c's \n\n!? 漢字 ",
        *(f"Word{mark} CAFÉ{mark * 3}" for mark in _PUNCTUATION),
    ]
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    if folder:
        return f"{folder}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens.

    A probe string first checks whether the tokenizer ignores whitespace and case and splits off
    punctuation. If so, texts can be encoded word by word: each normalized word is encoded once and
    stored in `cache`, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes]):
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = cache
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE, *added_tokens])
        wordwise_ids = self._encode_words(pa.array([probe]), {})[1]
        self._is_wordwise = np.array_equal(self._encode([probe])[1], wordwise_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the flattened token ids."""
        if self._is_wordwise:
            return self._encode_words(texts, self._remembered)
        return self._encode(texts.to_pylist())

    def _encode_words(
        self, texts: pa.Array, cache: dict[bytes, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        raw_words = split_words(texts)
        normalized = split_words(_normalize_words(raw_words.vocabulary))
        packed = self._packed_ids(normalized.spellings().tolist(), cache)
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // TOKEN_TYPE.itemsize
        )
        ids = np.frombuffer(b"".join(packed), TOKEN_TYPE)
        return raw_words.substitute(*normalized.substitute(lengths, ids))

    def _packed_ids(self, words: list[bytes], cache: dict[bytes, bytes]) -> list[bytes]:
        packed = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        slow_path_indices = []
        tokenize = self._tokenizer.model.tokenize
        for index in cache_misses:
            # Fast path: lowercase ASCII words need no preprocessing and go straight to the model.
            if words[index].isalpha() and words[index].islower():
                ids = [token.id for token in tokenize(words[index].decode())]
                packed[index] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                slow_path_indices.append(index)
        lengths, ids = self._encode(
            [words[index].decode() for index in slow_path_indices]
        )
        id_bytes = ids.tobytes()
        offsets = (lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize).tolist()
        for index, start, stop in zip(slow_path_indices, offsets, offsets[1:]):
            packed[index] = id_bytes[start:stop]
        cacheable = (
            index
            for index in cache_misses
            if len(words[index]) <= _MAX_REMEMBERED_WORD_BYTES
        )
        remaining_capacity = MAX_REMEMBERED_WORDS - len(cache)
        cache.update(
            (words[index], packed[index])
            for index in islice(cacheable, remaining_capacity)
        )
        return packed

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each batch as one pretokenized input, which keeps texts separate at lower cost."""
        lengths = [np.empty(0, np.int64)]
        ids = [np.empty(0, TOKEN_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
            ids.append(np.array(encoding.ids, TOKEN_TYPE))
        return np.concatenate(lengths), np.concatenate(ids)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase simple words and split off punctuation (`End.` -> `end .`); leave others as is."""
    lowercased = pc.ascii_lower(words.cast(pa.string()))
    letters = pc.ascii_rtrim(lowercased, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(lowercased, _LETTERS)
    is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    return pc.if_else(
        is_simple, pc.binary_join_element_wise(letters, punctuation, " "), words
    )
