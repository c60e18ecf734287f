"""Encode texts as token IDs using a Hugging Face ``tokenizers`` definition."""

import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from firmatlas.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, concat_ranges, mix64

# Uses 48 MB per Python worker.
CACHE_SLOTS = 1_500_000
_BATCH_BYTES = 1 << 17

# Words are split before these characters when they follow a letter.
_PUNCTUATION = '.,;:!?"()#$%&*'
# Letters in the Unicode Latin blocks.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# If encoding this text whole and via `_split_words` gives the same IDs, the tokenizer ignores context and case.
_PROBE_TEXT = f"The  Cat's hat,\tand 12.5 Éclairs.\r\nIt is... Here!, New\vYork.\fU.S. {'x'.join(_PUNCTUATION)} {_LATIN_LETTERS} "

# A cache key is the zero-padded word, with its length stored in the last byte.
_CACHE_KEY_BYTES = 24
_CACHE_KEY_MASKS = (
    np.tri(_CACHE_KEY_BYTES + 1, _CACHE_KEY_BYTES, -1, np.uint8) * 255
).view(np.uint64)

_WordEncoder = Callable[[Sequence[bytes]], Iterator[list[int]]]


class TextEncoder:
    """Encodes full texts without special tokens, matching the ``tokenizers`` output exactly.

    Most words in a corpus are repeats. If the tokenizer encodes each word independently, results are cached
    and only cache misses are tokenized, which is many times faster. Otherwise, texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str, cache_slots: int = CACHE_SLOTS):
        self._definition = tokenizer_json
        self._cache_slots = cache_slots

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the UTF-8 texts and the token count of each text."""
        if self.works_by_word:
            batch_ids = np.cumsum([len(text) for text in texts]) // _BATCH_BYTES
            bounds = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
            encoded = [
                self._cache.encode(texts[start:end], self._encode_words)
                for start, end in pairwise(bounds)
            ]
            return tuple(map(np.concatenate, zip(*encoded, strict=True)))
        encoded = [
            np.array(self._encode_text(text.decode(errors="replace")), np.uint32)
            for text in texts
        ]
        return np.concatenate(encoded), np.array(list(map(len, encoded)))

    @cached_property
    def works_by_word(self) -> bool:
        """Whether encoding word by word gives the same token IDs as encoding the full text."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = set(string.whitespace + _PUNCTUATION)
        if not all(
            token.startswith(("<", "[")) and delimiters.isdisjoint(token)
            for token in added_tokens
        ):
            return False
        probe = _PROBE_TEXT + "".join(self._plain_letters)
        return self._cache.encode([probe.encode()], self._encode_words)[
            0
        ].tolist() == self._encode_text(probe)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache(self._cache_slots)

    @cached_property
    def _plain_letters(self) -> dict[str, str]:
        """Mapping from each Latin letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        splits = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LATIN_LETTERS
        }
        return {
            letter: pieces[0][0]
            for letter, pieces in splits.items()
            if len(pieces) == 1
        }

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield each word's token IDs. Words of only Latin letters go directly to the model, saving 75% of the time."""
        letters = frozenset(self._plain_letters)
        translation_table = str.maketrans(self._plain_letters)
        tokenize = self._tokenizer.model.tokenize
        for word in (word.decode(errors="replace") for word in words):
            if letters.issuperset(word):
                yield [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                yield self._encode_text(word)


class _WordCache:
    """Fixed-size, direct-mapped cache of token IDs by word, with vectorized NumPy lookups for a whole batch.

    Each word hashes to one slot and evicts its previous entry. A slot stores the word itself, which rules
    out false hits, and a pointer into a pool of token IDs. Very long words are not cached.
    """

    def __init__(self, slots: int):
        self._slots = np.zeros((slots, 4), np.uint64)
        self._pool = array("I")

    def encode(
        self, texts: Sequence[bytes], encode_words: _WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pool) > 4 * len(self._slots):
            self._slots[:] = 0
            self._pool = array("I")
        data, starts, lengths = _split_words(texts)
        keys = sliding_window_view(data, _CACHE_KEY_BYTES)[starts].view(np.uint64)
        keys &= _CACHE_KEY_MASKS.take(lengths, axis=0, mode="clip")
        keys.view(np.uint8)[:, -1] = np.minimum(lengths, _CACHE_KEY_BYTES)
        slots = (
            mix64((mix64(keys[:, 0]) + keys[:, 1]) * GOLDEN_RATIO_64 + keys[:, 2])
            % len(self._slots)
        ).view(np.int64)

        entries = self._slots.take(slots, axis=0)
        mismatch = entries[:, :3] != keys
        misses = np.flatnonzero(mismatch[:, 0] | mismatch[:, 1] | mismatch[:, 2])
        pointers = entries[:, 3].astype(np.int64)
        text = data.tobytes()
        spans = zip(starts[misses].tolist(), lengths[misses].tolist(), strict=True)
        pointers[misses] = self._add_to_pool(
            [text[start : start + length] for start, length in spans], encode_words
        )
        cacheable = misses[lengths[misses] < _CACHE_KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], pointers[cacheable].view(np.uint64)]
        )

        token_counts = pointers & 0xFFFFFFFF
        word_offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        token_ids = np.frombuffer(self._pool, np.uint32).take(
            concat_ranges(pointers >> 32, token_counts)
        )
        return token_ids, np.diff(sizes_to_offsets(token_counts)[word_offsets])

    def _add_to_pool(self, words: list[bytes], encode_words: _WordEncoder) -> list[int]:
        """Add the words' token IDs to the pool and return a pointer per word, packed as ``offset << 32 | count``."""
        pointers = dict.fromkeys(words, 0)
        for word, token_ids in zip(pointers, encode_words(list(pointers)), strict=True):
            pointers[word] = len(self._pool) << 32 | len(token_ids)
            self._pool.fromlist(token_ids)
        return [pointers[word] for word in words]


def _split_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts, each prefixed with a space, and the start offset and length of each word.

    Words are split on ASCII whitespace and before any `_PUNCTUATION` character that follows a letter. A leading
    capital is lowercased. As a result, "The" and "the," both reuse the cache entry for "the".
    """
    joined = bytearray(b" ").join([b"", *texts, b" " * _CACHE_KEY_BYTES])

    def char_mask(characters: str) -> np.ndarray:
        return np.frombuffer(
            joined.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )

    in_word = ~char_mask(string.whitespace)
    is_split = char_mask(string.ascii_letters)[:-1] & char_mask(_PUNCTUATION)[1:]
    starts = np.flatnonzero(is_split | ~in_word[:-1] & in_word[1:]) + 1
    ends = np.flatnonzero(is_split | in_word[:-1] & ~in_word[1:]) + 1
    data = np.frombuffer(joined, np.uint8)
    first_bytes = data[starts]
    data[starts[(first_bytes >= ord("A")) & (first_bytes <= ord("Z"))]] += ord(
        "a"
    ) - ord("A")
    return data, starts, ends - starts
