"""Split UTF-8 bytes into words and hash them.

An ``alphabet`` is a `bytes.translate` table that lowercases A-Z and maps every separator to a
space. All separators are ASCII, so multi-byte characters are never split.
"""

import string
from collections.abc import Sequence

import numpy as np

from firmatlas.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, concat_ranges, mix64

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _make_translation_table(
    "".join(character for character in map(chr, range(128)) if not character.isalnum())
)
# Words are delimited by ASCII whitespace only.
NON_SPACE_TABLE = _make_translation_table(string.whitespace)


def split_words(text: bytes, alphabet: bytes = ALPHANUMERIC_TABLE) -> list[bytes]:
    """Split a text into lowercased words."""
    return text.translate(alphabet).split()


class WordBatch:
    """The words of a batch of texts, stored as flat arrays. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = ALPHANUMERIC_TABLE):
        joined = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
        in_word = np.frombuffer(joined, np.uint8) != _SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = (
            mix64(self._read(self._starts, self._lengths))
            + self._lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self._lengths > 8)
        extra_blocks = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_idx = concat_ranges(1, extra_blocks)
        blocks = self._read(
            self._starts[word_idx] + 8 * block_idx,
            self._lengths[word_idx] - 8 * block_idx,
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(blocks) + block_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Return a hash of the first ``stem_bytes`` bytes (at most 8) of each word."""
        return mix64(self._read(self._starts, np.minimum(self._lengths, stem_bytes)))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def shingle_hashes(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all ``size``-word shingles and the shingle count of each text.

    A text shorter than ``size`` words yields a single shingle, and a text with no words yields none.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    # Zero-pad each text so that a short shingle does not include words from the next text.
    text_offsets = sizes_to_offsets(words.counts + size - 1)
    padded = np.zeros(text_offsets[-1] + size, np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.counts)] = words.hashes()
    combined = padded[:-size].copy()
    for offset in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += padded[offset : offset - size]
    return mix64(combined[concat_ranges(text_offsets[:-1], counts)]), counts
