"""Language-agnostic text statistics that distinguish prose from spam, lists and all-caps text.

Each statistic is a ratio of two counts. It is smoothed toward a prior typical of prose, so that very
short texts do not get extreme values, and then log-transformed to be closer to normally distributed.
"""

import operator
import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from firmatlas.llm.words import split_words


class SmoothedRatio(NamedTuple):
    """The ratio ``part / whole``, additively smoothed with ``prior_size`` pseudo-observations at the ``typical`` rate."""

    part: str
    whole: str
    typical: float
    prior_size: float


STATISTICS = {
    "capitals": SmoothedRatio("capitals", "bytes", 0.02, 100),
    "digits": SmoothedRatio("digits", "bytes", 0.01, 100),
    "symbols": SmoothedRatio("symbols", "bytes", 0.005, 100),
    "exclamations": SmoothedRatio("exclamations", "bytes", 0.005, 100),
    "bars": SmoothedRatio("bars", "bytes", 0.005, 100),
    "punctuation": SmoothedRatio("punctuation", "words", 0.15, 20),
    "word_length": SmoothedRatio("word_bytes", "words", 5.0, 20),
    "short_words": SmoothedRatio("short_words", "words", 0.35, 20),
    "doubled_words": SmoothedRatio("doubled_words", "words", 0.02, 20),
    "commonest_word": SmoothedRatio("commonest_word", "words", 0.06, 20),
    "repeated_triples": SmoothedRatio("repeated_triples", "words", 0.05, 20),
    "repeated_lines": SmoothedRatio("repeated_line_bytes", "bytes", 0.05, 100),
    "unfinished_lines": SmoothedRatio("unfinished_lines", "lines", 0.1, 3),
}

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#$%&*+<=>@\\^_`{}~",
    "exclamations": "!?",
    "bars": "|\t",
    "punctuation": ".,;:",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in _BYTE_CLASSES.values()
    ],
    float,
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"', b":")


def compute_text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of smoothed, log-transformed `STATISTICS` per full text. Empty texts get the prior values."""
    counts = [_count_text_features(text) for text in texts]
    columns = []
    for ratio in STATISTICS.values():
        numerator, denominator = np.array(
            [(count[ratio.part], count[ratio.whole]) for count in counts], float
        ).T
        smoothed = (numerator + ratio.typical * ratio.prior_size) / (
            denominator + ratio.prior_size
        )
        columns.append(np.log1p(smoothed / ratio.typical))
    return np.column_stack(columns)


def _count_text_features(text: bytes) -> dict[str, float]:
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = split_words(text)
    word_lengths = list(map(len, words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return {
        **dict(zip(_BYTE_CLASSES, class_counts.tolist(), strict=True)),
        "bytes": len(text),
        "words": len(words),
        "word_bytes": sum(word_lengths),
        "short_words": sum(map(word_lengths.count, (1, 2, 3))),
        "doubled_words": sum(map(operator.eq, words, words[1:])),
        "commonest_word": max(Counter(words).values(), default=0),
        "repeated_triples": max(len(words) - 2, 0)
        - len(set(zip(words, words[1:], words[2:], strict=False))),
        "lines": len(lines),
        "repeated_line_bytes": sum(map(len, lines)) - sum(map(len, set(lines))),
        "unfinished_lines": sum(
            not line.endswith(_SENTENCE_TERMINATORS) for line in lines
        ),
    }
