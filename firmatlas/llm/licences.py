"""Detect licence names and notices using a positional index of their rarest words.

The first pass computes the document frequency of each licence word. The words with the highest inverse
document frequency (IDF) become each template's anchors and are indexed by position. In the second
pass, each anchor found in a document votes for a template start offset. When two votes agree, the
template's key phrases are verified and the match is scored. Only the word counts are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from firmatlas.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from firmatlas.llm.licence_templates import TEMPLATES, LicenceTemplate
from firmatlas.llm.tasks import map_text_chunks, iter_text_chunks
from firmatlas.llm.words import WordBatch

MIN_SCORE = 0.6
# Template words per anchor. The two rarest words of each key phrase are also used as anchors.
WORDS_PER_ANCHOR = 5
# Maximum number of words a key phrase may be shifted by insertions and deletions.
TOLERANCE_WORDS = 12

_SCAN_RESULT_SCHEMA = "n_words bigint, matches array<struct<first_word: bigint, template: string, label: string, score: double>>"


def find_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches`` in each row's full ``text``, ordered by position.

    Each match has a ``template`` name, a ``label``, ``first_word`` (the zero-based position of its first
    key phrase) and a ``score``: the fraction of the template's IDF weight found around that position.
    Matching ignores case and punctuation, and a verbatim template always matches.

    Null and empty texts have no words. Duplicate rows each produce an output row and count toward the IDF.
    Matches at the same position are ordered by template name. Other columns are ignored.
    """
    vocabulary = Vocabulary(templates)
    index = AnchorIndex(templates, vocabulary, compute_idf(docs, vocabulary), min_score)
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_RESULT_SCHEMA))
    scan_result = map_text_chunks(
        lambda texts: pa.array(index.scan(texts), arrow_type), _SCAN_RESULT_SCHEMA
    )
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")


class Vocabulary:
    """Maps template words to integer term IDs. Out-of-vocabulary words map to -1."""

    def __init__(self, templates: Sequence[LicenceTemplate]):
        self._hashes = pd.Index(
            np.unique(
                WordBatch([template.text.encode() for template in templates]).hashes()
            )
        )

    def __len__(self) -> int:
        return len(self._hashes)

    def terms(self, words: WordBatch) -> np.ndarray:
        """Return the term ID of each word."""
        return self._hashes.get_indexer(words.hashes())

    def terms_of(self, text: str) -> list[int]:
        """Encode a single text as a list of term IDs."""
        return self.terms(WordBatch([text.encode()])).tolist()


def compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents. Each task emits one count per term."""
    n_terms = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra final entry holds the total document count.
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            words = WordBatch(texts)
            terms = vocabulary.terms(words)
            doc_term_keys = np.unique(
                (sizes_to_segment_ids(words.counts) * n_terms + terms)[terms >= 0]
            )
            doc_freqs += np.append(
                np.bincount(doc_term_keys % n_terms, minlength=n_terms), len(texts)
            )
        yield pa.record_batch({"term": np.arange(n_terms + 1), "holders": doc_freqs})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    doc_freqs = np.zeros(n_terms + 1)
    for term, total in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[n_terms]) / (1 + doc_freqs[:n_terms]))


class _EncodedTemplate:
    """A licence template encoded as term IDs, with its IDF weights, key phrases and anchors."""

    def __init__(
        self, template: LicenceTemplate, vocabulary: Vocabulary, idf: np.ndarray
    ):
        self.template = template
        self.terms = vocabulary.terms_of(template.text)
        self.weights = {term: float(idf[term]) for term in self.terms}
        phrases = [vocabulary.terms_of(phrase) for phrase in template.key_phrases]
        if not phrases or not all(
            phrase and _find_phrase_positions(self.terms, phrase) for phrase in phrases
        ):
            raise ValueError(
                f"The template {template.name!r} needs key phrases, all taken from its text"
            )
        self.key_phrases = [
            (_find_phrase_positions(self.terms, phrase)[0], phrase)
            for phrase in phrases
        ]

        positions_by_idf = sorted(
            range(len(self.terms)), key=lambda pos: -idf[self.terms[pos]]
        )
        self.anchors = set(positions_by_idf[: len(self.terms) // WORDS_PER_ANCHOR])
        for phrase_start, phrase in self.key_phrases:
            self.anchors.update(
                [
                    pos
                    for pos in positions_by_idf
                    if 0 <= pos - phrase_start < len(phrase)
                ][:2]
            )

    def verify(self, terms: np.ndarray, start: int) -> tuple[int, float] | None:
        """Return the first key phrase's position and the score, or None if there is no match near ``start``."""
        window_start = max(start - TOLERANCE_WORDS, 0)
        window = terms[
            window_start : start + len(self.terms) + TOLERANCE_WORDS
        ].tolist()
        positions = []
        for offset, phrase in self.key_phrases:
            shifts = [
                window_start + pos - start - offset
                for pos in _find_phrase_positions(window, phrase)
            ]
            shift = min(shifts, key=abs, default=None)
            if shift is None or abs(shift) > TOLERANCE_WORDS:
                return None
            positions.append(start + offset + shift)
        present = set(window)
        return positions[0], sum(
            w for term, w in self.weights.items() if term in present
        ) / sum(self.weights.values())


class AnchorIndex:
    """Inverted index from each anchor term to the templates and positions where it occurs."""

    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        vocabulary: Vocabulary,
        idf: np.ndarray,
        min_score: float,
    ):
        self._vocabulary = vocabulary
        self._min_score = min_score
        self._patterns = [
            _EncodedTemplate(template, vocabulary, idf) for template in templates
        ]
        self._votes_needed = np.array(
            [min(len(pattern.anchors), 2) for pattern in self._patterns]
        )
        postings = sorted(
            (pattern.terms[position], pattern_idx, position)
            for pattern_idx, pattern in enumerate(self._patterns)
            for position in pattern.anchors
        )
        terms, self._posted_patterns, self._posted_positions = np.array(postings).T
        # Out-of-vocabulary terms (-1) index the extra final entry, which is always zero.
        self._n_postings = np.bincount(terms, minlength=len(vocabulary) + 1)
        self._first_posting = sizes_to_offsets(self._n_postings)

    def scan(self, texts: Sequence[bytes]) -> list[dict]:
        """Return the word count and licence matches for each text."""
        words = WordBatch(texts)
        terms = self._vocabulary.terms(words)
        scores: list[dict[tuple, float]] = [{} for _ in texts]
        for text_idx, pattern_idx, start in self._agreed_starts(
            terms, words.bounds
        ).tolist():
            pattern = self._patterns[pattern_idx]
            verified = pattern.verify(
                terms[words.bounds[text_idx] : words.bounds[text_idx + 1]], start
            )
            if verified and verified[1] >= self._min_score:
                match = verified[0], pattern.template.name, pattern.template.label
                scores[text_idx][match] = max(
                    verified[1], scores[text_idx].get(match, 0)
                )
        return [
            {
                "n_words": n_words,
                "matches": [
                    (*match, score) for match, score in sorted(text_scores.items())
                ],
            }
            for n_words, text_scores in zip(words.counts.tolist(), scores, strict=True)
        ]

    def _agreed_starts(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the (text index, pattern index, start offset) candidates that have enough anchor votes."""
        anchors = np.flatnonzero(self._n_postings[terms])
        counts = self._n_postings[terms[anchors]]
        postings = concat_ranges(self._first_posting[terms[anchors]], counts)
        positions = np.repeat(anchors, counts)
        text_indices = np.searchsorted(bounds, positions, "right") - 1
        starts = positions - bounds[text_indices] - self._posted_positions[postings]
        votes = np.column_stack([text_indices, self._posted_patterns[postings], starts])
        candidates, n_votes = np.unique(votes, axis=0, return_counts=True)
        return candidates[n_votes >= self._votes_needed[candidates[:, 1]]]


def _find_phrase_positions(terms: list[int], phrase: list[int]) -> list[int]:
    return [
        pos
        for pos, term in enumerate(terms)
        if term == phrase[0] and terms[pos : pos + len(phrase)] == phrase
    ]
