"""License notice detection using a positional inverted index of rare words.

Each template is indexed by a few anchors: its words with the lowest document frequency. An anchor hit
in a document implies a start position for the template. Where several anchors agree on that position,
the candidate window is checked for the template's key phrases and aligned with the template.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.corpus import select_texts
from spokewise.llm.license_notices import NOTICES, PHRASES, Notice
from spokewise.llm.words import NOT_ALPHANUMERIC, Words, iter_chunks, split_words

_SPAN_FIELDS = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_PHRASE_LIST = pa.list_(pa.struct(_SPAN_FIELDS))
_NOTICE_LIST = pa.list_(pa.struct([*_SPAN_FIELDS, ("score", pa.float64())]))
_RESULT_SCHEMA = """doc_id long, n_words long, phrases array<struct<label: string, start: long, end: long>>,
    notices array<struct<label: string, start: long, end: long, score: double>>"""
_UNKNOWN_WORD_ID = -1


@dataclass(frozen=True)
class NoticeMatchConfig:
    """Thresholds for fuzzy matching a text against a notice template."""

    anchors: int = 4
    min_agreeing_anchors: int = 2
    # Maximum shift, in words, of one part of a notice relative to the others.
    slack: int = 4
    # Minimum IDF-weighted fraction of the template's words that must appear in order.
    min_score: float = 0.6


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    rules: NoticeMatchConfig = NoticeMatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``phrases`` and ``notices`` for each row.

    Each match has a ``label`` and ``start`` and exclusive ``end`` word offsets; notices also have a
    ``score`` of at most 1. Matches are sorted by start, then label. Words are runs of ASCII
    alphanumeric or non-ASCII characters, with A-Z lowercased. The texts are read twice, first to
    compute the document frequency of each vocabulary word, and are never shuffled.

    Null and empty texts have no words, and long texts are not truncated. Every row is counted and
    returned, including duplicates and rows with a null id. IDF ties between anchors are broken by
    earliest template position. Other columns are ignored, and empty input gives empty output.
    """
    corpus = select_texts(docs)
    vocab = _Vocabulary([*(notice.text for notice in notices), *phrases])
    idf = _compute_idf(corpus, vocab, notices)
    templates = [_Template(notice, vocab, idf, rules) for notice in notices]
    encoded_phrases = [(vocab.code(phrase), label) for phrase, label in phrases.items()]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            encoded = vocab.code_texts(chunk["text"])
            phrase_spans = [
                (pos, label, pos + len(ids))
                for ids, label in encoded_phrases
                for pos in encoded.places_of(ids)
            ]
            notice_spans = [
                match for template in templates for match in template.matches(encoded)
            ]
            columns = {
                "phrases": encoded.by_text(phrase_spans, _PHRASE_LIST),
                "notices": encoded.by_text(notice_spans, _NOTICE_LIST),
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": encoded.words.counts(),
                    **columns,
                }
            )

    return corpus.mapInArrow(scan_partition, _RESULT_SCHEMA)


class _EncodedTexts:
    """A batch of texts encoded as word ids, with a positional index of the in-vocabulary words."""

    def __init__(self, words: Words, word_ids: np.ndarray) -> None:
        self.words, self.codes = words, word_ids
        in_vocab = np.flatnonzero(word_ids != _UNKNOWN_WORD_ID)
        self._positions = in_vocab[np.argsort(word_ids[in_vocab], kind="stable")]
        self._sorted_codes = word_ids[self._positions]

    def positions_of(self, word_id: int) -> np.ndarray:
        """Return the positions of a word in ascending order."""
        return self._positions[
            slice(
                *np.searchsorted(
                    self._sorted_codes, np.array([word_id, word_id + 1], np.int32)
                )
            )
        ]

    def places_of(self, phrase: Sequence[int]) -> list[int]:
        """Return the start positions of exact phrase matches that lie within a single text."""
        starts = self.positions_of(phrase[0])
        starts = starts[
            starts + len(phrase) <= self.words.bounds[self.words.text_of(starts) + 1]
        ]
        for offset, word_id in enumerate(phrase):
            starts = starts[self.codes[starts + offset] == word_id]
        return starts.tolist()

    def by_text(self, spans: list[tuple], list_type: pa.DataType) -> pa.ListArray:
        """Group (start, label, end, ...) spans by text, with offsets relative to each text's first word."""
        spans_by_text = [[] for _ in self.words.counts()]
        for start, label, end, *extra in sorted(spans):
            text_idx = self.words.text_of(start)
            spans_by_text[text_idx].append(
                (
                    label,
                    start - self.words.bounds[text_idx],
                    end - self.words.bounds[text_idx],
                    *extra,
                )
            )
        return pa.array(spans_by_text, list_type)


class _Vocabulary:
    """Maps the words of the templates and phrases to integer ids."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.words = self._split(pa.array(texts, pa.string())).vocabulary()[0]

    def code_texts(self, texts: pa.Array) -> _EncodedTexts:
        """Tokenize a batch of texts and encode them as word ids."""
        words = self._split(texts)
        return _EncodedTexts(
            words,
            pc.index_in(words.values, self.words)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy(),
        )

    def code(self, text: str) -> list[int]:
        """Encode a single template or phrase as word ids."""
        if not (word_ids := self.code_texts(pa.array([text])).codes.tolist()):
            raise ValueError(f"{text!r} has no words")
        return word_ids

    @staticmethod
    def _split(texts: pa.Array) -> Words:
        return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


class _Template:
    """An encoded notice and its anchor offsets. The first anchor is the rarest key phrase word."""

    def __init__(
        self,
        notice: Notice,
        vocab: _Vocabulary,
        idf: np.ndarray,
        rules: NoticeMatchConfig,
    ) -> None:
        self._label, self._rules = notice.label, rules
        self._codes = vocab.code(notice.text)
        self._weights = idf[self._codes]
        self._key_phrases = [vocab.code(phrase) for phrase in notice.key_phrases]
        starts = [_find_phrase(phrase, self._codes) for phrase in self._key_phrases]
        if not starts or None in starts:
            raise ValueError(
                f"the notice for {notice.label} needs key phrases that stand in its text"
            )
        required_offsets = {
            start + i
            for start, phrase in zip(starts, self._key_phrases)
            for i in range(len(phrase))
        }
        by_idf = np.argsort(-self._weights, kind="stable").tolist()
        # Every match contains the key phrases, so anchoring on their words does not reduce recall.
        key_anchors = [offset for offset in by_idf if offset in required_offsets][
            : rules.min_agreeing_anchors
        ]
        self._anchors = list(dict.fromkeys([*key_anchors, *by_idf[: rules.anchors]]))
        self._quorum = len(key_anchors)

    def matches(self, encoded: _EncodedTexts) -> Iterator[tuple[int, str, int, float]]:
        """Yield (start, label, end, score) for each template match, keeping the first of any that overlap."""
        slack, prev_end = self._rules.slack, 0
        for candidate_start in self._origins(encoded).tolist():
            text_idx = encoded.words.text_of(candidate_start + self._anchors[0])
            start = max(
                candidate_start - slack, encoded.words.bounds[text_idx], prev_end
            )
            end = min(
                candidate_start + len(self._codes) + slack,
                encoded.words.bounds[text_idx + 1],
            )
            window = encoded.codes[start:end].tolist()
            if any(
                _find_phrase(phrase, window) is None for phrase in self._key_phrases
            ):
                continue
            *blocks, _ = SequenceMatcher(
                None, self._codes, window, autojunk=False
            ).get_matching_blocks()
            score = (
                sum(
                    self._weights[block.a : block.a + block.size].sum()
                    for block in blocks
                )
                / self._weights.sum()
            )
            if score >= self._rules.min_score:
                prev_end = start + blocks[-1].b + blocks[-1].size
                yield start + blocks[0].b, self._label, prev_end, round(score, 6)

    def _origins(self, encoded: _EncodedTexts) -> np.ndarray:
        """Return the candidate start positions supported by a quorum of anchors."""
        votes = [
            encoded.positions_of(self._codes[offset]) - offset
            for offset in self._anchors
        ]
        lower = votes[0] - self._rules.slack
        upper = votes[0] + self._rules.slack
        n_votes = sum(
            np.searchsorted(starts, lower)
            < np.searchsorted(starts, upper, side="right")
            for starts in votes
        )
        return votes[0][n_votes >= self._quorum]


def _find_phrase(phrase: list[int], word_ids: list[int]) -> int | None:
    return next(
        (
            pos
            for pos in range(len(word_ids))
            if word_ids[pos : pos + len(phrase)] == phrase
        ),
        None,
    )


def _compute_idf(
    corpus: DataFrame, vocab: _Vocabulary, notices: Sequence[Notice]
) -> np.ndarray:
    """Compute each vocabulary word's IDF over documents and templates, collecting one count per word to the driver."""
    vocab_size = len(vocab.words)

    def count_doc_freqs(texts: pa.Array) -> np.ndarray:
        """Return the document frequency of each word, followed by the total number of texts."""
        encoded = vocab.code_texts(texts)
        in_vocab = np.flatnonzero(encoded.codes != _UNKNOWN_WORD_ID)
        doc_word_pairs = np.unique(
            encoded.words.text_of(in_vocab) * vocab_size + encoded.codes[in_vocab]
        )
        return np.append(
            np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size), len(texts)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_doc_freqs(chunk["text"]) for chunk in iter_chunks(batches)),
            np.zeros(vocab_size + 1, np.int64),
        )
        yield pa.record_batch({"code": np.arange(vocab_size + 1), "holders": totals})

    partial_counts = corpus.select("text").mapInArrow(
        count_partition, "code long, holders long"
    )
    counts = count_doc_freqs(pa.array([notice.text for notice in notices], pa.string()))
    for word_id, doc_freq in (
        partial_counts.groupBy("code").agg(F.sum("holders")).collect()
    ):
        counts[word_id] += doc_freq
    return np.log1p(counts[-1] / np.maximum(counts[:-1], 1))
