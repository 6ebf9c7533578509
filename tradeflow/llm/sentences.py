"""Sentence segmentation and lexical feature (cue) extraction for a batch of texts.

Words are delimited by ASCII punctuation, control characters and spaces. A sentence ends at a newline,
or at `.`, `!` or `?` not immediately followed by a word. A cue is a lowercased word, like `clown`,
or a prefix stem of a longer word, like `clow*`, which covers inflections and compounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeflow.llm.batches import strings_from_bytes, text_bytes

STEM_LENGTHS = range(3, 9)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII quotes, dashes and other punctuation to trim from both ends of a word.
_OTHER_PUNCTUATION = " ¡«»¿–—‘’‚“”„…"


class Sentences:
    """The sentences of a batch, indexed across all its texts. `text_of` maps each to its text index."""

    def __init__(self, texts: pa.Array):
        newline = pa.scalar("\n", texts.type)
        empty = pa.scalar("", texts.type)
        self._data, self._text_bounds = text_bytes(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        in_word = _IS_WORD_BYTE[self._data]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        bounds = np.cumulative_sum(ends - starts, include_initial=True)
        words = strings_from_bytes(self._data[in_word], bounds).dictionary_encode()
        self._spellings = pc.utf8_lower(
            pc.utf8_trim(words.dictionary, _OTHER_PUNCTUATION)
        ).cast(pa.string())
        self._spelling_of = words.indices.to_numpy()

        is_terminator = (
            (self._data == ord("."))
            | (self._data == ord("!"))
            | (self._data == ord("?"))
        )
        sentence_breaks = np.flatnonzero(
            (is_terminator & ~np.roll(in_word, -1)) | (self._data == ord("\n"))
        )
        first_words = _sorted_unique(
            np.searchsorted(starts, np.append(sentence_breaks, 0))
        )
        self._sentence_of = np.arange(len(first_words) - 1).repeat(np.diff(first_words))
        self._starts = starts[first_words[:-1]]
        self._ends = ends[first_words[1:] - 1]
        self.text_of = (
            np.searchsorted(self._text_bounds, self._starts, side="right") - 1
        )

    def hits(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct matches as parallel arrays of sentence indices and indices into `cues`."""
        pairs, stride = [], len(cues) + 1
        for family in self._cue_families():
            cue_ids = (
                pc.index_in(family, cues).fill_null(-1).to_numpy()[self._spelling_of]
            )
            matches = np.flatnonzero(cue_ids >= 0)
            pairs.append(self._sentence_of[matches] * stride + cue_ids[matches])
        return np.divmod(_sorted_unique(np.concatenate(pairs)), stride)

    def cue_counts(self, is_positive: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each `cue` with its document frequency overall (`texts`) and in positive texts (`marked`)."""
        for family in self._cue_families():
            encoded = family.dictionary_encode()
            cues, cue_ids = (
                encoded.dictionary,
                encoded.indices.fill_null(-1).to_numpy()[self._spelling_of],
            )
            matches = np.flatnonzero(cue_ids >= 0)
            pairs = (
                self.text_of[self._sentence_of[matches]] * len(cues) + cue_ids[matches]
            )
            text, cue = np.divmod(_sorted_unique(pairs), len(cues))
            doc_freq, positive_freq = (
                np.bincount(ids, minlength=len(cues))
                for ids in (cue, cue[is_positive[text]])
            )
            yield pa.record_batch(
                {"cue": cues, "texts": doc_freq, "marked": positive_freq}
            )

    def spans(self, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's span in its text, from first word to last, in code points."""
        continuations = np.flatnonzero((self._data & 0xC0) == 0x80)

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_start = to_code_points(self._text_bounds[self.text_of[sentences]])
        return (
            to_code_points(self._starts[sentences]) - text_start,
            to_code_points(self._ends[sentences]) - text_start,
        )

    def _cue_families(self) -> Iterator[pa.Array]:
        """Yield the vocabulary's whole words, then its stems of each length (null if a word is too short)."""
        yield self._spellings
        lengths = pc.utf8_length(self._spellings)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self._spellings, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater(lengths, length), stems, None)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate non-negative values by sorting, which is much faster than `np.unique`'s hash table."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]
