"""Batch text encoding with the `tokenizers` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tradeflow.llm.batches import split_by_size, strings_from_bytes, text_bytes

# The library uses about 100 bytes of memory per token in a call.
_BYTES_PER_CALL = 1 << 13
# Word cache size. Only the first words seen are cached, which covers all the frequent ones.
_REMEMBERED_BYTES = 8 << 20
# Texts are split into words before these whitespace and punctuation characters.
_SPACES, _MARKS = b" \n", b".,;:!?"
_IS_DELIMITER = np.isin(np.arange(256), list(_SPACES + _MARKS))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class BatchEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A standard byte-level tokenizer always splits at a space or punctuation mark that follows a word.
    For such tokenizers only uncached words are encoded, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark allocates a single core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_at_delimiters(self._tokenizer)
            else None
        )
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's boundary offsets. Texts must not be null."""
        if self._token_bytes is None:
            encoded = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])
        data, text_bounds = text_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = strings_from_bytes(data, word_bounds).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words. Cache misses are encoded, and cached if there is room."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        all_words = pa.concat_arrays([self._words, new_words])
        all_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        n_cached = np.searchsorted(text_bytes(all_words)[1], _REMEMBERED_BYTES) - 1
        self._words, self._word_ids = all_words[:n_cached], all_ids[:n_cached]
        return all_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word.

        Words are concatenated wherever the tokenizer is guaranteed to split them again. The word
        boundaries are then recovered from the tokens' byte lengths.
        """
        data, bounds = text_bytes(words)
        needs_split = ~_find_safe_boundaries(data)[bounds]
        id_batches = [np.empty(0, np.uint32)]
        for start, end in split_by_size(np.diff(bounds), _BYTES_PER_CALL):
            needs_split[[start, end]] = True
            split_offsets = bounds[start : end + 1][needs_split[start : end + 1]]
            id_batches.append(
                self._ids(strings_from_bytes(data, split_offsets).to_pylist())
            )
        ids = np.concatenate(id_batches)
        token_bounds = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return pa.LargeListArray.from_arrays(np.searchsorted(token_bounds, bounds), ids)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> BatchEncoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return BatchEncoder(definition)


def _splits_at_delimiters(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(
            _IS_DELIMITER[byte]
            for token in added_tokens
            for byte in token.content.encode()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking where the tokenizer is guaranteed to split.

    It splits at punctuation after an ASCII letter or digit, and at whitespace after a known
    non-whitespace character: printable ASCII, or U+00C0 to U+07FF (UTF-8 lead byte C3 to DF).
    """
    delimiter_offsets = np.flatnonzero(_IS_DELIMITER[data[2:]]) + 2
    prev_byte = data[delimiter_offsets - 1]
    lead_byte = data[delimiter_offsets - 2]
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_offsets] = np.where(
        data[delimiter_offsets] <= ord(" "), is_visible, _IS_ALPHANUMERIC[prev_byte]
    )
    return is_boundary
