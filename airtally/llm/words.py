"""Vectorized word splitting and sliding-window hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from airtally.llm.batches import build_binary_array, get_string_buffers

ASCII_WHITESPACE_BYTES = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text i spans `offsets[i]` to `offsets[i + 1]`.

    For each word, `owners` holds the index of its text and `starts` its byte offset in that text.
    """

    values: pa.BinaryArray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @staticmethod
    def split(
        texts: pa.Array, separators: bytes = ASCII_WHITESPACE_BYTES, lower: bool = False
    ) -> "Words":
        """Split texts on ASCII separators, lowercasing A-Z if `lower` is set."""
        data, text_offsets = get_string_buffers(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[text_offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]

        word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
        values = build_binary_array(
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
            word_bytes,
        )
        starts = np.flatnonzero(is_word_start)
        offsets = starts.searchsorted(text_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return Words(values, offsets, text_indices, starts - text_offsets[text_indices])

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.owners)) - self.offsets[self.owners]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.owners] - np.arange(len(self.owners))

    def window_hashes(self, window_size: int, lanes: int = 1) -> np.ndarray:
        """Return, per lane, a 64-bit hash of the `window_size` words starting at each word.

        Each lane is an independent hash function. A window is truncated at the end of its text,
        and then hashes to the same value as those words would with a smaller window size.
        """
        hashes = np.empty((lanes, len(self.owners)), np.uint64)
        if not hashes.size:
            return hashes
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(False)
        word_indices = encoded.indices.to_numpy()
        padded_indices = np.arange(len(word_indices)) + (window_size - 1) * self.owners
        padded = np.zeros(padded_indices[-1] + window_size, np.uint64)
        for lane in range(lanes):
            word_hashes = np.array(
                [xxhash.xxh3_64_intdigest(word, lane) for word in distinct_words],
                np.uint64,
            )
            padded[padded_indices] = word_hashes[word_indices]
            multipliers = (
                _mix_bits(np.arange(1, window_size + 1, dtype=np.uint64) + (lane << 32))
                | 1
            )
            hashes[lane] = _mix_bits(np.correlate(padded, multipliers)[padded_indices])
        return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value in place."""
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
