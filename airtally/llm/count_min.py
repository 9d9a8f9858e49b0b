"""A distributed count-min sketch that only distinguishes unique items from repeated ones.

The sketch has `depth` rows of `width` counters that saturate at two. It grows with the data and is
too large for one machine, so it is sharded into slices rather than collected or broadcast:

1. Each partition builds a sparse local sketch and shuffles its entries by slice.
2. One task per slice merges the partial sketches and returns a bitmap to each partition, with one
   bit per counter the partition updated, set if the merged count is greater than one.
3. The partition flags an item as repeated if the bits for all of its counters are set.

Counters can only overestimate, so there are no false negatives. A hot item adds just one entry per
partition, and each slice holds a fixed number of counters regardless of data skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airtally.llm.batches import build_binary_array

HASH_PARTITION_SCHEMA = "slice int, partition int, high binary, low binary"
REPEAT_FLAGS_SCHEMA = "partition int, slice int, n_counters long, above_one binary"


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a sketch. Items are passed as two rows of independent 64-bit hashes."""

    width: int
    depth: int
    slice_bits: int

    def __post_init__(self):
        if min(self.width, self.depth) < 1 or not 0 <= self.slice_bits <= 31:
            raise ValueError("A sketch needs a counter, and a slice holds at most 2^31")

    def partition_parts(self, partition_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a partition's partial sketch, split by slice, with schema `HASH_PARTITION_SCHEMA`.

        Each entry packs a counter's index within its slice with a bit marking a count above one.
        Entries are sorted, so the high 16 bits compress well when stored apart from the low bits.
        """
        counters, counts = np.unique(self._counters(hashes), return_counts=True)
        entries = ((counters % 2**self.slice_bits) << 1 | (counts > 1)).astype(
            np.uint32
        )
        slices = counters >> self.slice_bits
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        offsets = 2 * np.append(starts, len(entries))
        return pa.table(
            {
                "slice": slices[starts].astype(np.int32),
                "partition": np.full(len(starts), partition_id, np.int32),
                "high": build_binary_array(offsets, (entries >> 16).astype(np.uint16)),
                "low": build_binary_array(offsets, entries.astype(np.uint16)),
            }
        )

    def merge_slice(self, partials: pa.Table) -> pa.Table:
        """Merge one slice's partial sketches and return a `REPEAT_FLAGS_SCHEMA` row for each."""
        counts = np.zeros(2**self.slice_bits, np.uint8)
        indices_by_partition = []
        for halves in zip(partials["high"], partials["low"]):
            high, low = (np.frombuffer(half.as_buffer(), np.uint16) for half in halves)
            entries = high.astype(np.uint32) << 16 | low
            indices = entries >> 1
            counts[indices] = np.minimum(counts[indices] + 1 + (entries & 1), 2)
            indices_by_partition.append(indices)
        return pa.table(
            {
                "partition": partials["partition"],
                "slice": partials["slice"],
                "n_counters": [len(indices) for indices in indices_by_partition],
                "above_one": [
                    np.packbits(counts[indices] > 1).tobytes()
                    for indices in indices_by_partition
                ],
            }
        )

    def estimated_repeats(
        self, hashes: np.ndarray, repeat_flags: pa.Table
    ) -> np.ndarray:
        """Return a mask of the partition's items, given in any order, whose counters all exceed one."""
        flags = [
            np.unpackbits(
                np.frombuffer(row["above_one"], np.uint8), count=row["n_counters"]
            )
            for row in repeat_flags.sort_by("slice").to_pylist()
        ]
        _, flag_indices = np.unique(self._counters(hashes), return_inverse=True)
        return np.concatenate([np.empty(0, np.uint8), *flags])[flag_indices].all(axis=0)

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return ((hashes[0] + rows * hashes[1]) % self.width + rows * self.width).view(
            np.int64
        )
