"""Parity sketches of shingle sets, and exact similarity checks within a tile of bounded size.

A sketch is an array of 64-bit blocks. Each shingle hashes to one block and is XORed into it: one
flipped bit in the low half, and a 32-bit checksum in the high half. Shingles that two sets share
cancel out, so for sketches of equal length:

- the Hamming distance of the low halves is at most the size of the symmetric difference;
- at most that many blocks differ, so longer sketches must share a block (pigeonhole principle).

Sets with sizes in (2^(band - 1), 2^band] form a size band and share a sketch length. Each pair is
matched in the band of its smaller set, so a set is also sketched for every lower band that could
contain a similar set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit

from airtally.llm.batches import slice_batches, build_list_array, lengths_to_offsets
from airtally.llm.words import Words

SKETCH_SCHEMA = "band int, n_shingles long, sketch array<long>"

# Extra blocks beyond the required minimum let the join skip each sketch's most frequent keys.
_BLOCK_HEADROOM_FACTOR = 1.25
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class JaccardSimilarity:
    """Shingle size and minimum Jaccard similarity, in percent, for two texts to be similar."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage lies between 1 and 100"
            )

    def sketch_blocks(self, band: int) -> int:
        """Return the number of blocks per sketch in a band."""
        largest_difference = 2**band * (100 - self.percent) // self.percent
        return math.ceil(_BLOCK_HEADROOM_FACTOR * (largest_difference + 1))

    def max_difference(self, n_shingles: Column, band: Column) -> Column:
        """Return the maximum symmetric difference between a set and a similar one in a band."""
        smaller_size = least(n_shingles, F.pow(lit(2), band).cast("long"))
        return floor(smaller_size * (100 - self.percent) / self.percent)

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray:
        """Check whether two sets with this symmetric difference and total size meet the threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text with at least one word."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def add_sketches(
    similarity: JaccardSimilarity,
    passthrough_columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the passthrough and `SKETCH_SCHEMA` columns per `text` and band, skipping blank texts."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = Words.split(batch["text"], lower=True)
        (hashes,) = words.window_hashes(similarity.shingle_words)
        rows, bands, sizes, sketches = [], [], [], []
        for row in np.flatnonzero(np.diff(words.offsets)):
            start, stop = words.offsets[row : row + 2]
            sorted_hashes = np.sort(
                hashes[start : max(start + 1, stop - similarity.shingle_words + 1)]
            )
            shingles = sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
            min_match_size = math.ceil(len(shingles) * similarity.percent / 100)
            for band in range(
                _size_band(min_match_size), _size_band(len(shingles)) + 1
            ):
                rows.append(row)
                bands.append(band)
                sizes.append(len(shingles))
                sketches.append(_build_sketch(shingles, similarity.sketch_blocks(band)))
        if rows:
            blocks = build_list_array(
                lengths_to_offsets([*map(len, sketches)]), np.concatenate(sketches)
            )
            output = batch.select(passthrough_columns).take(rows)
            output = output.append_column("band", pa.array(bands, pa.int32()))
            yield output.append_column("n_shingles", pa.array(sizes)).append_column(
                "sketch", blocks
            )


def find_tile_links(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Return verified links (`src` and `dst` components) connecting all similar texts in a tile.

    All sketches in a tile belong to one band. Texts already in the same `component` are not
    compared, so a cluster of near-duplicates costs one exact comparison and one link per text.
    """
    comparator = _TileComparator(similarity, tile)
    components = tile["component"].to_numpy()
    labels, links = components.copy(), []
    for row in range(1, len(tile)):
        for candidate in comparator.near(
            row, np.flatnonzero(labels[:row] != labels[row])
        ):
            if labels[candidate] != labels[row] and comparator.similar(row, candidate):
                labels[labels == labels[row]] = labels[candidate]
                links.append((row, candidate))
    endpoints = components[np.array(links, np.int64).reshape(-1, 2)]
    return pa.table({"src": endpoints[:, 0], "dst": endpoints[:, 1]})


def count_tile_neighbors(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """For each `text_id`, sum the `copies` of similar texts on the tile's other side as `partners`.

    `is_host` distinguishes the two sides. Each pair is counted once: only in the band of its
    smaller set, and in only one direction if its texts appear on both sides.
    """
    comparator = _TileComparator(similarity, tile)
    ids, copy_counts, is_host = (
        tile[name].to_numpy() for name in ("text_id", "copies", "is_host")
    )
    in_own_band = tile["n_shingles"].to_numpy() <= 2 ** tile["band"][0].as_py()
    absent_from_host = ~np.isin(ids, ids[is_host])

    neighbor_counts = np.zeros(len(tile), np.int64)
    for row in np.flatnonzero(~is_host).tolist():
        candidate_mask = (
            is_host
            & (in_own_band | in_own_band[row])
            & (absent_from_host[row] | (ids > ids[row]))
        )
        for candidate in comparator.near(row, np.flatnonzero(candidate_mask)):
            if comparator.similar(row, candidate):
                neighbor_counts[row] += copy_counts[candidate]
                neighbor_counts[candidate] += copy_counts[row]
    return pa.table({"text_id": ids, "partners": neighbor_counts}).filter(
        neighbor_counts > 0
    )


class _TileComparator:
    """Compares the rows of a tile, first by their sketches and then by their shingles."""

    def __init__(self, similarity: JaccardSimilarity, tile: pa.Table):
        blocks = tile["sketch"].combine_chunks().flatten().to_numpy()
        texts = tile["text"]
        self._similarity = similarity
        self._parities = blocks.astype(np.uint32).reshape(len(tile), -1)
        self._sizes = tile["n_shingles"].to_numpy()
        self._set = cache(
            lambda row: similarity.shingles(texts[row].as_buffer().to_pybytes())
        )

    def near(self, row: int, candidates: np.ndarray) -> list[int]:
        """Return the candidate rows that pass the Hamming distance filter, nearest first."""
        differing_bits = self._parities[candidates] ^ self._parities[row]
        distances = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
        within_threshold = self._similarity.allows(
            distances, self._sizes[candidates] + self._sizes[row]
        )
        return candidates[within_threshold][
            np.argsort(distances[within_threshold])
        ].tolist()

    def similar(self, row: int, candidate: int) -> bool:
        """Check whether the exact Jaccard similarity of two rows meets the threshold."""
        row_shingles = self._set(row)
        candidate_shingles = self._set(candidate)
        total_size = len(row_shingles) + len(candidate_shingles)
        return self._similarity.allows(
            total_size - 2 * len(row_shingles & candidate_shingles), total_size
        )


def _size_band(size: int) -> int:
    return (size - 1).bit_length()


def _build_sketch(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    blocks = np.zeros(n_blocks, np.uint64)
    xor_masks = (shingles << 32) | (np.uint64(1) << ((shingles >> 32) & 31))
    np.bitwise_xor.at(blocks, ((shingles >> 37) % n_blocks).view(np.int64), xor_masks)
    return blocks.view(np.int64)
