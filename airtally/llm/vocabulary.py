"""Byte-level BPE vocabularies, read from rank files."""

import base64
import os
from dataclasses import dataclass

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex used by public byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is serialized into query plans and tasks, so its size is capped.
MAX_VOCABULARY_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """BPE pieces ordered by rank. A piece's rank is its token ID; lower ranks merge first."""

    pieces: tuple[bytes, ...]

    def __post_init__(self):
        if len({piece for piece in self.pieces if len(piece) == 1}) < 256:
            raise ValueError("A byte-level vocabulary needs a piece for every byte")
        if sum(map(len, self.pieces)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"The vocabulary has more than {MAX_VOCABULARY_BYTES} bytes"
            )

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from piece to rank."""
        return {piece: rank for rank, piece in enumerate(self.pieces)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a file of `base64-piece rank` lines, by default `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`.

    The file only needs to exist on the driver.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    pieces_by_rank = {int(rank): base64.b64decode(piece) for piece, rank in entries}
    if pieces_by_rank.keys() != set(range(len(entries))):
        raise ValueError(f"The ranks in {path} do not run from 0 without gaps")
    return Vocabulary(tuple(pieces_by_rank[rank] for rank in range(len(entries))))
