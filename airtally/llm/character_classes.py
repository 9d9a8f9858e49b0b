"""Letter, digit and whitespace character classes that exactly match tiktoken's.

Each regex engine bundles its own Unicode version. A character that is a letter in one engine but
unassigned in another would change how a text is split, and therefore its token ids.
"""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

_NAMED_CLASS_PATTERN = r"\\s|\\p\{[LN]\}"


def expand_character_classes(pattern: str) -> str:
    r"""Expand `\p{L}`, `\p{N}`, `\s` and `\S` into explicit, engine-independent character ranges."""

    def expand_match(match: re.Match) -> str:
        char_class = match[0] if match[0].startswith("[") else f"[{match[0]}]"
        return re.sub(
            _NAMED_CLASS_PATTERN, lambda m: _get_class_ranges(m[0]), char_class
        )

    return re.sub(
        rf"\[.*?\]|{_NAMED_CLASS_PATTERN}",
        expand_match,
        pattern.replace(r"\S", r"[^\s]"),
    )


@cache
def _get_class_ranges(named_class: str) -> str:
    """Derive a class's ranges by round-tripping all characters through an encoding matching only it."""
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "one", pat_str=named_class, mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    matched_chars = encoding.decode(encoding.encode_ordinary(all_chars))
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
