"""Lower-cased texts as arrays of code points, laid end to end for numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Blanks after each text, so that no short stretch of letters reaches into the next text.
PADDING = 4


@dataclass
class Letters:
    """``codes[starts[i]:ends[i]]`` is text i; at least ``PADDING`` blanks follow it."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def letters(texts: list[str | None]) -> Letters:
    """A null text counts as empty. Half surrogates, which no valid text holds, are kept as they are."""
    lowered = [(t or "").lower() for t in texts]
    blanks = " " * PADDING
    codes = np.frombuffer((blanks.join(lowered) + blanks).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + PADDING for t in lowered], dtype=np.int64) - PADDING
    return Letters(codes, ends - np.array([len(t) for t in lowered], dtype=np.int64), ends)


_PUNCTUATION = np.array([32 < c < 128 and not chr(c).isalnum() for c in range(256)])


def without_punctuation(part: Letters) -> Letters:
    """The same texts without ASCII punctuation, so that marks put into a word do not change it."""
    keep = ~_PUNCTUATION[np.minimum(part.codes, 255)]
    before = np.concatenate([[0], np.cumsum(keep)])
    return Letters(part.codes[keep], before[part.starts], before[part.ends])
