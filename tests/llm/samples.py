"""Made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ko", "mi", "tu", "re", "sol"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
