"""Small tables for the text operators. All texts, labels and pages are made up for the tests."""

from __future__ import annotations

import random

import pytest
from samples import DOCS, sentence


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(5)
    base, passage = sentence(rng, 200).split(), sentence(rng, 60)
    found: dict[int | None, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one two", 5: "one two", 6: "é" * 300}
    for k in range(10, 22):  # near copies that each change some words
        words = list(base)
        for _ in range(k % 5 * 2):
            words[rng.randrange(200)] = "changed"
        found[k] = " ".join(words)
    for k in range(30, 40):  # a shared passage in texts of their own
        found[k] = f"{sentence(rng, rng.randint(5, 90))}\n{passage} {sentence(rng, 40)}"
    found[50] = "again and again " * 400
    found[51] = sentence(rng, 30_000)
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, v, "en", "s", 1, 7, "x") for k, v in texts.items()], DOCS).repartition(3)
