import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("n", "rs", "st", "lda", "mpo", "é", "ß", "ing")]


@pytest.fixture()
def prose():
    """Made-up sentences from a seeded generator."""
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
