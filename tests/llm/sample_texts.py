"""Made-up texts for the tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "so", "ta") for b in ("ba", "do", "ki", "lu", "me", "so", "ta")]


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))
