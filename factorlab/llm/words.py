"""Hash the words of many texts at once, inside a task.

Words are runs of bytes other than ASCII white space; A-Z count as a-z. A word's hash is the sum of
its bytes times fixed pseudo-random weights, mixed afterwards, so whole batches need no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SAME = bytes(range(256))
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weights(places: np.ndarray) -> np.ndarray:
    return mix((places.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


FIRST_WEIGHTS = weights(np.arange(4096))


def word_hashes(
    texts: list[bytes | None], at_once: int = 1 << 20, letters: bytes = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts).

    Null and blank texts have no words. About ``at_once`` bytes are expanded at a time. ``letters`` says
    which byte each byte counts as; ``SAME`` tells capitals apart.
    """
    ends = np.cumsum([len(text or b"") + 1 for text in texts], dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // at_once)) + 1).tolist()
    found = [hashed_together(texts[a:b], letters) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
    before = np.cumsum([0, *(len(words) for words, _ in found)])
    starts = [places[1:] + n for (_, places), n in zip(found, before)]
    return np.concatenate([words for words, _ in found]), np.concatenate([[0], *starts])


def hashed_together(texts: list[bytes | None], letters: bytes) -> tuple[np.ndarray, np.ndarray]:
    parts = [text or b"" for text in texts]
    ends = np.cumsum([len(part) + 1 for part in parts], dtype=np.int64)
    data = np.frombuffer(b" ".join([*parts, b""]).translate(letters), dtype=np.uint8)
    inside = ~WHITE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(parts) + 1, dtype=np.int64)
    letters = np.flatnonzero(inside)
    word = np.cumsum((~before)[letters]) - 1
    place = letters - starts[word]
    weight = FIRST_WEIGHTS[np.minimum(place, 4095)]
    far = place > 4095
    if far.any():
        weight[far] = weights(place[far])
    sums = np.add.reduceat((data[letters].astype(np.uint64) + np.uint64(1)) * weight, np.flatnonzero(~before[letters]))
    return mix(sums), np.concatenate([[0], np.searchsorted(starts, ends)])


def pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece hold about ``most_bytes``; a longer text is a
    piece of its own."""
    for batch in batches:
        sizes = np.array([len(x) if x else 0 for x in batch.column(text).to_pylist()], dtype=np.int64)
        begin, total = 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > most_bytes:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if begin < len(sizes):
            yield batch.slice(begin)
