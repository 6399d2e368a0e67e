"""Count the tokens of texts without producing them.

An Aho-Corasick automaton lists all vocabulary pieces that end at each character. Dynamic programming
walks the text once and keeps, per position, the last piece of the best segmentation up to there and
its number of pieces. The vocabularies at hand merge pairs by rank instead of adding up scores, so the
tokenizer's own rule decides between the pieces: a piece may follow another exactly when merging the
text of both, best rank first and leftmost on ties, gives these two pieces back. Exactly one piece per
position passes, and the count equals the tokenizer's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
MOST_KEPT = 400_000  # words and pairs that a task remembers
LONGEST_KEPT = 64  # characters of a word that is remembered
ALWAYS, NEVER = float("inf"), float("-inf")


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and merge scores of a SentencePiece model that merges pairs, with byte fallback.

    Such a model must leave texts as they are, but for a space that it puts in front.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


class Made(dict):
    """How pieces are made, worked out when first asked for. Holds no more than the vocabulary and the
    characters of the texts."""

    def __init__(self, work_out: Callable[[str], tuple[float, str, str] | None]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, piece: str) -> tuple[float, str, str] | None:
        self[piece] = self.work_out(piece)
        return self[piece]


class PieceCounter(dict):
    """Number of tokens by word; counts a word when it is first asked for."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.matches = ahocorasick.Automaton()
        for piece in pieces:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.made = Made(self.made_from)
        self.follows = lru_cache(MOST_KEPT)(self.may_follow)
        breaks = "" if any("\n" in piece for piece in pieces) else "\n"
        # No piece has a space after another character, so each word with the spaces before it stands alone.
        self.words = re.compile(rf"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|{breaks or '(?!)'}")

    def merged(self, text: str) -> tuple[list[str], list[tuple[str, str]]]:
        """The pieces that ``text`` merges into, and the pairs joined on the way."""
        parts, joined = list(text), []
        while True:
            pairs = [self.pieces.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(pairs, default=NEVER)
            if best == NEVER:
                return parts, joined
            at = pairs.index(best)
            joined.append((parts[at], parts[at + 1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def made_from(self, piece: str) -> tuple[float, str, str] | None:
        """When a piece is made and of which two; ``None`` if its text doesn't merge into it in falling order
        of scores. A character is there from the start."""
        if len(piece) == 1:
            return ALWAYS, "", ""
        parts, joined = self.merged(piece)
        scores = [self.pieces[a + b] for a, b in joined]
        return (scores[-1], *joined[-1]) if len(parts) == 1 and scores == sorted(scores, reverse=True) else None

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the text of both gives these two pieces back.

        Their last merges are undone one by one, the later one first. Had the pieces that then stood side
        by side been a better pair than the one that was merged, they would have been joined instead.
        """
        right = self.made[piece]
        if not before:
            return right is not None or self.merged(piece)[0] == [piece]
        left = self.made[before]
        if left is None or right is None:
            return self.merged(before + piece)[0] == [before, piece]
        bound, leftmost = NEVER, False
        while True:
            across = self.pieces.get(before + piece, NEVER)
            if across > bound or (leftmost and across == bound):
                return False
            if left[0] == right[0] == ALWAYS:
                return True
            leftmost = right[0] <= left[0]
            if leftmost:
                bound, piece = right[0], right[1]
                right = self.made[piece]
            else:
                bound, before = left[0], left[2]
                left = self.made[before]

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_KEPT:
            self.clear()
        size, follows = len(word), self.follows
        last, count = [""] * (size + 1), [0] * (size + 1)
        done = 0
        # Pieces come by where they end, the longest first. The first that may follow decides the place.
        for end, length in self.matches.iter(word):
            if end < done:
                continue
            if end > done:
                self.spell_out(word, last, count, done, end)
                done = end
            begin = end + 1 - length
            piece = word[begin : end + 1]
            if follows(last[begin], piece):
                done += 1
                last[done] = piece
                count[done] = count[begin] + 1
        self.spell_out(word, last, count, done, size)
        if len(word) <= LONGEST_KEPT:
            self[word] = count[-1]
        return count[-1]

    def spell_out(self, word: str, last: list[str], count: list[int], begin: int, end: int) -> None:
        """Characters outside the vocabulary cost a token for each of their bytes."""
        for k in range(begin, end):
            last[k + 1] = word[k]
            count[k + 1] = count[k] + len(word[k].encode("utf-8", "replace"))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))


COUNTERS: dict[int, PieceCounter] = {}  # of this worker process, by broadcast


def token_count(spark: SparkSession, text: Column, pieces: dict[str, float]) -> Column:
    """Number of tokens of a text. Null and empty texts have none."""
    shared = spark.sparkContext.broadcast(pieces)
    key = id(shared)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in COUNTERS:
            COUNTERS.clear()
            COUNTERS[key] = PieceCounter(shared.value)
        for texts in batches:
            yield pd.Series([COUNTERS[key].count(text) for text in texts], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of each document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_count(spark, F.col("text"), read_pieces(model_file)).alias("n_tokens"))
