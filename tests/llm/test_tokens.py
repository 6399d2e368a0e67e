"""Token counts against the tokenizer itself; shards read back to the texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sample_texts import passage

from factorlab.llm.shards import SPLIT_PATTERN, permuted, read_ranks, read_rows, token_ids, write_shards
from factorlab.llm.tokencount import PieceCounter, read_pieces, token_count

FOLDER = os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_tokenizer(spark, table, odd_rows):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    more = ["  two  spaces ", "tab\tand\r\nlines\n\n", "aaaaaaaaaaaaab", "don't! 12,345.67", "naïve café", "\u0000x", "▁"]
    rows = [*odd_rows, *[(200 + i, text, "a") for i, text in enumerate(more)]]
    model = SentencePieceProcessor(model_file=file)
    got = table(rows).select("text", token_count(spark, F.col("text"), read_pieces(file)).alias("n")).collect()
    assert [(r.text or "")[:50] for r in got if r.n != len(model.encode(r.text or ""))] == []


def test_pieces_follow_each_other_as_merging_says():
    """Undoing merges at the seam gives the same answer as merging the text of both pieces."""
    pieces = read_pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    counter, pick = PieceCounter(pieces), random.Random(3)
    names = sorted(pieces)
    some = [(pick.choice(names), pick.choice(names)) for _ in range(20_000)] + [(a, a) for a in names[::7]]
    split = [(word[:k], word[k:]) for word in names[::11] for k in range(1, len(word)) if word[:k] in pieces and word[k:] in pieces]
    assert [p for p in some + split if counter.may_follow(*p) != (counter.merged("".join(p))[0] == list(p))] == []


def test_counts_of_an_empty_table_and_of_repeated_rows(spark, table):
    pieces = read_pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    count = lambda rows: [r.n for r in table(rows).select(token_count(spark, F.col("text"), pieces).alias("n")).collect()]
    assert count([]) == []
    assert len(set(count([(1, "one two three", "a")] * 3))) == 1


@pytest.mark.parametrize("n", [0, 1, 2, 3, 17, 1000, 4097])
def test_permutation_hits_every_place_once(n):
    places = permuted(np.arange(n), n, key=5)
    assert sorted(places.tolist()) == list(range(n))
    assert n < 17 or (places != permuted(np.arange(n), n, key=6)).any()


def test_shards_read_back(spark, table, odd_rows, tmp_path):
    import tiktoken

    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = odd_rows + [(300 + i, passage(i, 40), "a") for i in range(50)]
    stored = str(tmp_path / "docs")
    table(rows).write.parquet(stored)
    path = str(tmp_path / "shards")
    index = write_shards(spark.read.parquet(stored), ranks, path, row_tokens=64, shard_bytes=100_000).collect()
    assert sorted(r.slot for r in index) == list(range(len(rows))) and len({r.shard for r in index}) > 1
    texts = []
    for r in index:
        found = read_rows(path, r.file, r.row, r.n_tokens // 64 + 2, row_tokens=64).ravel()
        ids = found[r.first_token - r.row * 64 :][: r.n_tokens].tolist()
        assert ids[-1] == len(ranks)
        texts.append((r.doc_id, coder.decode(ids[:-1])))
    assert sorted(map(str, texts)) == sorted(str((d, t or "")) for d, t, _ in rows)
    assert all(os.path.getsize(f"{path}/{r.file}") % 128 == 0 for r in index)


@pytest.mark.parametrize("white", [" ", "\n", " \n\t\u2003", "\r\n"])
def test_long_white_space_gets_the_same_ids(white):
    import tiktoken

    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" + white * 2000 + "b", white * 2000, "a " + white * 2000 + "!" + white * 3000, white * 999 + "\x1c" + white * 2000 + "1"):
        assert token_ids(coder, text) == coder.encode_ordinary(text)


def test_millions_of_spaces_read_back(spark, table, tmp_path):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    texts = {1: "a" + " " * 3_000_000 + "b", 2: "\n" * 3_000_000}
    table([(n, text, "a") for n, text in texts.items()]).write.parquet(str(tmp_path / "docs"))
    pieces = {rank: piece for piece, rank in ranks.items()}
    for r in write_shards(spark.read.parquet(str(tmp_path / "docs")), ranks, str(tmp_path / "shards")).collect():
        ids = read_rows(str(tmp_path / "shards"), r.file, 0, -(-(r.first_token + r.n_tokens) // 2048)).ravel()[r.first_token :]
        assert b"".join(pieces[i] for i in ids[: r.n_tokens - 1].tolist()).decode() == texts[r.doc_id]


def test_no_documents(spark, table, tmp_path):
    assert write_shards(table([]), {b"a": 0}, str(tmp_path / "none")).count() == 0
