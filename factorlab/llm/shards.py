"""Write documents as token ids in training order.

A keyed Feistel network permutes the numbers ``0 .. n - 1`` of the documents; numbers that it throws
beyond the end walk on through the permutation until they fall inside. Each document so has its own
place in the training order, computed without sorting or shuffling keys. Equal ranges of places make
the shards. A shard is one binary file of little-endian token ids: its documents in order, each with
an end token, cut into rows of fixed length. Row ``r`` starts at byte ``r * row_bytes``, so a reader
can stop anywhere and go on from a row number.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.words import mix, pieces
from factorlab.workspace import new_work_dir, written

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4
# White space as the pattern counts it. Runs of this length are cut out before the pattern is applied.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Pieces and ids of a byte-level vocabulary: one base64 piece and its id per line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def token_ids(coder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids that ``coder`` gives ``text``, also where it holds more white space than the pattern can match.

    The pattern makes one piece of a run of white space, without its last character if a word follows.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += coder.encode_ordinary(text[done : run.start()]) + coder._encode_single_piece(text[run.start() : end])
        done = end
    return ids + coder.encode_ordinary(text[done:])


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each number below ``n`` under the permutation that ``key`` selects."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & low)
        out[walking] = left << half | right
        walking = out >= n
    return out.astype(np.int64)


def write_shards(
    docs: DataFrame,
    ranks: dict[bytes, int],
    path: str,
    row_tokens: int = 2048,
    shard_bytes: int = 32 << 20,
    key: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the shards below ``path`` and return their index, one row per document:
    ``doc_id, slot, shard, first_token, n_tokens, row, file``.

    ``first_token`` counts from the start of the shard, ``row`` is the row it lies in; ``n_tokens``
    includes the end token, whose id follows the vocabulary's last. A shard holds about
    ``shard_bytes`` of text; its last row is filled up with end tokens. A null text is empty and has
    the end token only. Rows that repeat are written as often as they occur. An empty table writes no
    file. ``docs`` must give the same rows when it is read twice, as a stored table does; if it
    doesn't, the job fails.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("place"), F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    parts = (
        texts.groupBy(F.shiftright("place", 33).alias("part"))
        .agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"))
        .orderBy("part").toPandas()
    )
    n = int(parts["n"].sum())
    n_shards = max(1, -(-int(parts["size"].sum()) // shard_bytes))
    per_shard = max(1, -(-n // n_shards))
    known, before = parts["part"].to_numpy(np.int64), (parts["n"].cumsum() - parts["n"]).to_numpy(np.int64)

    @F.pandas_udf("bigint")
    def slot(places: pd.Series) -> pd.Series:
        place = places.to_numpy(np.int64)
        numbers = before[np.searchsorted(known, place >> 33)] + (place & (1 << 33) - 1)
        return pd.Series(permuted(numbers, n, key))

    end = max(ranks.values()) + 1
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        store, folder = fs.FileSystem.from_uri(path)
        out, file, total = None, "", 0
        for batch in pieces(batches, "text"):
            if out is None:
                file = f"{folder}/shard-{batch.column('shard')[0].as_py():08d}.bin"
                attempt = f"{file}.{TaskContext.get().taskAttemptId()}"
                store.create_dir(folder, recursive=True)
                out = store.open_output_stream(attempt)
            ids = [token_ids(encoding, text) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(x) + 1 for x in ids])
            first = total + sizes.cumsum() - sizes
            for x in ids:
                out.write(np.array([*x, end], dtype=kind).tobytes())
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("slot"), batch.column("shard"),
                    pa.array(first), pa.array(sizes), pa.array(first // row_tokens),
                    pa.array([os.path.basename(file)] * len(sizes)),
                ],
                names=["doc_id", "slot", "shard", "first_token", "n_tokens", "row", "file"],
            )
        if out is not None:
            out.write(np.full(-total % row_tokens, end, dtype=kind).tobytes())
            out.close()
            store.move(attempt, file)  # a repeated task replaces the file with the same content

    id_type = texts.schema["doc_id"].dataType.simpleString()
    placed = texts.select("doc_id", slot("place").alias("slot"), "text").withColumn(
        "shard", F.floor(F.col("slot") / per_shard).cast("int")
    )
    index = written(
        placed.repartitionById(n_shards, "shard").sortWithinPartitions("slot").mapInArrow(
            write,
            f"doc_id {id_type}, slot bigint, shard int, first_token bigint, n_tokens bigint, row bigint, file string",
        ),
        "shard-index",
    )
    full = F.least(F.lit(per_shard), F.lit(n) - F.col("shard") * per_shard)
    counts = index.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"))
    if not counts.filter((F.col("n") != full) | (F.col("slots") != full)).isEmpty():
        raise RuntimeError("the documents changed while their shards were written")
    return index


def read_rows(path: str, file: str, row: int, n_rows: int, row_tokens: int = 2048, token_bytes: int = 2) -> np.ndarray:
    """``n_rows`` rows of a shard from ``row`` on, as one array of shape (rows, tokens)."""
    store, folder = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{folder}/{file}") as data:
        data.seek(row * row_tokens * token_bytes)
        found = data.read(n_rows * row_tokens * token_bytes)
    return np.frombuffer(found, dtype=f"<u{token_bytes}").reshape(-1, row_tokens)


def document_shards(spark: SparkSession, folder: str, rank_file: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents as token shards in training order; returns where each one lies."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return write_shards(docs, ranks, path or new_work_dir(spark, "token-shards"))
