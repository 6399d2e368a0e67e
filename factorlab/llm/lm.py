"""Score texts with a smoothed n-gram model, read as a weighted automaton with backoff.

The states are the word sequences seen in the training texts; an arc adds a word. Where a state has
no arc for the next word, its failure arc leads to the state without its first word, at the price of
the probability mass left there. At the root every word has its own probability. A text is read once
from left to right; the log-probabilities of the arcs taken add up to its score.

The model holds every sequence, so it grows with the corpus and no task may hold all of it. Documents
are packed into blocks; each block asks for the sequences it has and receives only their counts. The
questions are dealt by ranges of the sequences' hashes. A block puts its questions of a range into one
row, sorted, and gets the counts back in the same order, so no sequence is sent twice. Sequences of
common words are written with short numbers for these words, all others as 64-bit hashes; this only
makes the questions smaller, the counts are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.quality import held_out
from factorlab.llm.words import mix, pieces, word_hashes
from factorlab.workspace import written

END = np.uint64(0)  # the token after a text's last word
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the place of each text's end token."""
    words, starts = word_hashes(texts)
    return np.insert(words, starts[1:], END), starts[1:] + np.arange(len(texts))


def sequences(
    stream: np.ndarray, ends: np.ndarray, order: int, common: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The sequences of 1 to ``order`` words that lie in one text: length, bits of a key, the places
    where they end, and their keys. Each length comes twice, first those of ``common`` words only.

    ``common`` is sorted; its words' indices for all words of a sequence together fit into 64 bits.
    """
    place = np.arange(len(stream)) - np.repeat(np.concatenate([[0], ends[:-1] + 1]), np.diff(ends, prepend=-1))
    index = np.minimum(np.searchsorted(common, stream), max(len(common) - 1, 0))
    plain = common[index] == stream if len(common) else np.zeros(len(stream), dtype=bool)
    width = max(1, (len(common) - 1).bit_length())
    index = index.astype(np.uint64)
    hashes, numbers, all_plain = stream, index, plain
    for n in range(1, order + 1):
        if n > 1:
            hashes = np.concatenate([hashes[:1], mix(hashes[:-1] * SPREAD + stream[1:])])
            numbers = np.concatenate([numbers[:1], (numbers[:-1] << np.uint64(width)) | index[1:]])
            all_plain = np.concatenate([all_plain[:1], all_plain[:-1] & plain[1:]])
        inside = place >= n - 1
        at = np.flatnonzero(inside & all_plain)
        # An odd factor deals the numbers evenly over their range and keeps them distinct.
        yield n, n * width, at, (numbers[at] * SPREAD) & np.uint64((1 << n * width) - 1)
        at = np.flatnonzero(inside & ~all_plain)
        yield n, 64, at, hashes[at]


def to_bytes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones and so on, without the
    high bytes that are zero in all of them."""
    used = max(1, (int(numbers.view(np.uint64).max()).bit_length() + 7) // 8)
    return bytes([used]) + numbers.view(np.uint8).reshape(-1, 8)[:, :used].T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    numbers[:, : data[0]] = planes.T
    return numbers.view(kind).ravel()


def pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per block of documents, compressed."""
    for batch in pieces(batches, "text", block_bytes):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["docs"])


def unpack(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all()


def frequent(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Each block's most frequent words."""
    for batch in batches:
        for docs in batch.column("docs"):
            words, n = np.unique(tokens(unpack(docs).column("text").to_pylist())[0], return_counts=True)
            top = np.argsort(-n, kind="stable")[:most]
            yield pa.RecordBatch.from_arrays([pa.array(words[top].view(np.int64)), pa.array(n[top])], names=["word", "n"])


def common_words(blocks: DataFrame, n_blocks: int, most: int) -> np.ndarray:
    """Up to ``most`` words that are frequent in about 32 of the blocks, sorted."""
    some = blocks.filter(F.pmod(F.xxhash64("block"), F.lit(n_blocks // 32 + 1)) == 0)
    counts = some.mapInArrow(lambda batches: frequent(batches, most), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = counts.orderBy(F.desc("n"), "word").limit(most).select("word").toPandas()["word"]
    return np.sort(words.to_numpy(np.int64).view(np.uint64))


def ask(batches: Iterator[pa.RecordBatch], order: int, parts: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sequences of each block and how often its training texts have them, by length and range."""
    for batch in batches:
        for block, docs in zip(batch.column("block").to_pylist(), batch.column("docs")):
            table = unpack(docs)
            stream, ends = tokens(table.column("text").to_pylist())
            learned = np.repeat(table.column("trained").to_numpy(), np.diff(ends, prepend=-1))
            for n, bits, at, found in sequences(stream, ends, order, common):
                if not len(at):
                    continue
                keys, index = np.unique(found, return_inverse=True)
                counts = np.bincount(index, learned[at], len(keys)).astype(np.int64)
                high = keys >> np.uint64(bits - 32) if bits > 32 else keys << np.uint64(32 - bits)
                part = (high * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]).tolist()
                rows = [
                    (block, n, bits, int(part[a]), to_bytes(np.diff(keys[a:b], prepend=np.uint64(0))), to_bytes(counts[a:b]))
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), ASKED_TYPES)], names=ASKED_NAMES
                )


ASKED = "block bigint, length int, bits int, part int, keys binary, counts binary"
ASKED_NAMES = ["block", "length", "bits", "part", "keys", "counts"]
ASKED_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]


def answer(table: pa.Table) -> pa.Table:
    """Counts over all blocks for the sequences of one length and range, in the order asked. The first
    row also has how many sequences there were in training, in all and distinct."""
    keys = [np.cumsum(from_bytes(row, np.uint64), dtype=np.uint64) for row in table.column("keys").to_pylist()]
    counts = np.concatenate([from_bytes(row, np.int64) for row in table.column("counts").to_pylist()])
    ends, keys = np.cumsum([len(row) for row in keys]), np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
    sums = np.add.reduceat(counts[order], starts)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    once = lambda n: pa.array([int(n)] + [0] * (len(ends) - 1), pa.int64())
    return pa.table(
        {
            **{name: table.column(name) for name in ("block", "length", "bits", "part")},
            "counts": pa.array([to_bytes(row) for row in np.split(totals, ends[:-1])], pa.binary()),
            "total": once(sums.sum()), "distinct": once(np.count_nonzero(sums)),
        }
    )


def chances(counts: list[np.ndarray], ends: np.ndarray, root: np.ndarray, weight: float) -> np.ndarray:
    """Probability of each token, given the root's probabilities and, for each length, the training
    count of the sequence that ends there (0 where it would begin before the text)."""
    chance = root
    for shorter, longer in zip(counts, counts[1:]):
        state = np.concatenate([[0], shorter[:-1]])
        state[ends[:-1] + 1] = 0
        chance = (longer + weight * chance) / (state + weight)
    return chance


def language_scores(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    weight: float = 1.0,
    block_bytes: int = 8 << 20,
    most_common: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``.

    ``trains`` marks the documents to learn from. Tokens are lower-cased words and one end token.
    ``base_score`` is the log10-probability under the word counts alone, ``score`` under the automaton
    of all sequences of up to ``order`` words. ``weight``, above 0, is the number of tokens that count
    for the shorter sequence in each state. A null text is empty and has the end token only. Without
    training documents every token is unknown. Repeated rows are scored alike and counted each time.
    Up to ``most_common`` words get short numbers; they change no result. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trained"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    packed = texts.mapInArrow(lambda batches: pack(batches, block_bytes), "docs binary")
    blocks = written(packed.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    parts = blocks.count()
    common = common_words(blocks, parts, min(most_common, 1 << 64 // order - 1))
    asked = blocks.mapInArrow(lambda batches: ask(batches, order, parts, common), ASKED)
    answers = written(
        asked.groupBy("length", "bits", "part").applyInArrow(
            answer, "block bigint, length int, bits int, part int, counts binary, total bigint, distinct bigint"
        ),
        "sequence-counts",
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("total", "distinct")]
    total, distinct = answers.filter("length = 1").agg(*sums).first()
    floor = total + 0.5 * (distinct + 1)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpack(block.column("docs")[0])
        stream, ends = tokens(table.column("text").to_pylist())
        answers = answers.sort_by("part")
        lengths, widths = answers.column("length").to_numpy(), answers.column("bits").to_numpy()
        counts = [np.zeros(len(stream), dtype=np.int64) for _ in range(order)]
        for n, bits, at, keys in sequences(stream, ends, order, common):
            if len(at):
                rows = np.flatnonzero((lengths == n) & (widths == bits)).tolist()
                found = np.concatenate([from_bytes(answers.column("counts")[i].as_py(), np.int64) for i in rows])
                counts[n - 1][at] = found[np.unique(keys, return_inverse=True)[1]]
        root = (counts[0] + 0.5) / floor
        starts = np.concatenate([[0], ends[:-1] + 1])
        per_text = lambda values: np.add.reduceat(values, starts)
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "trained": table.column("trained"),
                "n_tokens": np.diff(ends, prepend=-1),
                "n_known": per_text((counts[0] > 0).astype(np.int64)),
                "train_tokens": np.full(len(ends), total, dtype=np.int64),
                "base_score": per_text(np.log10(root)),
                "score": per_text(np.log10(chances(counts, ends, root, weight))),
            }
        )

    schema = f"doc_id {kind}, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    counted = answers.select("block", "length", "bits", "part", "counts")
    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(score, schema)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of four fifths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept_out = held_out(F.col("doc_id"), 5)
    return language_scores(docs, ~kept_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
