"""Group near-duplicate documents with SuperMinHash signatures.

A document is the set of its word shingles. Documents with the same set are folded into one before
anything else. The others get a signature in which each set element proposes values to all places
along its own random permutation: rank j brings a value between j and j + 1, so a signature is done,
and the element ranks stop, once all its values lie below the next rank. Bands of the signature are
bucket keys; documents that share a key are candidates.

Candidates are never paired with each other inside a bucket. Each bucket names a centre and its
members are compared with that alone, on the full sets. Whoever is linked joins the centre's
component. Buckets that still hold several components repeat this with another centre. What may still
be linked across components is then found by the rarest shingles of the full sets. So no link between
components is missed, a bucket full of copies costs one comparison per member, and documents that only
share a common passage are not compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.components import connected_components
from factorlab.llm.words import mix, pieces, word_hashes
from factorlab.workspace import written

BANDS, ROWS = 32, 5
PLACES = BANDS * ROWS


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. Fewer words than ``width`` are one shingle."""
    words, starts = word_hashes(texts)
    odd = np.uint64(0x9E3779B97F4A7C15)

    def joined(first: int, n: int, length: int) -> np.ndarray:
        out = np.full(n, length, dtype=np.uint64)
        for k in range(length):
            out = mix(out * odd + words[first + k : first + k + n])
        return out

    rolled = joined(0, len(words) - width + 1, width) if len(words) >= width else None
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        else:
            sets.append(joined(a, 1, b - a) if b > a else np.zeros(0, dtype=np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash values, one row of ``PLACES`` per set; an empty set keeps infinite values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    best = np.full(len(sets) * PLACES, np.inf)
    swaps: list[np.ndarray] = []
    for rank in range(PLACES):
        drawn = mix(element + np.uint64((rank + 1) * 0xD1B54A32D192ED03 % 2**64))
        value = rank + (drawn >> np.uint64(32)).astype(np.float64) / 2.0**32
        swap = rank + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(PLACES - rank)).astype(np.int16)
        place = swap.copy()
        for earlier in range(rank - 1, -1, -1):  # where the earlier swaps of the permutation took it
            other = swaps[earlier]
            place = np.where(place == earlier, other, np.where(place == other, np.int16(earlier), place))
        np.minimum.at(best, owner * PLACES + place, value)
        open_sets = best.reshape(-1, PLACES).max(axis=1) >= rank + 1
        going = open_sets[owner]
        if not going.any():
            break
        owner, element = owner[going], element[going]
        swaps = [s[going] for s in (*swaps, swap)]
    return best.reshape(-1, PLACES)


def signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, keys`` of ``docs(doc_id, text)``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            bands = signatures(sets).view(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
            sums = [[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64)) for k in (0, 0x5851F42D4C957F2D)] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([a.to_bytes(8, "big") + b.to_bytes(8, "big") for a, b in sums], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "keys"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles bigint, set_hash binary, keys array<bigint>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles`` of ``docs(doc_id, text)``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").to_pylist(), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(collect, f"doc_id {kind}, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    one, two = (sets.toDF(name, f"{name}_set") for name in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    alike = 100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)
    return written(pairs.join(one, "a").join(two, "b").filter(alike).select("a", "b"), "neardup-links")


def crossing_pairs(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all pairs of ``docs(doc_id, component)`` from different components that can be
    similar enough, and few others.

    Each set is put in order, shingles that no other component has first, then the rarest. Two sets
    that overlap enough share a shingle near the start of both, and the less they have left from
    there on, the closer their sizes must be. So a common passage brings no pairs: it comes last. Rows
    meet by shingle and size class, first with the components found there, then with their documents,
    so documents that are linked already are not paired either.
    """
    keys, size_class = ["shingle", "size_class"], lambda n: F.floor(F.log(n) * 20).cast("int")
    own = docs.join(sets, "doc_id").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = own.groupBy("shingle").agg(F.count("*").alias("common"), F.min("component").alias("low"), F.max("component").alias("high"))
    spread = written(spread.filter("low != high").select("shingle", "common"), "neardup-spread")
    ordered = own.join(spread, "shingle").groupBy("doc_id", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("common", "shingle"))).alias("s")
    )
    alone = F.col("n") - F.size("s")
    start = F.slice("s", F.lit(1), F.greatest(F.lit(0), F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone).cast("int"))
    starts = written(
        ordered.select("doc_id", "component", "n", alone.alias("alone"), F.posexplode(start).alias("at", "s")).select(
            "doc_id", "component", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left"), "s.shingle"
        ),
        "neardup-starts",
    )
    most = (100 + percent) * F.col("left")  # the overlap can't be larger than what is left
    small = starts.filter(most >= 2 * percent * F.col("n")).select(
        size_class(F.col("n")).alias("size_class"), "shingle", F.col("doc_id").alias("b"), F.col("component").alias("other"),
        F.col("n").alias("b_n"), F.col("left").alias("b_left"),
    )
    low, high = F.ceil(F.col("n") * percent / 100), F.least(F.col("n"), F.floor(most / percent) - F.col("n"))
    large = starts.filter(low <= high).select(
        F.explode(F.sequence(size_class(low), size_class(high))).alias("size_class"), "shingle",
        F.col("doc_id").alias("a"), "component", "n", "left",
    )
    met = large.join(small.select(*keys, "other").distinct(), keys).filter("component != other")
    enough = (100 + percent) * F.least("left", "b_left") >= percent * (F.col("n") + F.col("b_n"))
    ordered_pair = F.struct("n", "a") > F.struct(F.col("b_n").alias("n"), F.col("b").alias("a"))
    return met.join(small, [*keys, "other"]).filter(enough & ordered_pair).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, star_rounds: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when ``100 * shared shingles >= percent * all shingles`` of the two. The
    component's id is its smallest document id, and that document is kept. Null, empty and blank texts
    have no shingles and are linked with nothing. Documents without an id are linked with nothing and
    kept. Rows that repeat an id count as one document. Two documents at the threshold share a bucket
    with a probability above 0.99999. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    marked = written(signed(texts, width), "neardup-signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "keys"))
    folded = written(
        marked.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_hash").agg(first.alias("f"))
        .select("set_hash", "f.*"),
        "neardup-folded",
    )
    keyed = folded.select("doc_id", F.explode("keys").alias("key"))
    shared = written(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "neardup-keys")
    members = written(keyed.join(shared, "key"), "neardup-members")
    # The copy nearest to the common original shares the most keys: it makes the best centre.
    central = written(members.groupBy("doc_id").agg(F.sum("n").alias("met")), "neardup-central")
    members = written(members.drop("n").join(central, "doc_id"), "neardup-members")
    sets = written(full_sets(texts.join(central.select("doc_id"), "doc_id").dropDuplicates(["doc_id"]), width), "neardup-sets")

    def undecided(groups: DataFrame) -> DataFrame:
        """Members of buckets that still hold several of the ``groups(node, component)``."""
        now = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "key", "doc_id", "met", F.coalesce("component", "doc_id").alias("component")
        )
        several = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
        return written(now.join(written(several.select("key"), "neardup-keys"), "key"), "neardup-members")

    links = None
    open_members = members.withColumn("component", F.col("doc_id"))
    for turn in range(star_rounds):
        first_choice = -F.col("met") if turn == 0 else F.xxhash64(F.lit(turn), "doc_id")
        centres = written(
            open_members.groupBy("key").agg(F.min(F.struct(first_choice, "doc_id", "component")).alias("c")), "neardup-centres"
        ).select("key", F.col("c.doc_id").alias("b"), F.col("c.component").alias("other"))
        pairs = open_members.join(centres, "key").filter("component != other").select(F.col("doc_id").alias("a"), "b").distinct()
        found = confirmed(written(pairs, "neardup-pairs"), sets, percent)
        links = found if links is None else links.union(found)
        if turn < star_rounds - 1:
            # Between turns the smallest centre it is linked to stands for a document's component.
            open_members = undecided(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    groups = connected_components(links)
    left = undecided(groups).select("doc_id", "component").distinct()
    if not left.isEmpty():
        found = confirmed(written(crossing_pairs(written(left, "neardup-left"), sets, percent), "neardup-pairs"), sets, percent)
        if not found.isEmpty():
            groups = connected_components(found.union(groups))

    by_set = folded.select("set_hash", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component")
    )
    return marked.select("doc_id", "n_shingles", "set_hash").join(written(by_set, "neardup-components"), "set_hash", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
