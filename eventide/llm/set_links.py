"""Groups of texts whose sets of word runs are alike, from buckets that alike sets share.

No bucket is expanded into all its pairs. Documents with equal sets are joined first and
stand for each other. In every bucket one document is the hub, and the others are compared
with it; since hubs differ between the buckets, a large group of near copies soon hangs
together. What remains are pairs that share a bucket and are not yet connected. Most are ruled
out where they meet by a parity sketch: the bits in which two sketches differ never
outnumber the shingles in which the sets differ. A large bucket is met in blocks, so that many
tasks share its pairs. The rest are compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.slots import KeyFilter
from eventide.llm.words import mix, run_hashes, text_blocks, word_bounds, word_hashes
from eventide.llm.work import saved
from eventide.shipping import ship_with_tasks

SKETCH_WORDS = 32  # 64-bit words of a parity sketch
BLOCK = 1024  # members of a bucket that one row holds
TILE = 1 << 13  # pairs whose sketches are compared at once
_SECOND = np.uint64(0x2545F4914F6CDD1D)  # makes the second half of a digest differ from the first


def shingle_sets(column: pa.Array, run: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Blocks of texts: number of the first text and each text's distinct shingles as sorted hashes.

    A shingle is a run of ``run`` words. A text with fewer words has one shingle, all its words;
    one without words has none.
    """
    for first, data, offsets in text_blocks(column):
        begin, end, first_word = word_bounds(data, offsets)
        words = word_hashes(data, begin, end)
        runs = run_hashes(words, run)
        sets = []
        for a, z in zip(first_word[:-1], first_word[1:]):
            if z - a >= run:
                sets.append(np.unique(runs[a : z - run + 1]))
            else:
                sets.append(mix(run_hashes(words[a:z], z - a) + np.uint64(z - a)) if z > a else words[:0])
        yield first, sets


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that tell different sets apart."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ _SECOND).sum(dtype=np.uint64)]).tobytes()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each residue class of the hashes: whether the set has an odd number in it."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _chosen_sets(ids: KeyFilter, run: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(ids.may_hold(batch.column(2).to_numpy())))
            for first, sets in shingle_sets(chosen.column(1), run) if chosen.num_rows else ():
                yield pa.RecordBatch.from_arrays(
                    [chosen.column(0)[first : first + len(sets)], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "shingles"],
                )

    return sets_of


def _with_digest(repeated: KeyFilter, wanted: bool):
    """The documents whose digest may be one of those ``repeated``, or all the others."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(repeated.may_hold(batch.column(3).to_numpy()) == wanted))

    return chosen


def _with_buckets(features: DataFrame) -> DataFrame:
    return features.where("n_shingles > 0").select("doc_id", "n_shingles", "buckets", F.xxhash64("digest").alias("key"), "digest")


def _first_copies(features: DataFrame, equal: DataFrame) -> tuple[KeyFilter, DataFrame]:
    """A filter of the digests that several documents have, and the first document of each set that passes it."""
    repeated, sets = KeyFilter(equal.select(F.xxhash64("digest"))), _with_buckets(features)
    copied = sets.mapInArrow(_with_digest(repeated, True), sets.schema)
    first = copied.join(equal, "digest", "left").where("first_id is null or first_id = doc_id")
    return repeated, saved(first.select("doc_id", "n_shingles", "buckets"), "first-of-equal-sets")


def _first_of_equal_sets(
    features: DataFrame, equal: DataFrame, copies: tuple[KeyFilter, DataFrame] | None = None, step: Callable | None = None, schema: str = ""
) -> DataFrame:
    """``doc_id, n_shingles, buckets`` of one document for every set, or what the Python ``step`` makes of these rows.

    Buckets are most of a document's features, so only documents that may have copies are shuffled. The
    others are chosen in the same pass as the step: a second pass would take a second Python worker on every core.
    """
    repeated, first = copies or _first_copies(features, equal)
    sets, alone = _with_buckets(features), _with_digest(repeated, False)
    if step is None:
        return sets.mapInArrow(alone, sets.schema).select(first.columns).union(first)
    return sets.mapInArrow(lambda batches: step(alone(batches)), schema).union(first.mapInArrow(step, schema))


def _shared_members(hubs: KeyFilter):
    """One row for each bucket of a document that another document may share."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column(2).flatten()
            shared = pa.array(hubs.may_hold(buckets.to_numpy()))
            rows = batch.select([0, 1]).take(pc.list_parent_indices(batch.column(2)).filter(shared))
            yield pa.RecordBatch.from_arrays([*rows.columns, buckets.filter(shared)], ["doc_id", "n", "bucket"])

    return members


def _of_similar_size(percent: int) -> Column:
    return (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")) & (F.col("a") != F.col("b"))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def sketches_allow(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can have ``percent`` per cent of their union in common, by size and sketch."""
    differing = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # Sets with a given share of their union in common differ in this many shingles at most.
    return differing * (100 + percent) <= (100 - percent) * (F.col("a_n") + F.col("b_n"))


def _confirmed(pairs: DataFrame, likely: Callable[[DataFrame], DataFrame], texts: DataFrame, percent: int, run: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = saved(likely(pairs), "likely-pairs")
    # Texts are read again rather than shuffled; only those in some pair leave their task.
    ids = KeyFilter(left.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id")))
    sets = saved(
        texts.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(_chosen_sets(ids, run), "doc_id bigint, shingles array<bigint>"),
        "shingle-sets",
    )
    both = left.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return saved(both.where(100 * common >= percent * union).select("a", "b"), "confirmed-links")


def groups_from_buckets(
    features: DataFrame, likely: Callable[[DataFrame], DataFrame], texts: DataFrame, percent: int, run: int
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``features`` is a stored table of ``doc_id, n_shingles, digest, buckets, sketch``, and any two sets
    with ``percent`` per cent of their union in common must share a bucket. ``likely`` takes
    pairs ``a, b`` and returns those worth comparing in full. ``component_id`` is the smallest
    id reachable over links; that document is kept.
    """
    # Documents with equal sets: the first stands for all.
    equal = saved(
        features.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "equal-sets",
    )
    copies = _first_copies(features, equal)
    single = _first_of_equal_sets(features, equal, copies)
    members = single.select("doc_id", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket"))
    order = F.xxhash64("doc_id", F.pmod("bucket", F.lit(4)))
    hubs = saved(
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct(order.alias("o"), "doc_id", "n")).alias("hub")).where("size > 1"),
        "bucket-hubs",
    )
    # Most buckets have one document; their rows need not be shuffled again.
    shares = _shared_members(KeyFilter(hubs.select("bucket")))
    several = _first_of_equal_sets(features, equal, copies, shares, "doc_id bigint, n int, bucket bigint")
    shared = saved(several.join(hubs, "bucket").select("bucket", "size", "doc_id", "n", F.col("hub.doc_id").alias("hub"), F.col("hub.n").alias("hub_n")), "shared-buckets")
    first = shared.select(F.col("doc_id").alias("a"), F.col("n").alias("a_n"), F.col("hub").alias("b"), F.col("hub_n").alias("b_n"))
    tried = saved(_distinct_pairs(first.where(_of_similar_size(percent))), "hub-pairs")
    links = _confirmed(tried, likely, texts, percent, run)
    groups = saved(components(links), "components")

    open_pairs = _unconnected_pairs(shared.where("size > 2"), groups, features.select("doc_id", "sketch"), percent)
    more = saved(open_pairs.join(tried, ["a", "b"], "left_anti"), "unconnected-pairs")
    if not more.isEmpty():
        found = _confirmed(more, likely, texts, percent, run)
        if not found.isEmpty():
            groups = saved(components(groups.union(found)), "components")

    # One row for every set that more than one document has or that is linked.
    named = features.select("digest", F.col("doc_id").alias("node")).join(groups, "node").select("digest", "component")
    moved = saved(
        named.union(equal.select("digest", F.col("first_id").alias("component"))).groupBy("digest").agg(F.min("component").alias("component")),
        "set-components",
    )
    component = F.coalesce("component", "doc_id")
    return features.select("doc_id", "n_shingles", "digest").join(moved, "digest", "left").select(
        "doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _alike(percent: int):
    """Pairs of members of two blocks that no link joins yet and that may be similar enough, by size and sketch."""

    def pairs_of(left: dict[str, np.ndarray], right: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, TILE // max(1, len(right["doc_id"])))
        for at in range(0, len(left["doc_id"]), step):
            a = {k: v[at : at + step, None] for k, v in left.items()}
            differing = np.bitwise_count(a["sketch"] ^ right["sketch"]).sum(axis=2, dtype=np.int64)
            fits = differing * (100 + percent) <= (100 - percent) * (a["n"] + right["n"])
            fits &= 100 * np.minimum(a["n"], right["n"]) >= percent * np.maximum(a["n"], right["n"])
            i, j = np.nonzero(fits & (a["component"] != right["component"]))
            yield a["doc_id"][i, 0], right["doc_id"][j]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, main, members in zip(*(c.to_numpy() for c in batch.columns[:3]), batch.column(3)):
                fields = dict(zip(("block", "doc_id", "n", "component", "sketch"), members.values.flatten()))
                rows = {k: v.to_numpy() for k, v in fields.items() if k != "sketch"}
                rows["n"] = rows["n"].astype(np.int64)
                rows["sketch"] = fields["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
                # Members of the hub's component are compared with the others only.
                other = rows["component"] != main
                sides = [(other & (rows["block"] == low), rows["block"] == high)]
                if low != high:
                    sides.append((~other & (rows["block"] == low), other & (rows["block"] == high)))
                for left, right in sides:
                    for a, b in pairs_of({k: v[left] for k, v in rows.items()}, {k: v[right] for k, v in rows.items()}):
                        if len(a):
                            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return find


def _unconnected_pairs(shared: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that no chain of links joins yet and that may be similar enough."""
    placed = shared.join(groups.toDF("doc_id", "component"), "doc_id", "left").select(
        "bucket", "size", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"), (F.col("doc_id") == F.col("hub")).alias("is_hub")
    )
    mixed = saved(
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.when(F.col("is_hub"), F.col("component"))).alias("main"))
        .where("low != high").select("bucket", "main"),
        "mixed-buckets",
    )
    blocks = F.ceil(F.col("size") / BLOCK)
    members = placed.join(mixed, "bucket").join(sketches, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    # Each block meets every block of its bucket once.
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    together = met.groupBy("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "main").agg(
        F.collect_list(F.struct("block", "doc_id", "n", "component", "sketch")).alias("members")
    )
    return _distinct_pairs(together.select("low", "high", "main", "members").mapInArrow(_alike(percent), "a bigint, b bigint"))


ship_with_tasks(__name__)
