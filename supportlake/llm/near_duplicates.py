"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks and union-find groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.components import connected_components
from supportlake.llm.hashing import mix, word_shingles
from supportlake.session import new_run_dir
from supportlake.storage import save_table

SLOTS = 128
BAND_SLOTS = 4
SIMILAR = 75
BLOCK = 512
_SLICE = 200_000
_NO_VALUE = np.uint64(2**64 - 1)


def super_minhash(elements: np.ndarray, owners: np.ndarray, n_sets: int) -> np.ndarray:
    """SuperMinHash signatures (``n_sets`` x ``SLOTS``) of many sets at once.

    Element ``e`` visits the slots in a random order of its own and leaves in
    the slot of its visit ``j`` the value ``j`` plus a random fraction; a slot
    keeps its least value. As an element's ranks are a permutation, the slots
    are negatively correlated and the estimate varies less than with separate
    hash functions. A set is finished once every slot holds a value of a past
    visit: later visits only bring larger ones.
    """
    least = np.full(n_sets * SLOTS, _NO_VALUE)
    for visit in range(SLOTS):
        step, start = (elements >> np.uint64(8)).astype(np.uint8) | np.uint8(1), elements.astype(np.uint8)
        slot = (step * np.uint8(visit) + start) & np.uint8(SLOTS - 1)
        slot ^= slot >> np.uint8(3)
        slot = (slot * ((elements >> np.uint64(16)).astype(np.uint8) | np.uint8(1))
                + (elements >> np.uint64(24)).astype(np.uint8)) & np.uint8(SLOTS - 1)
        fraction = mix(elements + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(8)
        np.minimum.at(least, owners * SLOTS + slot, np.uint64(visit << 56) | fraction)
        open_sets = least.reshape(n_sets, SLOTS).max(axis=1) >= np.uint64((visit + 1) << 56)
        going_on = open_sets[owners]
        if not going_on.all():
            elements, owners = elements[going_on], owners[going_on]
        if not len(elements):
            break
    return least.reshape(n_sets, SLOTS)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.reshape(len(signatures), -1, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        begin, sets, size = 0, [], 0
        for i, text in enumerate(texts):
            sets.append(word_shingles(text.as_py()))
            size += len(sets[-1])
            if size >= _SLICE or i == len(texts) - 1:
                yield _signed(ids.slice(begin, len(sets)), sets)
                begin, sets, size = i + 1, [], 0


def _signed(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    counts = np.array([len(s) for s in sets])
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), counts)
    keys = _band_keys(super_minhash(elements, owners, len(sets))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)])
    scrambled = mix(elements + np.uint64(1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(elements, dtype=np.uint64)])
    others = np.concatenate([[np.uint64(0)], np.cumsum(scrambled, dtype=np.uint64)])
    keys_of = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(counts, pa.int64()), pa.array((sums[ends[1:]] - sums[ends[:-1]]).astype(np.int64)),
         pa.array((others[ends[1:]] - others[ends[:-1]]).astype(np.int64)), keys_of],
        names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys"])


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix telling which sets have a Jaccard similarity of at least ``SIMILAR`` percent, exactly."""
    values, places, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen[places] > 1
    places, owners = (np.cumsum(seen > 1) - 1)[places[shared]], owners[shared]
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    common = np.zeros((len(sets), len(sets)))
    for begin in range(0, int((seen > 1).sum()), 4096):
        lo, hi = np.searchsorted(places, (begin, begin + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owners[lo:hi], places[lo:hi] - begin] = 1
        common += holds @ holds.T
    sizes = np.array([len(s) for s in sets])
    return 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)


def _spanning_links(ids: list[int], texts: list[bytes]) -> list[tuple[int, int]]:
    """Links that join each group of similar texts; union-find leaves out those that join nothing new."""
    similar, parent, links = _similar([word_shingles(t) for t in texts]), list(range(len(ids))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in zip(*np.nonzero(np.triu(similar, 1)), strict=True):
        a, b = root(int(i)), root(int(j))
        if a != b:
            parent[b] = a
            links.append((ids[i], ids[j]))
    return links


def _check_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block; each block is checked as soon as the next begins."""
    block, ids, texts = None, [], []

    def found() -> pa.RecordBatch:
        links = _spanning_links(ids, texts) if len(ids) > 1 else []
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()),
                                           "b": pa.array([b for _, b in links], pa.int64())})

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if row[:3] != block:
                yield found()
                block, ids, texts = row[:3], [], []
            ids.append(row[3])
            texts.append(row[4])
    yield found()


def _links(blocks: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Exactly checked links inside blocks (``key, lo, hi, doc_id``) of at most about ``2 * BLOCK`` documents."""
    rows = (blocks.join(texts, "doc_id").select("key", "lo", "hi", "doc_id", "text")
            .repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi"))
    return save_table(rows.mapInArrow(_check_blocks, "a long, b long"), folder)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75 % alike.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept``: the group's smallest ``doc_id``,
    and whether the row is that document. One row comes back per input row, so
    rows that repeat a document share its group. A null or blank text has no
    shingles and is linked with nothing. A row without ``doc_id`` is linked with
    nothing either, has a null ``component_id`` and is kept.

    1. Documents with equal sets fold into one class, so a thousand copies cost
       what one costs. The smallest ``doc_id`` stands for its class.
    2. SuperMinHash signatures of 128 slots are cut into 32 bands; classes that
       agree on a band are candidates. At a similarity of 75 % two classes fail
       to meet with a probability of about 5 in a million.
    3. In each band bucket every class is checked against the best connected
       one, on whole sets. Buckets that still hold several groups are then
       checked in blocks, leaving out the pairs within the largest group.
    4. The links' connected components are the groups.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = save_table(texts.mapInArrow(
        _sign_batches, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"),
        f"{folder}/signatures")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = save_table(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
                         .where("class_id is not null"), f"{folder}/classes")

    first = classes.select(F.col("class_id").alias("doc_id"), *same)
    postings = (signed.join(first, ["doc_id", *same], "left_semi").select("doc_id", F.explode("keys").alias("key"))
                .distinct())
    crowded = postings.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = save_table(postings.join(crowded, "key"), f"{folder}/shared")
    candidates = save_table(
        texts.join(shared.select("doc_id").distinct(), "doc_id").groupBy("doc_id").agg(F.max("text").alias("text")),
        f"{folder}/texts")

    # Every class against the best connected one of its bucket.
    reach = shared.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    hub = (shared.join(reach, "doc_id").groupBy("key")
           .agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("hub"))
           .select("key", (-F.col("hub.id")).alias("hub")))
    spokes = (shared.join(hub, "key").where("doc_id <> hub").select("hub", "doc_id").distinct()
              .withColumn("lo", F.lit(0)))
    width = spokes.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("width"))
    spokes = spokes.join(width, "hub").select(
        F.col("hub").alias("key"), "lo", F.pmod(F.xxhash64("doc_id"), "width").alias("hi"), "doc_id")
    hubs = spokes.select("key", "lo", "hi", F.col("key").alias("doc_id")).distinct()
    near_hub = _links(spokes.union(hubs), candidates, f"{folder}/hub-links")
    grouped = connected_components(near_hub, f"{folder}/hub-groups")

    # What is left: buckets whose classes are not yet all in one group.
    labelled = (shared.join(hub, "key").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .join(grouped.select(F.col("node").alias("hub"), F.col("component").alias("main")), "hub", "left")
                .select("key", "doc_id", (F.coalesce("component", "doc_id") == F.coalesce("main", "hub")).alias("main"),
                        (F.col("doc_id") == F.col("hub")).alias("is_hub")))
    # The hub has met all others already. Bands with the same members need one check.
    labelled = save_table(labelled.where("not is_hub").drop("is_hub"), f"{folder}/labelled")
    blocks = (labelled.groupBy("key").agg(
        F.count_if(~F.col("main")).alias("others"), F.count_if("main").alias("mains"),
        F.sum(F.xxhash64("doc_id", "main").cast("decimal(38,0)")).alias("members"))
        .where("others > 0 and others + mains > 1")
        .groupBy("members", "others", "mains").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("others") / BLOCK).alias("others"), F.ceil(F.col("mains") / BLOCK).alias("mains")))
    own = F.when(F.col("main"), F.col("others") + F.pmod(F.xxhash64("doc_id"), "mains")).otherwise(
        F.pmod(F.xxhash64("doc_id"), "others"))
    met = F.when(F.col("main"), F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("others") + F.col("mains") - 1))
    pairs = (labelled.join(blocks, "key").withColumn("own", own).withColumn("met", F.explode(met))
             .select("key", F.least("own", "met").alias("lo"), F.greatest("own", "met").alias("hi"), "doc_id"))
    rest = _links(pairs, candidates, f"{folder}/rest-links")
    groups = connected_components(near_hub.union(rest), f"{folder}/groups")

    found = classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *same, F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.drop("keys").join(found, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, with one document left of each group of near duplicates.

    Rows that share a ``doc_id`` are one document: one of them stays. Rows
    without ``doc_id`` all stay.
    """
    groups = save_table(near_duplicates(docs), new_run_dir(docs.sparkSession, "near_duplicates"))
    found = groups.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    left = docs.join(found.where("not kept"), "doc_id", "left_anti")
    repeated = found.where("kept and rows > 1")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
