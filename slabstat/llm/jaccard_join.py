"""Documents whose sets of word n-grams are nearly equal, by an R-tree over group counts.

Every n-gram is hashed into one of a fixed number of groups.  A set is then a
point: how many n-grams it has in each group.  Two sets share no more than the
summed smaller coordinates of their points, and no more than that of the upper
corner of a box and a point in it.  A tree of such boxes finds the few pairs that
can be similar enough, and their sets decide.

One tree over everything would prune hardly anything but by size, so sets first
meet in small groups.  Put the n-grams of all sets in one order: two sets that are
similar enough share at least one of their first few.  The order begins with
n-grams of rare words, which few other documents share.  Sets of similar size
with such an n-gram in common are a group.

Near copies meet in many groups, of which one is kept where all have the same members.

1. Every set is compared with one other set of its groups, the centre of a star.
   This connects most near copies, however many there are.
2. Groups that still hold several parts are searched by tree, and the pairs it
   finds decide by their sets.  First come only as many pairs as could connect
   all parts of a group, the most alike before others; then every pair between
   the parts that are left.

Before sets are read again, a pair must also pass by its odd counts: the groups, now
about two for each n-gram, that have an odd number of a set's n-grams.  Where
only one of two sets has an odd number, they differ by an n-gram at least.

Copies are represented by one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slabstat.llm.arrow_text import Words, by_bytes, hash_ngrams, hash_words, mix_bits
from slabstat.llm.groups import connected, join_groups, sent_if_small
from slabstat.store import Store

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent

# Words are counted by this many bits of their hash.  Counts only order n-grams, so clashes cost time, not links.
WORD_BITS = 18
CLASS_RATIO = 2
COORDINATES = 64
FANOUT = 8
MAX_ODD_BITS = 1 << 15
# Texts that one search takes at most, on average.
TILE = 256


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and where each text's begin (one entry more than texts)."""
    hashes, text = hash_ngrams(hash_words(texts), n)
    return _distinct(hashes, text, np.lexsort((hashes, text)), len(texts))


def _distinct(hashes: np.ndarray, text: np.ndarray, order: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[fresh], text[fresh]
    return hashes, np.searchsorted(text, np.arange(texts + 1))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (mix_bits(hashes) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the words of each cell come in the texts of a task."""
    counts = np.zeros(1 << WORD_BITS, dtype=np.int64)
    for batch in by_bytes(batches):
        counts += np.bincount(_cells(hash_words(batch.column("text")).hashes), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])


def word_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all words in all texts by cell: an array of fixed size."""
    counts = np.zeros(1 << WORD_BITS, dtype=np.int64)
    for cell, n in docs.select("text").mapInArrow(_count_words, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts


def _rarest_words(words: Words, n: int, counts: np.ndarray) -> np.ndarray:
    """The count of the rarest word in each n-gram, in the order of ``hash_ngrams``."""
    count = counts[_cells(words.hashes)]
    if not len(count):
        return count
    end = np.cumsum(words.counts)[words.text]
    at = np.arange(len(count))
    rarest = count
    for k in range(1, n):
        rarest = np.where(at + k < end, np.minimum(rarest, count[np.minimum(at + k, len(count) - 1)]), rarest)
    first = np.diff(words.text, prepend=-1) != 0
    return rarest[(at + n <= end) | (first & (words.counts[words.text] < n))]


def _keys(hashes: np.ndarray, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that bring similar sets together, and the set each is from; n-grams come in the common order.

    Of ``s`` n-grams two similar sets share at least ``percent``.  So if the first
    of them to be shared came later than place ``s - percent * s``, too few would
    be left.  A key holds one of these n-grams and the class of the set's size; a
    set near the top of its class also joins the next one.  There it only has to
    meet the larger sets of that class, with which it must share more.
    """
    sizes = np.diff(cuts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - cuts[owner]
    tops = np.floor(float(CLASS_RATIO) ** np.arange(1, 63))
    level = np.searchsorted(tops, sizes)
    reach = np.searchsorted(tops, sizes * 100 // percent)
    keys, owners = [], []
    for step in range(int((reach - level).max(initial=0)) + 1):
        shared = -(-sizes * percent // 100)
        if step:
            larger = tops[level + step - 1].astype(np.int64) + 1
            shared = -(-(sizes + larger) * percent // (100 + percent))
        joins = (level + step <= reach)[owner] & (place <= (sizes - shared)[owner])
        keys.append(mix_bits(hashes[joins] ^ mix_bits((level + step + 1)[owner[joins]].astype(np.uint64))))
        owners.append(owner[joins])
    return np.concatenate(keys), np.concatenate(owners)


def _describe(batches: Iterator[pa.RecordBatch], n: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        words = hash_words(batch.column("text"))
        hashes, text = hash_ngrams(words, n)
        order = np.lexsort((hashes, _rarest_words(words, n, counts), text))
        hashes, cuts = _distinct(hashes, text, order, batch.num_rows)
        sizes = np.diff(cuts)
        spread = np.concatenate([[np.uint64(0)], np.cumsum(mix_bits(hashes), dtype=np.uint64)])
        other = np.concatenate([[np.uint64(0)], np.cumsum(mix_bits(hashes ^ np.uint64(0x5BF03635)), dtype=np.uint64)])
        sums, marks = (total[cuts[1:]] - total[cuts[:-1]] for total in (spread, other))
        set_id = [f"{size}:{a}:{b}" for size, a, b in zip(sizes, sums, marks)]
        keys, owners = _keys(hashes, cuts, percent)
        by_owner = np.argsort(owners, kind="stable")
        offsets = np.searchsorted(owners[by_owner], np.arange(len(sizes) + 1))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[by_owner].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(set_id, pa.string()),
                pa.array(sums.view(np.int64)),
                pa.FixedSizeListArray.from_arrays(count_points(hashes, cuts).ravel(), COORDINATES).cast(pa.list_(pa.int32())),
                pa.array(odd_counts(hashes, cuts), pa.binary()),
                lists,
            ],
            names=["doc_id", "n_shingles", "set_id", "mark", "point", "odd", "keys"],
        )


def count_points(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many n-grams every set has in each group."""
    owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    group = (mix_bits(hashes) % np.uint64(COORDINATES)).astype(np.int64)
    points = np.bincount(owner * COORDINATES + group, minlength=(len(cuts) - 1) * COORDINATES)
    return points.reshape(-1, COORDINATES).astype(np.int32)


def odd_counts(hashes: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """A bit for each of a set's groups: whether it has an odd number of n-grams.  Larger sets have more groups."""
    sizes = np.diff(cuts)
    bits = np.clip(2 ** np.ceil(np.log2(2 * np.maximum(sizes, 1))), 64, MAX_ODD_BITS).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(bits)])
    group = (mix_bits(hashes) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(np.repeat(starts[:-1], sizes) + group, minlength=starts[-1]) & 1).tobytes()
    return [packed[start // 8 : end // 8] for start, end in zip(starts, starts[1:])]


def in_equal_groups(odd: list[bytes]) -> np.ndarray:
    """Odd counts of several sets as rows of a matrix, for the number of groups that the smallest of them has."""
    shortest = min(map(len, odd))
    return np.array([np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, shortest // 8)) for bits in odd])


class CountTree:
    """A packed R-tree of n-gram sets as points of group counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        # Neighbours in size, then in their coordinates, share a box.
        self.order = np.lexsort((*points.T[:4], sizes))
        # Levels from the sets up: the upper corner of each box and the smallest size in it.
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, smallest = self.levels[-1]
            starts = np.arange(0, len(smallest), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), smallest[starts]))

    def near(self, i: int, percent: int, earlier: bool = False) -> np.ndarray:
        """Sets after the ``i``-th in order that may share ``percent`` of the union with it, by their points.

        With ``earlier``, those before it too.
        """
        point, size = self.levels[0][0][i], int(self.levels[0][1][i])
        first, least = (0, -(-size * percent // 100)) if earlier else (i, size)
        boxes = np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[level]
            # Sets come in order of size, so no box before that of the first set is wanted, nor one of much larger sets.
            boxes = boxes[(boxes >= first // FANOUT**level) & (smallest[boxes] * percent <= size * 100)]
            shared = np.minimum(corners[boxes], point).sum(axis=1)
            boxes = boxes[shared * (100 + percent) >= percent * (size + np.maximum(smallest[boxes], least))]
            if level:
                boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                boxes = boxes[boxes < len(self.levels[level - 1][1])]
        return boxes[boxes != i] if earlier else boxes[boxes > i]


def _links(hashes: np.ndarray, cuts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets that share ``percent`` of their union, but for pairs already connected by earlier ones."""
    tree = CountTree(count_points(hashes, cuts), np.diff(cuts))
    sets = [hashes[cuts[i] : cuts[i + 1]] for i in tree.order]
    root = np.arange(len(sets))
    for i, own in enumerate(sets):
        near = tree.near(i, percent) if len(own) else tree.order[:0]
        for j in near[root[near] != root[i]]:
            if root[i] == root[j]:
                continue
            common = len(np.intersect1d(own, sets[j], assume_unique=True))
            if common * 100 >= percent * (len(own) + len(sets[j]) - common):
                root[root == root[j]] = root[i]
                yield int(tree.order[i]), int(tree.order[j])


def _runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows with the same key, which follow one another.  Python objects are made for few rows beyond these."""
    rows = (row for batch in batches for at in range(0, len(batch), TILE) for row in batch.slice(at, TILE).to_pylist())
    for _, run in groupby(rows, key=lambda row: row[key]):
        yield list(run)


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])


def _search(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links among the texts of each search; rows with the same id are one document."""
    for run in _runs_of(batches, "search"):
        rows = list({row["doc_id"]: row for row in run}.values())
        hashes, cuts = ngram_sets(pa.array([row["text"] for row in rows], pa.large_string()), n)
        yield _pair_batch([(rows[i]["doc_id"], rows[j]["doc_id"]) for i, j in _links(hashes, cuts, percent)])


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, spanning: bool) -> Iterator[pa.RecordBatch]:
    """Pairs between the parts of each group that may be similar by their points and odd counts.

    With ``spanning``, only as many as it takes to connect these parts, and for each set the most alike first.
    """
    for rows in _runs_of(batches, "key"):
        tree = CountTree(np.array([row["point"] for row in rows], dtype=np.int32), np.array([row["n_shingles"] for row in rows]))
        ids, parts = (np.array([rows[i][column] for i in tree.order]) for column in ("id", "part"))
        odd, sizes = in_equal_groups([rows[i]["odd"] for i in tree.order]), tree.levels[0][1]
        part = np.unique(parts, return_inverse=True)[1]
        # Every pair has a set outside the largest part, so those in it need no search of their own.
        largest = part == np.bincount(part).argmax()
        pairs = []
        for i in np.flatnonzero(~largest):
            near = tree.near(i, percent, earlier=True)
            near = near[(part[near] != part[i]) & (largest[near] | (near > i))]
            differ = np.bitwise_count(odd[near] ^ odd[i]).sum(axis=1, dtype=np.int64)
            alike = differ * (100 + percent) <= (100 - percent) * (sizes[near] + sizes[i])
            near = near[alike][np.argsort(differ[alike], kind="stable")]
            while spanning and len(near):
                pairs.append((i, near[0]))
                part[part == part[near[0]]] = part[i]
                near = near[part[near] != part[i]]
            pairs += [(i, j) for j in near]
        if pairs:
            yield _pair_batch([(max(ids[i], ids[j]), min(ids[i], ids[j])) for i, j in pairs])


def near_duplicates(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)`` whose distinct ``n``-word shingles agree by ``percent`` of their union.

    A text of fewer words has one shingle of them all.  Texts without words,
    null ones too, have none and are linked with nothing.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id that can be reached by links,
    itself included).  Rows with the same id are taken for one document.  A row
    without an id is grouped with its copies only.  Other columns are ignored.
    """
    store = Store.for_run(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    describe = partial(_describe, n=n, percent=percent, counts=word_counts(docs))
    schema = "doc_id long, n_shingles long, set_id string, mark long, point array<int>, odd binary, keys array<long>"
    described = store.stage("sets", docs.mapInArrow(describe, schema))
    with_words = described.filter("n_shingles > 0")
    copies = store.stage(
        "copies",
        with_words.groupBy("set_id", "mark", "n_shingles", "point", "odd").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
        ),
    )
    sets = copies.filter("first_id IS NOT NULL").select(F.col("first_id").alias("id"), "mark", "n_shingles", "point", "odd")

    # Sets are known by their marks here, so that copies share everything and meet nobody.
    keys = with_words.select("mark", F.explode("keys").alias("key"))
    met = store.stage("groups", _of_different_members(store.stage("met", _of_several(keys, "key", "mark", "low").distinct())))

    links = _searched(docs, store.stage("stars", _stars(met, sets, percent)), n, percent)
    found = connected(links, store)
    for spanning in (True, False):
        pairs = store.stage("pairs", _left_over(met, sets, found, percent, spanning))
        if pairs.isEmpty():
            break
        links = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        found = connected(links.unionByName(_searched(docs, pairs, n, percent)), store)

    of_copies = copies.join(found.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "set_id", "n_copies", F.coalesce("component", "first_id").alias("component_id")
    )
    grouped = join_groups(with_words.select("doc_id", "n_shingles", "set_id"), store.stage("found", of_copies), "set_id", "n_copies")
    alone = described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id").unionByName(alone)


def _of_several(rows: DataFrame, key: str, value: str, low: str) -> DataFrame:
    """Rows whose ``key`` comes with more than one ``value``, with the smallest of these as ``low``; shuffles them once."""
    of_key = Window.partitionBy(key)
    ends = rows.withColumn(low, F.min(value).over(of_key)).withColumn("_top", F.max(value).over(of_key))
    return ends.filter(F.col(low) < F.col("_top")).drop("_top")


def _of_different_members(met: DataFrame) -> DataFrame:
    """One group of all that have the same members: ``met (key, mark, ...)`` has each member of a group once."""
    members = [F.bit_xor(F.xxhash64("mark", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1)]
    groups = met.groupBy("key").agg(*members, F.count("*").alias("n"))
    return met.join(groups.groupBy("members_0", "members_1", "n").agg(F.min("key").alias("key")), "key", "left_semi")


def _stars(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each set one set of its groups that may be similar: a, b.  Sets of a group are compared with its first one only."""
    ends = met.filter("mark > low").select("mark", "low").distinct()
    a = sets.select(F.col("id").alias("a"), "mark", F.col("n_shingles").alias("n_a"), F.col("point").alias("p_a"))
    b = sets.select(F.col("id").alias("b"), F.col("mark").alias("low"), F.col("n_shingles").alias("n_b"), F.col("point").alias("p_b"))
    common = F.aggregate(F.zip_with("p_a", "p_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    alike = common * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))
    return ends.join(a, "mark").join(b, "low").filter(alike).groupBy("a").agg(F.min_by("b", "low").alias("b"))


def _left_over(met: DataFrame, sets: DataFrame, found: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs that may be similar in groups whose sets are not all connected yet: a, b.  See ``_candidates``."""
    parts = sets.join(found, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    # Points are large, so only members of such groups get theirs.
    members = met.select("key", "mark").join(parts.select("mark", "part"), "mark")
    return (
        _of_several(members, "key", "part", "one")
        .select("key", "mark")
        .join(parts, "mark")
        .select("key", "id", "part", "n_shingles", "point", "odd")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_candidates, percent=percent, spanning=spanning), "a long, b long")
        .distinct()
    )


def _searched(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links among the documents around each ``b`` of ``pairs (a, b)``; many are dealt into tiles, with ``b`` in all of them."""
    around = pairs.groupBy("b").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n_pairs"))
    tile = F.pmod(F.xxhash64("a"), F.col("tiles")).cast("int")
    places = (
        join_groups(pairs, around, "b", "n_pairs")
        .select(F.col("a").alias("id"), "b", tile.alias("tile"))
        .unionByName(around.select(F.col("b").alias("id"), "b", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")))
    )
    sent = places.groupBy("id").agg(F.collect_list(F.concat_ws("/", "b", "tile")).alias("searches"))
    # There are no more tiles than pairs, so at most two places for each pair.
    texts = docs.join(sent_if_small(sent, 2 * pairs.count()), F.col("doc_id") == F.col("id"))
    return (
        texts.select("doc_id", "text", F.explode("searches").alias("search"))
        .repartition("search")
        .sortWithinPartitions("search")
        .mapInArrow(partial(_search, n=n, percent=percent), "a long, b long")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by group."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, percent=90)
