"""Near-duplicate groups by SimHash fingerprints.

Only distinct fingerprints are compared, so copies of a text cost nothing.  A
fingerprint is cut into segments, and the counts of set bits per segment make a
point on a grid.  Changing one bit moves the point by one step, so fingerprints
that differ in at most ``2 r`` bits have points at most ``2 r`` steps apart
(Manhattan distance), and then some grid point lies within ``r`` steps of both.
Every fingerprint is sent to all grid points within ``r`` steps; those that meet
no other fingerprint there have no partner and are done.  The rest are tried
once more on a second grid with other segments, which few pass by chance.

The remaining ones are verified exactly in the same way, one level deeper: two
fingerprints differ in at most ``2 r`` bits exactly if some 64-bit value differs
from each in at most ``r`` bits.  Fingerprints that share such a value are
linked to the smallest of them, never pair by pair, so a large group of near
copies costs no more than its members.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstar.llm.texts import map_texts
from deedstar.operators.components import connected_components
from deedstar.session import reliable_checkpoint

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
SEGMENT_BITS = 4
# Two ways to cut 64 bits into 16 segments: neighboring bits, and every 16th bit.
ADJACENT_BITS = [0xF << i for i in range(0, 64, SEGMENT_BITS)]
SPREAD_BITS = [0x0001_0001_0001_0001 << i for i in range(16)]
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        spans = zip(starts[at : min(count, at + _SHINGLES_AT_ONCE)].tolist(), last[at : at + _SHINGLES_AT_ONCE].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id and ``simhash``.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space.  A text with fewer words than a shingle is one shingle; NULL and
    blank texts have the fingerprint 0.
    """
    return map_texts(docs, lambda texts: [[fingerprint(t, shingle_words) for t in texts]], "simhash long")


def grid_point(bits: Column, segments: list[int]) -> Column:
    """The counts of set bits in 16 segments, given as masks of 4 bits, one hexadecimal digit each."""
    point = F.lit(0).cast("long")
    for i, mask in enumerate(segments):
        ones = F.bit_count(bits.bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("long")))
        point = point.bitwiseOR(F.shiftleft(ones.cast("long"), SEGMENT_BITS * i))
    return point


def grid_steps(point: Column) -> Column:
    """A grid point and the points one step away."""
    steps = [point]
    for i in range(0, 64, SEGMENT_BITS):
        digit = F.shiftrightunsigned(point, i).bitwiseAND(F.lit(15))
        one = F.lit(1 << i).cast("long")
        steps += [F.when(digit < SEGMENT_BITS, point + one), F.when(digit > 0, point - one)]
    return F.array_compact(F.array(*steps))


def bit_flips(bits: Column) -> Column:
    """A 64-bit value and the values that differ from it in one bit."""
    return F.array(bits, *[bits.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(64)])


def _meeting_on_grid(distinct: DataFrame, segments: list[int], steps: int) -> DataFrame:
    """The fingerprints that meet another one within ``steps`` of both their grid points."""
    cells = distinct.select("simhash", grid_point(F.col("simhash"), segments).alias("cell"))
    for _ in range(steps):
        cells = cells.select("simhash", F.explode(grid_steps(F.col("cell"))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("simhash").alias("lo"), F.max("simhash").alias("hi"))
    shared = shared.where(F.col("lo") != F.col("hi")).select("cell")
    return reliable_checkpoint(cells.join(shared, "cell", "left_semi").select("simhash").distinct())


def linked_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) that connect all values of ``simhash`` at ``max_distance`` or fewer differing bits.

    ``distinct`` has one row per fingerprint.  ``max_distance`` is even: both
    fingerprints of a link move half of it.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be an even number")
    candidates = distinct.select("simhash")
    for segments in (ADJACENT_BITS, SPREAD_BITS):
        candidates = _meeting_on_grid(candidates, segments, max_distance // 2)
    meeting = candidates.select("simhash", F.col("simhash").alias("value"))
    for _ in range(max_distance // 2):
        meeting = meeting.select("simhash", F.explode(bit_flips(F.col("value"))).alias("value"))
    # At most as many fingerprints meet in a value as there are flips of its bits.
    groups = meeting.groupBy("value").agg(F.collect_set("simhash").alias("members")).where(F.size("members") > 1)
    links = groups.select(F.array_min("members").alias("src"), F.explode("members").alias("dst"))
    return links.where(F.col("src") != F.col("dst")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document itself included.  NULL ids take part and never name a group,
    unless no document of it has an id.
    """
    hashed = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(linked_fingerprints(distinct.select("simhash"), max_distance))
    named = distinct.join(components.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    named = reliable_checkpoint(named)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("simhash", "component_id")
    return hashed.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so unrelated texts that share an id all
    stay.  Rows without an id take part, and stay only if no row of their group
    has one.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.hash("text"))
    rows = docs.withColumn("_row", key)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_distance)
    first = groups.select(F.col("component_id").alias("_row")).distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
