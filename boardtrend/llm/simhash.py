"""Near duplicates by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked.  The bits are cut
into bands such that two linked fingerprints agree on at least two of them;
fingerprints that share a pair of bands meet in one bucket.  There they are
compared bit-sliced: one machine word holds one bit of 64 fingerprints, and a
few bitwise operations count the differing bits of all 64 at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.components import connected_components
from boardtrend.llm.tables import map_batches, read_table, stored
from boardtrend.llm.words import LOWER, blocks, find_words, join_words

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BUCKET_ROWS = 1024  # a larger bucket is compared part by part
COMPARED_ROWS = 1 << 15
CHUNK = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, starts: np.ndarray, ends: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the words at these places of ``text``, in which one space lies between two words."""
    if not len(starts):
        return 0
    last = max(1, len(starts) - shingle_words + 1)
    begins, stops = starts[:last].tolist(), ends[min(shingle_words, len(ends)) - 1 :].tolist()
    view, digest, counts = memoryview(text), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, last, CHUNK):
        hashes = np.array([digest(view[a:b], SEED) for a, b in zip(begins[at : at + CHUNK], stops[at : at + CHUNK], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row; null text has no words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = find_words(part.column("text"), LOWER)
                text, start, end = join_words(words)
                found = [fingerprint(text, start[a:b], end[a:b], shingle_words) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").transform(map_batches, compute, f"doc_id {id_type}, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b (the highest first) of all values, 64 to a machine word."""
    padded = np.zeros(-(-len(values) // 64) * 64, ">u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8)).reshape(-1, 64)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def near_lanes(planes: np.ndarray, queries: np.ndarray, words: np.ndarray, radius: int) -> np.ndarray:
    """Of each query, the lanes of its machine word within ``radius`` bits, as a bit mask.

    Three counter planes and a carry that stays set count up to 7 differing
    bits.  Queries whose lanes are all beyond the radius are given up early.
    """
    near, alive = np.zeros(len(queries), np.uint64), np.arange(len(queries))
    ones = twos = fours = over = near
    for bit in range(64):
        wanted = np.uint64(0) - ((queries[alive] >> np.uint64(63 - bit)) & np.uint64(1))
        carry = planes[bit][words[alive]] ^ wanted
        ones, carry = ones ^ carry, ones & carry
        twos, carry = twos ^ carry, twos & carry
        fours, carry = fours ^ carry, fours & carry
        over = over | carry
        if bit % 8 == 7:
            lanes = ~(over | _exceeds(ones, twos, fours, radius))
            keep = lanes != 0
            alive, ones, twos, fours, over, lanes = (x[keep] for x in (alive, ones, twos, fours, over, lanes))
            if not len(alive):
                return near
    near[alive] = lanes
    return near


def _exceeds(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count, at most 7, is above ``radius``."""
    above, equal = np.uint64(0), ALL
    for plane, value in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & value:
            equal = equal & plane
        else:
            above, equal = above | (equal & plane), equal & ~plane
    return above


def link_buckets(values: np.ndarray, bucket: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of a bucket which chains of near values join.

    ``bucket`` rises along the rows.  One link for each value that isn't the
    first of its chain, rather than one for each near pair.
    """
    queries, place = values.astype(np.uint64), np.arange(len(values))
    planes, root = bit_planes(queries), place.copy()
    stop = np.searchsorted(bucket, bucket, side="right")
    for step in range(int((((stop - 1) // 64) - place // 64).max(initial=-1)) + 1):
        rows = np.flatnonzero((stop - 1) // 64 >= place // 64 + step)
        lanes = near_lanes(planes, queries[rows], rows // 64 + step, radius)
        hit = np.flatnonzero(lanes)
        for at in range(0, len(hit), 4096):
            some = hit[at : at + 4096]
            bits = np.unpackbits(lanes[some].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            left, lane = np.nonzero(bits)
            left = rows[some][left]
            right = (left // 64 + step) * 64 + lane
            good = (right > left) & (right < stop[left])
            _join(root, left[good], right[good])
    root = _roots(root)
    moved = np.flatnonzero(root != place)
    return values[moved], values[root[moved]]


def _roots(root: np.ndarray) -> np.ndarray:
    while (further := root[root]).tobytes() != root.tobytes():
        root = further
    return root


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair, smaller root first."""
    while len(left):
        root[:] = _roots(root)
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    if not 0 <= radius <= 6:
        raise ValueError("the counters tell distances up to 6 bits")
    edges = [64 * band // (radius + 2) for band in range(radius + 3)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:], strict=False)]
    keys = [F.struct(F.lit(n).alias("pair"), F.col("fingerprint").bitwiseAND(_signed(a | b)).alias("bits")) for n, (a, b) in enumerate(combinations(masks, 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    parts = keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key", F.ceil(F.col("rows") / bucket_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = keyed.join(parts, "key").withColumn("part", part).select(
        "fingerprint", "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part",
    )  # each part of a bucket meets each other one, and itself
    met = met.groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(F.collect_list("fingerprint").alias("values"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("values")
            ends, values = np.cumsum(lists.value_lengths().to_numpy()), lists.flatten().to_numpy().view(np.uint64)
            begin = 0
            while begin < len(values):
                stop = ends[min(np.searchsorted(ends, begin + COMPARED_ROWS), len(ends) - 1)]
                rows = np.arange(begin, stop)
                a, b = link_buckets(values[rows], np.searchsorted(ends, rows, side="right"), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                begin = stop

    return met.select("values").transform(map_batches, compare, "a long, b long").distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents linked by fingerprints that differ in ``radius`` bits or fewer.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id reachable over links.  Words
    are lower-cased in A-Z only; a text of fewer words than a shingle is one
    shingle, and one without words has fingerprint zero.  A null doc_id never
    names a component that has another.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    trees = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    placed = distinct.join(trees, distinct["fingerprint"] == trees["node"], "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate_near(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates."""
    dropped = near_duplicates(docs, shingle_words, radius).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
