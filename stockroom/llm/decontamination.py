"""Finding passages of benchmark items in documents with a Wu-Manber multi-pattern search.

The test strings are all windows of ten words of the benchmark's items, the symbols are words.  A
table of shifts says, for the last two words before a position, how far the search may move on
because no test string ends there or soon after.  Where the shift is zero, the hash of the words
selects a bucket of test strings, and comparing them word by word decides.

The search is made for one block of the benchmark after another.  A block has a fixed greatest
size, so what is sent to the tasks doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.arrays import ranges, slices, strings
from stockroom.llm.text import stored

#: Words of a test string.  An item of fewer words is one test string.
WINDOW = 10
#: Bytes of benchmark words that one search holds, and words of an item that stay together.
BLOCK_BYTES, SEGMENT_WORDS = 4 << 20, 1_000
#: Letters and digits of ASCII and all other characters form words; capital A to Z are lower-cased.
_AS_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Entries of the shift table, and positions that one search cursor covers.
SHIFTS, LANE = 1 << 20, 512
#: Bytes of a text that are split into words at once.
PART_BYTES = 1 << 20
_FOUND = pa.struct([("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


def words_of(text: str) -> Iterator[list[bytes]]:
    """The text's words, a part of the text at a time."""
    data, at = text.encode().translate(_AS_WORDS), 0
    while at < len(data):
        end = data.find(b" ", at + PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for every row of equally long columns."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class TestStrings:
    """Test strings of one length and the tables that a search for them needs."""

    __test__ = False  # not a test case, whatever its name says to pytest

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """``windows`` holds the word codes of a test string in each row, ``items`` its item."""
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        hashes = _hashes(list(windows.T))
        order = np.lexsort((*windows.T, hashes))
        windows, items, hashes = windows[order], items[order], hashes[order]
        new = np.r_[True, (windows[1:] != windows[:-1]).any(axis=1)]
        self.windows, self.hashes = windows[new], hashes[new]
        self.items, self.first_item = items, np.r_[np.flatnonzero(new), len(items)]
        self.shifts = np.full(SHIFTS, self.length - self.block + 1, np.uint8)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shifts, self._places([self.windows[:, end - i] for i in range(self.block)]),
                          self.length - 1 - end)

    @staticmethod
    def _places(block: list[np.ndarray]) -> np.ndarray:
        return (_hashes(block) % np.uint64(SHIFTS)).astype(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where test strings end in ``codes``, and which."""
        at = np.arange(self.length - 1, len(codes), LANE)
        stop, zero = np.minimum(at + LANE, len(codes)), [np.empty(0, np.int64)]
        while len(at):
            shift = self.shifts[self._places([codes[at - i] for i in range(self.block)])]
            zero.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        ends = np.concatenate(zero)
        hashes = _hashes([codes[ends - i] for i in range(self.length - 1, -1, -1)])
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        which, ends = ranges(low, high - low), np.repeat(ends, high - low)
        same = np.ones(len(ends), bool)
        for i in range(self.length):
            same &= codes[ends - i] == self.windows[which, self.length - 1 - i]
        return ends[same], which[same]


class Search:
    """Finds one block of the benchmark in texts."""

    def __init__(self, segments: list[tuple[str, bytes]]):
        """``segments``: items' ids with words of theirs, joined by spaces."""
        self.ids = sorted({item for item, _ in segments})
        number, self.codes = {item: i for i, item in enumerate(self.ids)}, {}
        found: dict[int, list] = {}
        for item, words in segments:
            coded = np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words.split()], np.int32)
            length = min(WINDOW, len(coded))
            windows = np.lib.stride_tricks.sliding_window_view(coded, length)
            found.setdefault(length, []).append((windows, np.full(len(windows), number[item])))
        self.tests = [TestStrings(*map(np.concatenate, zip(*parts))) for parts in found.values()]

    def _coded(self, text: str) -> list[np.ndarray]:
        """The codes of the text's words, 0 for a word that no item has, and a 0 that ends the text."""
        return [*(np.fromiter(map(self.codes.get, w, repeat(0)), np.int32, len(w)) for w in words_of(text)),
                np.zeros(1, np.int32)]

    def __call__(self, texts: list[str]) -> list[dict | None]:
        """Per text the runs of words that test strings cover and the items they come from."""
        parts = [self._coded(t) for t in texts]
        starts = np.cumsum([0, *(sum(map(len, p)) for p in parts)])
        codes = np.concatenate([c for p in parts for c in p])
        edges, pairs = np.zeros(len(codes) + 1, np.int64), []
        for tests in self.tests:
            ends, which = tests.find(codes)
            np.add.at(edges, ends - tests.length + 1, 1)
            np.add.at(edges, ends + 1, -1)
            hits = np.unique((np.searchsorted(starts, ends, "right") - 1) * len(tests.windows) + which)
            text, which = np.divmod(hits, len(tests.windows))
            sizes = tests.first_item[which + 1] - tests.first_item[which]
            pairs.append(np.repeat(text, sizes) * len(self.ids) + tests.items[ranges(tests.first_item[which], sizes)])
        inside = np.r_[False, np.cumsum(edges)[:-1] > 0, False]
        first, last = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:]) - 1
        found: list[dict | None] = [None] * len(texts)
        owner = np.searchsorted(starts, first, "right") - 1
        for i, a, b in zip(owner.tolist(), (first - starts[owner]).tolist(), (last - starts[owner]).tolist()):
            found[i] = found[i] or {"runs": [], "items": []}
            found[i]["runs"].append({"first": a, "last": b})
        for i, item in zip(*(x.tolist() for x in np.divmod(np.unique(np.concatenate(pairs)), len(self.ids)))):
            found[i]["items"].append(self.ids[item])
        return found


@F.arrow_udf(T.LongType())
def _n_words(texts: pa.Array) -> pa.Array:
    return pa.array([sum(map(len, words_of(t or ""))) for t in strings(texts)], pa.int64())


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _segments(texts: pa.Array) -> pa.Array:
    """An item's words in overlapping segments that together hold all of its windows."""
    found = []
    for text in strings(texts):
        words = [w for part in words_of(text or "") for w in part]
        starts = range(0, max(len(words) - WINDOW + 1, min(len(words), 1)), SEGMENT_WORDS)
        found.append([b" ".join(words[s:s + SEGMENT_WORDS + WINDOW - 1]) for s in starts])
    return pa.array(found, pa.list_(pa.binary()))


def _finder(segments: list[tuple[str, bytes]]):
    search = Search(segments)

    @F.arrow_udf("struct<runs:array<struct<first:int,last:int>>,items:array<string>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(strings(batch)):
                yield pa.array(search(part), _FOUND)

    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its ``n_words``, the number ``n_hit`` of them that lie in a test
    string of the benchmark, and the sorted ids ``items`` of the items those come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored.  A NULL or empty text has no words: such a document has no hits, such an
    item no test strings.  Repeated rows and NULL ids of documents keep a row each.  Items that
    repeat an id count as one, and a NULL item id is listed as an empty text.
    """
    segments = stored(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                                       F.explode(_segments("text")).alias("words")).distinct(), "test-strings")
    size = segments.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = [docs.sparkSession.createDataFrame([], "digest string, runs array<struct<first:int,last:int>>, items array<string>")]
    for block in range(blocks):
        own = segments.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        if own:
            hit = docs.select("text", _finder([tuple(s) for s in own])("text").alias("found")).where("found IS NOT NULL")
            # Copies of a text have the same passages, so one of them stands for all.
            found.append(stored(hit.groupBy(F.sha2("text", 256).alias("digest"))
                                .agg(F.any_value("found").alias("found")).select("digest", "found.*"), "passages"))
    covered = F.transform(F.flatten(F.collect_list("runs")), lambda r: F.sequence(r["first"], r["last"]))
    # Stored, its size is known: mostly small enough to reach the documents without a shuffle.
    merged = stored(reduce(DataFrame.unionAll, found).groupBy("digest").agg(
        F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")), "passages-merged")
    return (docs.select("doc_id", _n_words("text").alias("n_words"), F.sha2("text", 256).alias("digest"))
            .join(merged, "digest", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
