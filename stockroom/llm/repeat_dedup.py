"""Removal of passages that earlier documents hold already, found with suffix arrays.

One suffix array over a whole corpus can't be split.  Here every 50-byte string goes to a shard that
its own bytes choose: the smallest hash among its short pieces is the same wherever the string
stands, so all its occurrences meet under that key.  Neighbouring strings with one key form a
passage.  Passages that are equal as a whole are found by digests; only of keys with several
different passages are the bytes compared, one copy of each passage, in suffix arrays with
common-prefix lengths.  A key with more passages than a shard should hold, as a common phrase has,
is split further: there each 50-byte string is looked up by itself.

Bitmaps tell every task which passages the next step needs, so the texts are read again where they
lie and not shuffled.  A bit that two passages share lets one through that isn't needed, which
costs a row and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrays import ranges, slices, strings
from stockroom.llm.near_dedup import _mixed
from stockroom.llm.text import stored

#: Bytes of the shortest repeat that is removed, and of the pieces that are hashed.
LENGTH, PIECE = 50, 16
#: Strings that can follow one another and share a piece; longer runs, as in periodic text, are cut.
RUN = LENGTH - PIECE + 1
#: Passages that one suffix array holds, about; the number of shards follows from it.
SHARD_ROWS = 10_000
#: Most bits of a bitmap, 64 MB, and the bits of one of its pages.
BITS, PAGE = 1 << 29, 1 << 16
#: Bit numbers that a task sorts at a time.
HELD = 1 << 22
#: Bytes that a suffix's first number holds.
WORD_BYTES = 7
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every piece of ``PIECE`` bytes."""
    # Eight bytes fit into a number as they are, so only their second half is mixed in.
    half, size = data.astype(np.uint64), 1
    while size < PIECE // 2:
        half = half[:-size] | half[size:] << np.uint64(8 * size)
        size *= 2
    return _mixed(_mixed(half[:-size] + np.uint64(1)) * FACTOR + half[size:])


def smallest(hashes: np.ndarray) -> np.ndarray:
    """For every string of ``LENGTH`` bytes the smallest hash of its pieces."""
    span = 1
    while span * 2 <= RUN:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    rest = RUN - span
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


class Passages:
    """The passages of some texts: runs of strings with one key.

    ``data`` holds the texts one after another.  Of each passage ``text`` is the number of its text,
    ``at`` its place in ``data``, ``start`` that in its text, and ``length`` its bytes.
    """

    def __init__(self, texts: list[str]):
        parts = [t.encode() for t in texts]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        stops = np.cumsum(lengths)
        if len(self.data) < LENGTH:
            self.pieces = self.key = np.empty(0, np.uint64)
            self.text = self.at = self.start = self.length = np.empty(0, np.int64)
            return
        self.pieces = piece_hashes(self.data)
        keys = smallest(self.pieces)
        new = np.r_[True, keys[1:] != keys[:-1]]
        # A text's last strings end where it ends; what begins later would reach into the next text.
        new[stops[stops < len(keys)]] = True
        last = np.maximum(stops - LENGTH + 1, stops - lengths)
        new[last[last < len(keys)]] = True
        runs = np.flatnonzero(new)
        text = np.searchsorted(stops, runs, "right")
        inside = runs + LENGTH <= stops[text]
        count = np.diff(np.r_[runs, len(keys)])[inside]
        runs, text = runs[inside], text[inside]
        cuts = (count + RUN - 1) // RUN
        number = ranges(np.zeros(len(cuts), np.int64), cuts)
        self.at = np.repeat(runs, cuts) + number * RUN
        self.text = np.repeat(text, cuts)
        self.length = np.minimum(np.repeat(count, cuts) - number * RUN, RUN) + LENGTH - 1
        self.start = self.at - (stops - lengths)[self.text]
        self.key = keys[self.at]

    def digests(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """A hash of each range of ``data``; its pieces leave no byte out."""
        total = np.full(len(at), length, np.uint64)
        for i in range(6):
            total = _mixed(total * FACTOR + self.pieces[at + (length - PIECE) * i // 5])
        return total.view(np.int64)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Passages]]:
    """The ids and passages of documents, a bounded number of characters at a time."""
    for batch in batches:
        ids, at = batch["doc_id"].to_numpy(), 0
        for texts in slices(strings(batch["text"])):
            yield ids[at:at + len(texts)], Passages(texts)
            at += len(texts)


def _key_hash(key: np.ndarray) -> np.ndarray:
    # The smallest of many hashes is rarely a large number, so it is mixed again.
    return _mixed(key + FACTOR)


def _place_hash(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(doc_id.astype(np.int64).view(np.uint64)) + start.astype(np.uint64))


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % np.uint64(8 * len(bitmap))
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bits_for(rows: int) -> int:
    """Bits of a bitmap that so many rows fill to a quarter at most, unless that is too large."""
    return min(BITS, max(PAGE, 1 << (4 * rows).bit_length()))


def _bitmap(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int,
            size: int) -> Broadcast:
    """For all tasks, a bitmap of ``size`` bits; those are set that ``hashes`` hits ``least`` times or more.

    Two bytes a number are shuffled: its place in its page.
    """

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        numbers = np.sort((np.concatenate(held) % np.uint64(size)).astype(np.uint32))
        pages, first = np.unique(numbers // PAGE, return_index=True)
        offsets = np.r_[first, len(numbers)].astype(np.int32) * 2
        places = pa.Array.from_buffers(pa.binary(), len(pages), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer((numbers % PAGE).astype(np.uint16))])
        return pa.RecordBatch.from_arrays([pa.array(pages.astype(np.int32)), places], ["page", "places"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for numbers in hashes(batches):
            held.append(numbers)
            count += len(numbers)
            if count >= HELD:
                yield packed(held)
                held, count = [], 0
        if count:
            yield packed(held)

    def page(table: pa.Table) -> pa.Table:
        pages = table["page"].to_numpy()
        places = table["places"].to_pylist()
        out = []
        for number in np.unique(pages):
            hit = np.frombuffer(b"".join(places[i] for i in np.flatnonzero(pages == number)), np.uint16)
            out.append((int(number), np.packbits(np.bincount(hit, minlength=PAGE) >= least, bitorder="little").tobytes()))
        return pa.table({"page": pa.array([n for n, _ in out], pa.int32()), "places": pa.array([b for _, b in out], pa.binary())})

    kind = "page int, places binary"
    pages = rows.mapInArrow(sent, kind).groupBy(F.shiftright("page", 4)).applyInArrow(page, kind).toArrow()
    bitmap = np.zeros((size // PAGE, PAGE // 8), np.uint8)
    for number, places in zip(pages["page"].to_pylist(), pages["places"]):
        bitmap[number] = np.frombuffer(places.as_buffer(), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bitmap.ravel())


def suffix_array(data: np.ndarray, ends: np.ndarray, depth: int = LENGTH, shortest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of the parts in ``data`` in order, each up to its part's end (``ends`` per byte),
    and the bytes that each has in common with the one before it.

    Suffixes of fewer than ``shortest`` bytes are left out.  Ranks by the first 7 bytes, which fit into
    a number, are put together by twos or threes until they take in ``depth`` bytes; the same ranks
    then give the common lengths.  Suffixes that agree that far stand in any order, and their
    common length is at least ``depth``.
    """
    n = len(data)
    place, letters = np.arange(n), np.r_[data, np.zeros(WORD_BYTES, np.uint8)].astype(np.int64) + 1
    words = np.zeros(n, np.int64)
    for i in range(WORD_BYTES):
        words = words << 9 | letters[i:i + n]
    # Nine bits a byte leave 0 for what lies behind a part's end.
    beyond = 9 * (WORD_BYTES - np.minimum(ends - place, WORD_BYTES))
    words = words >> beyond << beyond
    size, levels, at = WORD_BYTES, [np.unique(words, return_inverse=True)[1] + 1], place
    sizes = [size]
    while True:
        rank, size = levels[-1], sizes[-1]
        base = int(rank.max()) + 1
        times = 3 if base**3 < 1 << 63 else 2
        if size * times >= depth:
            at = np.flatnonzero(ends - place >= shortest)
        number = rank[at]
        for i in range(1, times):
            after = at + i * size
            number = number * base + np.where(after < ends[at], rank[np.minimum(after, n - 1)], 0)
        if size * times >= depth:
            break
        levels.append(np.unique(number, return_inverse=True)[1] + 1)
        sizes.append(size * times)
    sort = np.argsort(number)
    order, number = at[sort], number[sort]
    common = np.zeros(len(order), np.int64)
    left = np.minimum.reduce([(ends[order] - order)[:-1], (ends[order] - order)[1:]])
    equal = number[1:] == number[:-1]
    common[1:][equal] = np.minimum(left[equal], size * times)
    pair = np.flatnonzero(~equal)
    a, b, left, shared = order[pair], order[pair + 1], left[pair], np.zeros(len(pair), np.int64)
    for size, rank in zip(reversed(sizes), reversed(levels)):
        for _ in range(2):
            same = np.flatnonzero(left - shared >= size)
            same = same[rank[a[same] + shared[same]] == rank[b[same] + shared[same]]]
            shared[same] += size
    open_ = np.flatnonzero(shared < left)
    differ = words[a[open_] + shared[open_]] ^ words[b[open_] + shared[open_]]
    alike = WORD_BYTES - np.searchsorted(1 << 9 * np.arange(WORD_BYTES), differ, "right")
    shared[open_] = np.minimum(shared[open_] + alike, left[open_])
    common[pair + 1] = shared
    return order, common


def _earlier_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one shard's passages, the ranges that a document before the passage's own one holds.

    Neighbours in the suffix array with ``LENGTH`` bytes or more in common form an interval, which
    has all places of a string.
    """
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    if not len(table):
        return
    parts = table["part"].to_pylist()
    data = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    stops = np.cumsum(lengths)
    part_of = np.repeat(np.arange(len(parts)), lengths)
    owner = table["doc_id"].to_numpy()[part_of]
    order, common = suffix_array(data, stops[part_of], shortest=LENGTH)
    opens = np.flatnonzero(common < LENGTH)
    first = owner.copy()
    first[order] = np.repeat(np.minimum.reduceat(owner[order], opens), np.diff(np.r_[opens, len(order)]))
    at = np.flatnonzero(first < owner)
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (part_of[at[1:]] != part_of[at[:-1]])][:len(at)])
    own = part_of[at[new]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(owner[at[new]]), pa.array(at[new] - (stops - lengths)[own] + table["start"].to_numpy()[own], pa.int32()),
         pa.array(np.diff(np.r_[new, len(at)]) + LENGTH - 1, pa.int32())], ["doc_id", "start", "length"])


def _compared_as_a_whole(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Passages under keys that two documents share: ``doc_id``, ``start``, ``length``, and whether an
    ``earlier`` document has the whole passage.

    Of the others only those are given whose key has different passages, since these can have
    strings in common.  ``common`` is the key if it has more of them than a shard should hold.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, p in _documents(batches):
            use = np.flatnonzero(_is_set(shared.value, _key_hash(p.key)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[p.text[use]]), pa.array(p.key[use].view(np.int64)), pa.array(p.digests(p.at[use], p.length[use])),
                 pa.array(p.start[use], pa.int32()), pa.array(p.length[use], pa.int32())],
                ["doc_id", "key", "digest", "start", "length"])

    # One shuffle and one sort serve all windows.
    rows = (docs.mapInArrow(digested, "doc_id long, key long, digest long, start int, length int")
            .repartition("key").sortWithinPartitions("key", "digest", "doc_id"))
    key, equal = Window.partitionBy("key"), Window.partitionBy("key", "digest").orderBy("doc_id")
    several = (F.min("digest").over(key) < F.max("digest").over(key)) & (F.min("doc_id").over(key) < F.max("doc_id").over(key))
    told = (rows.withColumn("several", several).withColumn("earlier", F.first("doc_id").over(equal) < F.col("doc_id"))
            .withColumn("passages", F.count_if(~F.col("earlier")).over(key)))
    return told.where("earlier or several").select(
        "doc_id", "start", "length", "earlier", F.when(F.col("passages") > SHARD_ROWS, F.col("key")).alias("common"))


def _string_by_string(docs: DataFrame, chosen: Callable[[np.ndarray, Passages], np.ndarray], common: np.ndarray) -> DataFrame:
    """Repeats inside passages of the ``common`` keys, without any task that needs all passages of a key."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, p in _documents(batches):
            use = chosen(ids, p)
            use = use[np.isin(p.key[use], common)]
            count = p.length[use] - LENGTH + 1
            at, own = ranges(p.at[use], count), np.repeat(use, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[p.text[own]]), pa.array(p.key[own].view(np.int64)), pa.array(p.digests(at, LENGTH)),
                 pa.array(p.start[own] + at - p.at[own], pa.int32())], ["doc_id", "key", "digest", "start"])

    equal = Window.partitionBy("key", "digest").orderBy("doc_id")
    return (docs.mapInArrow(single, "doc_id long, key long, digest long, start int")
            .withColumn("first_id", F.first("doc_id").over(equal)).where("first_id < doc_id")
            .select("doc_id", "start", F.lit(LENGTH).alias("length")))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges that a document with a smaller id holds too: ``doc_id``, ``start``, ``length``."""
    docs = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, p in _documents(batches):
            # Each key once per document.
            yield np.unique(p.text.astype(np.uint64) * np.uint64(size) + _key_hash(p.key) % np.uint64(size))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield _place_hash(batch["doc_id"].to_numpy(), batch["start"].to_numpy())

    # Two passages begin in about as many bytes as a key's choice spans.
    size = _bits_for(2 * (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RUN)
    shared = _bitmap(docs, keys, 2, size)
    told = stored(_compared_as_a_whole(docs, shared), "repeat-passages")
    whole, open_ = told.where("earlier").select("doc_id", "start", "length"), told.where("not earlier")
    wanted = _bitmap(open_.select("doc_id", "start"), places, 1, _bits_for(4 * open_.count()))
    common = np.array([r.common for r in open_.where("common is not null").select("common").distinct().collect()],
                      np.int64).view(np.uint64)
    shards = 1 + open_.where("common is null").count() // SHARD_ROWS

    def chosen(ids: np.ndarray, p: Passages) -> np.ndarray:
        use = np.flatnonzero(_is_set(shared.value, _key_hash(p.key)))
        return use[_is_set(wanted.value, _place_hash(ids[p.text[use]], p.start[use]))]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, p in _documents(batches):
            use = chosen(ids, p)
            use = use[~np.isin(p.key[use], common)]
            offsets = np.r_[0, np.cumsum(p.length[use])].astype(np.int32)
            data = p.data[ranges(p.at[use], p.length[use])]
            part = pa.Array.from_buffers(pa.binary(), len(use), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[p.text[use]]), pa.array((p.key[use] % np.uint64(shards)).astype(np.int64)),
                 pa.array(p.start[use], pa.int32()), part], ["doc_id", "shard", "start", "part"])

    inner = (docs.mapInArrow(parts, "doc_id long, shard long, start int, part binary")
             .groupBy("shard").applyInArrow(_earlier_passages, "doc_id long, start int, length int"))
    found = whole.unionByName(inner)
    return found.unionByName(_string_by_string(docs, chosen, common)) if len(common) else found


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of a string of 50 bytes that also starts in a document of smaller id.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``n_bytes``, ``removed`` (an array of ``start`` and ``stop``, in
    order and apart) and ``kept``, the bytes that are left.  NULL counts as an empty text.
    Texts are compared as they are given, not as earlier removals leave them.
    """
    docs = docs.select("doc_id", "text")
    spans = (repeated_ranges(docs).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths")))

    @F.arrow_udf("removed array<struct<start: int, stop: int>>, kept binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for texts, starts, lengths in batches:
            removed, kept = [], []
            for text, a, n in zip(strings(texts), starts, lengths):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone = np.zeros(len(data) + 2, np.int64)
                if a.is_valid:
                    first = np.asarray(a.values)
                    np.add.at(gone, first + 1, 1)
                    np.add.at(gone, first + np.asarray(n.values) + 1, -1)
                edges = np.flatnonzero(np.diff(np.cumsum(gone) > 0)).reshape(-1, 2)
                removed.append([{"start": int(x), "stop": int(y)} for x, y in edges])
                kept.append(data[(np.cumsum(gone) == 0)[1:-1]].tobytes())
            yield pa.StructArray.from_arrays([pa.array(removed, span), pa.array(kept, pa.binary())], ["removed", "kept"])

    joined = docs.join(spans, "doc_id", "left")
    return joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         cut("text", "starts", "lengths").alias("c")).select("doc_id", "n_bytes", "c.*")
