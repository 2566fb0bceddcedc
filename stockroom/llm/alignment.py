"""Alignment of the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text is cut into groups.  A range of bytes gives a
fragment: the tokens up to the first such place, which may continue a group from before the range,
the closed groups, and the tokens after the last such place.  Joining neighbouring fragments closes
the group between them, in whatever order the joins are made.  So a very long document is cut into
pieces that different tasks align, and a tree of joins puts them together.

Neither tokenizer joins text with a space or newline behind it, so texts are cut there, and each
distinct stretch between such places is encoded once in a task.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrays import ranges, slices, strings
from stockroom.llm.bpe import _SPACE, Encoder, Vocabulary, _Numbers, vocabulary
from stockroom.llm.text import stored

#: Texts of more characters are cut into pieces of about so many; so many pieces are joined at once.
PIECE_CHARS, JOINED = 1 << 16, 8
#: Encodings of so many distinct stretches are remembered in a task before it starts afresh.
REMEMBERED = 300_000
#: Counts of so many pairs of tokens are sent to all tasks; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
_OTHER_SPACE = _SPACE.replace(" ", "", 1).replace("\t-\r", "\t\x0b-\r")
#: White space and the text behind it, up to a space or newline that follows text.
STRETCHES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:[{_OTHER_SPACE}][{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")
CUT = re.compile(f"(?<=[^{_SPACE}])[ \n]")
#: A pair of tokens is one number: the first tokenizer's id, then so many bits of the second's.
ID_BITS = 20
CLOSED = "n_a: long, n_b: long, n_groups: long, groups: string, pairs: array<long>, times: array<long>"
OPEN = ("prefix_a", "prefix_b", "suffix_a", "suffix_b")
FRAGMENT = f"bounded: boolean, {', '.join(f'{x}: array<long>' for x in OPEN)}, closed: struct<{CLOSED}>"
_LONGS = pa.list_(pa.int64())
_CLOSED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
                     ("pairs", _LONGS), ("times", _LONGS)])
_FRAGMENT = pa.struct([("bounded", pa.bool_()), *((x, _LONGS) for x in OPEN), ("closed", _CLOSED)])


class Tokens:
    """Ids of tokens and the bytes where they end, of both tokenizers."""

    def __init__(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray):
        self.a, self.a_ends, self.b, self.b_ends = a, a_ends, b, b_ends

    def between(self, start: int, end: int) -> Tokens:
        """The tokens that end after byte ``start`` and not after ``end``."""
        a, b = (slice(*np.searchsorted(ends, [start, end], "right")) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])


def in_sorted(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the values the sorted ``others`` hold."""
    return np.r_[others, -1][np.searchsorted(others, values)] == values


class Aligner:
    """Aligns texts, remembering the stretches it has met."""

    def __init__(self, first: Vocabulary, second: sentencepiece.SentencePieceProcessor):
        # Special tokens' strings are plain text here.
        self.first, self.second = copy.copy(first), second
        self.first.special = {}
        n = second.get_piece_size()
        self.second_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(map(second.id_to_piece, range(n)))]
        self.sizes = first.byte_lengths, np.array(list(map(len, self.second_bytes)))
        # How an id is written inside a group and as the last of its tokenizer in it.
        self.second_size = n
        self.written = [f"{i}{mark}" for size, marks in ((first.size, ",|"), (n, ",;")) for mark in marks for i in range(size)]
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = [np.empty(0, np.int64)] * 2
        self.counts = [np.empty(0, np.int64)] * 2
        self.broken = np.empty(0, bool)

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches with both tokenizers."""
        first = Encoder(self.first)
        first.learn(stretches)
        # A leading newline, which takes two pieces, keeps off the space that the model puts before every text.
        found = [ids[2:] for ids in self.second.encode(["\n" + s for s in stretches], num_threads=1)]
        second = np.fromiter(chain.from_iterable(found), np.int64), np.array(list(map(len, found)))
        for side, (ids, counts) in enumerate(((first.ids, first.counts), second)):
            self.ids[side] = np.concatenate([self.ids[side], ids])
            self.counts[side] = np.concatenate([self.counts[side], counts])
        spelled = (b"".join(map(self.second_bytes.__getitem__, ids)) for ids in found)
        self.broken = np.r_[self.broken, [s.encode() != own for s, own in zip(stretches, spelled)]].astype(bool)

    def tokens(self, texts: list[str]) -> tuple[Tokens, np.ndarray]:
        """The tokens of the texts, one text after another, and the byte where each text ends.

        A text that the tokens of either tokenizer don't spell has none and takes no bytes.
        """
        if len(self.numbers) > REMEMBERED:
            self.forget()
        number = self.numbers.__getitem__
        found = [np.fromiter(map(number, s), np.int64, len(s)) for s in map(STRETCHES.findall, texts)]
        if len(self.numbers) > len(self.broken):
            self.learn(list(islice(self.numbers, len(self.broken), None)))
        found = [n[:0] if self.broken[n].any() else n for n in found]
        stretch, sides = np.concatenate(found), []
        for ids, counts, sizes in zip(self.ids, self.counts, self.sizes):
            own = ids[ranges((np.cumsum(counts) - counts)[stretch], counts[stretch])]
            sides += [own, np.cumsum(sizes[own])]
        ends = np.r_[0, sides[1]][np.cumsum([self.counts[0][n].sum() for n in found])]
        return Tokens(*sides), ends

    def close(self, t: Tokens, text_ends: np.ndarray) -> list[dict]:
        """Per text its numbers of tokens and groups, the groups as text, and its distinct linked
        pairs with the number of their links; all tokens must lie in closed groups."""
        a_shared, b_shared = in_sorted(t.a_ends, t.b_ends), in_sorted(t.b_ends, t.a_ends)
        shared = t.a_ends[a_shared]
        # Between two neighbouring ends lies exactly one pair of overlapping tokens.
        ends = np.sort(np.r_[t.a_ends, t.b_ends[~b_shared]], kind="stable")
        pairs = (t.a[np.searchsorted(t.a_ends, ends)] << ID_BITS) + t.b[np.searchsorted(t.b_ends, ends)]
        most = 1 << 2 * ID_BITS
        linked, times = np.unique(np.searchsorted(text_ends, ends) * most + pairs, return_counts=True)
        per_text = [np.searchsorted(x, text_ends, "right") for x in (t.a_ends, t.b_ends, shared)]
        per_text.append(np.searchsorted(linked, np.arange(1, len(text_ends) + 1) * most))
        linked %= most
        written = np.r_[t.a + self.first.size * a_shared,
                        t.b + 2 * self.first.size + self.second_size * b_shared]
        group = np.r_[2 * np.searchsorted(shared, t.a_ends), 2 * np.searchsorted(shared, t.b_ends) + 1]
        words = list(map(self.written.__getitem__, written[np.argsort(group, kind="stable")].tolist()))
        closed, before = [], (0, 0, 0, 0)
        for now in zip(*(x.tolist() for x in per_text)):
            (a0, b0, g0, p0), (a, b, g, p) = before, now
            closed.append({"n_a": a - a0, "n_b": b - b0, "n_groups": g - g0, "groups": "".join(words[a0 + b0:a + b])[:-1],
                           "pairs": linked[p0:p], "times": times[p0:p]})
            before = now
        return closed

    def align(self, texts: list[str]) -> list[dict]:
        return self.close(*self.tokens(texts))

    def piece(self, text: str) -> dict:
        """The fragment of a piece of a document."""
        tokens, _ = self.tokens([text])
        return self.fragment(tokens) | ({} if len(tokens.a) else {"closed": None})

    def fragment(self, t: Tokens) -> dict:
        """The fragment of the byte range in which the tokens end."""
        shared = t.a_ends[in_sorted(t.a_ends, t.b_ends)]
        first, last = (shared[0], shared[-1]) if len(shared) else (-1, -1)
        prefix, inner, suffix = t.between(-1, first), t.between(first, last), t.between(last, np.iinfo(np.int64).max)
        return {"bounded": bool(len(shared)), "prefix_a": prefix.a, "prefix_b": prefix.b, "suffix_a": suffix.a,
                "suffix_b": suffix.b, "closed": self.close(inner, np.array([last]))[0]}

    def group(self, a: list[int], b: list[int]) -> dict:
        """Tokens that together form one group."""
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        t = Tokens(a, np.cumsum(self.sizes[0][a]), b, np.cumsum(self.sizes[1][b]))
        return self.close(t, t.a_ends[-1:])[0]

    def join(self, fragments: Iterable[dict]) -> dict:
        """The fragment of neighbouring byte ranges together."""
        prefix, closed, open_a, open_b = None, [], [], []
        for f in fragments:
            if f["closed"] is None:  # a text that has no tokens has none in any of its parts
                return f
            if f["bounded"]:
                ended = [*open_a, *f["prefix_a"]], [*open_b, *f["prefix_b"]]
                if prefix is None:
                    prefix = ended
                else:
                    closed.append(self.group(*ended))
                closed.append(f["closed"])
                open_a, open_b = [], []
            open_a, open_b = [*open_a, *f["suffix_a"]], [*open_b, *f["suffix_b"]]
        a, b = prefix or ([], [])
        return {"bounded": prefix is not None, "prefix_a": a, "prefix_b": b, "suffix_a": open_a, "suffix_b": open_b,
                "closed": merge(closed)}

    def whole(self, fragment: dict) -> dict | None:
        """A document's result from the fragment of all its bytes, whose start and end are shared."""
        return fragment["closed"] and merge([self.group(fragment["prefix_a"], fragment["prefix_b"]), fragment["closed"]])


def merge(closed: list[dict]) -> dict:
    """The results of neighbouring closed groups together."""
    together = {n: sum(c[n] for c in closed) for n in ("n_a", "n_b", "n_groups")}
    together["groups"] = ";".join(c["groups"] for c in closed if c["groups"])
    pairs, times = (np.concatenate([np.empty(0, np.int64), *(c[n] for c in closed)]).astype(np.int64) for n in ("pairs", "times"))
    together["pairs"], which = np.unique(pairs, return_inverse=True)
    together["times"] = np.bincount(which, times, len(together["pairs"])).astype(np.int64)
    return together


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(vocabulary(first), sentencepiece.SentencePieceProcessor(model_proto=second))


def cut(text: str, chars: int) -> list[str]:
    """The text in pieces of about so many characters that both tokenizers encode as they do inside the text."""
    pieces, start = [], 0
    while start < len(text):
        place = CUT.search(text, start + chars)
        end = place.start() if place else len(text)
        pieces.append(text[start:end])
        start = end
    return pieces


def _read(*files: str) -> list[bytes]:
    found = []
    for name in files:
        with open(name, "rb") as f:
            found.append(f.read())
    return found


def aligned_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document: ``doc_id``, its tokens of both tokenizers (``n_a``, ``n_b``), the groups that they
    share (``n_groups``, and ``groups`` as text: ``a1,a2|b1;a3|b2``), and its linked ``pairs`` with
    the ``times`` that each is linked.  ``row`` numbers the documents.

    ``first`` is a byte-level BPE tokenizer in JSON, ``second`` a SentencePiece model, which puts a
    space before a text; the first gets that space too.  They are read here and sent with the tasks.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty texts, and
    those that the tokens don't spell (the second writes U+2581 for a space), have no tokens.
    Repeated rows and NULL ids keep a row each.
    """
    files, chars = _read(first, second), PIECE_CHARS

    @F.arrow_udf(f"struct<{CLOSED}>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(strings(batch)):
                yield pa.array(_aligner(*files).align(part), _CLOSED)

    @F.arrow_udf("array<string>")
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.array([cut(t, chars) for t in strings(texts)], pa.list_(pa.string()))

    @F.arrow_udf(f"struct<{FRAGMENT}>")
    def fragments(texts: pa.Array) -> pa.Array:
        return pa.array([_aligner(*files).piece(t) for t in strings(texts)], _FRAGMENT)

    @F.arrow_udf(f"struct<{FRAGMENT}>")
    def join(parts: pa.Array) -> pa.Array:
        return pa.array([_aligner(*files).join(p) for p in strings(parts)], _FRAGMENT)

    @F.arrow_udf(f"struct<{CLOSED}>")
    def whole(parts: pa.Array) -> pa.Array:
        return pa.array([_aligner(*files).whole(f) for f in strings(parts)], _CLOSED)

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", spaced.alias("text"))
    long = F.coalesce(F.length("text") > chars, F.lit(False))
    parts = numbered.where(long).select("row", "doc_id", F.posexplode(pieces("text")).alias("part", "text"))
    parts = stored(parts.repartition("row", "part").select("row", "doc_id", "part", fragments("text").alias("f")), "fragments")
    left = parts.agg(F.max("part")).first()[0] or 0
    while left:
        # Neighbours are joined, a few at a time, until one fragment is left of every document.
        near = parts.groupBy("row", F.floor(F.col("part") / JOINED).alias("part")).agg(
            F.any_value("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("part", "f"))).alias("fs"))
        parts = near.select("row", "doc_id", "part", join(F.col("fs.f")).alias("f"))
        left //= JOINED
    return (numbered.where(~long).select("row", "doc_id", align("text").alias("r"))
            .unionAll(parts.select("row", "doc_id", whole("f").alias("r")))
            .select("row", "doc_id", *[F.coalesce(f"r.{n}", F.lit(0).cast("long")).alias(n) for n in ("n_a", "n_b", "n_groups")],
                    F.coalesce("r.groups", F.lit("")).alias("groups"), "r.pairs", "r.times"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how common the links of each document are in all documents.

    ``aligned`` has ``row``, ``pairs`` and ``times`` of ``aligned_tokens``, which are dropped, and any
    other columns.  A pair's count is the number of documents that link it.  ``n_links`` is the
    number of the document's links, ``n_best`` the number of those whose count is the highest that
    their first token has, and ``count_sum`` the sum of the links' counts.
    """
    aligned = stored(aligned, "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = links.groupBy("pair").agg(F.count("*").alias("docs"))
    highest = F.max("docs").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = stored(counts.withColumn("best", F.col("docs") == highest), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return (aligned.drop("pairs", "times").join(sums, "row", "left").drop("row")
            .fillna(0, ["n_links", "n_best", "count_sum"]))
