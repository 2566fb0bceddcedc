"""Byte-level BPE encoding and decoding by proposal and check.

Merging byte pairs in the order of their ranks is slow.  Instead, the longest vocabulary entries
that match from the left are proposed as a word's tokens.  A proposal is the exact encoding if no
pair of neighbouring tokens could have merged across its boundary, which is tested for all pairs
of many words at once.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from stockroom.llm.arrays import lists, ranges, slices, strings

#: How byte-level vocabularies of this kind split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space with the text that follows it.  Words never reach from text into white space, so
#: these chunks can be split and encoded on their own, and most of them occur again and again.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Encodings of so many distinct chunks are remembered in a task before it starts afresh.
REMEMBERED = 150_000
NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable characters stand for
    themselves, the other bytes are numbered from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """The bytes of a tokenizer file's tokens, which is all that decoding needs."""

    def __init__(self, content: bytes):
        self._read(json.loads(content))

    def _read(self, spec: dict) -> dict[int, bytes]:
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        tokens = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(tokens) + 1
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.byte_lengths = np.array([len(tokens.get(i, b"")) for i in range(self.size)])
        self.byte_starts = np.cumsum(self.byte_lengths) - self.byte_lengths
        return tokens

    def text(self, tokens: np.ndarray) -> str:
        tokens = tokens[(tokens >= 0) & (tokens < self.size)]
        data = self.bytes[ranges(self.byte_starts[tokens], self.byte_lengths[tokens])]
        return data.tobytes().decode("utf-8", "replace")


class Vocabulary(Tokens):
    """The tokens and merges of a tokenizer file, as arrays, and the encoding of single words."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        tokens, ids, size = self._read(spec), spec["model"]["vocab"], self.size
        self.of_byte = np.zeros(256, np.int64)
        for i, t in tokens.items():
            if len(t) == 1:
                self.of_byte[t[0]] = i
        # Each merge makes one token of two; its rank, which is its place in the list, says when.
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        a, b, self.made = (np.array([ids[x] for x in side]) for side in (*zip(*pairs), [a + b for a, b in pairs]))
        self.left, self.right, self.rank = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.left[self.made], self.right[self.made], self.rank[self.made] = a, b, np.arange(len(pairs))
        self.key_ranks = np.argsort(a * size + b)
        self.keys = (a * size + b)[self.key_ranks]
        # Tokens that merging never reaches can't be proposed.
        made = np.flatnonzero(self.rank >= 0)
        reached = np.ones(size, bool)
        reached[made] = ~self.merge_across(self.left[made], self.right[made], self.rank[made])
        for t in made[np.argsort(self.rank[made])]:
            reached[t] &= reached[self.left[t]] and reached[self.right[t]]
        self.longest = ahocorasick.Automaton()
        for i, t in tokens.items():
            if reached[i] and i not in self.special.values():
                self.longest.add_word(t.decode("latin-1"), i)
        self.longest.make_automaton()

    def merge_across(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether a merge across the boundary between tokens a and b comes before rank ``before``
        and before the merges that made a and b out of the parts it joins.

        The part of a that touches the boundary is first its last byte, then what that byte is
        merged into, and so on up to a; likewise b from its first byte.  Of equal ranks the left
        merge comes first.
        """
        found = np.zeros(len(a), bool)
        x, x_ends = a, np.broadcast_to(before, a.shape)
        while (x_alive := x >= 0).any():
            y, y_ends = b, np.broadcast_to(before, b.shape)
            while (alive := x_alive & (y >= 0) & ~found).any():
                at = np.flatnonzero(alive)
                rank = self.ranks(x[at], y[at])
                found[at] = (rank < x_ends[at]) & ((rank < y_ends[at]) | (rank == y_ends[at]) & (y[at] != b[at]))
                y, y_ends = np.where(y >= 0, self.left[y], -1), np.where(y >= 0, self.rank[y], -1)
            x, x_ends = np.where(x_alive, self.right[x], -1), np.where(x_alive, self.rank[x], -1)
        return found

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or ``NEVER``."""
        key = a * self.size + b
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.key_ranks[place], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The exact encodings: in every word join the neighbouring pair of lowest rank wherever it
        stands, from the left, and repeat until no word has a pair to join."""
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(tokens), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(tokens[inside], tokens[inside + 1])
        done = []
        while len(tokens):
            firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, firsts), np.diff(np.r_[firsts, len(word)]))
            if (ended := lowest == NEVER).any():
                done.append((word[ended], tokens[ended]))
                tokens, word, rank, lowest = (x[~ended] for x in (tokens, word, rank, lowest))
                continue
            at = np.flatnonzero(rank == lowest)
            # Of pairs that overlap, as in a run of one letter, every second one is joined.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            tokens[at] = self.made[rank[at]]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            at -= np.arange(len(at))
            tokens, word, rank = tokens[stays], word[stays], rank[stays]
            new = np.unique(np.r_[at, at[at > 0] - 1])
            rank[new] = NEVER
            new = new[new + 1 < len(word)]
            new = new[word[new] == word[new + 1]]
            rank[new] = self.ranks(tokens[new], tokens[new + 1])
        word, tokens = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*done) if done else ((), ())))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, one word after another, and the number of each word's tokens."""
        data = [w.encode() for w in words]
        # U+0100 stands for no byte, so no match crosses it.
        joined = "Ā".join(d.decode("latin-1") for d in data)
        matches = np.fromiter(chain.from_iterable(self.longest.iter_long(joined)), np.int64).reshape(-1, 2)
        ends, ids = matches[:, 0] + 1, matches[:, 1]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        starts = np.cumsum(sizes + 1) - sizes - 1
        word = np.searchsorted(starts, ends - 1, "right") - 1
        counts = np.bincount(word, minlength=len(data))
        covered = np.bincount(word, self.byte_lengths[ids], len(data))
        failed = covered != sizes
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        failed[word[inside[self.merge_across(pairs // self.size, pairs % self.size)[which]]]] = True
        firsts = np.cumsum(counts) - counts
        redo = np.flatnonzero(failed)
        exact, lengths = self.merge([data[i] for i in redo])
        firsts[redo], counts[redo] = len(ids) + np.cumsum(lengths) - lengths, lengths
        return np.concatenate([ids, exact])[ranges(firsts, counts)], counts


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=2)
def tokens_only(content: bytes) -> Tokens:
    return Tokens(content)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the chunks it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.special = re.compile("(" + "|".join(map(re.escape, vocab.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers((s, i) for i, s in enumerate(self.vocab.special))
        self.ids = np.array(list(self.vocab.special.values()), np.int64)
        self.counts = np.ones(len(self.numbers), np.int64)

    def chunks(self, text: str) -> list[str]:
        """The text's chunks; a special token's string is a chunk of its own."""
        if not any(s in text for s in self.vocab.special):
            return CHUNKS.findall(text)
        parts = self.special.split(text)
        return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else CHUNKS.findall(part))]

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks, each of their distinct words once."""
        words = _Numbers()
        found = [[words[w] for w in WORDS.findall(c)] for c in chunks]
        ids, lengths = self.vocab.encode_words(list(words))
        order = np.fromiter(chain.from_iterable(found), np.int64)
        new = ids[ranges((np.cumsum(lengths) - lengths)[order], lengths[order])]
        chunk = np.repeat(np.arange(len(found)), [len(f) for f in found])
        counts = np.bincount(chunk, lengths[order], len(found)).astype(np.int64)
        self.ids, self.counts = np.concatenate([self.ids, new]), np.concatenate([self.counts, counts])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self.forget()
        number = self.numbers.__getitem__
        found = [np.fromiter(map(number, c), np.int64, len(c)) for c in map(self.chunks, texts)]
        if len(self.numbers) > len(self.counts):
            self.learn(list(islice(self.numbers, len(self.counts), None)))
        starts = np.cumsum(self.counts) - self.counts
        return [self.ids[ranges(starts[n], self.counts[n])].astype(np.int32) for n in found]


def _read(tokenizer_file: str) -> bytes:
    with open(tokenizer_file, "rb") as f:
        return f.read()


def encoder(tokenizer_file: str):
    """A column function from a text to its token ids; none for NULL and empty texts.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON.  It is read here and sent with the
    tasks, so executors need no copy.  No tokens are added at the start or end; a special
    token's string in a text becomes that token.
    """
    content = _read(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Encoder(vocabulary(content))
        for batch in batches:
            for part in slices(strings(batch)):
                yield lists(own.encode(part), pa.int32())

    return encode


def decoder(tokenizer_file: str):
    """A column function from token ids to their text, special tokens included.

    NULL and an empty array give an empty text, ids that the vocabulary lacks give nothing, and
    bytes that form no character become U+FFFD.
    """
    content = _read(tokenizer_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = tokens_only(content)
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield pa.array([vocab.text(np.asarray(ids.values.drop_null()) if ids.is_valid else np.empty(0, int))
                                for ids in batch.slice(at, 256)], pa.string())

    return decode
