"""Quality rules learned as a decision list over statistics of a document's text.

Sequential covering learns one rule at a time from labelled documents: a conjunction of
thresholds is grown until it holds for low-quality documents only, pruned on rows kept aside, and
the documents it covers are set aside before the next rule is learned.  The list becomes an
ordered Spark expression that anyone can read, change or store.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrays import strings

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: The most labelled documents a list is learned from: a seeded sample above that.
TRAIN_ROWS = 20_000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that stand in a window of ``size`` words found twice or more."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(windows)]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words) + 1, np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(covered, found, 1)
    np.add.at(covered, found + size, -1)
    return int((np.cumsum(covered) > 0).sum())


def _statistics(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    count = lambda letters: len(data) - len(data.translate(None, letters))
    starts = np.frombuffer(b"".join(words), np.uint8)
    return (len(words), int(((starts & 0xC0) != 0x80).sum()), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), count(CAPITALS), count(b"!?"))


def text_statistics(text: str | Column) -> Column:
    """Counts over the whole text: words, their characters, symbols, non-blank lines equal to an
    earlier one, words in repeated 5-word windows, capitals A to Z, and ! or ? marks."""

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([_statistics(t or "") for t in strings(batch)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(STATISTICS))

    return count(text)


def features() -> dict[str, Column]:
    """What the rules may test, from the columns of ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    per_word = {"word_length": "word_chars", "symbols_per_word": "n_symbols", "repeated_share": "n_repeat_words",
                "capitals_per_word": "n_capitals", "marks_per_word": "n_marks", "dup_lines_per_word": "n_dup_lines"}
    return {"words": F.col("n_words").cast("double")} | {k: F.col(c) / words for k, c in per_word.items()}


class Test(NamedTuple):
    """One threshold: a feature is above it, or else at most it."""

    feature: str
    above: bool
    threshold: float


def _holds(rule: list[Test], data: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([(data[t.feature] > t.threshold) == t.above for t in rule])


def _grow(data: dict[str, np.ndarray], bad: np.ndarray) -> list[Test]:
    """Add the test with the highest information gain until no good document is covered."""
    rule: list[Test] = []
    inside = np.ones(len(bad), bool)
    while (~bad[inside]).any():
        share = bad[inside].mean()
        best, gain = None, 1e-9
        for name, values in data.items():
            for cut in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65), method="lower")):
                for above in (True, False):
                    covered = inside & ((values > cut) == above)
                    hits = int((covered & bad).sum())
                    if hits and (g := hits * (np.log2(hits / covered.sum()) - np.log2(share))) > gain:
                        best, gain = Test(name, above, float(cut)), g
        if best is None:
            break
        rule.append(best)
        inside &= (data[best.feature] > best.threshold) == best.above
    return rule


def learn_rules(data: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12,
                seed: int = 5) -> list[list[Test]]:
    """An ordered list of rules, each a conjunction that marks low-quality documents.

    A third of the rows prunes: the last tests of a rule go while that makes (bad - good) /
    covered no worse there.  Learning ends when a rule finds fewer than ``precision`` bad among
    the rows it covers, which keeps good documents safe.
    """
    rules: list[list[Test]] = []
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), bool)
    while (left & bad & ~aside).any() and len(rules) < max_rules:
        rule = _grow({k: v[left & ~aside] for k, v in data.items()}, bad[left & ~aside])
        if not rule:
            break

        def worth(r: list[Test]) -> float:
            covered = _holds(r, data) & left & aside
            return 2 * bad[covered].mean() - 1 if covered.any() else -1.0

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))
        covered = _holds(rule, data) & left
        if bad[covered].mean() < precision or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The list as an ordered conditional expression: the number of the first rule that marks the
    document as low quality, or NULL."""
    columns = features()
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        tests = [columns[t.feature] > t.threshold if t.above else columns[t.feature] <= t.threshold for t in rule]
        out = F.when(reduce(Column.__and__, tests), number).otherwise(out)
    return out


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> list[list[Test]]:
    """Learn the list from documents whose label ``quality`` is 0 or 1.

    Without labels of both kinds there is nothing to learn and the list is empty.
    """
    labelled = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = min(1.0, train_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("quality", text_statistics("text").alias("s")).select("quality", "s.*")
            .select("quality", *[c.alias(k) for k, c in features().items()]).toPandas())
    rows = rows.sort_values(list(rows.columns), ignore_index=True)  # however the rows arrived
    return learn_rules({k: rows[k].to_numpy(float) for k in features()}, rows["quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Per document: ``doc_id``, the statistics, ``base_failed``, ``rule`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two fixed rules come
    first: fewer than 10 words, or more than a fifth of them in repeated 5-word windows.  A
    NULL text has no words and so fails.  Repeated rows get the same verdict each.
    """
    counted = docs.select("doc_id", text_statistics("text").alias("s")).select("doc_id", "s.*")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", base).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
