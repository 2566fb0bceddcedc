"""Language identification in two steps: first the language family, then the language.

Languages of one family share most of their letter sequences, so a classifier that must tell all
languages apart spends itself on the easy cases.  Here linear support vector machines first
separate the families, and others, each trained on two languages of one family, separate those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrays import strings
from stockroom.llm.text import stored

#: Families of languages by their codes; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu se",
}
FEATURES = 1 << 13
#: The most texts of each language that the machines are trained on.
TRAIN_ROWS = 1500
UNDETERMINED = "und"


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes.split()), language)


def letter_sequences(text: str) -> np.ndarray:
    """How often each (hashed) sequence of three characters occurs, scaled to length 1."""
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
              ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(19)
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES))
    return counts / np.linalg.norm(counts)


class Machine(NamedTuple):
    """A linear support vector machine whose positive side is ``first``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


class Model(NamedTuple):
    languages: list[str]
    families: list[Machine]
    within: dict[str, list[Machine]]


def _vector(text) -> SparseVector:
    counts = letter_sequences(text)
    at = np.flatnonzero(counts)
    return SparseVector(FEATURES, at, counts[at])


def _train_machine(rows: DataFrame, column: str, first: str, second: str) -> Machine:
    pair = rows.where(F.col(column).isin(first, second)).withColumn("label", (F.col(column) == first).cast("double"))
    fitted = LinearSVC(maxIter=20, regParam=1e-3, standardization=False).fit(pair)
    return Machine(first, second, fitted.coefficients.toArray().astype(np.float32), fitted.intercept)


def train(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> Model:
    """Fit the machines to documents with ``text`` and a non-NULL ``lang``.

    Of each language ``train_rows`` different whole texts are used, or all if it has fewer: those
    with the smallest hashes.  A text that is repeated many times counts once.
    """
    labelled = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .select("lang", "text", F.xxhash64("text").alias("hash")))
    smallest = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = stored(labelled.select("lang", "hash").distinct().withColumn("place", smallest)
                    .where(F.col("place") <= train_rows).drop("place"), "language-texts")
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())
    family = {x: family_of(x) for x in languages}
    families = sorted(set(family.values()))
    if len(languages) < 2:
        return Model(languages, [], {})
    # So many rows of each language are few enough to be sent to all tasks.
    sample = labelled.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.any_value("text").alias("text"))
    named = F.element_at(F.create_map(*[F.lit(x) for pair in family.items() for x in pair]), F.col("lang"))
    rows = stored(sample.select("lang", named.alias("family"), F.udf(_vector, VectorUDT())("text").alias("features")), "language-sample")
    within = {f: sorted(x for x in languages if family[x] == f) for f in families}
    return Model(languages, [_train_machine(rows, "family", *p) for p in combinations(families, 2)],
                 {f: [_train_machine(rows, "lang", *p) for p in combinations(x, 2)] for f, x in within.items()})


def _winner(machines: list[Machine], names: list[str], vector: np.ndarray) -> tuple[str, float]:
    """The name with the highest mean confidence against each other one."""
    if len(names) == 1:
        return names[0], 1.0
    total = dict.fromkeys(names, 0.0)
    for m in machines:
        sure = 1 / (1 + np.exp(-3 * (float(vector @ m.weights) + m.intercept)))
        total[m.first] += sure
        total[m.second] += 1 - sure
    best = max(sorted(total), key=total.get)
    return best, total[best] / (len(names) - 1)


def predictor(model: Model):
    """A column function from a text to ``language`` and ``score`` (0 to 1).

    A text that is NULL or has no letters gets ``und`` and 0.  With a single known language the
    answer is always that one; with none it is ``und``.
    """
    by_family = {f: [x for x in model.languages if family_of(x) == f] for f in sorted(map(family_of, model.languages))}

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for text in strings(batch):
                if not by_family or not text or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0))
                    continue
                vector = letter_sequences(text).astype(np.float32)
                family, sure = _winner(model.families, list(by_family), vector)
                language, surer = _winner(model.within.get(family, []), by_family[family], vector)
                found.append((language, sure * surer))
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], ["language", "score"])

    return predict


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, told by their id, which training must leave alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2

