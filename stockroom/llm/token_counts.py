"""Token counts of documents without encoding each document.

No piece of the vocabulary holds a space after another character, or a newline, so merges never
cross those places and a text's token count is the sum over its pre-tokens.  Texts repeat the
same pre-tokens over and over: each distinct one is counted once and joined to the documents'
pre-token frequencies.  The join is made block by block inside the tasks, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.arrays import strings
from stockroom.llm.text import text_or_empty

#: Spaces with the word they lead, spaces that end a line, and newlines.
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
#: Counts of so many distinct pre-tokens are remembered in a task before it starts afresh.
REMEMBERED = 300_000


@lru_cache(maxsize=2)
def _model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def count_pieces(model: sentencepiece.SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
    """Pieces of each pre-token; a leading newline, which takes two, keeps off the space that the
    model puts before every text."""
    return [len(ids) - 2 for ids in model.encode(["\n" + x for x in pre_tokens], num_threads=1)]


def token_counter(model_file: str):
    """A column function from a text to its number of tokens; 0 for NULL and empty texts.

    ``model_file`` is a SentencePiece model whose pieces hold spaces only at their start.  It is
    read here and sent with the tasks, so executors need no copy of the file.
    """
    with open(model_file, "rb") as f:
        content = f.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, pieces = _model(content), {}
        for batch in batches:
            totals = []
            for text in strings(batch):
                # The model writes a space as U+2581 and puts one before the text.
                found = PRE_TOKEN.findall(" " + text.replace("▁", " ")) if text else []
                frequencies = Counter(found)
                if new := [x for x in frequencies if x not in pieces]:
                    if len(pieces) > REMEMBERED:
                        pieces, new = {}, list(frequencies)
                    pieces.update(zip(new, count_pieces(model, new)))
                totals.append(sum(map(mul, frequencies.values(), map(pieces.__getitem__, frequencies))))
            yield pa.array(totals, pa.int64())

    return count


def document_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, ``n_tokens`` and ``over_limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL text counts as
    empty, with no bytes and no tokens.  Repeated rows and NULL ids keep a row each.
    """
    tokens: Column = token_counter(model_file)("text")
    return (docs.select("doc_id", F.octet_length(text_or_empty(F.col("text"))).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
