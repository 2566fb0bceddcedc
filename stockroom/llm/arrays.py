"""Arrow helpers for column functions that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many characters, so that a batch's temporary arrays
#: stay small however long its texts are.  A text is never cut.
SLICE_CHARS = 1 << 19


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about ``SLICE_CHARS`` characters; NULL becomes an empty text."""
    part, chars = [], 0
    for text in texts:
        part.append(text or "")
        chars += len(part[-1])
        if chars >= SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def strings(column: pa.Array) -> Iterator[str | None]:
    """The column's values one by one, without a Python list of them all."""
    for at in range(0, len(column), 64):
        yield from column.slice(at, 64).to_pylist()


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
