"""Splitting many texts into terms at once, byte by byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32


def byte_table(keeps) -> bytes:
    """A table for ``bytes.translate``: A-Z lower-cased, bytes that ``keeps`` refuses turned into spaces."""
    return bytes((b + 32 if 65 <= b <= 90 else b) if keeps(b) else SPACE for b in range(256))


def split_terms(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.Array]:
    """The terms of all texts in order, and for each the number of its text.

    ``table`` leaves what belongs to terms and turns all else into spaces.  It
    must not touch bytes above 127, so that characters stay whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = (data.to_pybytes() if data and not offsets[0] else data[int(offsets[0]):].to_pybytes() if data else b"")
    data = data[:int(offsets[-1] - offsets[0])].translate(table)
    plain = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets - offsets[0])), pa.py_buffer(data)])
    parts = pc.ascii_split_whitespace(plain.cast(pa.large_string(), safe=False))
    terms, owner = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    full = pc.greater(pc.binary_length(terms), 0)
    return owner[full.to_numpy(zero_copy_only=False)], terms.filter(full).cast(pa.large_binary())
