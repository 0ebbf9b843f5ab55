"""Avro bodies decoded column by column: all bodies of an Arrow batch that share a writer schema at once.

A field of every body is read in one step at the place that the field before it
left.  A place of -1 marks a body that is broken: cut short, or a length that
does not fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

ARROW = {"boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(),
         "double": pa.float64(), "bytes": pa.binary(), "string": pa.string()}


def _varint(data: np.ndarray, at: np.ndarray, end: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The base-128 numbers of at most ``most`` bytes at ``at``, and the places after them."""
    raw, after, reading = np.zeros(len(at), np.uint64), np.full(len(at), -1), at >= 0
    for k in range(most):
        reading = reading & (at + k < end)
        byte = np.where(reading, data[np.where(reading, at + k, 0)], 0)
        raw |= (byte & 127).astype(np.uint64) << np.uint64(7 * k)
        after = np.where(reading & (byte < 128), at + k + 1, after)
        reading = reading & (byte >= 128)
        if not reading.any():
            break
    return raw, after


def _unzigzag(raw: np.ndarray) -> np.ndarray:
    return (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)


def _read(data: np.ndarray, at: np.ndarray, end: np.ndarray, kind: str) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Field values of type ``kind`` at ``at`` (texts as start and length), and the places after them."""
    if kind == "null":
        return (), at
    if kind in ("int", "long"):
        raw, after = _varint(data, at, end, 5 if kind == "int" else 10)
        return (_unzigzag(raw & np.uint64(0xFFFFFFFF) if kind == "int" else raw),), after
    if kind in ("string", "bytes"):
        raw, start = _varint(data, at, end, 10)
        size = _unzigzag(raw)
        fits = (start >= 0) & (size >= 0) & (size <= end - start)
        return (start, np.where(fits, size, 0)), np.where(fits, start + size, -1)
    width = {"boolean": 1, "float": 4, "double": 8}[kind]
    fits = (at >= 0) & (at + width <= end)
    found = data[np.where(fits, at, 0)[:, None] + np.arange(width)]
    if kind == "boolean":
        values = found[:, 0] == 1
    else:
        values = found.view(f"<f{width}")[:, 0]
        values = np.where(np.isnan(values), np.nan, values)  # one NaN, whatever its bits were
    return (values,), np.where(fits, at + width, -1)


def _texts(data: np.ndarray, start: np.ndarray, size: np.ndarray, there: np.ndarray, kind: pa.DataType) -> pa.Array:
    size = np.where(there, size, 0)
    to = np.concatenate([[0], np.cumsum(size)])
    taken = data[np.repeat(start - to[:-1], size) + np.arange(to[-1])]
    parts = [np.packbits(there, bitorder="little"), to.astype(np.int32), taken]
    return pa.Array.from_buffers(kind, len(size), [pa.py_buffer(p.tobytes()) for p in parts])


def decode(values: pa.Array, writers: pa.Array, starts: pa.Array, layouts: Mapping[int, Sequence[tuple[str, str]]],
           target: Sequence[tuple[str, str]], readable: Mapping[int, bool]) -> pa.StructArray:
    """For each message whether its body decodes to exactly its length, and its ``target`` fields if so and ``readable``."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    stored = values.buffers()[2]
    data = np.concatenate([np.frombuffer(stored, np.uint8) if stored else np.zeros(0, np.uint8), np.zeros(8, np.uint8)])
    writer = writers.fill_null(-1).to_numpy(zero_copy_only=False)
    known = (values.is_valid().to_numpy(zero_copy_only=False) & writers.is_valid().to_numpy(zero_copy_only=False)
             & starts.is_valid().to_numpy(zero_copy_only=False))
    begin, end = offsets[:-1] + starts.fill_null(0).to_numpy(zero_copy_only=False), offsets[1:]

    whole, there = np.zeros(len(values), bool), np.zeros(len(values), bool)
    columns = {name: (np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)) if kind in ("string", "bytes")
               else (np.zeros(len(values), ARROW[kind].to_pandas_dtype()),) for name, kind in target}
    for w in np.unique(writer[known]).tolist():
        if w not in layouts:
            continue
        rows = np.flatnonzero(known & (writer == w))
        at, fields = begin[rows], {}
        for name, kind in layouts[w]:
            fields[name], at = _read(data, at, end[rows], kind)
        right = at == end[rows]
        whole[rows] = right
        if readable.get(w):
            there[rows] = right
            for name, _ in target:
                for column, found in zip(columns[name], fields[name]):
                    column[rows] = found
    made = [_texts(data, *columns[name], there, ARROW[kind]) if kind in ("string", "bytes")
            else pa.array(columns[name][0], ARROW[kind], mask=~there) for name, kind in target]
    return pa.StructArray.from_arrays([pa.array(whole), *made], ["_decoded", *(name for name, _ in target)])
