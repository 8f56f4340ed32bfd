"""Fingerprints of documents from content-defined chunks, and the containment they show."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches

#: Chunk sizes in bytes: no boundary before the least, a rare one before the usual, a frequent one after it.
LEAST, USUAL, MOST = 16, 64, 256
#: Bits that must be zero at a boundary before and after the usual size. The highest of the
#: 16 bits depend on the last 16 bytes, so equal text has equal boundaries wherever it stands.
RARE, FREQUENT = 0b1111_1110_0000_0000, 0b1111_1000_0000_0000
#: One random-looking number for each byte value, from a hash of it.
GEAR = np.array([xxhash.xxh64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], dtype=np.uint16)
#: A chunk in a fingerprint: eight hex digits of its hash, three of its length.
WIDTH = 11


def gear_hash(data: bytes) -> np.ndarray:
    """At each byte the sum of the last 16 bytes' gear numbers, each shifted by its distance."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8):
        hashes[reach:] += hashes[:-reach] << reach
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of ``data`` ends."""
    hashes = gear_hash(data)
    frequent = np.flatnonzero((hashes & FREQUENT) == 0) + 1
    rare = frequent[(hashes[frequent - 1] & RARE) == 0].tolist()
    frequent = frequent.tolist()
    ends, start, size = [], 0, len(data)
    while start < size:
        at = bisect_left(rare, start + LEAST)
        if at < len(rare) and rare[at] < start + USUAL:
            start = rare[at]
        else:
            at = bisect_left(frequent, start + USUAL)
            start = min(start + MOST, size, *frequent[at : at + 1])
        ends.append(start)
    return ends


def fingerprint(data: bytes | None) -> str:
    """The sorted set of a text's chunks, each as its hash and length; empty for an empty text."""
    if not data:
        return ""
    ends = chunk_ends(data)
    digest = xxhash.xxh32_intdigest
    return "".join(sorted({f"{digest(data[a:b]):08x}{b - a:03x}" for a, b in zip([0, *ends], ends)}))


def containment(a: str, b: str) -> float:
    """Length of the chunks in both fingerprints, as a share of the one with less text.

    1 for equal texts, two empty ones included, and 0 if just one is empty.
    """
    if a == b:
        return 1.0
    x, y = ({print_[i : i + WIDTH] for i in range(0, len(print_), WIDTH)} for print_ in (a, b))
    weight = lambda chunks: sum(int(chunk[8:], 16) for chunk in chunks)
    return weight(x & y) / max(1, min(weight(x), weight(y)))


def fingerprint_columns(docs: DataFrame, texts: Sequence[str], against: str | None = None) -> DataFrame:
    """``docs`` with ``<name>_fingerprint`` for each of the text columns ``texts``.

    With ``against``, one of them, the column ``<name>_containment`` tells for every other one
    how far the two texts contain each other. A null text counts as empty. Input columns of
    the new names are replaced; rows are independent, so repeated and null ids do no harm.
    """
    prints = [f"{name}_fingerprint" for name in texts]
    shares = {name: f"{name}_containment" for name in texts if against and name != against}
    row = docs.drop(*prints, *shares.values())
    kept = F.struct(*(F.col(f"`{name}`") for name in row.columns if name not in texts))
    schema = f"kept {kept_type(row, texts)}, {', '.join(f'`{name}` string' for name in prints)}"
    schema += "".join(f", `{name}` double" for name in shares.values())

    def run(batch: pa.RecordBatch) -> dict:
        columns = {name: column.to_pylist() for name, column in zip(texts, batch.columns[1:])}
        known = {text: fingerprint(text) for text in {text for column in columns.values() for text in column}}
        made = {name: [known[text] for text in column] for name, column in columns.items()}
        near = {shares[name]: [containment(a, b) for a, b in zip(made[against], made[name])] for name in shares}
        return {"kept": batch.column(0), **{f"{name}_fingerprint": column for name, column in made.items()}, **near}

    binary = [F.col(f"`{name}`").cast("binary").alias(f"text{k}") for k, name in enumerate(texts)]
    return map_batches(row.select(kept.alias("kept"), *binary), run, schema).select("kept.*", *prints, *shares.values())


def kept_type(docs: DataFrame, texts: Sequence[str]) -> str:
    """The type of a struct of all columns but the texts."""
    return "struct<" + ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name not in texts) + ">"
