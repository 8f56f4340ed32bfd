"""Whitened principal components of embeddings, by Chebyshev-filtered subspace iteration.

Only a few directions of the space are wanted, so the covariance is never formed: every step
multiplies it with a narrow basis in one distributed pass over the centred vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, map_stream, staged

#: A leading direction may outgrow the others by this much before the basis is made orthogonal again.
MOST_GROWTH = 1e8


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of every entry; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c * F.lit(float(scale))).cast("long")))


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """The whitened leading components of every vector, one row for each: id, ``component`` (from 1) and

    ``n`` distinct vectors that were fitted, ``deviation`` (exact squared distance of n times the
    vector from the sum of all), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Entries are multiplied by ``scale`` and rounded down first. Rows whose vector is null or
    holds a null or an infinite entry are left out; ids may repeat or be null. Equal vectors are
    fitted once. Entries that shorter vectors lack count as 0. Without variance in a
    direction ``whitened`` is 0; a deviation beyond 64 bits is null.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = df.select(F.col(f"`{id_col}`").alias("id"), whole_numbers(vector, scale).alias("x")).where("x is not null")
    blocks = staged(map_batches(rows.select("x").distinct(), _block, BLOCK), "vectors")
    count, total = _sums(blocks)
    kept = min(components, len(total))
    id_type = df.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not kept:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    mean = np.array([s / count for s in total])
    values, basis, image = leading_directions(lambda q: _covariance_times(blocks, mean, q, count), len(total), kept)
    variance = _trace(blocks, mean, count)
    spread = np.sqrt(np.where(values > 1e-12 * max(variance, 1e-300), values, np.inf))
    directions = basis / spread
    with_spread = np.isfinite(spread)
    off = (directions.T @ (image / spread) - np.eye(kept))[with_spread][:, with_spread]
    error = float(np.abs(off).max(initial=0.0))
    explained = values / variance if variance else np.zeros(kept)
    sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in total], "i8")

    def project(batch: pa.RecordBatch) -> dict:
        x = _matrix(batch["x"], len(sums))
        with np.errstate(over="ignore"):
            apart = count * x - sums
            deviation = (apart * apart).sum(axis=1)
        size = float(count) ** 2 * np.square(x - mean).sum(axis=1)
        deviation = np.ma.masked_array(deviation, size > 2.0**63 * (1 - 1e-9))
        repeated = lambda column: np.repeat(column, kept)
        return {
            "id": batch["id"].take(pa.array(repeated(np.arange(len(x))))),
            "component": np.tile(np.arange(1, kept + 1), len(x)),
            "n": np.full(len(x) * kept, count),
            "deviation": pa.array(repeated(deviation.data), mask=repeated(np.ma.getmaskarray(deviation))),
            "whitened": ((x - mean) @ directions).ravel(),
            "explained": np.tile(explained, len(x)),
            "identity_error": np.full(len(x) * kept, error),
        }

    return map_batches(rows, project, schema).withColumnRenamed("id", id_col)


def leading_directions(times, width: int, wanted: int, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a matrix, their eigenvectors, and the matrix times these.

    ``times`` multiplies the symmetric matrix of ``width`` rows, which has no negative eigenvalues, with a basis.
    A few plain multiplications show where the spectrum ends. Then each cycle damps its
    unwanted part by a Chebyshev polynomial, makes the basis orthogonal and rotates it to the
    best eigenvectors it holds (Rayleigh-Ritz), until every wanted one is certified: what the
    matrix does to it differs from scaling by less than ``tolerance`` of the largest eigenvalue.
    The basis grows each cycle, so a flat spectrum ends as well.
    """
    rng = np.random.default_rng(17)
    size = min(width, 4 * wanted + 4)
    basis = np.linalg.qr(rng.standard_normal((width, size)))[0]
    known, images = [basis], [times(basis)]
    while len(known) < 3 and sum(q.shape[1] for q in known) + size <= width:
        found = np.hstack(known)
        fresh = images[-1] - found @ (found.T @ images[-1])
        known.append(np.linalg.qr(fresh - found @ (found.T @ fresh))[0])
        images.append(times(known[-1]))
    values, basis, image = _ritz(np.hstack(known), np.hstack(images))
    # The spectrum can't reach further below its smallest estimate than that one is off.
    low = max(0.0, values[-1] - np.linalg.norm(image[:, -1] - values[-1] * basis[:, -1]))
    while True:
        off = np.linalg.norm(image[:, :wanted] - values[:wanted] * basis[:, :wanted], axis=0).max()
        if off <= tolerance * max(values[0], 0.0) or basis.shape[1] == width:
            return np.maximum(values[:wanted], 0.0), basis[:, :wanted], image[:, :wanted]
        cut = values[min(size, len(values)) - 1]
        low = min(low, cut)
        basis = _damped(times, basis[:, :size], image[:, :size], low, max(cut, low + 1e-6 * values[0]), values[0])
        size = min(width, size + wanted)
        basis = np.linalg.qr(np.hstack([basis, rng.standard_normal((width, size - basis.shape[1]))]))[0]
        values, basis, image = _ritz(basis, times(basis))


def _ritz(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inner = basis.T @ image
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    turn = turn[:, ::-1]
    return values[::-1], basis @ turn, image @ turn


def _damped(times, basis: np.ndarray, image: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """``basis`` after a Chebyshev polynomial of the matrix that is small from ``low`` to ``cut`` and 1 at ``top``."""
    centre, half = (cut + low) / 2, (cut - low) / 2
    degree = int(np.clip(np.log(MOST_GROWTH) / np.arccosh(max((top - centre) / half, 1 + 1e-9)), 2, 20))
    first = last = half / (top - centre)
    before, now = basis, (image - centre * basis) * (first / half)
    for _ in range(degree - 1):
        factor = 1 / (2 / first - last)
        before, now = now, 2 * factor / half * (times(now) - centre * now) - last * factor * before
        last = factor
    return now


#: Distinct vectors, packed: how many, their length, the number type, and all entries.
BLOCK = "vectors int, width int, kind string, entries binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of integers as a matrix; missing entries are 0."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    filled = np.zeros((len(sizes), width), "i8")
    filled[np.arange(width) < sizes[:, None]] = flat
    return filled


def _block(batch: pa.RecordBatch) -> dict:
    width = max(batch["x"].value_lengths().to_pylist(), default=0)
    x = _matrix(batch["x"], width)
    kind = next(kind for kind in ("i2", "i4", "i8") if not x.size or (np.iinfo(kind).min <= x.min() and x.max() <= np.iinfo(kind).max))
    return {"vectors": [len(x)], "width": [width], "kind": [kind], "entries": [x.astype(kind).tobytes()]}


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.to_pylist():
            yield np.frombuffer(row["entries"], row["kind"]).reshape(row["vectors"], row["width"])


def _sums(blocks: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each entry."""

    def partial(batches):
        for x in _vectors(batches):
            x = x.astype("i8")
            yield {"dim": np.arange(x.shape[1]), "high": (x >> 32).sum(axis=0), "low": (x & 0xFFFFFFFF).sum(axis=0)}

    parts = map_stream(blocks, partial, "dim int, high long, low long").groupBy("dim").agg(
        F.sum(F.col("high").cast("decimal(38,0)")).alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low")
    )
    sums = {row["dim"]: int(row["high"]) * 2**32 + int(row["low"]) for row in parts.collect()}
    return blocks.agg(F.coalesce(F.sum("vectors"), F.lit(0))).first()[0], [sums[k] for k in range(len(sums))]


def _centred(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    centred = np.tile(-mean, (len(x), 1))
    centred[:, : x.shape[1]] += x
    return centred


def _covariance_times(blocks: DataFrame, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """The covariance of all vectors times ``basis``: each task multiplies its centred rows, Spark adds up."""
    names = [f"c{k}" for k in range(basis.shape[1])]

    def partial(batches):
        total = np.zeros_like(basis)
        for x in _vectors(batches):
            centred = _centred(x, mean)
            total += centred.T @ (centred @ basis)
        yield {"dim": np.arange(len(total)), **dict(zip(names, total.T))}

    parts = map_stream(blocks, partial, "dim int, " + ", ".join(f"{name} double" for name in names))
    rows = parts.groupBy("dim").agg(*(F.sum(name) for name in names)).collect()
    return np.array([row[1:] for row in sorted(rows)]) / count


def _trace(blocks: DataFrame, mean: np.ndarray, count: int) -> float:
    partial = lambda batches: ({"part": [np.square(_centred(x, mean)).sum()]} for x in _vectors(batches))
    return map_stream(blocks, partial, "part double").agg(F.sum("part")).first()[0] / count
