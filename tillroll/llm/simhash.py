"""Near-duplicate documents by SimHash fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, map_stream, staged
from tillroll.llm.components import connected_components

HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of the lower-cased words' shingles as a signed 64-bit number.

    Words are split at ASCII white space and only A-Z are lower-cased. A bit is set if more
    than half of the shingles' XXH64 hashes have it. A text with fewer words than a shingle
    is one shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > count, bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and the signed 64-bit ``fingerprint`` of every row of ``docs``."""

    def run(batch: pa.RecordBatch) -> dict:
        prints = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fingerprint": prints}

    return map_batches(_keyed(docs, id_col, text_col), run, "doc_id long, text_hash long, fingerprint long")


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    text = F.col(f"`{text_col}`").cast("binary")
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), *more)


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, tile: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest document id of its group, its own if it has no partner.
    Documents without words share fingerprint zero and so form a group; a row with a null id
    is grouped, but never names a group (its component is null if all ids in it are).

    Equal fingerprints are first reduced to one row, however many copies share them. The
    distinct ones are cut into ``max_bits + 2`` blocks; two that differ in at most
    ``max_bits`` bits agree in two whole blocks at least, so they meet among the rows that
    share some pair of blocks. There they are compared exactly.
    """
    prints = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = near_fingerprints(prints, max_bits, tile)
    named = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(named, "group"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_fingerprints(prints: DataFrame, max_bits: int, tile: int) -> DataFrame:
    """Each distinct ``fingerprint`` with its ``group`` (the smallest fingerprint in it) and its smallest document id."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(_links(distinct, max_bits, tile))
    return distinct.join(components, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component_id", "fingerprint").alias("group"), "first_id"
    )


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of every pair of the ``max_bits + 2`` blocks that 64 bits are cut into."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >= 1 << 63 else mask for mask in (x | y for x, y in combinations(blocks, 2))]


def _links(distinct: DataFrame, max_bits: int, tile: int) -> DataFrame:
    """Links between near fingerprints ``a`` and ``b``.

    A group of n fingerprints gives fewer than n links: enough to connect what is near.
    """
    masks = block_masks(max_bits)
    keyed = distinct.select(
        "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("pair", "bits")
    )
    dealt = keyed.repartition("pair", "bits").sortWithinPartitions("pair", "bits", F.bit_count("fingerprint"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for pair, bits, prints in _whole_groups(batches):
            starts = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (bits[1:] != bits[:-1]), [True])))
            a, b = [], []
            for k in np.flatnonzero(np.diff(starts) > 1).tolist():
                group = slice(starts[k], starts[k + 1])
                roots = near_groups(prints[group], max_bits, tile)
                hung = np.flatnonzero(roots != np.arange(len(roots)))
                a.append(prints[group][hung])
                b.append(prints[group][roots[hung]])
            if a:
                yield {"a": np.concatenate(a), "b": np.concatenate(b)}

    return map_stream(dealt.select("pair", "bits", "fingerprint"), run, "a long, b long", rows=100_000)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted batches' columns, cut so that no group of equal first two columns is split.

    Only the last group so far is held back; all of it is distinct numbers, 20 bytes each.
    """
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held and any(columns[k][-1] != held[0][k][-1] for k in (0, 1)):
            columns, held = [np.concatenate(parts) for parts in zip(*held, columns)], []
        if not held:
            other = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            cut = other[-1] + 1 if len(other) else 0
            if cut:
                yield [column[:cut] for column in columns]
            columns = [column[cut:] for column in columns]
        held.append(columns)
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)]


def near_groups(prints: np.ndarray, max_bits: int, tile: int = 1024) -> np.ndarray:
    """For each fingerprint the index of the first one it is connected to by near pairs.

    ``prints`` are sorted by their number of set bits. Tiles of them are compared by exclusive
    or; a pair of tiles whose bit counts lie more than ``max_bits`` apart is skipped, and so
    are all later ones.
    """
    prints = prints.view(np.uint64)
    counts = np.bitwise_count(prints).astype(np.int16)
    roots = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        left = prints[i : i + tile, None]
        highest = counts[min(i + tile, len(prints)) - 1]
        for j in range(i, len(prints), tile):
            if counts[j] - highest > max_bits:
                break
            a, b = np.nonzero(np.bitwise_count(left ^ prints[None, j : j + tile]) <= max_bits)
            _unite(roots, i + a, j + b)
    return roots


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(flat := roots[roots], roots):
            roots[:] = flat


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, tile: int = 1024) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest id stays.

    Rows are told apart by id and text, so unrelated documents that share an id, or have none, all stay;
    of rows that agree in both, one stays. Documents without words are copies of each other.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    grouped = prints.join(near_fingerprints(prints, max_bits, tile), "fingerprint")
    # Documents without an id come last in their group.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    firsts = grouped.groupBy("group").agg(F.min_by(F.struct("doc_id", "text_hash"), order).alias("first")).select("first.*")
    firsts = firsts.select(F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    kept = _keyed(docs, "doc_id", "text", row).drop("text").join(firsts, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
