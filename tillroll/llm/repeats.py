"""Remove passages that occur twice or more, in whatever documents, found by full-text indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, map_stream, staged
from tillroll.llm.fm_index import FMIndex

#: Words in an anchor. Each window belongs to the anchor in it whose hash is lowest.
ANCHOR = 3
#: An anchor's hash and its place share 64 bits; so many are for the place.
PLACE_BITS = 28
#: Windows of a segment, which are told apart by the bits of a signed number.
MOST_WINDOWS = 63
#: Segments that one index holds on average, about 50 words each.
SHARD = 100_000
#: What a shard knows of a segment beside its words. Stored column by column, which packs better.
PART = np.dtype([("anchor", "<i8"), ("doc_id", "<i8"), ("null_id", "?"), ("text_key", "<i4"), ("first", "<i4"), ("repeated", "<i8")])
#: An anchor is frequent with over a tenth of a shard and over this share of all segments, so at most a million anchors are.
FREQUENT = 1 / 1_000_000


def segments(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into runs of windows with one anchor: first words, numbers of windows, anchors.

    Equal windows have equal anchors wherever they stand, so they meet in one shard.
    """
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        grams = (grams ^ hashes[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    lowest = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = window - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    first = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    if width > MOST_WINDOWS:
        runs = zip(first.tolist(), np.append(first[1:], len(lowest)).tolist())
        first = np.concatenate([np.arange(start, end, MOST_WINDOWS) for start, end in runs])
    return first, np.diff(first, append=len(lowest)), (lowest[first] >> np.uint64(PLACE_BITS)).astype(np.int64)


def remove_repeats(docs: DataFrame, least_words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the words of any ``least_words``-word passage that occurs elsewhere too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by
    one space. A passage goes wherever it stands, its first copy included, and may repeat
    within one text. Words are split at ASCII white space. Rows that repeat are copies of each
    other; a null or empty text keeps nothing and loses nothing.

    The corpus is dealt to shards by content, so that equal windows share one and the work
    grows with the corpus, not with its square. Each shard builds a compressed index of its
    distinct segments and streams them through it. The windows of frequent anchors are dealt
    one by one by their own content. Of these, the ones with the most copies are counted
    beforehand: they need no search and stay spread by document, so that a passage in a third
    of all documents doesn't gather them in one shard.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text")
    )
    total, frequent, crowded = _frequent_anchors(texts, least_words)
    copied = _copied_windows(texts, least_words, crowded, _most(total)) if len(crowded) else crowded
    shards = -(-total // SHARD) or 1
    found = (
        map_stream(texts, _dealer(least_words, shards, frequent, copied), "shard int, parts binary, passages binary", rows=10_000)
        .groupBy("shard").applyInArrow(_searcher(least_words), "doc_id long, null_id boolean, text_key int, first int, windows long")
        .withColumn("doc_id", F.when(~F.col("null_id"), F.col("doc_id")))
    )
    marks = found.groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key")).agg(
        F.collect_set(F.struct("first", "windows")).alias("marks")
    )
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("text_key") == F.col("marked_key"))
    marked = texts.join(marks, same, "left").select("doc_id", "text", "marks.first", "marks.windows")

    def run(batch: pa.RecordBatch) -> dict:
        doc_ids, *columns = batch.columns
        rows = []
        for text, first, windows in zip(*(column.to_pylist() for column in columns)):
            words = (text or b"").split()
            gone = covered(first or [], windows or [], len(words), least_words)
            kept = [word for word, out in zip(words, gone.tolist()) if not out] if first else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return {"doc_id": doc_ids, **dict(zip(("n_words", "n_removed", "kept_text"), zip(*rows)))}

    return map_batches(marked, run, "doc_id long, n_words long, n_removed long, kept_text string")


def covered(first: list[int], windows: list[int], n_words: int, window: int) -> np.ndarray:
    """Which words lie in a repeated window; bit k of ``windows`` is the one that starts k words after ``first``."""
    edges = np.zeros(n_words + 1, np.int64)
    bits = np.unpackbits(np.array(windows, "<i8").view(np.uint8), bitorder="little").reshape(-1, 64)
    row, offset = np.nonzero(bits)
    starts = np.array(first, np.int64)[row] + offset
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges)[:n_words] > 0


def _most(total: int) -> float:
    """How many of ``total`` segments may share an anchor and still go to one shard."""
    return max(SHARD // 10, total * FREQUENT)


def _frequent_anchors(texts: DataFrame, window: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of all segments, the sorted anchors that too many of them have, and those with ten times as many."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"anchor": np.concatenate([segments((text or b"").split(), window)[2] for text in batch.column(2).to_pylist()])}

    counts = map_batches(texts, run, "anchor long").groupBy("anchor").count()
    largest = counts.groupBy(F.expr(f"if(count > {SHARD // 10}, anchor, null)").alias("anchor")).agg(F.sum("count").alias("count"))
    largest = staged(largest, "anchors")
    total = largest.agg(F.sum("count")).first()[0] or 0
    frequent = largest.where(f"anchor is not null and count > {_most(total)}").orderBy("anchor").collect()
    anchors, sizes = (np.array([row[k] for row in frequent], np.int64) for k in range(2))
    return total, anchors, anchors[sizes > 10 * _most(total)]


def _copied_windows(texts: DataFrame, window: int, crowded: np.ndarray, most: float) -> np.ndarray:
    """Sorted hashes of the windows that have a crowded anchor and over ten times ``most`` copies.

    There are a few million at most, however large the corpus is.
    """

    def run(batch: pa.RecordBatch) -> dict:
        hashes = [np.zeros(0, np.int64)]
        for text in batch.column(2).to_pylist():
            words = (text or b"").split()
            first, count, anchors = segments(words, window)
            single = contained(anchors, crowded)
            if single.any():
                hashes.append(_hashed(_cut(words, _each(first[single], count[single]), 1, window)))
        return {"hash": np.concatenate(hashes)}

    counts = map_batches(texts, run, "hash long").groupBy("hash").count()
    return np.array([row["hash"] for row in counts.where(f"count > {10 * most}").orderBy("hash").collect()], np.int64)


def contained(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The first words of all windows in runs that begin at ``first``."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _cut(words: list[bytes], first: np.ndarray, count: np.ndarray | int, window: int) -> list[bytes]:
    """The words of each run of ``count`` windows from ``first``, joined by spaces."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    return [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first + count + window - 2].tolist())]


def _hashed(passages: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, passages), np.uint64, len(passages)).view(np.int64)


def _dealer(window: int, shards: int, frequent: np.ndarray, copied: np.ndarray):
    """Deals the segments of each batch to shards, a packed row for each: with ``PART`` for every segment and the words of all.

    Windows known to have copies go without their words, to a shard that follows from the document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            parts, passages = [], []
            for doc_id, text_key, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or b"").split()
                first, count, anchors = segments(words, window)
                if not len(first):
                    continue
                single, repeated = contained(anchors, frequent), np.zeros(len(first), np.int64)
                if single.any():
                    alone, run_of = _each(first[single], count[single]), np.repeat(np.flatnonzero(single), count[single])
                    cut = _cut(words, alone, 1, window)
                    hashes = _hashed(cut)
                    known = contained(hashes, copied)
                    np.bitwise_or.at(repeated, run_of[known], 1 << (alone - first[run_of])[known])
                    settled, others = np.flatnonzero(repeated), np.flatnonzero(~known)
                    own = (hashes[others].view(np.uint64) >> np.uint64(PLACE_BITS)).astype(np.int64)
                    cut = _cut(words, first[~single], count[~single], window) + [cut[k] for k in others.tolist()] + [b""] * len(settled)
                    anchors = np.concatenate((anchors[~single], own, abs(doc_id or 0) + first[settled]))
                    first = np.concatenate((first[~single], alone[others], first[settled]))
                    repeated = np.concatenate((np.zeros(len(first) - len(settled), np.int64), repeated[settled]))
                else:
                    cut = _cut(words, first, count, window)
                part = np.empty(len(first), PART)
                part["anchor"], part["first"], part["text_key"], part["repeated"] = anchors, first, text_key, repeated
                part["doc_id"], part["null_id"] = doc_id or 0, doc_id is None
                parts.append(part)
                passages += cut
            if not parts:
                continue
            parts = np.concatenate(parts)
            shard = parts["anchor"] % shards
            order = np.argsort(shard, kind="stable")
            ids, begins = np.unique(shard[order], return_index=True)
            groups = np.split(order, begins[1:])
            yield {
                "shard": ids,
                "parts": [pack(b"".join(parts[name][group].tobytes() for name in PART.names)) for group in groups],
                "passages": [pack(b"\n".join([passages[k] for k in group.tolist()])) for group in groups],
            }

    return run


def _searcher(window: int):
    """Finds the repeated windows of a shard: a row for each segment that has any."""

    def run(shard: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        parts = np.concatenate([_unpacked(unpack(packed)) for packed in shard["parts"].to_pylist()])
        _, anchor, sizes = np.unique(parts["anchor"], return_inverse=True, return_counts=True)
        again = (sizes[anchor] > 1) & (parts["repeated"] == 0)
        known: dict[bytes, int] = {}
        copies: list[int] = []
        which, at = np.zeros(len(parts), np.int64), 0
        for packed in shard["passages"].to_pylist():
            passages = unpack(packed).split(b"\n")
            for k in np.flatnonzero(again[at : at + len(passages)]).tolist():
                which[at + k] = number = known.setdefault(passages[k], len(known))
                if number == len(copies):
                    copies.append(0)
                copies[number] += 1
            at += len(passages)
        masks = np.zeros(len(known), np.int64)
        if known:
            numbers: dict[bytes, int] = {}
            words = [[numbers.setdefault(word, len(numbers) + 1) for word in passage.split(b" ")] for passage in known]
            found = FMIndex(words, copies, 2 * window).repeated_windows(window)
            masks = np.array([int.from_bytes(np.packbits(row, bitorder="little").tobytes(), "little") for row in found], np.int64)
        parts["repeated"][again] = masks[which[again]]
        kept = parts[parts["repeated"] != 0]
        columns = {name: kept[name] for name in ("doc_id", "null_id", "text_key", "first")} | {"windows": kept["repeated"]}
        return pa.table({name: np.ascontiguousarray(column) for name, column in columns.items()})

    return run


def _unpacked(data: bytes) -> np.ndarray:
    parts, at = np.empty(len(data) // PART.itemsize, PART), 0
    for name in PART.names:
        parts[name] = np.frombuffer(data, PART[name], len(parts), at)
        at += PART[name].itemsize * len(parts)
    return parts
