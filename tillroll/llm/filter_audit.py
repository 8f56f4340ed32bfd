"""What each quality filter removes, alone and after the others, in every order.

Every part of the corpus keeps one sorted list of failing rows per filter and range of rows.
Merging the lists of a range tells how many rows each combination of filters fails; all
questions about any order of the filters are sums of these sizes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, map_stream, staged

UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: Filters by letter, in the order of the lists of failing rows.
FILTERS = "ABCDE"
LISTS = (*FILTERS, "good", "toxic")
#: A range of rows ends after this many, so that its lists stay small in any task.
MOST_ROWS = 200_000
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_by_text(text: str) -> list[bool]:
    """Whether a text is too short (A), repeats its words (B), shouts (C) or holds symbols of markup (D)."""
    raw = text.encode()
    words = raw.split()
    return [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(raw) - len(raw.translate(None, UPPER_CASE))) > 2 * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    ]


def _judged(batch: pa.RecordBatch) -> dict:
    texts = pc.fill_null(batch["text"], "").to_pylist()
    failed = [failed_by_text(text) for text in texts]
    return {
        "part": batch["part"], "id": batch["id"], **{name: [row[k] for row in failed] for k, name in enumerate("ABCD")},
        "digest": [blake2b(text.encode(), digest_size=16).digest() for text in texts],
    }


def judged_rows(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """``part``, ``row`` number, and whether the row fails each filter and is labelled ``good`` or ``toxic``."""
    part = F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part")
    plain = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"), part)
    rows = map_batches(plain, _judged, "part string, id long, A boolean, B boolean, C boolean, D boolean, digest binary")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "judged")
    # The first copy of every text passes. Joined by id as well, even a very frequent text spreads over all tasks.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = rows.join(first, ["id", "digest"], "left").join(marks, "id", "left").withColumn("E", F.expr("first is null and id is not null"))
    return rows.select("part", "row", *(F.coalesce(name, F.lit(False)).alias(name) for name in LISTS))


def failing_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, dict]]:
    """Ranges of the sorted rows of each part: the part, the number of rows, and a sorted list of failing ones per filter."""
    part, n_rows, held = None, 0, {}
    for batch in batches:
        parts = batch["part"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
        for start, end in zip(cuts, cuts[1:]):
            if n_rows and (parts[start] != part or n_rows >= MOST_ROWS):
                yield part, n_rows, held
                n_rows, held = 0, {}
            part, n_rows = parts[start], n_rows + end - start
            numbers = batch["row"].to_numpy()[start:end]
            for name in LISTS:
                failing = batch[name].to_numpy(zero_copy_only=False)[start:end]
                held.setdefault(name, []).extend(numbers[failing].tolist())
    if n_rows:
        yield part, n_rows, held


def merged_sizes(lists: list[list[int]]) -> np.ndarray:
    """How many numbers are in exactly each combination of the sorted ``lists``, by bit mask.

    All lists are merged at once. Where only one holds the smallest number, a search in
    growing steps finds how far it runs before any other goes on, and the run counts as a whole.
    """
    sizes = np.zeros(1 << len(lists), "i8")
    places = [0] * len(lists)
    heads = {k: numbers[0] for k, numbers in enumerate(lists) if numbers}
    while heads:
        smallest = min(heads.values())
        holders = [k for k, head in heads.items() if head == smallest]
        if len(holders) > 1:
            ends = {k: places[k] + 1 for k in holders}
            sizes[sum(1 << k for k in holders)] += 1
        else:
            (k,) = holders
            others = [head for j, head in heads.items() if j != k]
            end = _gallop(lists[k], min(others), places[k]) if others else len(lists[k])
            sizes[1 << k] += end - places[k]
            ends = {k: end}
        for k, end in ends.items():
            places[k] = end
            if end < len(lists[k]):
                heads[k] = lists[k][end]
            else:
                del heads[k]
    return sizes


def _gallop(numbers: list[int], target: int, start: int) -> int:
    """The first place from ``start`` on whose number is at least ``target``."""
    step = 1
    while start + step < len(numbers) and numbers[start + step] < target:
        start, step = start + step, 2 * step
    return bisect_left(numbers, target, start, min(start + step, len(numbers)))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """For each range of rows and combination of filters: all rows that fail just these, the good and the toxic ones."""
    for part, n_rows, lists in failing_lists(batches):
        sizes = merged_sizes([lists[name] for name in LISTS]).reshape(2, 2, -1)
        rows = sizes.sum(axis=(0, 1))
        rows[0] = n_rows - rows[1:].sum()
        good, toxic = sizes[:, 1].sum(axis=0), sizes[1].sum(axis=0)
        yield {"part": [part] * len(rows), "mask": np.arange(len(rows)), "rows": rows, "good": good, "toxic": toxic}


def _orders(batch: pa.RecordBatch) -> dict:
    """The counts of every filter in every order, from a part's sizes by combination."""
    masks, n = np.arange(1 << len(FILTERS)), len(FILTERS)
    orders = list(permutations(range(n)))
    fails = np.array([masks >> k & 1 == 1 for k in range(n)])
    own = np.array([order[step] for order in orders for step in range(n)])
    earlier = np.array([sum(1 << k for k in order[:step]) for order in orders for step in range(n)])
    newly = fails[own] & (masks & earlier[:, None] == 0)
    failed = masks & (earlier | 1 << own)[:, None] > 0
    out = {name: [] for name in ("part", "filter_order", "step", *COUNTS)}
    for row in batch.to_pylist():
        rows, good, toxic = (np.zeros(len(masks), "i8") for _ in range(3))
        for size in row["sizes"]:
            rows[size["mask"]], good[size["mask"]], toxic[size["mask"]] = size["rows"], size["good"], size["toxic"]
        removed = newly @ rows
        counts = {
            "kept": ~failed @ rows, "removed": removed, "redundant": (fails @ rows)[own] - removed,
            "unique_fails": rows[1 << own], "good_lost": newly @ good, "toxic_lost": newly @ toxic,
            "shapley": np.bincount(own, removed, n).astype("i8")[own],
        }
        out["part"] += [row["part"]] * len(own)
        out["filter_order"] += ["".join(FILTERS[k] for k in order) for order in orders for _ in order]
        out["step"] += list(range(1, n + 1)) * len(orders)
        for name in COUNTS:
            out[name] += counts[name].tolist()
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """What every filter removes at each step of all orders in which the filters can be applied, per part.

    A row of ``docs`` fails A under 200 words, B if less than half of its words are distinct, C
    if over 2 % of its characters are A to Z, D if it holds any of ``#$%&*|``, and E if a row with a
    smaller id has the same text. Columns: ``part``, ``filter_order``, ``step`` (from 1),
    ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but were removed before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed, by
    label), ``shapley`` (removed by this filter, summed over all orders).

    A null text counts as empty and a null part as the empty one. Rows that repeat an id all count; one
    without id never fails E and has no labels. Of repeated labels, any that is 1 counts.
    """
    # Ranges of rows, so that the lists of a part with very many rows are merged by many tasks.
    dealt = judged_rows(docs, labels, part_col).repartitionByRange("part", "row").sortWithinPartitions("part", "row")
    sizes = map_stream(dealt, _sizes, "part string, mask int, rows long, good long, toxic long")
    summed = sizes.groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in ("rows", "good", "toxic")))
    parts = summed.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("sizes"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return map_batches(parts, _orders, schema)
