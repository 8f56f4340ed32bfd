"""Pack tokenised documents into as few training sequences of a fixed length as possible."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, map_stream, ranked, staged
from tillroll.llm.mixing import GOLDEN

#: Words whose token ids a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED = 1_500_000
#: Marks that end words, each a token by itself after a letter or digit.
MARKS = (b".", b",")

#: How byte-level vocabularies write bytes: visible characters as themselves, the others from U+0100 on.
_UNSEEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte)]
VISIBLE = {byte: chr(256 + k) for k, byte in enumerate(_UNSEEN)}

_encoders: dict[str, WordEncoder] = {}


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
    place_col: str | None = None,
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``capacity`` if they are more.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece, and
    its place among the pieces of one length: it is the ``nth`` that ``task`` has made. With
    ``place_col``, each piece has its document's number from there as ``place``.
    The tokenizer must split at white space, so that a word's ids don't depend on its
    neighbours; each distinct word is then encoded once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, WordEncoder(tokenizer_file))
        task, made, end = TaskContext.get().partitionId(), Counter(), np.uint32(end_id).tobytes()
        for batch in batches:
            texts = [(text or b"").split() for text in batch.column(1).to_pylist()]
            encoder.learn({word for words in texts for word in words})
            ids_of = encoder.known.__getitem__
            rows, places = [], batch.column(2).to_pylist() if place_col else repeat(None)
            for doc_id, words, place in zip(batch.column(0).to_pylist(), texts, places):
                ids = b"".join([*map(ids_of, words), end])
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, made[length], place))
                    made[length] += 1
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "place"), zip(*rows)))

    place = [F.col(place_col).cast("long").alias("place")] if place_col else []
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), *place)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return map_stream(texts, run, schema + ", place long" * len(place))


class WordEncoder:
    """Token ids of single words as little-endian 32-bit numbers, each distinct word encoded once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has its share of the machine's threads
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        # A byte-level vocabulary that keeps letters together gives whole words without the other steps.
        samples = ["the", "straße", "écoute", "größenordnung", "señal", "жизнь", "zzzzqx"]
        self.direct = [list(ids) for ids in map(self._plain, samples)] == [list(self._full([word])[0]) for word in samples]

    def _plain(self, word: str) -> array:
        visible = word if word.isascii() else word.encode().decode("latin-1").translate(VISIBLE)
        return array("I", [token.id for token in self.model.tokenize(visible)])

    def _full(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(encoding.ids, "<u4") for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode those of ``words`` that aren't known. A mark after a letter or digit is a token of its own."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = [word for word in words if word not in known]
        ends = {word: (word[:-1], word[-1:]) for word in new if word[-1:] in MARKS and word[-2:-1].isalnum()}
        others = []
        for part in {part for word in new for part in ends.get(word, (word,)) if part not in known}:
            text = part.decode("utf-8", "replace")
            lower = text.lower()
            if self.direct and text.isalpha() and (text.isascii() or text == lower and is_normalized("NFC", text)):
                known[part] = self._plain(lower).tobytes()
            else:
                others.append((part, text))
        for start in range(0, len(others), 1000):
            parts, texts = zip(*others[start : start + 1000])
            known.update(zip(parts, (ids.tobytes() for ids in self._full(list(texts)))))
        known.update((word, known[stem] + known[mark]) for word, (stem, mark) in ends.items())


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fill bins from ``counts`` items of each length; returns (lengths in a bin, number of such bins).

    Each bin takes the longest item that fits, again and again. Then its smallest item gives
    way to two others if they fill the gap, widened by that item, more tightly. As the choice
    depends only on which lengths are left, a bin is repeated for as long as they last, and
    the work depends on the number of lengths, not of items.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths, bins = np.arange(capacity + 1), []
    while (present := np.flatnonzero(left)).size:
        before, filled, gap = left.copy(), [], capacity
        while gap and (fitting := present[: np.searchsorted(present, gap, "right")]).size:
            length = int(fitting[-1])
            if not left[length]:
                present = present[present != length]
                continue
            filled.append(length)
            left[length] -= 1
            gap -= length
        used = Counter(filled)
        if gap and len(filled) > 1:
            smallest = filled[-1]
            room = gap + smallest
            below = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            first = np.flatnonzero(left[:room])
            second = below[np.where((room - first >= first) & (below[room - first] == first) & (left[first] < 2), first - 1, room - first)]
            sums = np.where(second > 0, first + second, 0)
            if sums.size and sums.max() > smallest:
                best = int(sums.argmax())
                filled[-1:] = [int(first[best]), int(second[best])]
                used += Counter(filled[-2:])
        times = min(int(before[length]) // count for length, count in used.items())
        left = before
        for length in filled:
            left[length] -= times
        bins.append((filled, times))
    return bins


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, without gaps from 0.

    Only the number of pieces of each length, ``capacity`` rows at most, goes to the driver;
    the plan made of it says which bins the pieces of each length fill, by their rank. A rank
    is the number of such pieces that lower tasks have made, plus the piece's own number.
    """
    pieces = staged(pieces, "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("made"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["made"] for row in by_task.groupBy("length").agg(F.sum("made").alias("made")).collect()}
    plan = _places(best_two_fit(counts, capacity))

    def run(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(batch.schema.names, batch.columns))
        length, rank = columns["length"].to_numpy(), columns.pop("rank").to_numpy()
        entry = np.searchsorted(plan["key"], (length << 48) + rank, "right") - 1
        nth = rank - (plan["key"][entry] & ((1 << 48) - 1))
        uses = plan["uses"][entry]
        return columns | {
            "sequence_id": plan["sequence"][entry] + nth // uses,
            "offset": plan["offsets"][plan["at"][entry] + nth % uses],
        }

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(ranked, run, schema)


def _places(bins: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as arrays sorted by length and first rank.

    ``key`` holds both, the length in the upper bits; from there on, ``uses`` pieces go to each
    of the sequences that follow ``sequence``, to the ``offsets`` that begin at ``at``.
    """
    entries, offsets, ranks, sequence = [], [], Counter(), 0
    for lengths, times in bins:
        places: dict[int, list[int]] = {}
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append(offset)
            offset += length
        for length, at in places.items():
            entries.append(((length << 48) + ranks[length], len(at), sequence, len(offsets)))
            offsets += at
            ranks[length] += len(at) * times
        sequence += times
    columns = np.array(sorted(entries), dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("key", "uses", "sequence", "at"), columns)) | {"offsets": np.array(offsets, dtype=np.int64)}


def pack_in_order(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Like ``pack``, with as many sequences, but these follow the ``place`` of the pieces.

    A sequence is numbered by the place of its longest piece. The others are taken in order
    too: of each length, the first piece goes to the first sequence that needs one. So all
    pieces of a sequence come from about the same part of the order.
    """
    pieces = ranked(staged(pieces.drop("task", "nth"), "pieces"), ["length"], ["place", "piece"], "pieces-by-length")
    made, longest = np.zeros((2, capacity + 1), dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        made[row["length"]] = row["count"]
    keys, shorter, offsets, starts = [], [], [], [0]
    for lengths, times in best_two_fit(dict(enumerate(made.tolist())), capacity):
        keys.append((lengths[0] << 48) + int(longest[lengths[0]]))
        longest[lengths[0]] += times
        shorter += lengths[1:]
        offsets += np.cumsum(lengths[:-1]).tolist()
        starts.append(len(shorter))
    keys, shorter, offsets, starts = (np.array(column, dtype=np.int64) for column in (keys, shorter, offsets, starts))
    by_key = np.argsort(keys)
    # Where the first is chosen differs by length, or bins of rare lengths would meet at one part of the order.
    phase = (made * (np.arange(capacity + 1) * GOLDEN % 1)).astype(np.int64)

    def choose(batch: pa.RecordBatch) -> dict:
        """The kind of bin that a piece begins, or -1: those that begin one are spread evenly over the ranks."""
        columns = dict(zip(batch.schema.names, batch.columns))
        length, rank = columns["length"].to_numpy(), columns["rank"].to_numpy()
        before, after = ((k * longest[length] + phase[length]) // made[length] for k in (rank, rank + 1))
        kind = by_key[np.searchsorted(keys, (length << 48) + before, "right", sorter=by_key) - 1]
        return columns | {"kind": np.where(after > before, kind, -1), "rank": rank - before}

    def gaps(batch: pa.RecordBatch) -> dict:
        """The lengths and offsets of the other pieces that each sequence needs."""
        sequence, kind = (column.to_numpy() for column in batch.columns)
        count = starts[kind + 1] - starts[kind]
        at = np.repeat(starts[kind] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return {"length": shorter[at], "offset": offsets[at], "sequence_id": np.repeat(sequence, count)}

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, place long, rank long, kind long"
    chosen = staged(map_batches(pieces, choose, schema), "chosen-pieces")
    first = ranked(chosen.where("kind >= 0").drop("rank"), [], ["place", "piece"], "sequences").withColumnRenamed("rank", "sequence_id")
    needed = map_batches(first.select("sequence_id", "kind"), gaps, "length long, offset long, sequence_id long")
    needed = ranked(staged(needed, "gaps"), ["length"], ["sequence_id"], "gaps-by-length")
    others = chosen.where("kind < 0").join(needed, ["length", "rank"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return first.withColumn("offset", F.lit(0).cast("long")).select(columns).unionByName(others.select(columns))


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0, place_col: str | None = None
) -> DataFrame:
    """Tokenise ``docs`` and pack them whole; see ``tokenized_pieces`` and ``pack``.

    A null or empty text is one piece that holds only ``end_id``. Repeated and null ids are
    packed like any others. ``tokenizer_file`` is by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names; every executor must have it.
    With ``place_col``, sequences follow the documents' numbers there; see ``pack_in_order``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, path, capacity, end_id, place_col=place_col)
    return pack_in_order(pieces, capacity) if place_col else pack(pieces, capacity)
