"""Toxicity scores from averaged subword embeddings and a linear softmax.

A passage of a few words is the mean of the embeddings of its character n-grams; a linear
softmax over it tells how toxic it is. A document is as toxic as its worst passage, so one insult
counts in a long text as well. Misspelt words share most n-grams with those that were learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches

SIZES = (3, 4, 5)
PASSAGE_WORDS = 6
BUCKETS = 1 << 18
#: Texts are read in pieces of this many bytes, cut between words, so that memory is bounded.
PIECE = 1 << 20
#: Lower case; everything in ASCII but letters and digits separates words.
FOLDED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], "u1")


def subwords(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all character n-grams of the text's words, and where each passage starts among them.

    An n-gram may take in the blank before or after its word. A text without words has no pieces.
    """
    raw = np.concatenate([[32], FOLDED[np.frombuffer(text.encode(), "u1")], [32]]).astype("u4")
    pieces, start = [], 0
    while start < len(raw) - 1:
        end = start + PIECE
        if end < len(raw):
            blanks = np.flatnonzero(raw[start + 1 : end] == 32)
            end = start + 2 + blanks[-1] if len(blanks) else end
        piece = _piece(raw[start:end])
        if len(piece[0]):
            pieces.append(piece)
        start = min(end, len(raw)) - 1
    return pieces


def _piece(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blank = raw == 32
    word = np.cumsum(blank[:-1] & ~blank[1:])
    passage = np.minimum(np.maximum(word - 1, 0) // PASSAGE_WORDS, max(word[-1] // PASSAGE_WORDS - 1, 0)) if len(word) else word
    size = max(0, len(raw) - 2)
    buckets, valid = np.zeros((size, len(SIZES)), "u4"), np.zeros((size, len(SIZES)), bool)
    code, whole = raw[:-1] * np.uint32(0x01000193) ^ raw[1:], np.ones(len(raw) - 1, bool)
    for n in range(3, max(SIZES) + 1):
        code = code[: len(raw) - n + 1] * np.uint32(0x01000193) ^ raw[n - 1 :]
        whole = whole[: len(raw) - n + 1] & ~blank[n - 2 : len(raw) - 1]
        if n in SIZES:
            k = SIZES.index(n)
            buckets[: len(code), k] = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)
            valid[: len(code), k] = whole
    of = np.repeat(passage[:size], valid.sum(axis=1))
    return buckets[valid], np.flatnonzero(np.diff(of, prepend=-1))


@dataclass
class Toxicity:
    """A trained model, with the embeddings already multiplied by the softmax's weights."""

    weights: np.ndarray
    bias: float

    def passages(self, piece: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The log-odds of every passage of a piece of text."""
        buckets, starts = piece
        sizes = np.diff(starts, append=len(buckets))
        return np.add.reduceat(self.weights[buckets], starts) / sizes + self.bias

    def score(self, text: str | None) -> float:
        """The probability that the worst passage of ``text`` is toxic; an empty text has only the bias."""
        worst = max((float(self.passages(piece).max()) for piece in subwords(text or "")), default=self.bias)
        return float(1 / (1 + np.exp(-worst)))


def train(texts: list[str], toxic: list[bool], width: int = 8, rounds: int = 12, seed: int = 5) -> Toxicity:
    """Learn embeddings and softmax together from labelled texts.

    The first rounds take random passages of every text with the text's label. Later ones take
    the worst passage of each, as judged so far, and random ones of the clean texts. The result
    is the mean of the later rounds' models. Labels that are all alike give a constant score.
    """
    rng = np.random.default_rng(seed)
    bags = [piece for text in texts for piece in (subwords(text)[:1] or [None])]
    known = [(bag, label) for bag, label in zip(bags, toxic) if bag is not None]
    embedding = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype("f4")
    softmax, bias = np.zeros((width, 2)), np.zeros(2)
    seen, pace = np.full(BUCKETS, 1e-6), 0.5
    if len({label for _, label in known}) < 2:
        return Toxicity(np.zeros(BUCKETS, "f4"), 6.0 if any(toxic) and all(toxic) else -6.0)
    late = []
    share = np.mean([label for _, label in known])
    cost = np.array([0.5 / (1 - share), 0.5 / share])
    for turn in range(rounds):
        model = _folded(embedding, softmax, bias)
        chosen = []
        if turn >= rounds // 2:
            late.append(model)
        for (buckets, starts), label in known:
            ends = np.append(starts[1:], len(buckets))
            if turn < rounds // 4:
                picks = rng.integers(len(starts), size=4)
            else:
                picks = [model.passages((buckets, starts)).argmax()]
                picks += [] if label else [*rng.integers(len(starts), size=1)]
            chosen += [(buckets[starts[k] : ends[k]], int(label)) for k in picks]
        for batch in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // 256)):
            parts, labels = [chosen[k][0] for k in batch], np.array([chosen[k][1] for k in batch])
            sizes = np.array([len(part) for part in parts])
            used, places = np.unique(np.concatenate(parts), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            means = np.add.reduceat(embedding[used][places], starts) / sizes[:, None]
            scores = means @ softmax + bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            error = (chances - np.eye(2)[labels]) * cost[labels][:, None]
            back = np.repeat(error @ softmax.T / sizes[:, None], sizes, axis=0)
            slope = np.stack([np.bincount(places, column, len(used)) for column in back.T], axis=1)
            softmax -= pace / len(batch) * (means.T @ error) * 8
            bias -= pace / len(batch) * error.sum(axis=0)
            seen[used] += np.square(slope).mean(axis=1)
            embedding[used] -= pace * slope / np.sqrt(seen[used])[:, None]
    return Toxicity(np.mean([model.weights for model in late], axis=0), float(np.mean([model.bias for model in late])))


def _folded(embedding: np.ndarray, softmax: np.ndarray, bias: np.ndarray) -> Toxicity:
    return Toxicity((embedding @ (softmax[:, 1] - softmax[:, 0])).astype("f4"), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, folds: int, most_texts: int, most_chars: int) -> pa.Table:
    """At most ``most_texts`` texts of each label, none from the held-out fold, chosen by a hash of their id."""
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isNotNull() & ~held_out("id", folds))
    chosen = [known.where(f"toxic = {label}").orderBy(F.xxhash64("id"), "id").limit(most_texts) for label in (0, 1)]
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).where(F.length("text") <= most_chars)
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").dropDuplicates(["id"])
    return sample.toArrow().sort_by("id")


def held_out(id_col: str, folds: int):
    """Whether an id belongs to the fold whose labels are not learned; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 5, most_texts: int = 3000, most_chars: int = 10_000
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5).

    The model is trained on a bounded sample: at most ``most_texts`` texts of each value of
    ``labels.toxic`` with up to ``most_chars`` characters, outside the fold that is held out.
    Every whole text is scored, by its characters alone. Null and empty texts get the
    model's score for no words; ids may repeat or be null.
    """
    sample = labelled_sample(docs, labels, folds, most_texts, most_chars)
    model = train(sample["text"].to_pylist(), [label == 1 for label in sample["toxic"].to_pylist()])
    plain = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), held_out("doc_id", folds).alias("held_out"))

    def scored(batch: pa.RecordBatch) -> dict:
        scores = np.array([model.score(text.as_py()) for text in batch["text"]])
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores, "predicted": (scores >= 0.5).astype("i4")}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(plain, scored, f"doc_id {id_type}, held_out boolean, score double, predicted int")
