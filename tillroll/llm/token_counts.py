"""Count unigram tokens, scoring the prefixes that words share only once."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_batches, map_stream, staged

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
#: Words whose counts a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED = 1_000_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000

_known: dict[str, dict[bytes, int]] = {}


def read_pieces(model_file: str) -> tuple[dict[str, float], bool]:
    """Piece -> log-probability of a vocabulary file, and whether the file states them.

    Merge-based vocabularies hold ranks instead; frequencies are then taken to fall with the
    rank, as words' do by Zipf's law, which is a start for an estimate from texts.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in normal]
    stated = not all(float(score).is_integer() for score in scores)
    if not stated:
        order = np.argsort(np.argsort(-np.array(scores), kind="stable"), kind="stable")
        total = math.log(sum(1 / (rank + 2) for rank in range(len(order))))
        scores = [-math.log(rank + 2) - total for rank in order.tolist()]
    return {model.id_to_piece(i): score for i, score in zip(normal, scores)}, stated


class UnigramCounter:
    """The likeliest segmentation of words into pieces."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - 10
        lengths = defaultdict(set)
        for piece in pieces:
            lengths[piece[-2:]].add(len(piece))
        #: Last two characters -> lengths of the pieces that end so.
        self.lengths = {ending: sorted(found) for ending, found in lengths.items()}

    def _paths(self, words: Iterable[str]) -> Iterator[tuple[str, list[tuple[float, int, int]]]]:
        """Each word with the best score, negated piece count and last piece's start of all its prefixes.

        Sorted words visit their trie depth first. The path leads from the root to the current
        word, so a prefix that several words share is scored once; branches that are done are
        forgotten. A character outside the vocabulary costs one piece for each of its UTF-8
        bytes. Of equally likely segmentations the one with fewer pieces counts.
        """
        path: list[tuple[float, int, int]] = [(0.0, 0, 0)]
        last = ""
        pieces, lengths = self.pieces, self.lengths
        for word in sorted(words):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score, parts, _ = path[end - 1]
                gain = pieces.get(word[end - 1])
                if gain is None:
                    best = (score + self.unknown, parts - len(word[end - 1].encode("utf-8", "replace")), end - 1)
                else:
                    best = (score + gain, parts - 1, end - 1)
                for length in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if length > end:
                        break
                    gain = pieces.get(word[end - length : end])
                    if gain is not None:
                        score, parts, _ = path[end - length]
                        found = (score + gain, parts - 1, end - length)
                        if found > best:
                            best = found
                path.append(best)
            yield word, path
            last = word

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of pieces of distinct words."""
        return {word: -path[-1][1] for word, path in self._paths(words)}

    def uses(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece is used in words that occur so many times."""
        used: Counter[str] = Counter()
        for word, path in self._paths(words):
            end = len(word)
            while end:
                start = path[end][2]
                used[word[start:end]] += words[word]
                end = start
        return Counter({piece: times for piece, times in used.items() if piece in self.pieces})


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``times`` of every distinct word of all texts, counted in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seen: Counter[bytes] = Counter()

        def counted() -> dict:
            return {"word": [word.decode("utf-8", "replace") for word in seen], "times": list(seen.values())}

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update((text or b"").split())
                if len(seen) > COUNTED_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    return map_stream(texts, run, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))


def probabilities(uses: dict[str, int], pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities from how often pieces were used; each counts as used once more, so that none is impossible."""
    pieces = list(pieces)
    total = math.log(sum(uses.values()) + len(pieces)) if pieces else 0.0
    return {piece: math.log(uses.get(piece, 0) + 1) - total for piece in pieces}


def estimate_pieces(docs: DataFrame, pieces: dict[str, float], rounds: int = 2, text_col: str = "text") -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, learned from every word of ``docs``.

    Expectation-maximisation over best segmentations: each round segments all distinct words by
    the current probabilities and sets them anew from how often each piece was used. Only
    sums per piece reach the driver, so their number is that of the vocabulary.
    """
    words = staged(word_counts(docs, text_col).sortWithinPartitions("word"), "words")
    for _ in range(rounds):
        used = map_stream(words, _users(pieces), "piece string, times long", rows=100_000)
        sums = used.groupBy("piece").agg(F.sum("times").alias("times")).collect()
        pieces = probabilities({row["piece"]: row["times"] for row in sums}, pieces)
    return pieces


def _users(pieces: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counter, used = UnigramCounter(pieces), Counter()
        for batch in batches:
            used.update(counter.uses({WORD_START + word: times for word, times in zip(*(c.to_pylist() for c in batch.columns))}))
        yield {"piece": list(used), "times": list(used.values())}

    return run


def count_tokens(
    docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", pieces: dict[str, float] | None = None
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs``.

    Words are split at ASCII white space and each begins with the mark for a word's start.
    ``pieces`` gives the vocabulary with log-probabilities. Without it, ``model_file`` is read on
    the driver: a SentencePiece vocabulary, by default ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names. Where that file states no probabilities, they are estimated
    from all of ``docs`` first. A null or empty text has no tokens.
    """
    if pieces is None:
        pieces, stated = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        pieces = pieces if stated else estimate_pieces(docs, pieces, text_col=text_col)
    job = uuid.uuid4().hex
    counters: list[UnigramCounter] = []

    def run(batch: pa.RecordBatch) -> dict:
        if not counters:
            counters.append(UnigramCounter(pieces))
        if job not in _known:
            _known.clear()
        known = _known.setdefault(job, {})
        if len(known) > REMEMBERED:
            known.clear()
        texts = [(text or b"").split() for text in batch.column(1).to_pylist()]
        new = {word for words in texts for word in words if word not in known}
        spelled = {WORD_START + word.decode("utf-8", "replace"): word for word in new}
        known.update((spelled[word], count) for word, count in counters[0].counts(spelled).items())
        for word in new - known.keys():  # spelled alike once undecodable bytes are replaced
            known[word] = counters[0].counts([WORD_START + word.decode("utf-8", "replace")]).popitem()[1]
        return {
            "doc_id": batch.column(0),
            "n_words": [len(words) for words in texts],
            "n_tokens": [sum(map(known.__getitem__, words)) for words in texts],
        }

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(texts, run, "doc_id long, n_words long, n_tokens long")
