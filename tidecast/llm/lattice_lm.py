"""Document probability from a subword lattice.

A word can be cut into vocabulary pieces in many ways. The model gives every piece a
probability and a word the sum over all its segmentations, by forward recursion in log space.
The vocabulary and its first weights are an existing public one; expectation-maximisation on
the distinct words of the training documents fits the weights. A word seen in training has one
more arc in the lattice, from its start to its end, whose weight is its relative frequency; the
share of the other arcs is the chance of a new word. Words are scored once, however often they
occur, and their scores go back to blocks of documents that each hold a bounded number of words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import in_fold, read_table, stored
from tidecast.llm.pieces import BYTE, MARK, NORMAL, model_path, read_model

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLOCK_WORDS = 2_500_000  # larger blocks repeat fewer words, and every word of a block travels
CELLS = 2_000_000


def vocabulary(model) -> tuple[list[bytes], np.ndarray]:
    """Surfaces and starting log-weights: pieces without capitals, then all single bytes.

    The vocabulary's scores are ranks, so a piece of rank r starts at 1 / (r + 10). The bytes
    make every text possible.
    """
    found: dict[bytes, float] = {}
    for piece in model.pieces:
        surface = piece.piece.replace(MARK, " ").encode()
        if piece.type == NORMAL and surface == surface.translate(_LOWER) and b" " not in surface[1:]:
            found[surface] = 1.0 / (10.0 - min(piece.score, 0.0))
    for byte in range(256 if any(p.type == BYTE for p in model.pieces) else 0):
        found.setdefault(bytes([byte]), 1e-6)
    weights = np.array(list(found.values()))
    return list(found), np.log(weights / weights.sum())


class Lattice:
    """A trie of the vocabulary that finds all pieces in many words at once."""

    def __init__(self, surfaces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for piece, surface in enumerate(surfaces):
            node = 0
            for byte in surface:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = piece
        self.next = np.zeros((len(children), 256), np.int32)
        for node, below in enumerate(children):
            self.next[node, list(below)] = list(below.values())
        self.ends, self.pieces = np.array(ends, np.int32), len(surfaces)

    def arcs(self, letters: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, word rows and piece ids of all pieces, by start."""
        out = []
        for start in range(letters.shape[1]):
            rows = np.flatnonzero(sizes > start)
            nodes = np.zeros(len(rows), np.int32)
            for at in range(start, letters.shape[1]):
                nodes = self.next[nodes, letters[rows, at]]
                alive = nodes > 0
                rows, nodes = rows[alive], nodes[alive]
                if not len(rows):
                    break
                hit = self.ends[nodes] >= 0
                if hit.any():
                    out.append((start, at + 1, rows[hit], self.ends[nodes[hit]]))
        return out

    def batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions, letters and sizes of words of similar length; each word starts with a space."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(sizes, kind="stable")
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end + 1 - start) * sizes[order[end]] <= CELLS:
                end = min(len(order), end + max(1, (end - start) // 8))
            rows = order[start:end]
            width = int(sizes[rows[-1]])
            text = b"".join((b" " + words[k]).ljust(width, b"\0") for k in rows.tolist())
            yield rows, np.frombuffer(text, np.uint8).reshape(len(rows), width), sizes[rows]
            start = end

    def log_probabilities(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        out = np.zeros(len(words))
        for rows, letters, sizes in self.batches(words):
            out[rows] = self._forward(self.arcs(letters, sizes), sizes, letters.shape, weights)[np.arange(len(rows)), sizes]
        return out

    def _forward(self, arcs, sizes: np.ndarray, shape: tuple[int, int], weights: np.ndarray) -> np.ndarray:
        alpha = np.full((shape[0], shape[1] + 1), -np.inf)
        alpha[:, 0] = 0.0
        for start, end, rows, pieces in arcs:
            alpha[rows, end] = np.logaddexp(alpha[rows, end], alpha[rows, start] + weights[pieces])
        return alpha

    def expected_counts(self, words: list[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        out = np.zeros(self.pieces)
        for which, letters, sizes in self.batches(words):
            arcs = self.arcs(letters, sizes)
            alpha = self._forward(arcs, sizes, letters.shape, weights)
            beta = np.full(alpha.shape, -np.inf)
            every = np.arange(len(which))
            beta[every, sizes] = 0.0
            total = alpha[every, sizes]
            for start, end, rows, pieces in reversed(arcs):
                arrived = beta[rows, end] + weights[pieces]
                beta[rows, start] = np.logaddexp(beta[rows, start], arrived)
                used = np.exp(alpha[rows, start] + arrived - total[rows]) * counts[which[rows]]
                out += np.bincount(pieces, used, self.pieces)
        return out


def _blocks(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Documents as numbers of words within a block, and each block's words with training counts."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots: dict[bytes, int] = {}
        docs_held: list[tuple] = []
        n = 0
        for batch in batches:
            for doc, text, held in zip(batch["id"], batch["text"], batch["held_out"], strict=True):
                words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else []
                numbers = np.fromiter((slots.setdefault(w, len(slots)) for w in words), np.int32, len(words))
                docs_held.append((doc, bool(held), numbers))
                n += len(words)
                if n >= BLOCK_WORDS:
                    yield from block(slots, docs_held)
                    slots, docs_held, n = {}, [], 0
        if docs_held:
            yield from block(slots, docs_held)

    def block(slots: dict[bytes, int], held: list[tuple]) -> Iterator[pd.DataFrame]:
        name = uuid.uuid4().int >> 65  # a number, since it travels with every word of the block
        trained = np.zeros(len(slots), np.int64)
        for _, held_out, numbers in held:
            if not held_out:
                trained += np.bincount(numbers, minlength=len(slots))
        yield pd.DataFrame({"block": name, "id": [x[0] for x in held], "held_out": [x[1] for x in held],
                            "numbers": [x[2].tobytes() for x in held], "word": None, "slot": -1, "trained": 0})
        yield pd.DataFrame({"block": name, "id": pd.NA, "held_out": False, "numbers": None, "word": list(slots),
                            "slot": range(len(slots)), "trained": trained}).astype({"id": "Int64"})

    return stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                              held_out.alias("held_out")).mapInPandas(
        number, "block long, id long, held_out boolean, numbers binary, word binary, slot int, trained long"), "word_blocks")


def score_documents(docs: DataFrame, held_out: Column, model, id_col: str = "doc_id", text_col: str = "text",
                    rounds: int = 3) -> DataFrame:
    """Log10 probability of every whole text under a subword model and under a word model.

    Learns from the rows where ``held_out`` is not true. ASCII capitals count as small letters;
    a text is its words between ASCII white space and one end mark. Returns the id (a whole
    number), ``held_out``, ``n_tokens`` (words and end mark), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (word counts smoothed by 0.1) and ``score``. A NULL
    text is an empty one; repeated rows are scored one by one; an empty table gives an empty
    result; other columns are ignored.
    """
    spark = docs.sparkSession
    blocks = _blocks(docs, id_col, text_col, held_out)
    words = stored(blocks.where("word is not null").groupBy("word").agg(F.sum("trained").alias("trained")), "words")
    ends = blocks.where("word is null and not held_out").count()
    tokens, distinct = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    surfaces, weights = vocabulary(model)
    sent = spark.sparkContext.broadcast(surfaces)

    for _ in range(rounds if tokens > ends else 0):
        def expect(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            lattice = Lattice(sent.value)
            total = np.zeros(lattice.pieces)
            for batch in batches:
                total += lattice.expected_counts(batch["word"].tolist(), np.ones(len(batch)), weights)
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "n": total[used]})

        # One number per piece of the fixed vocabulary.
        found = (words.where("trained > 0").mapInPandas(expect, "piece int, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full(len(surfaces), 0.01)
        counts[found["piece"]] += found["n"]
        weights = np.log(counts / counts.sum())
    # The chance that the next word is a new one, by how many of the training words were.
    new = (distinct + 1.0) / (tokens + distinct + 1.0)
    end_score = float(np.log10((1 - new) * ends / tokens if ends else new))
    smoothed = tokens + 0.1 * (distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(sent.value)
        for batch in batches:
            spelled = np.log(new) + lattice.log_probabilities(batch["word"].tolist(), weights)
            with np.errstate(divide="ignore"):
                whole = np.log((1 - new) * batch["trained"].to_numpy() / max(tokens, 1))
            found = np.logaddexp(spelled, whole) / np.log(10)
            yield pd.DataFrame({"word": batch["word"], "trained": batch["trained"], "score": found})

    scored = words.mapInPandas(score, "word binary, trained long, score double")
    looked_up = blocks.where("word is not null").select("block", "word", "slot").join(scored, "word").select(
        F.col("block").alias("of_block"), "slot", "trained", "score")

    def total(texts: pd.DataFrame, lexicon: pd.DataFrame) -> pd.DataFrame:
        lexicon = lexicon.sort_values("slot")
        seen, subword = lexicon["trained"].to_numpy(), lexicon["score"].to_numpy()
        base = np.log10((seen + 0.1) / smoothed)
        out = []
        for doc, held, numbers in zip(texts["id"], texts["held_out"], texts["numbers"], strict=True):
            at = np.frombuffer(numbers, np.int32)
            out.append((doc, held, len(at) + 1, int((seen[at] > 0).sum()) + (ends > 0), tokens,
                        base[at].sum() + np.log10((ends + 0.1) / smoothed), subword[at].sum() + end_score))
        return pd.DataFrame(out, columns=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    texts = blocks.where("word is null").select("block", "id", "held_out", "numbers")
    return texts.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInPandas(
        total, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double").withColumnRenamed("id", id_col)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, learned from the documents outside the held-out fold."""
    return score_documents(read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 10, 0),
                           read_model(model_path()))
