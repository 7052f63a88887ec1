"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file compiles to three machines. The normaliser writes spaces as a visible mark. The
piece machine maps characters to piece ids, and unknown characters to the ids of their bytes.
The junction machine says which piece may follow which. Composed with a text they form a
lattice, and the path of least cost (sums along a path, minimum over paths) is the encoding.

In a unigram model a piece costs its negative log-probability and every junction is free. In
a merge (BPE) model the scores are merge ranks and can't be summed. There a junction costs
nothing if merging the two pieces' characters gives back the same two pieces, and is
forbidden otherwise. Exactly one path is left: the one that merging the whole text produces.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
HEAD = 4  # characters of a piece that tell how long it can be at most
CACHED_SPANS = 120_000  # about 25 MB in each Python worker
CACHED_CHARS = 40  # longer spans rarely come back
CACHED_JUNCTIONS = 170_000  # about 10 MB
ROWS_AT_ONCE = 200
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_model(path: str):
    """Parsed model file; it is read on the driver and holds a vocabulary of fixed size."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as source:
        model.ParseFromString(source.read())
    return model


def last_merges(scores: dict[str, float]) -> dict[str, tuple[str, str]]:
    """The two parts that each piece is finally merged from; pieces that merging never makes are left out."""
    found = {}
    for piece in scores:
        parts = list(piece)
        while len(parts) > 2:
            best, at = -np.inf, -1
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and score > best:
                    best, at = score, k
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found[piece] = (parts[0], parts[1])
    return found


def span_pattern(known: dict[str, int]) -> str:
    """Cuts a text where no piece reaches over, so that the spans between can be encoded one by one.

    These places are before spaces, around line ends, and between a word and the punctuation after it,
    unless the word has a character that some piece joins to punctuation.
    """
    if any(re.search(f"[^{MARK}]{MARK}", p) or "\n" in p and len(p) > 1 for p in known):
        return r"(?s:.+)"
    marks = {c for c in string.punctuation if c in known}
    joined = {a for p in known for a, b in zip(p, p[1:], strict=False) if b in marks} - marks - {MARK}
    ends, joins = (re.escape("".join(sorted(x))) for x in (marks, joined))
    word = rf" *+[^ \n{ends}{joins}]++" + (f"(?![{joins}])" if joins else "")
    return rf"{word}| *[^ \n]+|\n| +"


@dataclass
class Transducer:
    """Compiled model: normaliser settings, piece costs, and surfaces by id."""

    merges: bool
    scores: dict[str, float]
    parts: dict[str, tuple[str, str]]
    ids: dict[str, int]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    add_prefix: bool
    collapse_spaces: bool
    tails: dict[str, int]
    reach: dict[str, int]
    span: str
    junctions: dict[int, bool] = field(default_factory=dict)

    @classmethod
    def compile(cls, model) -> Transducer:
        """Compile a parsed model; raises ValueError for rules that it can't express."""
        normal, kind = model.normalizer_spec, model.trainer_spec.model_type
        if normal.precompiled_charsmap or not normal.escape_whitespaces or kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models without a character map are supported")
        known = {p.piece: k for k, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        byte_ids = [k for k, p in enumerate(model.pieces) if p.type == BYTE]
        surfaces = [p.piece.replace(MARK, " ").encode() if p.type in (NORMAL, USER_DEFINED)
                    else bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE
                    else " ⁇ ".encode() if p.type == UNKNOWN else b"" for p in model.pieces]
        scores = {p: model.pieces[k].score for p, k in known.items()}
        tails = {} if kind == BPE else {p[k:]: known.get(p[k:], -1) for p in known for k in range(len(p))}
        return cls(kind == BPE, scores, last_merges(scores) if kind == BPE else {}, known, surfaces, byte_ids,
                   next(k for k, p in enumerate(model.pieces) if p.type == UNKNOWN), normal.add_dummy_prefix,
                   normal.remove_extra_whitespaces, tails,
                   {p[:HEAD]: len(p) for p in sorted(known, key=len) if len(p) >= HEAD}, span_pattern(known))

    def normalise(self, text: str) -> str:
        text = text.replace(MARK, " ")
        if self.collapse_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        return " " + text if text and self.add_prefix else text

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives back the same two pieces.

        Goes back in time: the later of the two pieces' last merges is undone, until characters
        are left. The symbols then side by side must not have been the better merge. Of equal
        scores the leftmost merges first.
        """
        if len(right) > 1 and right not in self.parts:
            return False
        if not left or left + right in self.scores:
            return not left
        while True:
            inner_left, inner_right = self.parts.get(left), self.parts.get(right)
            if inner_right and (not inner_left or self.scores[right] <= self.scores[left]):
                undone, right = self.scores[right], inner_right[0]
                if self.scores.get(left + right, -np.inf) >= undone:
                    return False
            elif inner_left:
                undone, left = self.scores[left], inner_left[1]
                if self.scores.get(left + right, -np.inf) > undone:
                    return False
            else:
                return True

    def _joined(self, before: str, before_id: int, piece: str, piece_id: int) -> bool:
        """Whether the junction is free, kept for the junctions met lately."""
        if len(self.junctions) >= CACHED_JUNCTIONS:
            self.junctions.clear()
        found = self.junctions[before_id << 32 | piece_id] = self._may_follow(before, piece)
        return found

    def shortest_path(self, span: str) -> list[tuple[str, int]]:
        """Pieces of least total cost for one span with visible marks, and their ids (-1: unknown)."""
        return self._only_path(span) if self.merges else self._cheapest_path(span)

    def _cheapest_path(self, span: str) -> list[tuple[str, int]]:
        """Every junction is free, so the best way to each place is enough to go on from there."""
        unknown = 10.0 - min(self.scores.values(), default=0.0)
        best: list[tuple[float, str, int]] = [(0.0, "", -1)]
        for end in range(1, len(span) + 1):
            found = (float("inf"), "", -1)
            for start in range(end - 1, -1, -1):
                piece = span[start:end]
                piece_id = self.tails.get(piece)
                if piece_id is None and end - start > 1:
                    break  # no piece ends like this
                if end - start == 1 and (piece_id is None or piece_id < 0):
                    found = (best[start][0] + unknown, piece, -1)
                elif piece_id >= 0:
                    found = min(found, (best[start][0] - self.scores[piece], piece, piece_id), key=lambda x: x[0])
            best.append(found)
        path, end = [], len(span)
        while end:
            path.append(best[end][1:])
            end -= len(path[-1][0])
        return path[::-1]

    def _only_path(self, span: str) -> list[tuple[str, int]]:
        """Junctions leave one way to each place, so the lattice is expanded only as far as needed.

        Long pieces are tried first. A place from which no way leads on is not entered again.
        """
        size, known, junctions, reach = len(span), self.ids, self.junctions, self.reach
        path: list[tuple[str, int]] = []
        before, before_id = "", len(self.surfaces)
        closed: set[int] = set()
        start, end = 0, min(size, reach.get(span[:HEAD], HEAD - 1))
        while start < size:
            while end > start:
                piece = span[start:end]
                piece_id = known.get(piece, -1)
                if piece_id < 0:
                    fits = end - start == 1
                elif end in closed:
                    fits = False
                elif before_id < 0:
                    fits = True
                else:
                    fits = junctions.get(before_id << 32 | piece_id)
                    if fits is None:
                        fits = self._joined(before, before_id, piece, piece_id)
                if fits:
                    break
                end -= 1
            if end > start:
                path.append((piece, piece_id))
                before, before_id, start = piece, piece_id, end
                end = min(size, start + reach.get(span[start:start + HEAD], HEAD - 1))
            else:
                closed.add(start)
                end = start - 1
                start -= len(path.pop()[0])
                before, before_id = path[-1] if path else ("", len(self.surfaces))
        return path

    def _span_ids(self, span: str) -> bytes:
        ids = array("i")
        for piece, piece_id in self.shortest_path(span.replace(" ", MARK)):
            if piece_id >= 0:
                ids.append(piece_id)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "replace"))
            elif not ids or ids[-1] != self.unknown_id:
                ids.append(self.unknown_id)
        return ids.tobytes()

    @cached_property
    def _kept_ids(self) -> Callable[[str], bytes]:
        """Ids of a span, kept for the spans met lately; made where it is used, not sent to tasks."""
        kept = lru_cache(CACHED_SPANS)(self._span_ids)
        return lambda span: kept(span) if len(span) <= CACHED_CHARS else self._span_ids(span)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of the whole text."""
        return np.frombuffer(b"".join(map(self._kept_ids, re.findall(self.span, self.normalise(text)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the piece ids, without the space that the normaliser put first."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.add_prefix and text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every row's whole text, and whether decoding gives the text back.

    Returns the id, ``pieces``, ``n_pieces`` and ``round_trip`` (the decoded text equals the
    normalised one). A NULL text has NULL pieces and an empty text none; both count as 0 and
    true. Repeated rows are encoded one by one; an empty table gives an empty result; other
    columns are ignored.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(Transducer.compile(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled.value
        for batch in (part.slice(k, ROWS_AT_ONCE) for part in batches for k in range(0, part.num_rows, ROWS_AT_ONCE)):
            texts = batch.column("text").to_pylist()
            found = [machine.encode(text or "") for text in texts]
            same = [machine.decode(ids) == machine.normalise(text or "")[machine.add_prefix:]
                    for text, ids in zip(texts, found, strict=True)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ends = np.append(0, np.cumsum(sizes))
            starts = pa.array(ends, pa.int32(), mask=np.array([text is None for text in texts] + [False]))
            pieces = pa.ListArray.from_arrays(starts, pa.array(np.concatenate(found), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pieces, pa.array(sizes), pa.array(same)],
                                             ["id", "pieces", "n_pieces", "round_trip"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {id_type}, pieces array<int>, n_pieces long, round_trip boolean").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids of the public 32,000-piece vocabulary."""
    return encode_pieces(read_table(spark, data_dir, "documents"), read_model(model_path()))
