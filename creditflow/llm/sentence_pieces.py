"""Encode and decode texts with the pieces of a SentencePiece BPE model.

The model is compiled to a weighted transducer: the normaliser writes spaces as
``▁`` and sets one before the text, pieces are arcs from characters to ids,
and a character without a piece takes arcs for its bytes.  An arc may follow
another at weight 0 when byte-pair merging leaves the two apart, else at
infinite weight.  A sequence whose neighbours all pass that test is the one that
merging gives, so the shortest path over the tropical semiring equals the
model's own encoding.

Defined cases: a null or empty text has no ids and decodes to an empty text;
repeated rows are encoded once each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.encoding import PieceEncoder
from creditflow.llm.vectors import small_batches

SPACE = "▁"

#: Pairs of pieces that a worker remembers before it starts afresh (about 250 bytes each).
REMEMBERED_PAIRS = 250_000


class PieceTransducer(PieceEncoder):
    """The compiled model.  Pieces of text start at a space that follows another character."""

    def __init__(self, model_file: str):
        import sentencepiece

        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.vocabulary_size = model.vocab_size()
        self._piece_ids, self._scores, self._bytes = {}, {}, [0] * 256
        self.surfaces: list[bytes] = []
        for i in range(self.vocabulary_size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surfaces.append(b"")
            else:
                self._piece_ids[piece], self._scores[piece] = i, model.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        if model.encode(" a  b", out_type=str) != [SPACE, SPACE + "a", SPACE, SPACE + "b"] or any(
            SPACE in p.lstrip(SPACE) for p in self._piece_ids
        ):
            raise ValueError(f"{model_file} changes white space or has pieces across words; only identity BPE models are supported")
        self._longest = max(map(len, self._piece_ids))
        self._apart: dict[tuple[str, str], bool] = {}

    def cuts(self, data: np.ndarray) -> np.ndarray:
        spaces = data == 0x20
        starts = spaces[:-1].copy()
        starts[1:] &= ~spaces[:-2] & (data[:-2] != 0x81)  # the last byte of a written ▁
        return starts

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none make a piece."""
        symbols, scores = list(text), self._scores
        while len(symbols) > 1:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _may_follow(self, before: str, piece: str) -> bool:
        key = (before, piece)
        found = self._apart.get(key)
        if found is None:
            if len(self._apart) > REMEMBERED_PAIRS:
                self._apart.clear()
            found = self._apart[key] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def shortest_path(self, text: str) -> list[str]:
        """The arcs of weight 0 from the start to the end of a piece of text."""
        arcs, longest = [""] + [None] * len(text), self._longest
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                before = arcs[start]
                if before is not None:
                    piece = text[start:end]
                    if (piece in self._piece_ids or start == end - 1) and self._may_follow(before, piece):
                        arcs[end] = piece
                        break
        path, end = [], len(text)
        while end:
            path.append(arcs[end])
            end -= len(arcs[end])
        return path[::-1]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        out = []
        for text in pieces:
            ids = []
            for piece in self.shortest_path(text.replace(" ", SPACE)):
                known = self._piece_ids.get(piece)
                ids.extend([known] if known is not None else [self._bytes[b] for b in piece.encode()])
            out.append(ids)
        return out


_transducers: dict[str, PieceTransducer] = {}


def transducer(model_file: str) -> PieceTransducer:
    """This worker's transducer for a model file, compiled once."""
    if model_file not in _transducers:
        _transducers[model_file] = PieceTransducer(model_file)
    return _transducers[model_file]


def _with_first_space(column: pa.Array) -> pa.Array:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string()))
    return pc.if_else(pc.equal(column, ""), column, spaced)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs (doc_id, text, ...)`` to ``doc_id, n_tokens, token_ids`` (little-endian unsigned 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, ids, offsets in transducer(model_file).encode(_with_first_space(batch.column(1))):
                ends = pa.py_buffer((offsets * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(offsets) - 1),
                        pa.array(np.diff(offsets)),
                        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    names=["doc_id", "n_tokens", "token_ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded (doc_id, n_tokens, token_ids)`` with the ``text`` that the ids spell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = transducer(model_file).surfaces
        sizes = np.array([len(s) for s in surfaces])
        first, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        for batch in small_batches(batches):
            texts = []
            for ids in batch.column(2).to_pylist():
                ids = np.frombuffer(ids or b"", dtype="<u4")
                filled = np.cumsum(sizes[ids])
                take = np.repeat(first[ids] - filled + sizes[ids], sizes[ids]) + np.arange(filled[-1] if len(ids) else 0)
                texts.append(letters[take].tobytes().decode("utf-8", "replace")[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "token_ids", "text"])

    columns = encoded.select("doc_id", "n_tokens", "token_ids")
    return columns.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, text string")
