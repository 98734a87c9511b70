"""Token ids of whole texts, encoding each distinct piece of text once.

Natural text repeats its words, so a worker keeps the ids of the space-led
pieces it has seen and gives only new ones to the tokenizer.  Texts are cut
only where a single space leads into a visible character or a letter meets a
stop; no token of a tokenizer that splits at both spans such a place, so the ids
equal those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from creditflow.llm.hashing import BYTE_VALUES, SpanHasher, row_chunks, text_bytes

#: Texts are encoded together up to this many bytes.
CHUNK_BYTES = 2 << 20

#: Pieces a worker remembers before it starts afresh (about 60 bytes each).
REMEMBERED_PIECES = 2_000_000

# A space is cut off before printable ASCII and before lead bytes of characters
# none of which is white space (those begin with C2, E1, E2 and E3).
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False

_LETTERS, _STOPS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOPS[[ord(c) for c in ",.;:!?"]] = True


class PieceEncoder:
    """Encodes texts piece by piece; subclasses say how to encode a list of pieces."""

    vocabulary_size: int

    def __init__(self, remembered: int = REMEMBERED_PIECES):
        self._remembered = remembered
        self._after_space = _VISIBLE
        self._forget()

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each byte but the last."""
        starts = (data[:-1] == 0x20) & self._after_space[data[1:]]
        starts[1:] |= _LETTERS[data[:-2]] & _STOPS[data[1:-1]]
        return starts

    def _forget(self) -> None:
        self._keys = np.empty(0, dtype=np.uint64)
        self._first = np.empty(0, dtype=np.int64)
        self._counts = np.empty(0, dtype=np.int32)
        self._ids = np.empty(0, dtype=np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        sizes, found = [], [self._ids]
        for at in range(0, len(pieces), 4096):  # few at a time: encodings are large objects
            ids = self.encode_pieces(pieces[at : at + 4096])
            sizes.append(np.fromiter(map(len, ids), dtype=np.int32, count=len(ids)))
            found.append(np.fromiter(chain.from_iterable(ids), dtype=np.uint32))
        counts = np.concatenate(sizes)
        first = len(self._ids) + np.cumsum(counts, dtype=np.int64) - counts
        order = np.argsort(merged := np.concatenate([self._keys, keys]), kind="stable")
        self._keys = merged[order]
        self._first = np.concatenate([self._first, first])[order]
        self._counts = np.concatenate([self._counts, counts])[order]
        self._ids = np.concatenate(found)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        return at, known

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, offsets) for runs of rows; a null text has no ids.

        ``ids[offsets[i]:offsets[i + 1]]`` belong to row ``first row + i``.
        """
        all_data, all_offsets = text_bytes(column)
        for row, end in row_chunks(all_offsets, CHUNK_BYTES):
            data = all_data[all_offsets[row] : all_offsets[end]]
            offsets = all_offsets[row : end + 1] - all_offsets[row]
            if not len(data):
                yield row, np.empty(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
                continue
            cuts = np.zeros(len(data) + 1, dtype=bool)
            cuts[: len(data) - 1] = self.cuts(data)
            cuts[offsets] = True
            bounds = np.flatnonzero(cuts)
            starts, ends = bounds[:-1], bounds[1:]
            distinct = pa.array(SpanHasher(BYTE_VALUES[data])(starts, ends)).dictionary_encode()
            piece, keys = distinct.indices.to_numpy(), distinct.dictionary.to_numpy()
            at, known = self._places(keys)
            if not known.all():
                if len(self._keys) + len(keys) > self._remembered:
                    self._forget()
                    known = np.zeros(len(keys), dtype=bool)
                example = np.empty(len(keys), dtype=np.int64)
                example[piece[::-1]] = np.arange(len(piece))[::-1]
                new = np.flatnonzero(~known)
                new = new[np.argsort(keys[new])]
                view = data.tobytes()
                texts = [view[a:b].decode("utf-8", "replace") for a, b in zip(starts[example[new]], ends[example[new]])]
                self._learn(keys[new], texts)
                at, _ = self._places(keys)
            counts = self._counts[at][piece]
            filled = np.zeros(len(piece) + 1, dtype=np.int64)
            np.cumsum(counts, out=filled[1:])
            take = np.repeat(self._first[at][piece] - filled[:-1], counts) + np.arange(filled[-1])
            yield row, self._ids[take], filled[np.searchsorted(bounds, offsets)]


class TextEncoder(PieceEncoder):
    """Encodes texts with a ``tokenizers`` file.

    A special string inside a text, such as ``<|endoftext|>``, becomes its one id
    unless ``special_as_text``.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False, remembered: int = REMEMBERED_PIECES):
        # Spark runs a worker per core; threads inside one would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__(remembered)
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = special_as_text
        # White space before a special string belongs together, so no cut is made there.
        self._after_space = _VISIBLE.copy()
        self._after_space[[t.content.encode()[0] for t in self._tokenizer.get_added_tokens_decoder().values()]] = False
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def text_encoder(tokenizer_file: str, special_as_text: bool = False) -> TextEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    key = (tokenizer_file, special_as_text)
    if key not in _encoders:
        _encoders[key] = TextEncoder(*key)
    return _encoders[key]
