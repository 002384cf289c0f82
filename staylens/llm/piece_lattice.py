"""SentencePiece byte-pair encoding as a search through the lattice of pieces.

Merging the best pair again and again gives a sequence in which any two neighbouring pieces would
also result from encoding just the two, and no other sequence has this property.  So the encoding is
the only path through the lattice of pieces whose steps all fit: in max-plus terms, with weight 0
for a step that fits and minus infinity otherwise, the only path of weight 0.

That makes parts of a text independent.  :func:`transfer` describes a chunk by the weights between
the pieces that can lie across its two ends, :func:`max_plus` combines chunks in any grouping, and
:func:`spell` writes out one chunk's pieces once the piece at each of its ends is known.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import sentencepiece

#: Encoded words and tested neighbours kept at most by one process.
KEPT = 200_000
_MARK = "▁"  # how the model writes a space

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"

#: A piece in a text: where it starts and ends.
Place = tuple[int, int]


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation but the leading space."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.ids: dict[str, int] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece, plain = model.id_to_piece(i), b""
            if model.is_byte(i):
                plain = bytes([int(piece[3:5], 16)])
                self.byte_ids[plain[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(_MARK, " ")
                self.ids[piece], plain = i, piece.encode()
            self.bytes.append(plain)
        self.longest = max(map(len, self.ids))
        letters = set("".join(self.ids))
        if letters - set(self.ids) or any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("only models whose pieces start, but never go on, with a space can be used")
        # Texts fall apart where no piece reaches across: before a space, at a line end that is in no
        # piece and, unless some piece mixes them, between Latin letters and other characters.
        line = "" if "\n" in letters else "\n"
        parts = [f"[^ {line}]"]
        if not any(re.search(f"[{_LATIN}][^{_LATIN}]|[^{_LATIN}][{_LATIN}]", piece.lstrip(" ")) for piece in self.ids):
            parts = [f"[{_LATIN}]", f"[^ {line}{_LATIN}]"]
        self.words = re.compile("|".join([*(f" *{part}+" for part in parts), " +", *line])).findall
        self._encoded = _Cache(self._encode_word)
        # Short texts are encoded by the model itself, after a character that joins with nothing.
        apart = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in letters)
        before = model.encode(apart)
        alone = model.encode([apart + piece for piece in self.ids])
        self.usable = {piece for piece, ids in zip(self.ids, alone, strict=True) if ids == [*before, self.ids[piece]]}
        self._fitting = _Cache(lambda pair: pair[0] not in self.ids or pair[1] not in self.ids or model.encode(
            apart + pair[0] + pair[1]) == [*before, self.ids[pair[0]], self.ids[pair[1]]])

    def last_pieces(self, text: str, first: int = 0) -> list[int]:
        """For each end, where the last piece of the encoding of ``text`` up to there starts.

        With ``first``, the encoding starts with the piece of that length; ends that no such encoding
        reaches have -1.
        """
        starts, usable, fits, longest = [0] + [-1] * len(text), self.usable, self._fitting, self.longest
        for end in range(first or 1, len(text) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = text[start:end]
                if piece in usable or (start == end - 1 and piece not in self.ids):
                    if start == 0:
                        if first in (0, end):
                            starts[end] = 0
                            break
                    elif starts[start] >= 0 and fits[text[starts[start]:start], piece]:
                        starts[end] = start
                        break
        return starts

    def _ids_of(self, piece: str) -> Sequence[int]:
        i = self.ids.get(piece)
        return [self.byte_ids[b] for b in piece.encode()] if i is None else (i,)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Follow the lattice from the front, longer pieces first.

        A place has only one path to it, so one from which no piece leads on is never tried again.
        """
        usable, fits, longest, size = self.usable, self._fitting, self.longest, len(word)
        pieces, dead, at, length = [], set(), 0, min(self.longest, len(word))
        while at < size:
            while length:
                piece = word[at:at + length]
                if ((piece in usable or (length == 1 and piece not in self.ids)) and at + length not in dead
                        and (not pieces or fits[pieces[-1], piece])):
                    break
                length -= 1
            if length:
                pieces.append(piece)
                at += length
                length = min(longest, size - at)
            else:
                dead.add(at)
                length = len(pieces.pop())
                at, length = at - length, length - 1
        return tuple(chain.from_iterable(map(self._ids_of, pieces)))

    def encode(self, text: str) -> array:
        """The ids of a text; an empty one has none."""
        words = self.words(" " + text.replace(_MARK, " ")) if text else ()
        return array("i", chain.from_iterable(map(self._encoded.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def across(self, text: str, at: int) -> list[Place]:
        """The pieces that can hold the character before ``at`` (0: only the start of the text)."""
        if at == 0:
            return [(0, 0)]
        return [(s, e) for s in range(max(0, at - self.longest), at)
                for e in range(at, min(len(text), s + self.longest) + 1)
                if e - s == 1 or text[s:e] in self.usable]

    def transfer(self, text: str, low: int, high: int) -> np.ndarray:
        """Weights (0 or minus infinity) from the pieces across ``low`` to those across ``high``."""
        entries, exits = self.across(text, low), self.across(text, high)
        out, last = np.full((len(entries), len(exits)), -np.inf), max(end for _, end in exits)
        for i, entry in enumerate(entries):
            starts = self.last_pieces(text[entry[0]:last], entry[1] - entry[0])
            for j, (start, end) in enumerate(exits):
                if (start, end) == entry or (start >= entry[1] and starts[end - entry[0]] == start - entry[0]):
                    out[i, j] = 0
        return out

    def spell(self, text: str, entry: Place, exit_: Place) -> array:
        """The ids of the pieces after ``entry`` up to and with ``exit_``."""
        starts, end, pieces = self.last_pieces(text[entry[0]:exit_[1]], entry[1] - entry[0]), exit_[1], []
        while end > entry[1]:
            start = starts[end - entry[0]] + entry[0]
            pieces.append(text[start:end])
            end = start
        return array("i", chain.from_iterable(map(self._ids_of, reversed(pieces))))


class _Cache(dict):
    """Results of a function, forgotten all at once when they are too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        self[key] = value = self.function(key)
        return value


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two transfer matrices: the best sum over the states between."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)
