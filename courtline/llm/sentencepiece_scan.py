"""SentencePiece encoding and decoding of texts of any length.

Texts go to the model whole.  A giant text is cut into chunks that are
encoded side by side.  Where a cut
falls between words, no piece can cross it.  Where it falls within a run of
characters without spaces, the piece at the cut is open: it is one of the
few vocabulary pieces that lie there.  Each chunk then gives a transfer
matrix from the piece at its start to the piece at its end, with 0 where a
segmentation leads from one to the other and minus infinity where none does.
Max-plus products of the matrices are associative; they settle the piece at
every cut, and each chunk is then encoded on its own between its two pieces.

For byte-pair models a sequence of pieces is the model's own segmentation
exactly when every two neighbours are: joined and encoded again they give
the same two pieces.  So 0 and minus infinity are all the weights needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import sentencepiece

MARK = "▁"

# A piece at a cut, by its first and its end position.
Span = tuple[int, int]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfer matrices."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


class PieceEncoder:
    """Encodes texts with a byte-pair SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        if p.normalize("a  B\n") != f"{MARK}a{MARK}{MARK}B\n":
            raise ValueError("only models that leave the text as it is and mark its start are supported")
        self.pieces = {p.id_to_piece(i) for i in range(p.get_piece_size())
                       if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))}
        if any(MARK in x.lstrip(MARK) for x in self.pieces):
            raise ValueError("the model has pieces that span words")
        if any(p.get_score(i) % 1 for i in range(p.get_piece_size())):
            raise ValueError("only byte-pair models, whose scores are whole ranks, are supported")
        self.longest = max(map(len, self.pieces))
        self._fits = lru_cache(1 << 16)(self._fits_now)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of whole texts; none for a null or empty text."""
        return self.processor.encode([t or "" for t in texts], num_threads=1)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1)

    def part(self, text: str, out_type=int) -> list:
        """Pieces of a stretch from within a text, which starts with a space or not."""
        return self.processor.encode("\n" + text, out_type=out_type)[len(self.processor.encode("\n")):]

    def _fits_now(self, left: str, right: str) -> bool:
        return self.part(left + right, str) == [*self.part(left, str), *self.part(right, str)]

    def _is_piece(self, text: str) -> bool:
        return len(text) == 1 or text.replace(" ", MARK) in self.pieces

    def open_pieces(self, text: str, cut: int) -> list[Span]:
        """Everything that may be the piece holding the character before ``cut``."""
        return [(s, e) for s in range(max(0, cut - self.longest), cut)
                for e in range(cut, min(len(text), s + self.longest) + 1) if self._is_piece(text[s:e])]

    def transfer(self, text: str, start: int, end: int, first: list[Span], last: list[Span]) -> np.ndarray:
        """Transfer matrix of ``text[start:end]``; ``first`` and ``last`` are empty where the cut is between words."""
        if not first and not last:
            return np.zeros((1, 1))
        # Pieces by their end, then start; the bits of a number tell which first pieces lead there.
        at: dict[int, dict[int, int]] = {}
        for i, (s, e) in enumerate(first):
            at.setdefault(e, {})[s] = 1 << i
        for e in range(start + 1, min(len(text), end + self.longest) + 1):
            for s in range(max(start, e - self.longest), min(e, end)):
                free = not first and s == start
                if (free or s in at) and self._is_piece(text[s:e]):
                    piece, bits = text[s:e], int(free)
                    for before, b in at.get(s, {}).items():
                        if self._fits(text[before:s], piece):
                            bits |= b
                    if bits:
                        here = at.setdefault(e, {})
                        here[s] = here.get(s, 0) | bits
            at.pop(e - 2 * self.longest, None)
        reached = ([at.get(e, {}).get(s, 0) for s, e in last] if last
                   else [reduce(or_, at.get(end, {}).values(), 0)])
        return np.array([[0.0 if b >> i & 1 else -np.inf for b in reached] for i in range(max(1, len(first)))])


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, kept by each Python worker between tasks."""
    return PieceEncoder(model)


def settle(matrices: list[np.ndarray]) -> list[int]:
    """The piece at every inner cut (its place among the open pieces there), from all matrices of a text."""
    after = [np.zeros((matrices[-1].shape[1], 1))]
    for m in reversed(matrices):
        after.append(combine(m, after[-1]))
    chosen, state = [], 0
    for m, rest in zip(matrices[:-1], after[-2:0:-1]):
        state = int(np.argmax(m[state] + rest[:, 0]))
        chosen.append(state)
    return chosen


def cut_points(text: str, size: int) -> list[tuple[int, bool]]:
    """Inner cuts about every ``size`` characters, and whether each is between words."""
    cuts, at = [], size
    while at < len(text):
        space = text.find(" ", at, at + size // 2)
        while space > 0 and text[space - 1] == " ":
            space = text.find(" ", space + 1, at + size // 2)
        cuts.append((space, True) if space > 0 else (at, False))
        at = cuts[-1][0] + size
    return cuts


def chunk_rows(text: str, size: int, margin: int) -> Iterator[tuple]:
    """Chunks as ``k, part, start, end, tight_start, tight_end``; ``part`` has ``margin`` characters more at either side."""
    cuts = [(0, True), *cut_points(text, size), (len(text), True)]
    for k, ((a, free_a), (b, free_b)) in enumerate(zip(cuts, cuts[1:])):
        low = max(0, a - margin)
        yield k, text[low:b + margin], a - low, b - low, not free_a, not free_b
