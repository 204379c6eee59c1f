"""Encode texts by byte-level tokenisers through a cache of space-separated pieces.

A byte-level pre-tokeniser starts a new token at a space that stands between two
characters of which at least one is not white space. Text may therefore be cut
before such spaces and the pieces encoded on their own. Words repeat a lot, so
most pieces are found in a dictionary and only new ones reach the tokeniser.
"""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Callable

# A space with white space on both sides: cutting before it would split a token.
INNER_SPACE = re.compile(r"\s \s")
# Most pieces: a word, perhaps with marks after it. The tokeniser splits between letters and marks; the letters
# here are those that every version of Unicode knows.
WORD_AND_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class PieceCache:
    """Encodes text to the bytes of little-endian 32-bit token ids.

    ``encode_pieces`` maps a list of strings to the id bytes of each; ``special``
    maps strings that always form one token to its id. At most ``max_pieces``
    pieces are remembered: later ones are still encoded, only not kept.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], special: dict[str, int],
                 max_pieces: int = 700_000):
        self._encode = encode_pieces
        self._special = {k: v.to_bytes(4, "little") for k, v in special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._known: dict[str, bytes] = {}  # pieces after a space
        self._heads: dict[str, bytes] = {}  # pieces that begin a line
        self._parts: dict[str, bytes] = {}  # words and marks, with the space before them
        self._break = encode_pieces(["\n"])[0]
        self._max = max_pieces

    def encode(self, text: str) -> bytes:
        if not any(s in text for s in self._special):
            return self._plain(text)
        return b"".join(self._special.get(part) or self._plain(part) for part in self._cut.split(text))

    def _plain(self, text: str) -> bytes:
        lines = text.split("\n")
        if len(lines) == 1 or any(not x or x[0].isspace() or x[-1].isspace() for x in lines):
            return self._line(text)  # a line break beside other white space may form one token with it
        return self._break.join(map(self._line, lines))

    def _line(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        found = list(map(self._known.get, rest))
        if None in found:
            new = list({p for p, ids in zip(rest, found) if ids is None})
            # Pieces that begin with white space are never remembered, so a text with one always comes here.
            loose = {p for p in new if not p or p[0].isspace()}
            if loose and INNER_SPACE.search(text):
                return self._encode([text])[0]
            fresh = dict(zip(new, self._pieces([" " + p for p in new])))
            found = [fresh[p] if ids is None else ids for p, ids in zip(rest, found)]
            self._keep(self._known, {p: ids for p, ids in fresh.items() if p not in loose})
        if first and (head := self._heads.get(first)) is None:
            head = self._pieces([first])[0]
            self._keep(self._heads, {first: head})
        return (head if first else b"") + b"".join(found)

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces part by part, as a word often comes with several marks."""
        split = [[x for x in m.groups() if x] if (m := WORD_AND_MARKS.fullmatch(p)) else [p] for p in pieces]
        known = self._parts
        new = list({x for parts in split for x in parts if x not in known})
        if new:
            fresh = dict(zip(new, self._encode(new)))
            if len(known) < self._max:
                known.update((x, ids) for x, ids in fresh.items() if len(x) < 64)
            known = ChainMap(known, fresh)
        return [b"".join([known[x] for x in parts]) for parts in split]

    def _keep(self, where: dict[str, bytes], pieces: dict[str, bytes]) -> None:
        if len(self._known) + len(self._heads) < self._max:
            where.update((p, ids) for p, ids in pieces.items() if len(p) < 64)
