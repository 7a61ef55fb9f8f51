"""Restores disguised words by a noisy-channel model.

A word such as ``1d10t``, ``i.d.i.o.t`` or ``idiooot`` opens a lattice of readings: look-alike
signs stand for letters, separators for nothing, long repeats for one or two letters.  Viterbi
decoding picks the reading that a character model of the corpus and the channel's costs
like best.  The character model counts letter triples of every text, so it grows with the corpus
while its table stays at 28 x 28 x 28 numbers.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a look-alike sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = set(".-_*~'`^/\\,:;# ")
#: Costs of the channel in nats: a look-alike, a separator within a word, a letter repeated, a sign kept as it is, a word break.
SWAP, SPLIT, REPEAT, KEEP, BREAK = 1.0, 0.5, 0.7, 6.0, 2.0
#: Letters after which the start that all open readings share is settled, which keeps long runs linear.
OPEN_LETTERS = 200
#: Three or more single signs with gaps between them, as in "i d i o t"; possessive repeats cannot backtrack.
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!])(?:[ .*-]++(?:[^\W_]|[@$!])(?!\w)){2,}+")
#: The last two signs of such a run, which are found faster and which most texts lack.
_SPACED_END = re.compile(r"[ .*-](?:[^\W_]|[@$!])[ .*-]++(?:[^\W_]|[@$!])(?!\w)")

#: Symbol of each Latin-1 sign: 0 for a gap, 1 to 26 for letters, 27 for digits and other letters.
_SYMBOLS = bytes(
    ord(c) - 96 if "a" <= c <= "z" else ord(c) - 64 if "A" <= c <= "Z" else 27 if c.isalnum() or c == "?" else 0
    for c in map(chr, range(256))
)
#: Signs counted at once, which bounds the memory that a long text takes.
COUNTED_AT_ONCE = 1 << 20


def fold(text: str) -> str:
    """Lower case without accents."""
    if text.isascii():
        return text.lower()
    return "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(c))


def _symbols(folded: str) -> np.ndarray:
    return np.frombuffer(folded.encode("latin-1", "replace").translate(_SYMBOLS), dtype=np.uint8).astype(np.int32)


def letter_triples(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each triple of symbols occurs in all texts; the table's size is fixed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(28**3, dtype=np.int64)
        for batch in batches:
            for t in batch["text"].dropna():
                t = f" {t} "
                for start in range(0, len(t) - 2, COUNTED_AT_ONCE):
                    piece = t[start : start + COUNTED_AT_ONCE + 2]
                    if not piece.isascii():
                        piece = unicodedata.normalize("NFKD", piece).encode("latin-1", "ignore").decode("latin-1")
                    s = _symbols(piece)
                    total += np.bincount((s[:-2] * 28 + s[1:-1]) * 28 + s[2:], minlength=28**3)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"triple": found, "n": total[found]})

    table = np.zeros(28**3)
    for triple, n in docs.select(F.col(text).alias("text")).mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        table[triple] = n
    return table


class Restorer:
    """Reads disguised words under a table of letter triples."""

    def __init__(self, triples: np.ndarray):
        t = triples.reshape(28, 28, 28)
        one = (t.sum((0, 1)) + 1) / (t.sum() + 28)
        two = (t.sum(0) + 20 * one) / (t.sum((0, 2))[:, None] + 20)
        three = (t + 5 * two[None]) / (t.sum(2)[:, :, None] + 5)
        self.cost = (-np.log(three)).tolist()

    def _choices(self, sign: str, n: int, breaks: bool) -> list[tuple[str, float]]:
        if sign in SEPARATORS:
            return [("", SPLIT)]
        as_is = [(sign, 0.0 if sign.isalpha() else KEEP)] + [(c, SWAP) for c in LOOKALIKES.get(sign, "")]
        out = [(c * k, cost + (0.0 if n == k else REPEAT)) for c, cost in as_is for k in ((1,) if n == 1 else (1, 2))]
        return out + [(" " + c, cost + BREAK) for c, cost in out] if breaks else out

    def best(self, signs: str, breaks: bool = False) -> str:
        """The likeliest reading of lower-case ``signs``; with ``breaks``, several words can come out."""
        ahead: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        settled: list[str] = []
        look_at = OPEN_LETTERS
        runs = [(c, 1) for c in signs if c not in SEPARATORS] if breaks else [(c, len(list(g))) for c, g in groupby(signs)]
        for sign, n in runs:
            now, ahead = ahead, {}
            for letters, paid in self._choices(sign, n, breaks):
                for (a, b), (cost, word) in now.items():
                    cost, x, y = cost + paid, a, b
                    for c in letters:
                        z = ord(c) - 96 if "a" <= c <= "z" else 0 if c == " " else 27
                        cost, x, y = cost + self.cost[x][y][z], y, z
                    if (x, y) not in ahead or cost < ahead[x, y][0]:
                        ahead[x, y] = (cost, word + letters)
            longest = max(len(word) for _, word in ahead.values())
            if longest > look_at:
                start = commonprefix([word for _, word in ahead.values()])
                settled.append(start)
                ahead = {k: (cost, word[len(start) :]) for k, (cost, word) in ahead.items()}
                look_at = longest - len(start) + OPEN_LETTERS
        return "".join(settled) + min((cost + self.cost[a][b][0], word) for (a, b), (cost, word) in ahead.items())[1]

    def word(self, token: str) -> str:
        """What a lower-case token without white space says; plain words and numbers stay."""
        core = fold(token.strip(".,;:!?\"'()[]{}*#%&$~-_/\\|<>=+`^"))
        lead = token.startswith(("$", "!", "(", "|", "+")) or token.endswith(("$", "!", "|", "+"))
        if core.isalpha() and not any(a == b == c for a, b, c in zip(core, core[1:], core[2:])):
            return core
        if lead and not core.isalpha():
            core = fold(token.strip(".,;:?\"'*#%&~-_/"))
        if not any(c.isalpha() for c in core):
            return core
        return self.best(core)

    def spaced(self, text: str) -> set[str]:
        """Words that a text spells with gaps between their letters."""
        if not _SPACED_END.search(text):
            return set()
        return {word for m in SPACED.finditer(text) for word in self.best(fold(m[0]), breaks=True).split()}
