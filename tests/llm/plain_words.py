"""Words and word runs of a text in plain Python, to compare the operators with."""

import re

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_words(text: str | None) -> list[str]:
    return [w.translate(_LOWER) for w in _WORD.findall(text or "")]
