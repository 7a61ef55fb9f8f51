"""Words of whole texts: runs of digits, Latin letters and non-ASCII characters, with only A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Lower-cases A-Z and turns every ASCII sign that is no digit or letter into a blank; other bytes stay.
_SIGNS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Texts are split in pieces of about so many bytes, which bounds the memory that a very long one takes.
PIECE_BYTES = 1 << 20


def word_pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """All words of a UTF-8 text in order, as UTF-8, in lists of bounded size; nothing for null and wordless texts."""
    signs = (text or b"").translate(_SIGNS)
    start = 0
    while start < len(signs):
        end = signs.find(b" ", start + PIECE_BYTES)
        end = len(signs) if end < 0 else end
        if words := signs[start:end].split():
            yield words
        start = end


def utf8_texts(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as they are stored, without decoding them."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()
