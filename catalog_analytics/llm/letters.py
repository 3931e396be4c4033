"""Letter trigrams of texts as small integers, shared by the language operators.

Letters are lower-cased and mapped to 63 codes: 1 to 26 for a to z, the rest by
their code point; everything else is code 0, the word boundary. A trigram is
counted where its middle character is a letter.
"""

from __future__ import annotations

from functools import cache

import numpy as np

CODES = 64
TRIGRAMS = CODES**3


def _code(point: int) -> int:
    if not chr(point).isalpha():
        return 0
    return point - 96 if 97 <= point <= 122 else 27 + point % (CODES - 27)


@cache
def letter_codes() -> np.ndarray:
    """The code of every UTF-16 unit."""
    return np.array([_code(point) for point in range(65536)], np.int32)


def _rare_codes(text: str) -> np.ndarray:
    """The code of every character in a text that has some beyond UTF-16's single units."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes, rare = letter_codes()[np.minimum(points, 65535)], points > 65535
    codes[rare] = [_code(point) for point in points[rare].tolist()]
    return codes


def trigrams(text: str | None) -> np.ndarray:
    """The trigram numbers of a text, in order; empty for null or letterless text."""
    if not text:
        return np.empty(0, np.int32)
    lower = text.lower()
    units = np.frombuffer(lower.encode("utf-16-le", "surrogatepass"), np.uint16)
    codes = _rare_codes(lower) if (units & 0xF800 == 0xD800).any() else letter_codes()[units]
    codes = np.pad(codes, 1)
    grams = (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]
    return grams[codes[1:-1] > 0]
