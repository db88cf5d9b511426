"""Text normalization that reverses obfuscated spellings used to evade word filters."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from wordlean.llm.batches import code_points, run_starts

TEXT_SEPARATOR = "\n"

# Maps Cyrillic, Greek and other homoglyphs to the Latin letters they resemble in upper or lower case.
_HOMOGLYPHS = dict(
    zip("авсԁеһніјкморԛѕтԝхуαβεικνορτυχıɡ", "abcdehhijkmopqstwxyabeikvoptuxig")
)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = dict(zip("0134578@$!", "oieastbasi"))

_SPACE, _DROPPED = ord(" "), 0
_TABLE_SIZE = 0x20000


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return _DROPPED
    normalized = unicodedata.normalize("NFKC", character).lower()
    normalized = normalized if len(normalized) == 1 else character.lower()[0]
    if normalized.isalnum() or normalized in _LEETSPEAK_MAP or category == "Mc":
        return ord(_HOMOGLYPHS.get(normalized, normalized))
    return _SPACE


def _decode_leetspeak(codes: np.ndarray) -> None:
    """Decode leetspeak in place.

    Applies to digits next to a letter, ``$`` before a letter, and ``@`` or ``!`` between letters.
    """
    letter_lookup = np.zeros(128, np.uint8)
    letter_lookup[list(map(ord, _LEETSPEAK_MAP))] = list(
        map(ord, _LEETSPEAK_MAP.values())
    )
    positions = np.flatnonzero(letter_lookup.take(codes, mode="clip"))
    starts = run_starts(positions - np.arange(len(positions)))
    lengths = np.diff(starts, append=len(positions))
    after_letter = np.repeat(codes[positions[starts] - 1] >= ord("a"), lengths)
    before_letter = np.repeat(codes[positions[starts] + lengths] >= ord("a"), lengths)
    leet_codes = codes[positions]
    is_digit = (leet_codes >= ord("0")) & (leet_codes <= ord("9"))
    should_decode = np.where(
        is_digit,
        after_letter | before_letter,
        before_letter & (after_letter | (leet_codes == ord("$"))),
    )
    codes[positions] = np.select(
        [should_decode, is_digit], [letter_lookup[leet_codes], leet_codes], _SPACE
    )


@dataclass(frozen=True)
class TextNormalizer:
    """Normalizes case, width, homoglyphs and leetspeak, and strips invisible characters and marks."""

    table: np.ndarray

    def fold_all(self, texts: list[str]) -> str:
        """Normalize like ``fold``, returning one string with ``TEXT_SEPARATOR`` before each text."""
        raw = code_points("".join(f"  {text} " for text in texts))
        codes = np.where(raw < _TABLE_SIZE, self.table.take(raw, mode="clip"), raw)
        sizes = np.array([len(text) + 3 for text in texts], np.int64)
        codes[np.cumsum(sizes) - sizes] = ord(TEXT_SEPARATOR)
        codes = codes[codes != _DROPPED]
        _decode_leetspeak(codes)
        is_space = codes == _SPACE
        return codes[~(is_space & np.roll(is_space, 1))].tobytes().decode("utf-32-le")

    def fold(self, texts: list[str]) -> list[str]:
        """Normalize each text, leaving a single space on either side of every word."""
        return self.fold_all(texts).split(TEXT_SEPARATOR)[1:]


@cache
def standard_folding() -> TextNormalizer:
    """Return the normalizer for the first two Unicode planes. Higher code points are unchanged."""
    return TextNormalizer(
        np.array(
            [_normalize_character(chr(code)) for code in range(_TABLE_SIZE)], np.uint32
        )
    )
