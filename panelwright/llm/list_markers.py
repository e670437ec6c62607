"""Bullet and numbering markers for HTML list items."""

from __future__ import annotations

import string
from dataclasses import dataclass

# Roman numerals and their values.
_ROMAN = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_LARGEST_ROMAN = 3999


@dataclass
class ListMarkers:
    """Item counter for one list. `kind` is its HTML `type` (1, a, A, i, I), or None for bullets."""

    kind: str | None = None
    number: int = 1
    step: int = 1

    def take(self, number: int) -> str:
        """Return the marker for item `number` and advance the counter from that number."""
        self.number = number + self.step
        if self.kind is None:
            return "* "
        numeral = str(number)
        if self.kind in ("a", "A") and number > 0:
            numeral = _to_alphabetic(number)
        elif self.kind in ("i", "I") and 0 < number <= _LARGEST_ROMAN:
            numeral = _to_roman(number)
        return f"{numeral.upper() if self.kind.isupper() else numeral}. "


def _to_alphabetic(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(string.ascii_lowercase))
    return (_to_alphabetic(quotient) if quotient else "") + string.ascii_lowercase[
        remainder
    ]


def _to_roman(number: int) -> str:
    numeral = ""
    for symbol, value in _ROMAN.items():
        count, number = divmod(number, value)
        numeral += symbol * count
    return numeral
