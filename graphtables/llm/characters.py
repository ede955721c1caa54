"""Regular expressions over Unicode classes that run at the speed of the standard ``re`` module."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")


def find_all(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of a pattern in which ``{L}``, ``{N}`` and ``{S}`` inside brackets stand for
    letters, numbers and white space.

    The standard module is several times faster than the one that knows Unicode classes, but only
    with classes of 16-bit characters; the rare texts with others take the slower one.
    """
    def fill(classes: dict[str, str]) -> str:
        return re.sub(r"\{(\w)\}", lambda m: classes.get(m[1], m[0]), pattern)

    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    listed = {name: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(kind + "+", characters))
              for name, kind in CLASSES.items()}
    fast, full = re.compile(fill(listed)).findall, regex.compile(fill(CLASSES)).findall
    return lambda text: (full if BEYOND_16_BITS.search(text) else fast)(text)
