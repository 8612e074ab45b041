"""Unicode script lookup by code point range, and word segmentation into runs of same-script letters."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tickpane.llm.ragged import RaggedArray, WordBatch

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1


class UnicodeTable:
    """Lookup tables by code point: a letter flag and a script id (0 for anything but letters and marks)."""

    def __init__(self) -> None:
        self.is_letter = _match_code_points(r"\p{L}+")
        self.script = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in blocks:
                self.script[first : last + 1] = script_id
        self.script[~(self.is_letter | _match_code_points(r"\p{M}+"))] = 0

    def split(self, texts: pa.Array) -> WordBatch:
        """Split texts into words of lowercase code points. The input must be valid UTF-8."""
        lowercased = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            str(RaggedArray.of_bytes(lowercased).values, "utf-8").encode("utf-32-le"),
            "<u4",
        )
        characters = RaggedArray.of_lengths(
            code_points, pc.utf8_length(lowercased).to_numpy()
        )
        return WordBatch.split(characters, self.script[code_points])


@cache
def unicode_alphabet() -> UnicodeTable:
    """Return the Unicode lookup table, built once per process."""
    return UnicodeTable()


def _match_code_points(pattern: str) -> np.ndarray:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_characters), bool)
    for match in regex.finditer(pattern, all_characters):
        mask[match.start() : match.end()] = True
    return mask
