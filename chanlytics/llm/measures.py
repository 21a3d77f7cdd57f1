"""Measures of batches of texts: how they are written, whatever their language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chanlytics.llm import batches as B
from chanlytics.llm.near_dedup import weighted

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
CAPITAL = np.zeros(256, bool)
CAPITAL[65:91] = True
#: Signs that running prose hardly uses.
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = True
EXCLAIMED = np.zeros(256, bool)
EXCLAIMED[list(b"!?")] = True
#: What may stand for a letter within a disguised word.
STAND_IN = np.zeros(256, bool)
STAND_IN[list(b"0134578@$*!#")] = True

NAMES = ["words", "word_length", "symbols", "capitals", "exclaimed", "disguised", "distinct", "commonest", "short_words"]


def per_row(mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[starts]).astype(float)


def measure(column: pa.Array) -> np.ndarray:
    """One row of ``NAMES`` for each text; all zero for null and blank texts."""
    data, starts = B.text_bytes(column)
    rows = len(starts) - 1
    begins, ends = B.word_spans(data, starts)
    row = np.searchsorted(starts, begins, "right") - 1
    words = np.bincount(row, minlength=rows).astype(float)
    size = ends - begins
    of_words = 1 / np.maximum(words, 1)
    filled = np.maximum(np.bincount(row, size, rows), 1)
    letters = LETTER[data]
    disguised = np.zeros(len(data), bool)
    disguised[1:-1] = STAND_IN[data[1:-1]] & letters[:-2] & letters[2:]
    owner, _, count = weighted(row, B.span_codes(data, begins, ends))
    commonest = np.zeros(rows)
    np.maximum.at(commonest, owner, count)
    return np.stack(
        [
            words,
            np.bincount(row, size, rows) * of_words,
            per_row(SYMBOL[data], starts) / filled,
            per_row(CAPITAL[data], starts) / filled,
            per_row(EXCLAIMED[data], starts) / filled,
            per_row(disguised, starts) * of_words,
            np.bincount(owner, minlength=rows) * of_words,
            commonest * of_words,
            np.bincount(row[size <= 3], minlength=rows) * of_words,
        ],
        1,
    )
