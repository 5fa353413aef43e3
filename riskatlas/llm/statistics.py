"""Counts that describe a text: words, symbols, repeated lines and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskatlas.llm.words import WHITE, Texts, constants, hash_spans, mix, text_slices, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct_words"]

SYMBOL, UPPER, MARK = np.zeros((3, 256), dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
UPPER[65:91] = True
MARK[list(b"!?#*$%&|<>=_~^@+{}[]\\/0123456789")] = True


def keyed(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text, so that one sort groups what repeats there."""
    return mix(hashes + rows.astype(np.uint64) * constants(1, 41)[0])


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text.

    ``word_chars`` counts code points outside ASCII white space; ``n_dup_lines``
    lines with a word that equal an earlier line; ``n_repeat_words`` the words within
    three-word windows that the text has twice or more.
    """
    data, n = texts.data, len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), texts.offsets))

    def distinct(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = keyed(rows, hashes)
        order = np.argsort(keys)
        keys = keys[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        return np.bincount(rows[order[new]], minlength=n)

    solid = ~WHITE[data]
    starts, ends, rows = texts.words()
    hashes = hash_spans(data, starts, ends)

    repeated = np.zeros(len(hashes) + 1, dtype=np.int64)
    phrases, at = windows(hashes, rows, 3)
    phrases = keyed(rows[at], phrases)
    order = np.argsort(phrases)
    phrases, at = phrases[order], at[order]
    same = phrases[1:] == phrases[:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    np.add.at(repeated, at[twice], 1)
    np.add.at(repeated, at[twice] + 3, -1)
    repeated = np.cumsum(repeated)[:-1] > 0

    line_starts, line_ends, line_rows = texts.spans(data == 10)
    filled = np.concatenate(([0], np.cumsum(solid)))
    filled = filled[line_ends] > filled[line_starts]
    lines = hash_spans(data, line_starts, line_ends)[filled]
    line_rows = line_rows[filled]
    n_lines = np.bincount(line_rows, minlength=n)

    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": per_text(solid & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(SYMBOL[data]),
        "n_dup_lines": n_lines - distinct(line_rows, lines),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
        "n_lines": n_lines,
        "n_upper": per_text(UPPER[data]),
        "n_marks": per_text(MARK[data]),
        "n_distinct_words": distinct(rows, hashes),
    }


def column_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` for each row of a string column; null counts as empty."""
    parts = [counts(texts) for texts in text_slices(column)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.empty(0, dtype=np.int64) for name in COUNTS}


#: Shares derived from the counts, and whether quality may only fall (-1) as they rise.
SHARES = {"n_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "upper": -1, "marks": -1, "distinct": 0}


def shares(c: dict[str, np.ndarray]) -> np.ndarray:
    """The columns of ``SHARES`` for each text; 0 where a text has no words."""
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        c["n_words"], c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words, c["n_upper"] / chars, c["n_marks"] / chars, c["n_distinct_words"] / words,
    ]).astype(np.float64)
