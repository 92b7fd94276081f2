"""Helpers for merging and replacing half-open text spans."""

import numpy as np


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]


def replace_spans(
    text: str, starts: np.ndarray, ends: np.ndarray, replacement: str
) -> str:
    """Merge the spans, given as code point offsets, and replace each merged span with ``replacement``."""
    starts, ends = merge_spans(starts, ends)
    return replacement.join(
        text[prev_end:next_start]
        for prev_end, next_start in zip([0, *ends], [*starts, len(text)])
    )
