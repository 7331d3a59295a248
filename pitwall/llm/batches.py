"""Cutting Arrow batches so that a task works on a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def by_length(batches: Iterator[pd.DataFrame], column: str = "text", chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The rows in pieces of about ``chars`` characters; a longer text is a piece of its own."""
    for batch in batches:
        lengths = np.array([len(t) if t else 0 for t in batch[column]], dtype=np.int64)
        piece = (np.cumsum(lengths) - lengths) // chars
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.iloc[a:b]
