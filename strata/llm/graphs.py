"""Connected rows of a small link matrix."""

from __future__ import annotations

import numpy as np


def local_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a small symmetric link matrix."""
    labels = np.arange(len(linked))
    while True:
        near = np.where(linked, labels[None, :], len(linked)).min(axis=1)
        new = np.minimum(labels, near)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
