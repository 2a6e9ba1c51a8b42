"""Exchange clustering: move each word to the class that maximises the likelihood of a class bigram model.

Up to a constant, the log-likelihood is the sum of ``n log n`` over the class bigram counts, minus twice that sum over
the class counts (Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering", 1998). A move changes
two rows and two columns of the count matrix, so its gain can be computed from the classes of the word's neighbours.
"""

from __future__ import annotations

import numpy as np

from chartverse.llm.arrays import run_offsets

# Reserved classes that are never the target of a move: end of text, and the pool of unassigned words.
END, POOL = 0, 1

# A move must gain more than floating-point rounding error could explain.
MIN_GAIN = 1e-6


def exchange(
    bigrams: np.ndarray, classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster words one move at a time, stopping at convergence or after ``sweeps`` passes.

    ``bigrams`` holds word bigram counts, indexed by ``END``, ``POOL`` and then words in descending frequency. ``POOL``
    represents all words that must not be moved. Returns each word's class and the class bigram counts.
    """
    words = np.arange(len(bigrams))
    word_classes = np.where(
        words > POOL, POOL + 1 + (words - POOL - 1) % (classes - POOL - 1), words
    )
    membership = np.eye(classes)[word_classes]
    pairs = membership.T @ bigrams @ membership
    reversed_bigrams = bigrams.T.copy()
    for _ in range(sweeps):
        previous_classes = word_classes.copy()
        for word in words[:POOL:-1]:
            source_class = word_classes[word]
            self_loops = bigrams[word, word]
            left_counts, right_counts = (
                np.bincount(word_classes, counts[word], classes)
                for counts in (reversed_bigrams, bigrams)
            )
            left_counts[source_class] -= self_loops
            right_counts[source_class] -= self_loops
            [word_classes[word]] = best_classes(
                pairs,
                source_class,
                left_counts[None],
                right_counts[None],
                np.array([self_loops]),
            )
            for class_id, sign in ((source_class, -1), (word_classes[word], 1)):
                pairs[:, class_id] += sign * left_counts
                pairs[class_id] += sign * right_counts
                pairs[class_id, class_id] += sign * self_loops
        if np.array_equal(word_classes, previous_classes):
            break
    return word_classes, pairs


def best_classes(
    pairs: np.ndarray,
    source_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the best class for each given word of ``source_class``, moved independently. Ties go to the lowest id."""
    gains = move_gains(pairs, source_class, left_counts, right_counts, self_loops)
    gains[:, [END, POOL]], gains[:, source_class] = -np.inf, MIN_GAIN
    return gains.argmax(axis=1)


def move_gains(
    pairs: np.ndarray,
    source_class: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of each move from ``source_class``, indexed by ``[word, target class]``.

    ``pairs`` holds the class bigram counts. ``left_counts`` and ``right_counts`` count each word's neighbours by
    class, excluding ``self_loops``, the number of times the word follows itself.
    """
    class_counts = pairs.sum(axis=1)
    self_loops = self_loops[:, None]
    word_counts = left_counts.sum(axis=1, keepdims=True) + self_loops
    from_source = left_counts[:, [source_class]]
    to_source = right_counts[:, [source_class]]
    source_target_gains = (
        _growth(
            pairs[source_class, source_class], -(from_source + to_source + self_loops)
        )
        + _growth(pairs.diagonal(), left_counts + right_counts + self_loops)
        + _growth(pairs[:, source_class], to_source - left_counts)
        + _growth(pairs[source_class], from_source - right_counts)
    )
    other_class_gains = _column_gains(pairs, source_class, left_counts) + _column_gains(
        pairs.T, source_class, right_counts
    )
    gains = (
        source_target_gains
        + other_class_gains
        - 2
        * (
            _growth(class_counts[source_class], -word_counts)
            + _growth(class_counts, word_counts)
        )
    )
    gains[:, source_class] = 0
    return gains


def _column_gains(
    pairs: np.ndarray, source_class: int, neighbour_counts: np.ndarray
) -> np.ndarray:
    """Return the gain of moving each word's ``neighbour_counts`` to each column, excluding source and target rows."""
    words, rows = np.nonzero(neighbour_counts * (np.arange(len(pairs)) != source_class))
    # Rare words often share the same counts, so compute each distinct (count, row) pair only once.
    unique_keys, inverse = np.unique(
        neighbour_counts[words, rows].astype(np.int64) * len(pairs) + rows,
        return_inverse=True,
    )
    moved_counts, rows = np.divmod(unique_keys, len(pairs))
    key_gains = (
        _growth(pairs[rows], moved_counts[:, None])
        + _growth(pairs[rows, source_class], -moved_counts)[:, None]
    )
    key_gains[np.arange(len(rows)), rows] = 0
    gains = np.zeros(neighbour_counts.shape)
    word_starts = run_offsets(words)[:-1]
    gains[words[word_starts]] = np.add.reduceat(key_gains[inverse], word_starts)
    return gains


def _growth(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n``, in a form that is numerically stable for small deltas on large counts."""
    old = np.maximum(counts, 1)
    new = np.maximum(counts + delta, 1)
    return delta * np.log(old) + (counts + delta) * np.log1p((new - old) / old)
