"""Exchange clustering (Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering", 1998)."""

import numpy as np

from tallymill.llm.ragged import flag_run_starts

MAX_SWEEPS = 8

# Log-likelihood gains below this tolerance may be floating-point error.
_MIN_GAIN = 1e-9


def exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int = MAX_SWEEPS
) -> np.ndarray:
    """Assign each unit to a class, given a matrix of bigram counts.

    Units are visited in descending order of frequency and moved to the class that maximizes the class bigram
    likelihood, until convergence or `max_sweeps`. Class 0 is reserved for unit 0, the text boundary marker.
    """
    unit_counts = bigrams.sum(axis=0)
    sorted_units = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes = np.zeros(len(unit_counts), np.int64)
    classes[sorted_units] = 1 + np.arange(len(sorted_units)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in sorted_units[unit_counts[sorted_units] > 0]:
            self_loops = bigrams[unit, unit]
            current = classes[unit]
            outgoing = np.bincount(classes, bigrams[unit], n_classes)
            incoming = np.bincount(classes, bigrams[:, unit], n_classes)
            outgoing[current] -= self_loops
            incoming[current] -= self_loops
            _add_unit(class_bigrams, current, -outgoing, -incoming, -self_loops)
            gains = _compute_gains(class_bigrams, outgoing, incoming, self_loops)
            best = 1 + np.argmax(gains[1:])
            classes[unit] = best if gains[best] > gains[current] else current
            _add_unit(class_bigrams, classes[unit], outgoing, incoming, self_loops)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=0)).sum()


def find_best_classes(
    class_bigrams: np.ndarray, classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed. No word enters or leaves class 0.

    Each row of `contexts` holds a word's successor counts by class, then its predecessor counts by class (both
    excluding the word itself), and finally its self-loop count: how often it follows itself.
    """
    new_classes = classes.copy()
    words = np.flatnonzero(contexts.any(axis=1) & (classes > 0))
    if len(words):
        current = classes[words].astype(np.int64)
        rows = np.arange(len(words))
        gains = _compute_batch_gains(class_bigrams, current, contexts[words])
        best = 1 + np.argmax(gains[:, 1:], axis=1)
        new_classes[words] = np.where(
            gains[rows, best] > gains[rows, current] + _MIN_GAIN, best, current
        )
    return new_classes


def _compute_batch_gains(
    class_bigrams: np.ndarray, classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Evaluate `_compute_gains` for each word with only that word unassigned. Cost scales with the nonzero counts."""
    n_classes = len(class_bigrams)
    rows = np.arange(len(classes))
    outgoing = contexts[:, :n_classes]
    incoming = contexts[:, n_classes:-1]
    self_loops = contexts[:, -1]
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=0)
    word_totals = outgoing.sum(axis=1) + self_loops
    to_current = outgoing[rows, classes]
    from_current = incoming[rows, classes]
    is_nonzero = contexts > 0

    # In isolation, a (count, column) pair has the same gain for every word, so compute it once per distinct pair.
    base_counts = np.column_stack([class_bigrams, class_bigrams.T, diagonal])
    word, column = np.divmod(np.flatnonzero(is_nonzero), base_counts.shape[1])
    unique_keys, key_idx = np.unique(
        contexts[word, column] * base_counts.shape[1] + column, return_inverse=True
    )
    counts, columns = np.divmod(unique_keys, base_counts.shape[1])
    starts = np.flatnonzero(flag_run_starts(word))
    gains = np.column_stack(
        [
            np.add.reduceat(row[key_idx], starts)
            for row in _x_log_x_delta(base_counts.take(columns, 1), counts)
        ]
    )
    unique_totals, total_idx = np.unique(word_totals, return_inverse=True)
    gains -= 2 * _x_log_x_delta(class_totals, unique_totals[:, None])[total_idx]

    # Correct for neighbouring classes: several counts share a diagonal cell, and removing the word changed two cells.
    word, target = np.divmod(
        np.flatnonzero(is_nonzero[:, :n_classes] | is_nonzero[:, n_classes:-1]),
        n_classes,
    )
    n_out = outgoing[word, target]
    n_in = incoming[word, target]
    n_self = self_loops[word]
    forward = class_bigrams[classes[word], target]
    backward = class_bigrams[target, classes[word]]
    corrections = np.zeros(len(word))
    for base, shift, delta in (
        (diagonal[target], n_out, n_in),
        (diagonal[target], n_out + n_in, n_self),
        (backward, -n_in, to_current[word]),
        (forward, -n_out, from_current[word]),
    ):
        idx = np.flatnonzero((shift != 0) & (delta > 0))
        corrections[idx] += _x_log_x_delta(
            base[idx] + shift[idx], delta[idx]
        ) - _x_log_x_delta(base[idx], delta[idx])
    gains[word, target] += corrections

    inter_class_gains = np.where(
        target == classes[word],
        0,
        _x_log_x_delta(forward - n_out, n_out) + _x_log_x_delta(backward - n_in, n_in),
    )
    n_intra_class = to_current + from_current + self_loops
    reinsertion_gains = _x_log_x_delta(
        diagonal[classes] - n_intra_class, n_intra_class
    ) - 2 * _x_log_x_delta(class_totals[classes] - word_totals, word_totals)
    gains[rows, classes] = reinsertion_gains + np.bincount(
        word, inter_class_gains, len(classes)
    )
    return gains


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Compute `_x_log_x(counts + delta) - _x_log_x(counts)` without catastrophic cancellation."""
    return delta * np.log(np.maximum(counts + delta, 1)) + counts * np.log1p(
        delta / np.maximum(counts, 1)
    )


def _add_unit(
    class_bigrams: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[target, :] += outgoing
    class_bigrams[:, target] += incoming
    class_bigrams[target, target] += self_loops


def _compute_gains(
    class_bigrams: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in log-likelihood from adding an unassigned unit to each class."""
    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=0) + outgoing
    row_gains = _x_log_x(class_bigrams + outgoing) - baseline
    col_gains = _x_log_x(class_bigrams + incoming[:, None]) - baseline
    inter_class_gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
    )
    intra_class_gains = (
        _x_log_x(diagonal + outgoing + incoming + self_loops) - baseline.diagonal()
    )
    return (
        inter_class_gains
        + intra_class_gains
        - 2
        * (
            _x_log_x(class_totals + incoming.sum() + self_loops)
            - _x_log_x(class_totals)
        )
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
