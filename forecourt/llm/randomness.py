"""Statistical tests of whether strings are drawn uniformly at random from an encoding's alphabet.

Each test returns a p-value: the probability that a random string of the same length and encoding gives
a statistic at least as extreme. The tests use exact finite-sample moments because secrets are too short
for the asymptotic ones.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed base64": _ALPHANUMERIC + "+/-_",
}
_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that covers ``token``.

    Letter-only tokens may be ordinary words, so they are treated as at least base62.
    """
    symbols = set(token)
    min_size = len(_ALPHANUMERIC) if token.isalpha() else 0
    return next(
        name
        for name, alphabet in ENCODINGS.items()
        if len(alphabet) >= min_size and symbols <= set(alphabet)
    )


def randomness_p_values(tokens: list[str]) -> np.ndarray:
    """Return a combined p-value per token: uniform for random tokens, near 0 for structured ones.

    Tokens must have at least four characters.
    """
    encodings = np.array([infer_encoding(token) for token in tokens])
    combined = np.empty(len(tokens))
    for encoding in np.unique(encodings):
        indices = np.flatnonzero(encodings == encoding)
        p_values = run_randomness_tests(
            [tokens[index] for index in indices], ENCODINGS[encoding]
        )
        # Apply the Šidák multiple-testing correction to the minimum p-value.
        combined[indices] = 1 - (1 - np.minimum.reduce(list(p_values.values()))) ** len(
            p_values
        )
    return combined


def run_randomness_tests(tokens: list[str], alphabet: str) -> dict[str, np.ndarray]:
    """Return p-values keyed by test name for tokens that share an alphabet."""
    offsets = lengths_to_offsets([len(token) for token in tokens])
    symbol_to_index = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(
        "".join(tokens).encode().translate(symbol_to_index), np.uint8
    ).astype(np.int64)
    class_ids = [
        next(index for index, chars in enumerate(_CHARACTER_CLASSES) if symbol in chars)
        for symbol in alphabet
    ]
    _, symbol_to_class, class_sizes = np.unique(
        class_ids, return_inverse=True, return_counts=True
    )
    class_counts = _bincount_by_row(symbol_to_class[symbols], offsets, len(class_sizes))
    return {
        "symbols": _symbol_uniformity_p_value(
            _bincount_by_row(symbols, offsets, len(alphabet))
        ),
        "classes": _class_uniformity_p_value(class_counts, class_sizes / len(alphabet)),
        "runs": _runs_p_value(symbol_to_class[symbols], offsets, class_counts),
        "serial": _serial_correlation_p_value(symbols, offsets),
    }


def _bincount_by_row(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_bins + values,
        minlength=(len(offsets) - 1) * n_bins,
    )
    return counts.reshape(-1, n_bins).astype(float)


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(value / math.sqrt(2)) / 2 for value in z])


def _chi_squared_tail(statistic: np.ndarray, dof) -> np.ndarray:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _symbol_uniformity_p_value(counts: np.ndarray) -> np.ndarray:
    """Run Pearson's chi-squared test on symbol frequencies.

    Counts are sparse, so the null distribution is fitted to its first three exact moments.
    """
    n, k = counts.sum(axis=1), counts.shape[1]
    statistic = k / n * (counts**2).sum(axis=1) - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    return _chi_squared_tail(
        dof + (statistic - (k - 1)) * np.sqrt(2 * dof / variance), dof
    )


def _class_uniformity_p_value(
    counts: np.ndarray, class_probs: np.ndarray
) -> np.ndarray:
    """Run Pearson's chi-squared test on character classes: digits, uppercase, lowercase and punctuation."""
    expected = counts.sum(axis=1, keepdims=True) * class_probs
    return _chi_squared_tail(
        ((counts - expected) ** 2 / expected).sum(axis=1), len(class_probs) - 1
    )


def _runs_p_value(
    classes: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run a two-sided Wald-Wolfowitz runs test on character classes, conditional on the class counts."""
    starts_run = np.diff(classes, prepend=-1) != 0
    starts_run[offsets[:-1]] = True
    n, sum_squares, sum_cubes = (np.sum(counts**power, axis=1) for power in (1, 2, 3))
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n**2 * (n - 1))
    deviation = np.abs(
        np.add.reduceat(starts_run, offsets[:-1]) - (n + 1 - sum_squares / n)
    )
    return 2 * _normal_tail(
        np.maximum(deviation - 0.5, 0) / np.sqrt(np.maximum(variance, 1e-9))
    )


def _serial_correlation_p_value(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run Knuth's serial correlation test (circular lag-1 autocorrelation)."""
    n = np.diff(offsets).astype(float)
    starts = offsets[:-1]
    centred = (
        symbols
        - (np.add.reduceat(symbols, starts) / n)[offsets_to_row_indices(offsets)]
    )
    shifted = np.roll(centred, -1)
    shifted[offsets[1:] - 1] = centred[starts]
    sum_squares = np.add.reduceat(centred**2, starts)
    correlation = np.divide(
        np.add.reduceat(centred * shifted, starts),
        sum_squares,
        np.ones(len(n)),
        where=sum_squares > 0,
    )
    std_dev = np.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return 2 * _normal_tail(np.abs(correlation + 1 / (n - 1)) / std_dev)
