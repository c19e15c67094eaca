"""The largest eigenpairs of a symmetric matrix, by contour integration over eigenvalue intervals.

The integral of the resolvent (z - A)^-1 along a contour around an interval projects onto
the eigenvectors whose values lie inside. A quadrature of complex shifted solves
approximates it, a Rayleigh-Ritz step extracts eigenpairs from the projected subspace, and both
are repeated until the pairs hold. The inertia of A - sI tells how many eigenvalues lie below
s, so each interval is known to have given all of its pairs.
"""

from __future__ import annotations

import numpy as np

# Points of the quadrature on the half circle above the real line; the lower half mirrors it.
CONTOUR_POINTS = 8
# Intervals reach from an eigenvalue scale down to this share of it.
NARROWING = 0.25
# Eigenvalues below this share of the trace can't be told from zero.
LEAST_SHARE = 1e-12
MAX_STEPS = 60
_PIVOT = (1 + 17**0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are less than ``shift``: the negative ones in the pivots of a symmetric elimination.

    A pivot is the largest diagonal element or, if that is small, a pair of rows with one
    eigenvalue of either sign.
    """
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest) and (largest := np.abs(rest).max()) > 0:
        one = int(np.abs(rest.diagonal()).argmax())
        pivot = [one] if abs(rest[one, one]) >= _PIVOT * largest else list(divmod(int(np.abs(rest).argmax()), len(rest)))
        negative += int(rest[one, one] < 0) if len(pivot) == 1 else 1
        left = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return negative


def _free_of_eigenvalues(matrix: np.ndarray, shift: float) -> tuple[float, int]:
    """A place at or little below ``shift`` without an eigenvalue close by, and how many lie below it."""
    for margin in (1e-2, 1e-3, 1e-4, 1e-5, 1e-6):
        for step in range(20):
            place = shift * (1 - 2 * margin * step)
            below = count_below(matrix, place * (1 - margin))
            if below == count_below(matrix, place * (1 + margin)):
                return place, below
    return shift, count_below(matrix, shift)


def within(matrix: np.ndarray, low: float, high: float, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` eigenpairs between ``low`` and ``high``; raises ``ArithmeticError`` if any is missed."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * number + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    scale = np.linalg.norm(matrix)
    for _ in range(MAX_STEPS):
        projected = sum(
            weight * (radius * turn * np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, basis)).real
            for weight, turn in zip(weights, turns, strict=True)
        )
        subspace = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(subspace.T @ matrix @ subspace)
        basis = subspace @ mixed
        inside = (values > low) & (values < high)
        errors = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if inside.sum() == number and errors.max() <= 1e-14 * size * scale:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{number} eigenvalues lie between {low} and {high}, but only {inside.sum()} pairs were found or they don't hold")


def largest_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Fewer than ``number`` are returned if the others are zero.
    """
    size, found, least = len(matrix), [], LEAST_SHARE * np.trace(matrix)
    high, below = 1.01 * np.linalg.norm(matrix), size
    while below > size - number and high > least > 0:
        low, still_below = _free_of_eigenvalues(matrix, NARROWING * high)
        if still_below < below:
            found.append(within(matrix, low, high, below - still_below)[1])
        high, below = low, still_below
    if not found:
        return np.empty(0), np.empty((size, 0))
    subspace = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, mixed = np.linalg.eigh(subspace.T @ matrix @ subspace)
    return values[::-1][:number], (subspace @ mixed)[:, ::-1][:, :number]
