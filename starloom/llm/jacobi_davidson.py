"""The largest eigenvalues of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: the wanted vectors are looked for in a small subspace.  Each round
takes the best pairs the subspace holds (Rayleigh-Ritz), solves a correction equation for
each pair that is not yet exact, and adds the corrections to the subspace.  All equations
advance together, so a step costs one product with a few columns.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``product(x) = right`` for each column by a few steps of MINRES."""
    size = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), _divide(right, size)
    w_old, w, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta, eta = size.copy(), size.copy()
    cos_old = cos = np.ones(right.shape[1])
    sin_old = sin = np.zeros(right.shape[1])
    for _ in range(steps):
        p = product(v) - beta * v_old
        alpha = np.sum(v * p, axis=0)
        p -= alpha * v
        beta_next = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        rho = np.hypot(delta, beta_next)
        w_old, w = w, _divide(v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, rho)
        cos_old, sin_old = cos, sin
        cos, sin = _divide(delta, rho), _divide(beta_next, rho)
        x += cos * eta * w
        eta = -sin * eta
        v_old, v, beta = v, _divide(p, beta_next), beta_next
    return x


def _divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0 if a.ndim > 1 else b != 0)


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns add to the space of ``against``."""
    columns = _divide(columns, np.linalg.norm(columns, axis=0))
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
        u, s, _ = np.linalg.svd(columns, full_matrices=False)
        columns = u[:, s > 1e-10]
    return columns


def largest_eigenpairs(product: Product, size: int, wanted: int, tolerance: float = 1e-14, inner_steps: int = 3,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, falling, unit eigenvectors as columns, and the norms of their residuals.

    A pair is locked once its residual is under ``tolerance`` times the largest eigenvalue times
    the root of ``size``; locked pairs are projected out of the corrections.  If rounding in the
    products keeps small residuals from falling for three rounds, the pairs are as exact as they can be.
    """
    wanted = min(wanted, size)
    room = min(size, max(6 * wanted, 20))
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, 2 * wanted))), np.zeros((size, 0)))
    images = product(basis)
    best, stuck = np.inf, 0
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, seen = basis @ turn[:, :wanted], images @ turn[:, :wanted]
        residuals = seen - vectors * values[:wanted]
        norms = np.linalg.norm(residuals, axis=0)
        open_pairs = norms > tolerance * abs(values[0]) * size**0.5
        stuck = 0 if norms.max() < best / 2 or norms.max() > 1e-9 * abs(values[0]) else stuck + 1
        best = min(best, norms.max())
        if not open_pairs.any() or stuck == 3:
            return values[:wanted], vectors, norms

        def projected(x: np.ndarray) -> np.ndarray:
            return x - vectors @ (vectors.T @ x)

        shift = values[:wanted][open_pairs]
        added = minres(lambda x: projected(product(projected(x)) - shift * x), -projected(residuals[:, open_pairs]), inner_steps)
        if basis.shape[1] + added.shape[1] > room:  # go on from the best vectors found so far
            kept = turn[:, : min(2 * wanted, room - added.shape[1]) if room > added.shape[1] + wanted else wanted]
            basis, images = basis @ kept, images @ kept
        added = _orthonormal(added, basis)
        if added.shape[1]:
            basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
