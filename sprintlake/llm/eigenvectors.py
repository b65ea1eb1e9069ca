"""Leading eigenvectors of a symmetric matrix that is only known by its products, by the Jacobi-Davidson method.

Each round takes the best approximations that the subspace found so far holds
(Rayleigh-Ritz), and asks how each must change: a correction equation, projected
off the approximations themselves and solved roughly by a few steps of MINRES. The
corrections widen the subspace. Vectors whose residual is down to rounding errors
are locked: they stay in the subspace, but get no more corrections. All equations
advance together, so a step of theirs costs one product with a few vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Products = Callable[[np.ndarray], np.ndarray]

#: A residual of this share of the largest eigenvalue is rounding.
PRECISION = 2e-15
#: Steps of MINRES for one correction.
INNER_STEPS = 2
#: The subspace is cut back to the best approximations when it would exceed this many times the wanted vectors.
MOST_TIMES = 8
#: Below this share residuals count as rounding as soon as they stop falling.
NEARLY = 1e-12


def _new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the vectors add to ``basis``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    q, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    q = q[:, sizes > 1e-10]
    return np.linalg.qr(q - basis @ (basis.T @ q))[0]


def minres(products: Products, shifts: np.ndarray, known: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Roughly solve ``P (A - shift) P x = right`` for each column, where P takes out the directions in ``known``."""
    def project(v: np.ndarray) -> np.ndarray:
        return v - known @ (known.T @ v)

    x, before, now = np.zeros_like(right), np.zeros_like(right), project(right)
    beta = np.linalg.norm(now, axis=0)
    now = now / np.maximum(beta, 1e-300)
    left, cosine, sine, rest = beta, np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    older, old = np.zeros_like(right), np.zeros_like(right)
    cosine_old, sine_old, beta = cosine, sine, np.zeros_like(beta)
    for _ in range(steps):
        # Lanczos step
        new = project(products(now) - shifts * now) - beta * before
        alpha = (now * new).sum(axis=0)
        new = new - alpha * now
        beta_new = np.linalg.norm(new, axis=0)
        # The last column of the tridiagonal matrix, turned by the last two rotations and a new one
        far, near = sine_old * beta, cosine_old * beta
        near, diagonal = cosine * near + sine * alpha, -sine * near + cosine * alpha
        size = np.maximum(np.hypot(diagonal, beta_new), 1e-300)
        cosine_old, sine_old = cosine, sine
        cosine, sine = diagonal / size, beta_new / size
        direction = (now - near * old - far * older) / size
        x = x + cosine * left * direction
        left = -sine * left
        older, old = old, direction
        before, now, beta = now, new / np.maximum(beta_new, 1e-300), beta_new
    return project(x)


def leading_eigenvectors(products: Products, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; ``products`` multiplies columns by the matrix."""
    wanted = min(wanted, dimensions)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, min(dimensions, 2 * wanted))))[0]
    images, before = products(basis), np.inf
    while True:
        inner = basis.T @ images
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        turns = turns[:, ::-1]
        ritz, ritz_images, values = basis @ turns, images @ turns, values[::-1]
        residuals = (ritz_images - ritz * values)[:, :wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        open_ = np.flatnonzero(sizes > PRECISION * max(values[0], 0))
        stuck = before / 2 < sizes.max() <= NEARLY * values[0]
        before = sizes.max()
        if not len(open_) or stuck or basis.shape[1] == dimensions:
            return values[:wanted], ritz[:, :wanted]
        corrections = minres(products, values[open_], ritz[:, :wanted], -residuals[:, open_], INNER_STEPS)
        if basis.shape[1] + len(open_) > MOST_TIMES * wanted:
            basis, images = ritz[:, : 2 * wanted], ritz_images[:, : 2 * wanted]
        added = _new_directions(corrections, basis)
        if not added.shape[1]:
            return values[:wanted], ritz[:, :wanted]
        basis, images = np.hstack([basis, added]), np.hstack([images, products(added)])
