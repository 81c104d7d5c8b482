"""Eigenvalues and eigenvectors of an integer scatter matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes, by reduction to Hessenberg form,
and put together by Chinese remaindering. It only has real roots, so the number
of roots above a point is the number of sign changes in the polynomial's
coefficients around that point, and bisection isolates each root. Eigenvectors
come from inverse iteration at the roots, corrected with exact residuals.

The matrix has a row for each dimension of the vectors, whatever their number.
Time grows with the fourth power of the dimensions: a second for 64.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np

#: Binary digits to which roots are found, relative to the largest.
DIGITS = 160


def _primes() -> Iterator[int]:
    """Primes below 2^31, the largest first."""
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, int(p**0.5) + 1))]
    small = np.array(small)
    n = 2**31 - 1
    while True:
        if (n % small).all():
            yield n
        n -= 2


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a, p)], np.int64)


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Similar matrices that are 0 below the first subdiagonal, for all primes at once."""
    d, modulus, each = a.shape[1], p[:, None, None], np.arange(len(p))
    for k in range(d - 2):
        pivot = k + 1 + (a[:, k + 1:, k] != 0).argmax(1)
        a[each, k + 1], a[each, pivot] = a[each, pivot], a[each, k + 1]
        a[each, :, k + 1], a[each, :, pivot] = a[each, :, pivot], a[each, :, k + 1]
        times = a[:, k + 2:, k] * _inverse(a[:, k + 1, k], p)[:, None] % p[:, None]
        a[:, k + 2:] = (a[:, k + 2:] - times[:, :, None] * a[:, None, k + 1] % modulus) % modulus
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2:] * times[:, None] % modulus).sum(2)) % p[:, None]
    return a


def _modular_polynomials(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - a), the constant first, modulo each prime."""
    h, d, modulus = _hessenberg(a, p), a.shape[1], p[:, None]
    steps = np.zeros((d + 1, len(p), d + 1), np.int64)
    steps[0, :, 0] = 1
    for k in range(1, d + 1):
        steps[k, :, 1:] = steps[k - 1, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k, 0, -1):
            steps[k] = (steps[k] - (h[:, i - 1, k - 1] * below % p)[:, None] * steps[i - 1] % modulus) % modulus
            if i > 1:
                below = below * h[:, i - 1, i - 2] % p
    return steps[d]


def characteristic_polynomial(a: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - a), the constant first, for a positive semidefinite integer matrix."""
    d, trace = len(a), sum(a[i][i] for i in range(len(a)))
    # Means of the roots' products are at most powers of the roots' mean.
    bound = 2 * max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)) + 1
    primes, product = [], 1
    for p in _primes():
        if product > bound:
            break
        primes.append(p)
        product *= p
    residues = np.array([[[x % p for x in row] for row in a] for p in primes], np.int64)
    found = _modular_polynomials(residues, np.array(primes, np.int64))
    parts = [product // p * pow(product // p, -1, p) for p in primes]
    out = []
    for k in range(d + 1):
        x = sum(int(r) * part for r, part in zip(found[:, k], parts)) % product
        out.append(x - product if 2 * x > product else x)
    return out


def _roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots above an integer, repeated ones included."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value


def real_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest roots above 0, falling and with repeats, as integers over 2^shift, and the shift.

    The polynomial has only real roots, none below 0.
    """
    d = len(polynomial) - 1
    top = max(-polynomial[d - 1], 1).bit_length()  # the roots' sum
    shift = max(DIGITS - top, 0)
    scaled = [c << shift * (d - k) for k, c in enumerate(polynomial)]
    cut = top + shift - DIGITS
    left = min(count, d - next(k for k, c in enumerate(polynomial) if c))
    counted = {0: d - next(k for k, c in enumerate(polynomial) if c), 1 << top + shift: 0}

    def above(point: int) -> int:
        if point not in counted:
            counted[point] = _roots_above(scaled, point)
        return counted[point]

    out = []
    while len(out) < left:
        # The next root lies above low and not above high.
        low = max(x for x, n in counted.items() if n > len(out))
        high = min(x for x, n in counted.items() if n <= len(out))
        while high - low > 1 << cut and counted[low] - counted[high] > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) > len(out) else (low, middle)
        if counted[low] - counted[high] == 1:
            sign = -1 if len(out) % 2 else 1  # between this root and the one above it
            while high - low > 1 << cut:
                middle = (low + high) // 2
                low, high = (low, middle) if sign * _value(scaled, middle) >= 0 else (middle, high)
        out += [high] * min(counted.get(low, len(out) + 1) - len(out), left - len(out))
    return out, shift


def eigenvectors(a: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """Unit eigenvectors of a symmetric integer matrix, as columns, for ``roots`` over 2^shift.

    Equal roots get orthogonal vectors.
    """
    d, trace, bits = len(a), sum(a[i][i] for i in range(len(a))), 120
    exact = np.array(a, object)
    scaled = np.array([[x / trace for x in row] for row in a])
    values = [root / (trace << shift) for root in roots]
    draw, found = np.random.default_rng(1), np.zeros((d, 0))
    for root, value in zip(roots, values):
        near = found[:, np.abs(np.array(values[:found.shape[1]]) - value) < 1e-10 * values[0]]
        v = draw.standard_normal(d)
        for _ in range(4):
            v = np.linalg.solve(scaled - (value + 1e-15 * values[0]) * np.eye(d), v)
            v -= near @ (near.T @ v)
            v /= np.linalg.norm(v)
        # Corrections at a right angle to the vector, from residuals without rounding errors.
        border = np.c_[near, v]
        m = border.shape[1]
        system = np.block([[scaled - value * np.eye(d), border], [border.T, np.zeros((m, m))]])
        fixed = np.array([int(x * 2.0**60) << bits - 60 for x in v], object)
        for _ in range(4):
            rest = exact.dot(fixed) - np.array([root * x >> shift for x in fixed], object)
            rest = np.array([x / (trace << bits) for x in rest])
            step = np.linalg.lstsq(system, np.r_[-rest, np.zeros(m)])[0][:d]
            fixed += np.array([int(x * 2.0**100) << bits - 100 for x in step], object)
        v = np.array([x / (1 << bits) for x in fixed])
        found = np.c_[found, v / np.linalg.norm(v)]
    return found
