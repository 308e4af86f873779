"""Exact integer matrix multiplication at float32 speed, using a residue number system.

Modulo a small prime, the components are small enough for float32 dot products to be exact. One
matrix multiplication per prime gives each score's residue, and the Chinese remainder theorem
reconstructs the unique signed score from those residues.
"""

import math
from collections.abc import Iterator

import numpy as np

from tillbook.llm.vector_stripes import HIGHEST, LOWEST

_FLOAT32_MAX_EXACT_INT = 2**24
_COLUMNS_PER_CHUNK = 1024


def select_primes(bound: int, n_columns: int) -> list[int]:
    """Return the fewest safe primes that uniquely represent every score in ``[-bound, bound]``."""
    primes = []
    for prime in _safe_primes(min(n_columns, _COLUMNS_PER_CHUNK)):
        primes.append(prime)
        if math.prod(primes) > 2 * bound:
            return primes
    raise OverflowError(
        "the components are too large for the primes that float32 allows"
    )


class Residues:
    """An integer matrix that caches its residues by prime."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        max_norm = np.linalg.norm(matrix.astype(np.float64), axis=1).max(initial=0)
        self.longest = math.ceil(max_norm * (1 + 1e-9))
        self._by_prime = {}

    def modulo(self, prime: int) -> np.ndarray:
        """Return the zero-centered residues as float32. Small components need no reduction."""
        if prime not in self._by_prime:
            residues = self.matrix
            if self.longest > prime // 2:
                residues = (
                    residues.astype(np.int64) if self.longest < HIGHEST else residues
                ) % prime
                residues = np.where(residues > prime // 2, residues - prime, residues)
            self._by_prime[prime] = residues.astype(np.float32)
        return self._by_prime[prime]

    def products(
        self, other: "Residues", rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return each row's dot products with the given ``rows`` of ``other``, clipped to 64 bits.

        Scores are reconstructed from their residues by mixed-radix conversion (Garner, 1959).
        """
        primes = select_primes(self.longest * other.longest, self.matrix.shape[1])
        prime_product = math.prod(primes)
        dtype = (
            np.int32
            if prime_product < 2**31
            else np.int64 if prime_product < 2**63 else object
        )
        residues = (
            _matmul_mod(self.modulo(p), other.modulo(p)[rows], p) for p in primes
        )
        scores = next(residues).astype(dtype)
        modulus = primes[0]
        for prime, residue in zip(primes[1:], residues):
            delta = residue - _remainder(scores, prime).astype(np.int32)
            scores += (
                _remainder(delta * pow(modulus, -1, prime), prime).astype(dtype)
                * modulus
            )
            modulus *= prime
        scores -= (scores > prime_product // 2).astype(dtype) * prime_product
        return (scores.clip(LOWEST, HIGHEST) if dtype is object else scores).astype(
            np.int64
        )


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = 0
    for start in range(0, left.shape[1], _COLUMNS_PER_CHUNK):
        columns = slice(start, start + _COLUMNS_PER_CHUNK)
        product = left[:, columns] @ right[:, columns].T
        total = _remainder(product.astype(np.int32) + total, prime)
    return total


def _remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` using floor division, which is several times faster in NumPy."""
    return values - values // prime * prime


def _safe_primes(n_columns: int) -> Iterator[int]:
    """Yield the odd primes that keep a sum of ``n_columns`` products exact, largest first."""
    limit = 2 * math.isqrt(_FLOAT32_MAX_EXACT_INT // n_columns) + 1
    candidates = range(limit, 2, -2)
    return (
        n
        for n in candidates
        if all(n % factor for factor in range(3, math.isqrt(n) + 1, 2))
    )
