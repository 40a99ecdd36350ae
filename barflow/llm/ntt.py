"""Exact batched convolution of short sequences using the number-theoretic transform (NTT).

Residues are integers between about -PRIME / 2 and PRIME / 2, stored as doubles. A sum of `_RADIX` products of
residues stays below 2**53, so each stage of the transform is a matrix multiplication with no rounding error.
"""

import numpy as np

PRIME = 7 * 2**20 + 1
MAX_LENGTH = 2**20

_GENERATOR = 3
_RADIX = 64


def residues(values: np.ndarray) -> np.ndarray:
    """Reduce integers of magnitude below 2**53 modulo `PRIME`. Only multiples of `PRIME` map to zero."""
    multiples = np.rint(values * (1 / PRIME))
    multiples *= PRIME
    return np.subtract(values, multiples, out=multiples)


class NumberTheoreticTransform:
    """A recursive Cooley-Tukey NTT of a fixed `length`, which must be a power of two up to `MAX_LENGTH`."""

    def __init__(self, length: int):
        n_bits = length.bit_length() - 1
        n_stages = max(1, -(-n_bits // (_RADIX.bit_length() - 1)))
        self.radix = 1 << -(-n_bits // n_stages)
        self.inner = (
            NumberTheoreticTransform(length // self.radix)
            if self.radix < length
            else None
        )

        root = pow(_GENERATOR, (PRIME - 1) // length, PRIME)
        powers = np.ones(1, np.int64)
        while len(powers) < length:
            powers = np.concatenate(
                [powers, powers * pow(root, len(powers), PRIME) % PRIME]
            )
        digits = np.arange(self.radix)
        inner_length = length // self.radix
        dft_exponents = np.outer(digits, digits) % self.radix * inner_length
        twiddle_exponents = np.outer(digits, np.arange(inner_length))[..., None]
        self._mix, self._unmix = residues(powers[dft_exponents]), residues(
            powers[-dft_exponents] * pow(self.radix, -1, PRIME)
        )
        self._twist = residues(powers[twiddle_exponents])
        self._untwist = residues(powers[-twiddle_exponents])

    def convolve(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the column-wise cyclic convolution of the residues in `left` and `right`, modulo `PRIME`."""
        return self._backward(
            residues(self._forward(left[None]) * self._forward(right[None]))
        )[0]

    def _forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the forward NTT along the middle axis. Output is in the digit-reversed order `_backward` expects."""
        n_groups, _, width = values.shape
        transformed = residues(self._mix @ values.reshape(n_groups, self.radix, -1))
        if self.inner:
            twiddled = residues(
                transformed.reshape(n_groups, self.radix, -1, width) * self._twist
            )
            transformed = self.inner._forward(
                twiddled.reshape(n_groups * self.radix, -1, width)
            )
        return transformed.reshape(values.shape)

    def _backward(self, spectrum: np.ndarray) -> np.ndarray:
        n_groups, _, width = spectrum.shape
        transformed = spectrum
        if self.inner:
            twiddled = self.inner._backward(
                spectrum.reshape(n_groups * self.radix, -1, width)
            )
            transformed = residues(
                twiddled.reshape(n_groups, self.radix, -1, width) * self._untwist
            )
        return residues(
            self._unmix @ transformed.reshape(n_groups, self.radix, -1)
        ).reshape(spectrum.shape)
