"""A keyed permutation of an integer range of any size, built on a Feistel network."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

_ROUNDS = 10
# A digest has 512 bits. Leave some as headroom so that modulo bias is negligible.
_BITS_PER_DIGEST = 448


@dataclass(frozen=True)
class Permutation:
    """A permutation that maps each value to the next in a secret cyclic order defined by a Feistel network.

    A value never maps to itself unless it is the only one allowed. A ``step`` of -1 inverts a ``step`` of 1.
    """

    key: bytes
    step: int = 1

    def move(
        self,
        value: int,
        size: int,
        context: str,
        is_allowed: Callable[[int], bool] = lambda value: True,
    ) -> int:
        """Map ``value`` to an allowed integer below ``size``. Each ``context`` has its own permutation."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.blake2b(
            f"{context}/{size}/".encode(), key=hashlib.sha256(self.key).digest()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher, stream = keyed_hash.copy(), b""
            for _ in range(0, modulus.bit_length(), _BITS_PER_DIGEST):
                hasher.update(f"{round_index}/{half}".encode())
                stream += hasher.digest()
            return int.from_bytes(stream)

        left, right = divmod(value, modulus)
        for round_index in range(_ROUNDS):
            left, right = right, (left + round_function(round_index, right)) % modulus
        position = left * modulus + right
        while True:
            position = (position + self.step) % modulus**2
            left, right = divmod(position, modulus)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            candidate = left * modulus + right
            if candidate < size and is_allowed(candidate):
                return candidate
