"""Benchmark overlap criteria and lossless spaced seed masks that detect every such overlap."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations


@dataclass(frozen=True)
class SeedFamily:
    """Seed `masks` that detect overlaps of `window` words with up to `substitutions` mismatches.

    A shorter item uses its own length as the window and gets its own mask. It allows one
    substitution if it has at least `tolerant_from` words, and must match exactly otherwise.
    """

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    tolerant_from: int = 8

    def __post_init__(self) -> None:
        if not (self.substitutions < self.window <= 16 and self.tolerant_from > 1):
            raise ValueError(
                "a window has at most 16 words, of which at least one must be equal"
            )
        if not _is_lossless(self.masks, self.window, self.substitutions):
            raise ValueError(
                f"the masks miss a window with {self.substitutions} substitutions"
            )

    def replaceable(self, window: int) -> int:
        """Return the number of substitutions allowed in a window of the given length."""
        if window == self.window:
            return self.substitutions
        return min(self.substitutions, int(window >= self.tolerant_from))

    def masks_for(self, window: int) -> tuple[str, ...]:
        """Return masks such that at least one matches within any overlap of the given length."""
        if window == self.window:
            return self.masks
        return (_heaviest_mask(window, self.replaceable(window)),)


def mask_offsets(mask: str) -> list[int]:
    """Return the word offsets that the mask requires to match."""
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    placements = [
        {shift + offset for offset in mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(mismatches) for placement in placements)
        for mismatches in combinations(range(window), substitutions)
    )


@cache
def _heaviest_mask(window: int, substitutions: int) -> str:
    """Return the single lossless mask with the highest weight (number of match positions)."""
    candidates = sorted(range(1, 1 << window, 2), key=lambda bits: -bits.bit_count())
    masks = (f"{bits:b}" for bits in candidates)
    return next(mask for mask in masks if _is_lossless([mask], window, substitutions))
