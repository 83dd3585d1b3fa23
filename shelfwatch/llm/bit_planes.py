"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

from collections.abc import Iterator

import numpy as np

from shelfwatch.llm import texts as T

_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)

# Number of bit planes accumulated between checks for blocks that can be pruned.
_PLANES_PER_CHECK = 8
# Number of fingerprint-to-block comparisons per batch.
_COMPARISON_BATCH_SIZE = 1 << 15


def find_close_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-bucket index pairs ``i < j`` with Hamming distance <= ``radius``.

    ``bounds`` splits the unsigned ``fingerprints`` into buckets. Blocks span bucket boundaries, so
    many small buckets can share a block, and each comparison masks the lanes outside its range.
    """
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(bounds[1:], np.diff(bounds))
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch in T.iter_bounded_slices(
        T.sizes_to_bounds(block_counts), _COMPARISON_BATCH_SIZE
    ):
        probes = np.repeat(starts[batch] - 1, block_counts[batch])
        blocks = T.concat_ranges(starts[batch] // _LANES, block_counts[batch])
        base = blocks * _LANES
        excluded = _low_lanes_mask(starts[probes] - base) | ~_low_lanes_mask(
            ends[probes] - base
        )
        matches, lane_masks = _scan_blocks(
            planes, blocks, fingerprints[probes], excluded, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield probes[matches[match_idx]], base[matches[match_idx]] + lane_idx


def _scan_blocks(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block and return the indices and lane masks of the matches."""
    # counter[k] holds bit k of all 64 distance counters. The initial value makes a lane overflow
    # exactly when its distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full(len(blocks), _ALL_LANES_MASK * (bias >> k & 1)) for k in range(width)
    ]
    active = np.arange(len(blocks))

    def get_mismatch_mask(bit: int) -> np.ndarray:
        return planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_LANES_MASK

    for start_bit in range(0, 64, _PLANES_PER_CHECK):
        for bit in range(start_bit, start_bit + _PLANES_PER_CHECK, 2):
            counter[0], carry = _carry_save_add(
                counter[0], get_mismatch_mask(bit), get_mismatch_mask(bit + 1)
            )
            for k in range(1, width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            excluded = excluded | carry
        remaining = np.flatnonzero(excluded != _ALL_LANES_MASK)
        active, blocks, probes, excluded, *counter = (
            values[remaining] for values in (active, blocks, probes, excluded, *counter)
        )
    return active, ~excluded


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``l`` of ``planes[bit, block]`` holds that bit of fingerprint ``64 * block + l``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    shift = np.clip(count, 0, _LANES - 1).astype(np.uint64)
    return np.where(count >= _LANES, _ALL_LANES_MASK, ~(_ALL_LANES_MASK << shift))
