"""External-memory suffix sorting with longest common prefix (LCP) lengths, based on eSAIS (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it sorts after the next suffix, and *S-type* otherwise. An S-type suffix that follows an L-type
suffix is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, an ascending pass induces the order of the L-type
suffixes, and a descending pass that of the S-type suffixes. The LMS suffixes themselves are sorted recursively, using a
reduced text with one lexicographic name per LMS substring.

The suffix array is never materialised. Each pass pops suffixes from a disk-backed priority queue and pushes their
predecessors with their LCP lengths, in batches of thousands. The text at every recursion level is memory-mapped and
read by random access.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from gaugeloom.llm.arrays import concat_ranges, run_start_mask
from gaugeloom.llm.spill import PriorityQueue, DiskArrayWriter, zeros_on_disk

# A queue item's value packs the suffix position into the high bits and its LCP length into this many low bits.
_LCP_BITS = 16
_LCP_MASK = 2**_LCP_BITS - 1
_INFINITY = 2**62


class SuffixRun(NamedTuple):
    """A run of sorted suffixes: the start position of each, and its LCP length with the previous suffix."""

    positions: np.ndarray
    common: np.ndarray


def sorted_suffixes(
    text: np.ndarray, depth: int, memory_items: int = 2**19
) -> Iterator[SuffixRun]:
    """Yield all suffixes of a byte array smaller than 2 GiB, in descending order of their first ``depth`` bytes.

    Memory usage is a small multiple of ``16 * memory_items`` bytes, regardless of the text length.
    """
    if not 0 < depth < _LCP_MASK or len(text) >= 2**31:
        raise ValueError(
            f"Cannot sort {len(text)} bytes with common prefixes up to {depth}"
        )
    return (
        _RecursionLevel(text, 256, memory_items).sorted_suffixes(depth)
        if len(text)
        else iter(())
    )


class _RecursionLevel:
    """One recursion level, over a text whose symbols are all less than ``alphabet_size``.

    Attributes:
        repetitions: Length of the run of equal symbols ending at each position.
        most_repetitions: Maximum run length of each symbol.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, memory_items: int):
        self.text = text
        self.alphabet = alphabet_size
        self.memory_items = memory_items
        self.repetitions = zeros_on_disk(len(text), np.int32)
        self.most_repetitions = zeros_on_disk(alphabet_size, np.int32)
        for start in range(0, len(text), memory_items):
            chunk = text[start : start + memory_items + 1]
            indices = np.arange(len(chunk))
            run_starts = np.where(
                run_start_mask(chunk) & (indices > 0),
                indices,
                1 - max(self.repetitions[start], 1),
            )
            self.repetitions[start : start + len(chunk)] = (
                indices + 1 - np.maximum.accumulate(run_starts)
            )
            np.maximum.at(
                self.most_repetitions,
                chunk,
                self.repetitions[start : start + len(chunk)],
            )

    def sorted_suffixes(self, depth: int) -> Iterator[SuffixRun]:
        l_suffixes = self._sweep(self._sorted_stars(depth), depth, rising=True)
        return self._sweep(l_suffixes, depth, rising=False)

    def _sorted_stars(self, depth: int) -> Iterator[SuffixRun]:
        """Yield the LMS suffixes in descending order. Matching names give most of each LCP, and text comparison the rest."""
        bounds = self._stretch_bounds()
        names, n_distinct, lms_order = self._name_stretches(bounds, depth)
        if n_distinct < len(names):
            # Each name represents at least two symbols, so half the depth is enough.
            sorted_runs = _RecursionLevel(
                names, n_distinct, self.memory_items
            ).sorted_suffixes((depth + 1) // 2)
        else:
            chunk_starts = range(0, len(names), self.memory_items)
            sorted_runs = (
                (lms_order[::-1][start : start + self.memory_items], 0)
                for start in chunk_starts
            )
        last_position = len(self.text)
        for lms_indices, name_lcp in sorted_runs:
            positions = bounds[lms_indices]
            prev_positions = np.append(last_position, positions[:-1])
            last_position = positions[-1]
            known_lcp = bounds[lms_indices + name_lcp] - positions
            yield SuffixRun(
                positions,
                self.common_prefix(positions, prev_positions, known_lcp, depth),
            )

    def _stretch_bounds(self) -> np.ndarray:
        """Return the LMS positions (where a local minimum of the symbol values starts), followed by the text length."""
        bounds = DiskArrayWriter(np.int64)
        changes = np.zeros(0, np.int64)
        for start in range(0, len(self.text), self.memory_items):
            chunk = self.text[start : start + self.memory_items + 1]
            changes = np.append(
                changes[-1:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])
            )
            is_decrease = self.text[changes] < self.text[changes - 1]
            bounds.append(changes[:-1][is_decrease[:-1] & ~is_decrease[1:]])
        bounds.append(np.array([len(self.text)]))
        return bounds.finish()

    def _name_stretches(
        self, bounds: np.ndarray, depth: int
    ) -> tuple[np.ndarray, int, np.ndarray]:
        """Return the LMS substrings' dense ranks, their distinct count, and their indices in ascending substring order.

        An LMS substring runs from one LMS position to the next, inclusive. The substrings are radix sorted from right to
        left through a queue. Each round's sort key packs as many symbols as fit, followed by the previous round's rank.
        """
        symbol_bits = (self.alphabet + 1).bit_length()
        rank_bits = len(bounds).bit_length()
        symbols_per_key = (63 - rank_bits) // symbol_bits
        names = zeros_on_disk(len(bounds) - 1, np.int32)
        n_distinct = 0
        lms_order = DiskArrayWriter(np.int64)
        # An LMS substring ends on an S-type suffix, so it sorts after those that continue with an L-type suffix there.
        names[:] = len(names)
        chunk_starts = range(0, len(names), self.memory_items)
        max_length = max(
            (
                np.diff(bounds[start : start + self.memory_items + 1]).max() + 1
                for start in chunk_starts
            ),
            default=0,
        )
        for offset in reversed(range(0, min(max_length, depth), symbols_per_key)):
            queue = PriorityQueue.backed_by_disk(self.memory_items, buffers=1)
            n_distinct = 0
            last_key = -1
            for start in chunk_starts:
                lms_indices = start + np.flatnonzero(
                    np.diff(bounds[start : start + self.memory_items + 1]) >= offset
                )
                starts, ends, keys = (
                    bounds[lms_indices] + offset,
                    bounds[lms_indices + 1],
                    0,
                )
                for positions in (starts + step for step in range(symbols_per_key)):
                    symbols = (self.text.take(positions, mode="clip") + np.int32(1)) * (
                        positions < len(self.text)
                    )
                    keys = (keys << symbol_bits) + np.where(
                        positions > ends, np.int64(self.alphabet + 1), symbols
                    )
                queue.push(
                    np.column_stack(
                        [(keys << rank_bits) + names[lms_indices], lms_indices]
                    )
                )
            while queue:
                keys, lms_indices = queue.pop(self.memory_items).T
                names[lms_indices] = ranks = (
                    n_distinct - 1 + np.cumsum(np.diff(keys, prepend=last_key) != 0)
                )
                n_distinct = int(ranks[-1]) + 1
                last_key = keys[-1]
                if not offset:
                    lms_order.append(lms_indices)
        return names, n_distinct, lms_order.finish()

    def _sweep(
        self, seeds: Iterable[SuffixRun], depth: int, rising: bool
    ) -> Iterator[SuffixRun]:
        """Run an induction pass from ``seeds``, which must be sorted in the opposite direction to the pass.

        An ascending pass yields only the induced suffixes. A descending pass also yields the seeds.
        """
        induction_pass = _InductionPass(self, depth, rising)
        for run in seeds:
            induction_pass.seed(run)
        buffer, buffer_size = [], 0
        while (run := induction_pass.advance()) is not None:
            buffer.append(run)
            buffer_size += len(run.positions) + 1
            if 16 * buffer_size >= self.memory_items:
                yield SuffixRun(*map(np.concatenate, zip(*buffer)))
                buffer, buffer_size = [], 0
        if buffer:
            yield SuffixRun(*map(np.concatenate, zip(*buffer)))

    def common_prefix(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray | int,
        limit: int,
    ) -> np.ndarray:
        """Compute the LCP length of each suffix pair, capped at ``limit``, starting the comparison at ``known_lcp``."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp = np.minimum(known_lcp, limit)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < limit[active]]
        return lcp


class _InductionPass:
    """One induced sorting pass over the suffixes, in ascending or descending order.

    Each symbol has one bucket of induced suffixes per leading run length (1, 2, ...), followed by a bucket for its
    seeds. This allows a whole run of equal symbols to be induced at once. An item's key is its bucket, followed by the
    rank of the inducing suffix or, for a seed, its rank among the seeds.
    """

    def __init__(self, level: _RecursionLevel, depth: int, rising: bool):
        self._level = level
        self._text = level.text
        self._depth = depth
        self._rising = rising
        # With a large alphabet, only a few items can be popped at a time, and a small first buffer is cheaper to keep sorted.
        self._queue = PriorityQueue.backed_by_disk(
            level.memory_items, buffers=3 if level.alphabet <= 256 else 4
        )
        self._seed_bucket = zeros_on_disk(level.alphabet, np.int64)
        direction = 1 if rising else -1
        np.add(level.most_repetitions, 1, out=self._seed_bucket)
        np.cumsum(self._seed_bucket[::direction], out=self._seed_bucket[::direction])
        self._rank_bits = len(level.text).bit_length()
        self._unused_places = len(level.text)
        self._popped = 0
        self._reach = 64
        self._last = np.zeros((1, 2), np.int64)
        # Track the last rank to induce into each bucket and, for each length, the last rank with an LCP of at most that length.
        self._last_inducer = zeros_on_disk(self._seed_bucket.max() + 1, np.int64)
        self._last_at_most = np.zeros(depth + 1, np.int64)
        if rising:
            # The empty suffix (rank 0) induces the suffixes in the trailing run of equal symbols.
            last_position = np.array([len(level.text) - 1])
            steps = np.arange(level.repetitions[-1])
            self._push(
                self._first_bucket(self._text[last_position]) + steps,
                0,
                last_position - steps,
                0,
            )

    def seed(self, run: SuffixRun) -> None:
        """Enqueue seeds ahead of all previously added seeds. The order is reversed, so each stores its LCP with the next seed."""
        ranks = self._unused_places - np.arange(len(run.positions))
        self._unused_places -= len(ranks)
        self._push(
            self._seed_bucket.take(self._text.take(run.positions)),
            ranks,
            run.positions,
            run.common,
        )

    def advance(self) -> SuffixRun | None:
        """Pop a batch of items that all precede any suffix they induce, then push the induced suffixes."""
        items = self._queue.front(self._reach)
        if not len(items):
            return None
        buckets = items[:, 0] >> self._rank_bits
        positions = items[:, 1] >> _LCP_BITS
        target_buckets = self._first_bucket(self._text.take(positions - 1, mode="clip"))
        is_inducer = target_buckets > buckets
        batch_size = np.count_nonzero(
            np.minimum.accumulate(np.where(is_inducer, target_buckets, _INFINITY))
            >= buckets
        )
        self._reach = max(2 * batch_size, self._reach * 3 // 4, 64)

        items = self._queue.pop(batch_size)
        buckets = buckets[:batch_size]
        positions = positions[:batch_size]
        is_seed = buckets == self._seed_bucket.take(self._text.take(positions))
        lcp = self._common_with_previous(items, is_seed)
        inducers = is_inducer[:batch_size].nonzero()[0]
        self._induce(
            inducers, positions.take(inducers) - 1, target_buckets, positions, lcp
        )
        self._popped += batch_size
        if not self._rising:
            return SuffixRun(positions, lcp)
        induced = (~is_seed).nonzero()[0]
        return SuffixRun(positions.take(induced), lcp.take(induced))

    def _induce(
        self,
        inducers: np.ndarray,
        run_ends: np.ndarray,
        target_buckets: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
    ) -> None:
        """Push the suffixes in the run of equal symbols preceding each inducer. ``inducers`` indexes the popped batch."""
        keys = (target_buckets.take(inducers) << self._rank_bits) + inducers
        n_extra = self._level.repetitions.take(run_ends) - 1
        if len(repeated := n_extra.nonzero()[0]):
            n_extra = n_extra[repeated]
            keys = np.concatenate(
                [
                    keys,
                    keys[repeated].repeat(n_extra)
                    + (concat_ranges(1, n_extra) << self._rank_bits),
                ]
            )
        keys.sort()
        buckets = keys >> self._rank_bits
        inducers = keys & (2**self._rank_bits - 1)
        run_lengths = buckets - target_buckets.take(inducers) + 1
        induced_lcp = np.minimum(
            run_lengths + self._least_between(lcp, inducers, buckets), self._depth
        )
        self._push(
            buckets,
            self._popped + 1 + inducers,
            positions.take(inducers) - run_lengths,
            induced_lcp,
        )

    def _common_with_previous(
        self, items: np.ndarray, is_seed: np.ndarray
    ) -> np.ndarray:
        """Return each item's LCP length with the previous item.

        Within a bucket, the items already store it. Suffixes are compared only where a symbol's seeds follow its runs.
        """
        with_previous, self._last = np.concatenate([self._last, items]), items[-1:]
        buckets = with_previous[:, 0] >> self._rank_bits
        positions = with_previous[:, 1] >> _LCP_BITS
        stored_lcp = with_previous[:, 1] & _LCP_MASK
        lcp = np.where(is_seed, stored_lcp[:-1], stored_lcp[1:])
        boundaries = (buckets[1:] != buckets[:-1]).nonzero()[0]
        # Leading run length of the next bucket's symbol in the suffix before each boundary. A seed's run may be shorter.
        run_lengths = (
            buckets[boundaries]
            - self._first_bucket(self._text[positions[boundaries + 1]])
            + 1
        )
        lcp[boundaries] = np.maximum(run_lengths, 0)
        if len(boundaries := boundaries[(run_lengths > 1) & is_seed[boundaries]]):
            lcp[boundaries] = self._level.common_prefix(
                positions[boundaries], positions[boundaries + 1], 1, self._depth
            )
        return np.minimum(lcp, self._depth, out=lcp)

    def _least_between(
        self, lcp: np.ndarray, inducers: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return each inducer's LCP with the previous inducer for the same bucket, using a range minimum query."""
        bucket_starts = run_start_mask(buckets).nonzero()[0]
        min_lcp = np.minimum.reduceat(
            np.concatenate([lcp, [0]]), np.concatenate([[0], inducers + 1])
        )[:-1]
        min_before_batch = self._last_at_most.searchsorted(
            self._last_inducer[buckets[bucket_starts]], "right"
        )
        min_lcp[bucket_starts] = np.minimum(
            min_before_batch, np.minimum.accumulate(lcp)[inducers[bucket_starts]]
        )

        ranks = np.arange(self._popped + 1, self._popped + 1 + len(lcp))
        np.maximum.at(self._last_inducer, buckets, ranks[inducers])
        np.maximum.at(self._last_at_most, lcp, ranks)
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return min_lcp

    def _first_bucket(self, symbols: np.ndarray) -> np.ndarray:
        return self._seed_bucket.take(symbols) - self._level.most_repetitions.take(
            symbols
        )

    def _push(
        self,
        buckets: np.ndarray,
        ranks: ArrayLike,
        positions: np.ndarray,
        lcp: ArrayLike,
    ) -> None:
        items = np.empty((len(buckets), 2), np.int64)
        items[:, 0], items[:, 1] = (buckets << self._rank_bits) + ranks, (
            positions << _LCP_BITS
        ) + lcp
        self._queue.push(items)
