"""Non-recursive suffix array construction by grouping.

Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).
Suffixes are first partitioned into ordered groups by their longest Lyndon prefix, which extends to
the next smaller suffix. Each group is then sorted by the suffix that follows that prefix.

Both phases process the groups strictly in order and visit each suffix once. To vectorise this,
consecutive groups that do not depend on each other are processed as one batch, called a wave.
"""

from __future__ import annotations

import numpy as np

from labtally.llm.arrays import lengths_to_offsets, run_offsets

_MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    groups = _SuffixGroups(text)
    high, lookahead = len(text), _MIN_LOOKAHEAD
    while high:
        low = groups.wave_below(high, lookahead)
        groups.append_to_parents(low, high)
        high, lookahead = low, max(2 * (high - low), lookahead // 2, _MIN_LOOKAHEAD)
    return groups.emit()


class _SuffixGroups:
    """Ordered groups of suffixes with a common prefix. A group is identified by its first slot.

    Indexed by slot: ``order`` holds the suffix, and ``limit`` the end of the group starting there.
    Indexed by suffix: ``slot`` and ``group`` hold its location, ``previous`` the nearest unvisited
    suffix before it, and ``after`` the end of its prefix. When a suffix is visited, following
    ``previous`` past any members of its own group leads to its parent, the previous smaller suffix.

    The last entry of each suffix-indexed array is a sentinel for both ends of the text, and sorts
    before every suffix.
    """

    def __init__(self, text: np.ndarray) -> None:
        size = len(text)
        counts = np.bincount(text, minlength=256)
        bucket_offsets = lengths_to_offsets(counts)
        self.order = np.argsort(text, kind="stable")
        self.limit = np.zeros(size, np.int64)
        self.limit[bucket_offsets[:-1][counts > 0]] = bucket_offsets[1:][counts > 0]
        self.slot = np.full(size + 1, -1)
        self.slot[self.order] = np.arange(size)
        self.group = np.append(bucket_offsets[text], -1)
        self.previous = np.arange(-1, size)
        self.after = np.arange(1, size + 2)
        self.tier = np.zeros(size, np.int64)

    def wave_below(self, high: int, lookahead: int) -> int:
        """Return the first slot of the next wave, in which no two groups hold adjacent suffixes."""
        last_group = self.group[self.order[high - 1]]
        if high - last_group >= lookahead:
            return int(last_group)
        low = (
            self.limit[self.group[self.order[high - lookahead - 1]]]
            if high > lookahead
            else 0
        )
        members = self.order[low:high]
        groups = self.group[members]
        previous_groups = self.group[self.previous[members]]
        blocked_group = np.minimum(groups, previous_groups)[
            groups != previous_groups
        ].max()
        return int(self.limit[blocked_group] if blocked_group >= low else low)

    def append_to_parents(self, low: int, high: int) -> None:
        """Process a wave, appending its finalised prefixes to those of their parents.

        When a prefix repeats consecutively, ``after`` skips all the repeats, and ``tier`` is the
        group plus the number of repeats that follow, since a suffix with more repeats sorts later.
        """
        members = np.sort(self.order[low:high])
        previous = self.previous[members]
        offsets = np.append((self.group[previous] < low).nonzero()[0], len(members))
        heads, tails = offsets[:-1], offsets[1:] - 1
        parents = previous[heads]
        ends = self.after[members[tails]]
        tiers = self.group[members]
        if len(heads) < len(members):
            run_lengths = tails - heads + 1
            tiers += tails.repeat(run_lengths) - np.arange(len(members))
            self.after[members] = ends.repeat(run_lengths)
        self.tier[members] = tiers
        self.previous[ends], self.after[parents] = parents, ends
        first = int(parents[0] < 0)
        if first < len(parents):
            self._split_off(parents[first:], tiers[heads[first:]])

    def _split_off(self, parents: np.ndarray, child_tiers: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, keyed by prefix extension."""
        keys = self.group[parents] << 32 | child_tiers
        sort_order = keys.argsort()
        parents = parents[sort_order]
        keys = keys[sort_order]
        offsets = run_offsets(keys >> 32)
        old_groups = keys[offsets[:-1]] >> 32
        counts = offsets[1:] - offsets[:-1]
        new_limits = self.limit[old_groups] - counts
        targets = (new_limits - offsets[:-1]).repeat(counts) + np.arange(len(parents))

        sources = self.slot[parents]
        self.order[sources] = -1
        displaced = self.order[targets]
        displaced = displaced[displaced >= 0]
        holes = sources[sources < new_limits.repeat(counts)]
        self.order[holes], self.slot[displaced] = displaced, holes
        self.order[targets], self.slot[parents] = parents, targets

        offsets = run_offsets(keys)
        new_groups = targets[offsets[:-1]]
        sizes = offsets[1:] - offsets[:-1]
        self.limit[old_groups] = new_limits
        self.limit[new_groups] = new_groups + sizes
        self.group[parents] = new_groups.repeat(sizes)

    def emit(self) -> np.ndarray:
        """Sort each group, lowest first, by the suffixes that follow its members' prefixes.

        Those suffixes are in lower groups. A wave ends before the first group that depends on it.
        """
        is_tied = np.append(self.limit[self.group[:-1]] - self.group[:-1] > 1, False)
        slots = is_tied[self.order].nonzero()[0]
        members = self.order[slots]
        groups = self.group[members]
        successors = self.after[members]
        depends_on = np.maximum.accumulate(
            np.where(is_tied[successors], self.group[successors], -1)
        )
        tiers = self.tier[members] << 32
        n_sorted = 0
        while n_sorted < len(slots):
            first_blocked = depends_on.searchsorted(groups[n_sorted])
            end = (
                groups.searchsorted(groups[first_blocked])
                if first_blocked < len(slots)
                else None
            )
            wave = slice(n_sorted, end)
            sorted_members = members[wave][
                (tiers[wave] + self.slot[successors[wave]]).argsort()
            ]
            self.order[slots[wave]], self.slot[sorted_members] = (
                sorted_members,
                slots[wave],
            )
            n_sorted += len(sorted_members)
        return self.order
