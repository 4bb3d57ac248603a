"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

WORD_BITS = 64


class RankQueue:
    """A bucket queue for ranks 0 to `n_ranks` - 1 that pops the lowest rank first.

    Each bit in the lowest bitmap level marks a non-empty bucket, and each bit in a higher level
    marks a non-zero word in the level below. Finding the next bucket takes one find-first-set per
    level (three for 262,144 ranks), regardless of queue size. Individual entries cannot be looked
    up or removed, so the caller must skip stale entries.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = max(1, -(-n_ranks // WORD_BITS))
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, entry: object) -> None:
        """Add an entry to the bucket for `rank`."""
        if rank in self._buckets:
            self._buckets[rank].append(entry)
            return
        self._buckets[rank] = [entry]
        for words in self._levels:
            rank, bit = divmod(rank, WORD_BITS)
            words[rank] |= 1 << bit

    def pop(self) -> tuple[int, list]:
        """Remove and return the lowest rank and its bucket. The queue must not be empty."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, WORD_BITS)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, self._buckets.pop(rank)
