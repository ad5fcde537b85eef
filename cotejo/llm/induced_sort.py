"""Suffix array and longest common prefix (LCP) construction for one shard, using external-memory induced sorting.

This follows Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if it
is smaller than the next suffix in the text and *L-type* otherwise. An S-type suffix that follows an L-type one
is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an ascending pass over a priority queue induces the
order of the L-type suffixes, and a descending pass that of the S-type ones. The LMS suffixes are sorted by naming
the LMS substrings and recursively sorting the suffixes of the reduced text, which is at most half as long.

Each queued tuple carries the LCP of its suffix and its neighbour, so LCP lengths are induced along with the
order. Queues and texts are paged, and only one batch of tuples is processed at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from cotejo.llm.arrays import changes, runs
from cotejo.llm.spill import PagedArray, PageStore, PriorityQueue

# The text is stored as *kinds*: 2 * symbol, plus 1 if the suffix is S-type. Symbol 0 is the string terminator.
END_SYMBOL = 1
LOW_BITS_MASK = 2**32 - 1
MAX_SYMBOLS = 2**32 - 8
UNBOUNDED = 2**16 - 2
# Suffixes induced within a batch's own key range may grow it to this multiple of the batch size.
MAX_GROWTH = 4

# key: the kind, then the rank of the inducing suffix. common: the LCP of that inducer and the previous inducer
# for this kind, as far as known within their batch. onward: the minimum LCP from there to the end of that batch.
TUPLE_DTYPE = np.dtype(
    [("key", "u8"), ("position", "u4"), ("common", "u2"), ("onward", "u2")]
)
NAME = np.dtype([("key", "u8"), ("name", "u8")])

# Batches of suffix positions, with the LCP length of each suffix and the previous one in the stream.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    strings: Iterable[np.ndarray], max_lcp: int, pages: PageStore
) -> Suffixes:
    """Yield all suffixes of the strings in descending order, with LCP lengths capped at `max_lcp`.

    `strings` yields arrays of complete strings, each made of symbols >= 1 and terminated by a 0. Positions are
    offsets into their concatenation. A suffix ends where its string does, and ties are in arbitrary order.
    """
    if not 0 < max_lcp < UNBOUNDED:
        raise ValueError(
            f"Common prefixes can be counted up to between 1 and {UNBOUNDED - 1} symbols"
        )
    text = PagedArray(pages, np.uint32)
    lms_positions = PagedArray(pages, np.uint32)
    text.append(np.array([END_SYMBOL]))
    has_inner_lms = False
    for symbols in strings:
        kinds = _classify_suffixes(symbols)
        lms_offsets = np.flatnonzero((kinds[1:] & 1) > (kinds[:-1] & 1)) + 1
        has_inner_lms |= bool((kinds[lms_offsets] != END_SYMBOL).any())
        lms_positions.append(lms_offsets + len(text))
        text.append(kinds)
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"A shard can hold at most {MAX_SYMBOLS} symbols")

    sorted_lms = []
    if has_inner_lms:
        reduced = sort_suffixes(
            _rebatch_whole_strings(_names(text, lms_positions, pages)),
            (max_lcp + 1) // 2,
            pages,
        )
        sorted_lms = _expand_reduced_suffixes(reduced, text, lms_positions, max_lcp)
    terminators = _with_zero_lcp(
        lms_batch[text.take(lms_batch) == END_SYMBOL]
        for lms_batch in lms_positions.batches()
    )
    for positions, lcp in _induce(text, chain(sorted_lms, terminators), max_lcp, pages):
        yield positions - 1, lcp
    text.release()
    lms_positions.release()


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    starts, lengths = runs(symbols)
    run_symbols = symbols[starts].astype(np.uint32)
    return np.repeat(
        2 * run_symbols + (run_symbols < np.append(run_symbols[1:], np.uint32(1))),
        lengths,
    )


def _with_zero_lcp(batches: Iterable[np.ndarray]) -> Suffixes:
    return ((positions, np.zeros(len(positions), np.uint16)) for positions in batches)


def _induce(
    text: PagedArray, lms_suffixes: Suffixes, max_lcp: int, pages: PageStore
) -> Suffixes:
    """Induce the order of all suffixes from the LMS suffixes. Input and output are both in descending order."""

    def induce_l_type() -> Suffixes:
        for positions, lcp in _InductionPass(text, max_lcp, pages, downwards=False).run(
            lms_suffixes
        ):
            l_type_idx = np.flatnonzero(text.take(positions) & 1 == 0)
            yield positions[l_type_idx], lcp[l_type_idx]

    return _InductionPass(text, max_lcp, pages, downwards=True).run(induce_l_type())


def _names(
    text: PagedArray, lms_positions: PagedArray, pages: PageStore
) -> Iterator[np.ndarray]:
    """Yield the lexicographic name (rank) of each LMS substring in text order, with 0 for string terminators."""
    by_position = PriorityQueue(pages)
    for lms_batch in lms_positions.batches():
        by_position.push_sorted(
            _build_records(NAME, lms_batch[text.take(lms_batch) == END_SYMBOL], 0)
        )
    prev_name = len(lms_positions) + 1
    prev_position = 0
    for positions, _ in _induce(
        text, _with_zero_lcp(lms_positions.batches()), 0, pages
    ):
        lms_batch = positions[
            (text.take(positions) & 1) > (text.take(positions - 1) & 1)
        ]
        if len(lms_batch):
            names = prev_name - np.cumsum(
                _lms_substrings_differ(
                    text, lms_batch, np.append(prev_position, lms_batch[:-1])
                )
            )
            by_position.push(_build_records(NAME, lms_batch, names))
            prev_name = names[-1]
            prev_position = lms_batch[-1]
    return (records["name"] for records in by_position.drain())


def _lms_substrings_differ(
    text: PagedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    differ = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    offset = 0
    was_l_type = np.zeros(len(left), bool)
    while len(pending):
        kinds = text.take(left[pending] + offset)
        differ[pending] = mismatch = kinds != text.take(right[pending] + offset)
        is_l_type = kinds & 1 == 0
        unresolved = np.flatnonzero(~mismatch & (is_l_type | ~was_l_type))
        pending = pending[unresolved]
        offset = offset + 1
        was_l_type = is_l_type[unresolved]
    return differ


def _rebatch_whole_strings(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.empty(0, np.uint64)
    for symbols in batches:
        buffer = np.concatenate([buffer, symbols])
        if len(ends := np.flatnonzero(buffer == 0)):
            yield buffer[: ends[-1] + 1]
            buffer = buffer[ends[-1] + 1 :]


def _expand_reduced_suffixes(
    reduced: Suffixes, text: PagedArray, lms_positions: PagedArray, max_lcp: int
) -> Suffixes:
    """Map sorted suffixes of the reduced text back to sorted LMS suffixes.

    Equal names mean equal LMS substrings. The next substring may match partially, so the LCP is extended into it.
    """
    prev_position = 0
    for indices, reduced_lcp in reduced:
        positions = lms_positions.take(indices).astype(np.int64)
        min_lcp = lms_positions.take(indices + reduced_lcp) - positions
        yield positions, _extend_lcp(
            text, positions, np.append(prev_position, positions[:-1]), min_lcp, max_lcp
        )
        prev_position = positions[-1]


def _extend_lcp(
    text: PagedArray,
    left: np.ndarray,
    right: np.ndarray,
    min_lcp: np.ndarray,
    max_lcp: int,
) -> np.ndarray:
    """Return the LCP lengths, capped at `max_lcp`, of suffix pairs known to share at least `min_lcp` symbols."""
    lcp = np.minimum(min_lcp, max_lcp).astype(np.uint16)
    pending = np.flatnonzero(lcp < max_lcp)
    while len(pending):
        offset = lcp[pending]
        symbols = text.take(left[pending] + offset) >> 1
        is_match = (symbols == text.take(right[pending] + offset) >> 1) & (symbols > 0)
        lcp[pending] = offset + is_match
        pending = pending[is_match & (offset + 1 < max_lcp)]
    return lcp


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


class _RangeMinQueries:
    """Range minimum queries over [start, end), answered with a sparse table. An empty range returns UNBOUNDED."""

    def __init__(self, start: np.ndarray, end: np.ndarray, size: int):
        is_empty = end <= start
        level = np.frexp(np.maximum(end - start, 1))[1].astype(np.int64) - 1
        self._table = np.empty((level.max(initial=0) + 1, size + 1), np.uint16)
        self._left = np.where(is_empty, size, level * (size + 1) + start)
        self._right = np.where(is_empty, size, level * (size + 1) + end - (1 << level))

    def minima(self, values: np.ndarray) -> np.ndarray:
        table = self._table
        table[0, :-1], table[0, -1] = values, UNBOUNDED
        for level in range(1, len(table)):
            half = 1 << (level - 1)
            np.minimum(
                table[level - 1, :-half],
                table[level - 1, half:],
                out=table[level, :-half],
            )
        return np.minimum(table.take(self._left), table.take(self._right))


@dataclass(frozen=True)
class _Batch:
    """Consecutive suffixes of one pass, in order: the `popped` tuples and the suffixes induced within their range.

    `origin` is a suffix's index in `popped`, or >= len(popped) if its `inducer` is also in this batch.
    `preceding` is the kind of the suffix that starts one symbol earlier.
    """

    popped: np.ndarray
    origin: np.ndarray
    inducer: np.ndarray
    positions: np.ndarray
    kinds: np.ndarray
    preceding: np.ndarray


class _InductionPass:
    """One induced-sorting pass. A descending pass inverts the kinds bitwise, so both directions induce even kinds."""

    def __init__(
        self, text: PagedArray, max_lcp: int, pages: PageStore, downwards: bool
    ):
        self._text = text
        self._cap = max_lcp
        self._largest_batch = MAX_GROWTH * pages.batch_size
        self._inversion = np.uint32(LOW_BITS_MASK if downwards else 0)
        self._queue = PriorityQueue(pages)
        self._first_ranks = [0]
        self._batch_minima: list[int] = []
        self._last_position = 0

    def run(self, seeds: Suffixes) -> Suffixes:
        """Yield the `seeds` and every suffix they induce, in pass order. `seeds` must be in the reverse order."""
        rank = MAX_SYMBOLS
        for positions, lcp in seeds:
            rank -= len(positions)
            keys = _keys(
                self._kinds_at(positions[::-1]), rank + np.arange(len(positions))
            )
            push = self._queue.push_sorted if self._cap else self._queue.push
            push(_build_records(TUPLE_DTYPE, keys, positions[::-1], lcp[::-1], 0))
        while self._queue:
            popped = self._queue.pop()
            while (batch := self._gather(popped)) is None:
                popped, deferred = np.array_split(popped, 2)
                self._queue.push_sorted(deferred)
            lcp = (
                self._common_prefixes(batch)
                if self._cap
                else np.zeros(len(batch.kinds), np.uint16)
            )
            self._enqueue_induced(batch, lcp)
            self._first_ranks.append(self._first_ranks[-1] + len(lcp))
            self._batch_minima.append(lcp.min())
            self._last_position = batch.positions[-1]
            yield batch.positions, lcp

    def _kinds_at(self, positions: np.ndarray) -> np.ndarray:
        return self._text.take(positions) ^ self._inversion

    def _induces(self, preceding: np.ndarray, within_batch: bool) -> np.ndarray:
        """Return the indices of inducers whose induced suffix does (`within_batch`) or does not precede the queue."""
        precedes_queue = preceding < self._queue.lowest_key() >> 32
        is_induced = (preceding & 1 == 0) & (preceding != END_SYMBOL ^ self._inversion)
        return np.flatnonzero(is_induced & (precedes_queue == within_batch))

    def _gather(self, popped: np.ndarray) -> _Batch | None:
        """Build the batch induced from `popped`, or return None if it is too large and `popped` can be split."""
        positions = [popped["position"].astype(np.int64)]
        kinds = [(popped["key"] >> 32).astype(np.uint32)]
        inducers = [np.arange(len(popped))]
        preceding = []
        size = 0
        while len(positions[-1]):
            preceding.append(self._kinds_at(positions[-1] - 1))
            inducer_idx = self._induces(preceding[-1], within_batch=True)
            inducers.append(size + inducer_idx)
            size += len(positions[-1])
            positions.append(positions[-1][inducer_idx] - 1)
            kinds.append(preceding[-1][inducer_idx])
            if size > self._largest_batch and len(popped) > 1:
                return None
        inducers, positions, kinds, preceding = map(
            np.concatenate, (inducers, positions, kinds, preceding)
        )
        order, ranks = _order_by_inducers(kinds, inducers, len(popped))
        return _Batch(
            popped,
            order,
            ranks[inducers[order]],
            positions[order],
            kinds[order],
            preceding[order],
        )

    def _common_prefixes(self, batch: _Batch) -> np.ndarray:
        """Compute the LCP lengths of a batch.

        For adjacent suffixes of the same kind, the LCP is that of their inducers plus one. Seeds carry their own LCP.
        """
        lcp = np.zeros(len(batch.kinds), np.uint16)
        same_kind = ~changes(batch.kinds)
        boundaries = np.append(
            0, np.flatnonzero(~same_kind & ~changes(batch.kinds >> 1))
        )
        neighbours = np.append(self._last_position, batch.positions[boundaries[1:] - 1])
        lcp[boundaries] = _extend_lcp(
            self._text,
            batch.positions[boundaries],
            neighbours,
            lcp[boundaries],
            self._cap,
        )
        seed_idx = np.flatnonzero(same_kind & (batch.kinds & 1 == 1))
        lcp[seed_idx] = batch.popped["common"][batch.origin[seed_idx - 1]]

        induced_idx = np.flatnonzero(same_kind & (batch.kinds & 1 == 0))
        prev_slots, _, tail_min_lcp, _ = self._inducers_of(batch, induced_idx - 1)
        slots, inducer_lcp, _, in_batch = self._inducers_of(batch, induced_idx)
        inducer_lcp = np.minimum(
            np.minimum(
                inducer_lcp, np.where(prev_slots == slots, UNBOUNDED, tail_min_lcp)
            ),
            self._cap - 1,
        )
        batch_minima = np.array(self._batch_minima, np.uint16)
        rmq = _RangeMinQueries(
            prev_slots + 1, slots + in_batch, len(batch_minima) + len(lcp)
        )
        # LCPs within a batch are interdependent, so iterate to a fixed point. They start as upper bounds and only decrease.
        lcp_bounds = inducer_lcp + 1
        while not np.array_equal(lcp[induced_idx], lcp_bounds):
            lcp[induced_idx] = lcp_bounds
            lcp_bounds = (
                np.minimum(inducer_lcp, rmq.minima(np.concatenate([batch_minima, lcp])))
                + 1
            )
        return lcp

    def _inducers_of(
        self, batch: _Batch, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each inducer's slot, its `common` and `onward` LCPs, and whether it is in this batch.

        Each earlier batch occupies a single slot.
        """
        origin = batch.origin[indices]
        in_batch = origin >= len(batch.popped)
        tuples = batch.popped.take(origin, mode="clip")
        earlier_batch = (
            np.searchsorted(
                self._first_ranks,
                (tuples["key"] & LOW_BITS_MASK).astype(np.int64),
                "right",
            )
            - 1
        )
        slots = np.where(
            in_batch, len(self._batch_minima) + batch.inducer[indices], earlier_batch
        )
        return (
            slots,
            *(
                np.where(in_batch, UNBOUNDED, tuples[name])
                for name in ("common", "onward")
            ),
            in_batch,
        )

    def _enqueue_induced(self, batch: _Batch, lcp: np.ndarray) -> None:
        inducer_idx = self._induces(batch.preceding, within_batch=False)
        keys = np.sort(_keys(batch.preceding[inducer_idx], inducer_idx))
        inducer_idx = (keys & LOW_BITS_MASK).astype(np.int64)
        inducer_lcp = tail_min_lcp = 0
        if self._cap:
            range_starts = np.where(changes(keys >> 32), 0, np.roll(inducer_idx, 1) + 1)
            inducer_lcp = _RangeMinQueries(
                range_starts, inducer_idx + 1, len(lcp)
            ).minima(lcp)
            tail_min_lcp = np.minimum.accumulate(
                np.append(lcp, np.uint16(UNBOUNDED))[::-1]
            )[::-1][inducer_idx + 1]
        keys += self._first_ranks[-1]
        self._queue.push_sorted(
            _build_records(
                TUPLE_DTYPE,
                keys,
                batch.positions[inducer_idx] - 1,
                inducer_lcp,
                tail_min_lcp,
            )
        )


def _keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << 32 | low.astype(np.uint64)


def _order_by_inducers(
    kinds: np.ndarray, inducers: np.ndarray, num_popped: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the order and ranks of a batch sorted by kind, then by inducer rank.

    The first `num_popped` entries are already sorted. Ties are resolved by pointer doubling along the inducer chain.
    """
    order = np.arange(len(kinds))
    ranks = np.arange(len(kinds))
    if num_popped == len(kinds):
        return order, ranks
    keys = np.sort(_keys(kinds, order))
    tied = order
    order = (keys & LOW_BITS_MASK).astype(np.int64)
    starts, lengths = runs(keys >> 32, np.minimum(order, num_popped))
    while True:
        ranks[order[tied]] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        if not len(tied):
            return order, ranks
        tied_suffixes = order[tied]
        keys = ranks[tied_suffixes] << 32 | ranks[inducers[tied_suffixes]]
        tie_order = np.argsort(keys)
        order[tied] = tied_suffixes[tie_order]
        starts, lengths = runs(keys[tie_order])
        inducers = inducers[inducers]
