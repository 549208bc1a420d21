"""Chain exact matches between two word sequences, and align the chains into fuzzy passages."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, compress, count, groupby, repeat
from typing import NamedTuple

import numpy as np

# Chain score penalty per word in the gap between two anchors, counted in both texts.
GAP_COST = 0.1
# X-drop threshold: stop aligning once the score trails its best by the cost of this many edits.
_X_DROP_EDITS = 5
# Number of words inspected to prune an extension before running the full search.
_LOOKAHEAD_WORDS = 16
# Number of word pairs compared per batch when detecting isolated runs.
_WORD_PAIR_BATCH_SIZE = 1 << 20
# Number of windows hashed per batch, chosen so that the arrays stay in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14
# Matching seed pairs are enumerated directly up to this base limit plus a per-seed allowance.
_FEW_PAIRS, _FEW_PAIRS_PER_SEED = 4096, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchor(NamedTuple):
    """An exact match of ``length`` words at offsets ``target`` and ``source`` in the two texts."""

    target: int
    source: int
    length: int

    @property
    def target_end(self) -> int:
        return self.target + self.length

    @property
    def source_end(self) -> int:
        return self.source + self.length


class Alignment(NamedTuple):
    """Target words ``start`` to ``end``, which match a source passage with ``edits`` edits."""

    start: int
    end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree supporting point increases and exclusive prefix maximum queries."""

    def __init__(self, size: int, least: tuple):
        self._nodes = [least] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        nodes, node = self._nodes, index + 1
        # Each parent covers its child's range, so its value is no smaller and we can stop early.
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def before(self, index: int) -> tuple:
        nodes, best = self._nodes, self._nodes[0]
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``width`` consecutive words."""
    if len(words) < width:
        return np.empty(0, np.int64)
    hashes = np.empty(len(words) - width + 1, np.uint64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = hashes[start : start + _HASH_BATCH_SIZE]
        batch_words = words[start : start + len(batch) + width - 1].astype(np.uint64)
        np.multiply(batch_words[: len(batch)], _HASH_MULTIPLIER, out=batch)
        for offset in range(1, width):
            batch += batch_words[offset : offset + len(batch)]
            batch *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def hash_short_windows(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the short window at each start offset, consistently with ``rolling_hashes``."""
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(0, len(starts), _HASH_BATCH_SIZE):
        batch, positions = (
            values[i : i + _HASH_BATCH_SIZE] for values in (hashes, starts)
        )
        for offset in range(width):
            batch += words[offset:].take(positions)
            batch *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def hash_rows(windows: np.ndarray) -> np.ndarray:
    """Hash each row of words, consistently with ``rolling_hashes``."""
    return (windows.astype(np.uint64) @ _descending_powers(windows.shape[1])).view(
        np.int64
    )


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Hash each bigint. The mapping is bijective, so there are no collisions."""
    return (keys.view(np.uint64) * _HASH_MULTIPLIER).view(np.int64)


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the highest ``n_bits`` bits of each hash, for use as a bucket index."""
    return (hashes.view(np.uint64) >> 64 - n_bits).view(np.int64)


def find_long_alignments(
    target: np.ndarray,
    source: np.ndarray,
    target_span: tuple[int, int],
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Find alignments of at least ``min_words`` words from the anchors within ``target_span``.

    Chains are aligned in descending score order, skipping those contained in an earlier alignment.
    An isolated run is its own alignment and needs no search. Chaining is skipped if all runs are
    isolated and no long run extends beyond the span, since their order is then irrelevant. It is
    also skipped if one long anchor spans all others: that anchor is the best chain, and its
    alignment contains the rest.
    """
    low, high = target_span
    if low == 0 and min_words <= len(target) <= high and np.array_equal(target, source):
        return [Alignment(0, len(target), 0)]
    # Search beyond the span to find where runs that cross its boundaries end.
    offset = max(low - min_words, 0)
    runs = _find_matching_runs(target[offset : high + min_words], source, seed_words)
    runs[0] += offset
    starts = np.maximum(runs[0], low)
    lengths = np.minimum(runs[0] + runs[2], high) - starts
    (in_span,) = (lengths >= seed_words).nonzero()
    clipped = np.array([starts, runs[1] + starts - runs[0], lengths]).take(in_span, 1)
    runs = runs.take(in_span, 1)
    if spanning := _find_spanning_anchor(target, source, clipped, min_words):
        return list(align_chain(target.data, source.data, spanning, min_identity))
    is_isolated = _flag_isolated_runs(target, source, runs, _edit_cost(min_identity))
    is_long = runs[2] >= min_words
    if is_isolated.all() and (clipped[2] == runs[2])[is_long].all():
        return _drop_contained_runs(target, source, runs.compress(is_long, 1))

    is_exact = is_isolated & is_long
    exact_runs = dict(
        zip(zip(*clipped[:, is_exact].tolist()), zip(*runs[:, is_exact].tolist()))
    )
    search_anchors = set(zip(*clipped[:, ~is_isolated].tolist()))

    def iter_alignments(chain: list[Anchor]) -> Iterator[Alignment]:
        for needs_search, anchors in groupby(chain, search_anchors.__contains__):
            if needs_search:
                yield from align_chain(
                    target.data, source.data, list(anchors), min_identity
                )
            else:
                long_runs = (
                    exact_runs[anchor] for anchor in anchors if anchor in exact_runs
                )
                yield from (
                    Alignment(start, start + length, 0)
                    for start, _, length in long_runs
                )

    alignments: list[Alignment] = []
    # For each target word, track the maximum end offset of any alignment that covers it.
    max_ends = np.zeros(len(target), np.int32)
    candidates = search_anchors.union(exact_runs)
    for chain in build_collinear_chains(
        _confirmed(target, source, clipped), 2 * min_words
    ):
        if max_ends.item(chain[0].target) >= chain[
            -1
        ].target_end or candidates.isdisjoint(chain):
            continue
        for alignment in iter_alignments(chain):
            if alignment.end - alignment.start >= min_words:
                alignments.append(alignment)
                covered = max_ends[alignment.start : alignment.end]
                np.maximum(covered, alignment.end, out=covered)
    return alignments


def find_anchors(
    target: np.ndarray, source: np.ndarray, seed_words: int
) -> list[Anchor]:
    """Find all occurrences of maximal exact matches of at least ``seed_words`` words."""
    return _confirmed(target, source, _find_matching_runs(target, source, seed_words))


def chain_scores(anchors: Sequence[Anchor]) -> list[tuple[float, int]]:
    """Return the best score of a chain ending at each sorted anchor, and its predecessor or -1.

    A chain's anchors appear in order in both texts. Its score is their total length minus the gap
    costs. A gap cost splits into one term per adjacent anchor, so a sweep along the target finds
    each best predecessor with a single prefix maximum query over source positions.
    """
    source_ends = sorted({s_pos + length for _, s_pos, length in anchors})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    ends = [
        (t_pos + length, s_pos + length, i)
        for i, (t_pos, s_pos, length) in enumerate(anchors)
    ]
    pending = sorted(ends, reverse=True)
    scores: list[tuple[float, int]] = []
    # Skip tree updates for anchors with no possible successor, and queries if no predecessor fits.
    max_starts = list(accumulate((a[1] for a in reversed(anchors)), max))
    min_end = float("inf")
    for (t_pos, s_pos, length), max_start in zip(anchors, reversed(max_starts)):
        while pending[-1][0] <= t_pos:
            target_end, source_end, i = pending.pop()
            if source_end <= max_start:
                value = scores[i][0] + GAP_COST * (target_end + source_end)
                tree.offer(bisect_left(source_ends, source_end), (value, i))
                min_end = min(min_end, source_end)
        if s_pos < min_end:
            scores.append((length, -1))
            continue
        value, predecessor = tree.before(bisect_right(source_ends, s_pos))
        gain = value - GAP_COST * (t_pos + s_pos)
        scores.append((length + gain, predecessor) if gain > 0 else (length, -1))
    return scores


def build_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition the anchors into chains, best score first, splitting at gaps over ``max_gap``."""
    anchors = sorted(anchors)
    scores = chain_scores(anchors)
    is_used = [False] * len(anchors)
    values = [score for score, _ in scores]
    for i in sorted(range(len(anchors)), key=values.__getitem__, reverse=True):
        if is_used[i]:
            continue
        chain, is_used[i] = [anchors[i]], True
        i = scores[i][1]
        while (
            i >= 0 and not is_used[i] and _anchor_gap(anchors[i], chain[-1]) <= max_gap
        ):
            is_used[i] = True
            chain.append(anchors[i])
            i = scores[i][1]
        chain.reverse()
        yield chain


def align_chain(
    target: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_identity: float,
    reach: int | None = None,
) -> Iterator[Alignment]:
    """Align the gaps of a chain, and extend it at both ends.

    An extension stops at the X-drop threshold, at the end of a text, or after ``reach`` words if
    set. Each word scores 1, and the edit cost is set so that a span at ``min_identity`` scores 0.
    The chain is split at gaps that cannot be aligned or would make the running score negative, so
    every alignment meets ``min_identity`` and includes all matching words adjacent to its anchors.
    """
    edit_cost = _edit_cost(min_identity)
    reach = max(len(target), len(source)) if reach is None else reach
    first, edits = None, 0
    for last, next_anchor in zip(chain, [*chain[1:], None]):
        first = first or last
        if next_anchor:
            gap = target[last.target_end : next_anchor.target]
            gap_edits = _align_gap(
                gap, source[last.source_end : next_anchor.source], edit_cost
            )
            span_length = next_anchor.target_end - first.target
            if gap_edits is not None and span_length >= edit_cost * (edits + gap_edits):
                edits += gap_edits
                continue
        right_words, right_edits = _extend_alignment(
            target[last.target_end : last.target_end + reach],
            source[last.source_end : last.source_end + reach],
            edit_cost,
        )
        left_words, left_edits = _extend_alignment(
            target[max(first.target - reach, 0) : first.target][::-1],
            source[max(first.source - reach, 0) : first.source][::-1],
            edit_cost,
        )
        edits += left_edits + right_edits
        yield Alignment(first.target - left_words, last.target_end + right_words, edits)
        first, edits = None, 0


def _find_matching_runs(
    target: np.ndarray, source: np.ndarray, seed_words: int
) -> np.ndarray:
    """Find every maximal run of seeds with equal hashes, as three rows of ``Anchor`` fields.

    For highly repetitive seeds only the run endpoints are paired, so a text consisting of one
    repeated word costs no more than any other.
    """
    if min(len(target), len(source)) < seed_words:
        return np.empty((3, 0), np.int64)
    hashes = rolling_hashes(np.concatenate([target, source]), seed_words)
    n_target = len(target)
    buckets = top_bits(hashes, 15)
    target_buckets = buckets[: n_target - seed_words + 1]
    source_buckets = buckets[n_target:]
    # Bitmaps of the top hash bits filter out most seeds unique to one text before the search.
    target_bitmap, source_bitmap = np.zeros((2, 1 << 15), bool)
    target_bitmap[target_buckets] = source_bitmap[source_buckets] = True

    def sort_candidates(
        seeds: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (indices,) = mask.nonzero()
        indices = indices[seeds[indices].argsort()]
        return indices, seeds[indices]

    target_idx, target_hashes = sort_candidates(hashes, source_bitmap[target_buckets])
    source_idx, source_hashes = sort_candidates(
        hashes[n_target:], target_bitmap[source_buckets]
    )
    source_ranks = target_hashes.searchsorted(source_hashes)
    n_equal = target_hashes.searchsorted(source_hashes, "right") - source_ranks
    if n_equal.sum() <= _FEW_PAIRS + _FEW_PAIRS_PER_SEED * (
        len(target_hashes) + len(source_hashes)
    ):
        t_pos = target_idx[_concat_ranges(source_ranks, n_equal)]
        return _merge_diagonal_seeds(t_pos, source_idx.repeat(n_equal), seed_words)

    source_idx, source_seeds = source_idx[n_equal > 0], source_ranks[n_equal > 0] << 33
    target_seeds = target_hashes.searchsorted(target_hashes) << 33
    padded_target, padded_source = _pad_with_sentinels(target, source)

    def find_run_endpoints(offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs of equal seeds whose neighbouring words differ, sorted by diagonal."""
        keys = source_seeds | padded_source[source_idx + offset]
        order = keys.argsort()
        target_keys = target_seeds | padded_target[target_idx + offset]
        bounds = np.concatenate(
            [target_seeds, target_keys + 1, target_keys, target_seeds + 2**33]
        )
        starts, stops = keys[order].searchsorted(bounds).reshape(2, -1)
        sizes = stops - starts
        t_pos = np.concatenate([target_idx, target_idx]).repeat(sizes)
        s_pos = source_idx[order[_concat_ranges(starts, sizes)]]
        by_diagonal = ((s_pos - t_pos) * n_target + t_pos).argsort()
        return t_pos[by_diagonal], s_pos[by_diagonal]

    (t_pos, s_pos), (t_last, _) = find_run_endpoints(0), find_run_endpoints(
        seed_words + 1
    )
    # An endpoint can only be left unpaired by a hash collision.
    paired = slice(min(len(t_pos), len(t_last)))
    return np.stack(
        [t_pos[paired], s_pos[paired], t_last[paired] - t_pos[paired] + seed_words]
    )


def _merge_diagonal_seeds(
    t_pos: np.ndarray, s_pos: np.ndarray, seed_words: int
) -> np.ndarray:
    """Merge matching seed pairs that are consecutive in both texts into runs."""
    cells = s_pos - t_pos << 32 | t_pos
    cells.sort()
    is_boundary = np.ones(len(cells) + 1, bool)
    is_boundary[1:-1] = cells[1:] != cells[:-1] + 1
    (bounds,) = is_boundary.nonzero()
    starts = cells[bounds[:-1]]
    t_pos = starts & 0xFFFFFFFF
    return np.array(
        [t_pos, t_pos + (starts >> 32), bounds[1:] - bounds[:-1] + (seed_words - 1)]
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def _pad_with_sentinels(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad both ends of each text with a sentinel. Words are 32-bit, so none equals a sentinel."""
    t_padded = np.empty(len(target) + 2, np.int64)
    s_padded = np.empty(len(source) + 2, np.int64)
    t_padded[1:-1], s_padded[1:-1] = target, source
    t_padded[0] = t_padded[-1] = 2**32
    s_padded[0] = s_padded[-1] = 2**32 + 1
    return t_padded, s_padded


def _confirmed(
    target: np.ndarray, source: np.ndarray, runs: np.ndarray
) -> list[Anchor]:
    """Return the runs whose words match exactly, as anchors."""
    anchors = map(tuple.__new__, repeat(Anchor), zip(*runs.tolist()))
    return list(compress(anchors, _verify_runs(target, source, runs)))


def _find_spanning_anchor(
    target: np.ndarray, source: np.ndarray, runs: np.ndarray, min_words: int
) -> list[Anchor]:
    """Return the first long run whose target span contains all others, if any, as a chain."""
    t_pos, s_pos, lengths = runs
    max_length = lengths.max(initial=0)
    if max_length < min_words or max_length < (t_pos + lengths).max() - t_pos.min():
        return []
    (spanning,) = (lengths == max_length).nonzero()
    return _confirmed(target, source, runs[:, spanning[s_pos[spanning].argmin()], None])


def _verify_runs(
    target: np.ndarray, source: np.ndarray, runs: np.ndarray
) -> list[bool]:
    """Compare the actual words of each run to rule out hash collisions."""
    target_bytes = target.tobytes()
    source_bytes = source.tobytes()
    return [
        source_bytes.startswith(target_bytes[t_pos : t_pos + length], s_pos)
        for t_pos, s_pos, length in zip(*(runs * target.itemsize).tolist())
    ]


def _flag_isolated_runs(
    target: np.ndarray, source: np.ndarray, runs: np.ndarray, edit_cost: float
) -> np.ndarray:
    """Flag runs whose extensions hit the X-drop threshold on both sides before any word matches."""
    radius = int(edit_cost * (_X_DROP_EDITS - 1) / max(edit_cost - 1, 1e-9) + 1e-6) + 2
    is_isolated = np.zeros(runs.shape[1], bool)
    step = _WORD_PAIR_BATCH_SIZE // (2 * radius**2)
    if not step:
        return is_isolated
    (t_padded, s_padded), distances = (
        _pad_with_sentinels(target, source),
        np.arange(radius)[:, None],
    )
    for start in range(0, len(is_isolated), step):
        t_pos, s_pos, lengths = runs[:, start : start + step]
        is_disjoint = np.ones(len(t_pos), bool)
        for offsets in (-distances, lengths + 1 + distances):
            words = t_padded.take(t_pos + offsets, mode="clip")[:, None]
            is_disjoint &= (words != s_padded.take(s_pos + offsets, mode="clip")).all(
                (0, 1)
            )
        is_isolated[start : start + step] = is_disjoint
    return is_isolated


def _drop_contained_runs(
    target: np.ndarray, source: np.ndarray, runs: np.ndarray
) -> list[Alignment]:
    """Return the verified runs whose target span is not contained in another's, as alignments."""
    runs = runs.take(((runs[0] << 32) - runs[2]).argsort(), 1)
    while True:
        ends = np.maximum.accumulate(runs[0] + runs[2])
        is_outer = np.ones(runs.shape[1], bool)
        is_outer[1:] = ends[1:] > ends[:-1]
        outer = runs.compress(is_outer, 1)
        is_verified = _verify_runs(target, source, outer)
        if all(is_verified):
            return [
                Alignment(start, start + length, 0)
                for start, _, length in outer.T.tolist()
            ]
        runs = np.delete(runs, np.flatnonzero(is_outer)[np.logical_not(is_verified)], 1)


def _edit_cost(min_identity: float) -> float:
    return 1 / (1 - min_identity) - 1e-9


@cache
def _descending_powers(width: int) -> np.ndarray:
    return np.full(width, _HASH_MULTIPLIER).cumprod()[::-1].copy()


def _anchor_gap(earlier: Anchor, later: Anchor) -> int:
    return (
        max(later.target - earlier.target, later.source - earlier.source)
        - earlier.length
    )


def _align_gap(
    target: Sequence[int], source: Sequence[int], edit_cost: float
) -> int | None:
    """Return the number of edits between two gaps, or None if X-drop stops the search first."""
    if len(target) == len(source) == 1:
        return int(target[0] != source[0])
    for edits, target_words, source_words in _furthest_points(
        target, source, edit_cost
    ):
        if (target_words, source_words) == (len(target), len(source)):
            return edits
    return None


def _extend_alignment(
    target: Sequence[int], source: Sequence[int], edit_cost: float
) -> tuple[int, int]:
    """Return the target length and edit count of the best-scoring alignment of two prefixes."""
    n_equal = 0
    for target_word, source_word in zip(target, source):
        if target_word != source_word:
            break
        n_equal += 1
    else:
        return n_equal, 0
    # The lookahead words can only align with words within this distance in the other text.
    radius = (
        _LOOKAHEAD_WORDS
        + int((_LOOKAHEAD_WORDS + edit_cost * _X_DROP_EDITS) / max(edit_cost - 1, 1e-9))
        + 1
    )
    target_word = target[n_equal : n_equal + radius]
    source_word = source[n_equal : n_equal + radius]
    if _should_prune_extension(
        target_word, source_word, edit_cost
    ) or _should_prune_extension(source_word, target_word, edit_cost):
        return n_equal, 0
    points = _furthest_points(target, source, edit_cost)
    edits, n_words, _ = max(points, key=lambda point: point[1] - edit_cost * point[0])
    return n_words, edits


def _should_prune_extension(
    words: Sequence[int], other_words: Sequence[int], edit_cost: float
) -> bool:
    """Check whether an extension starting with an edit must hit X-drop before its score improves.

    The score only improves on a run of matches long enough to offset an edit, and each word
    missing from ``other_words`` costs one edit.
    """
    other_words = set(other_words)
    run_length = 0
    budget = edit_cost * (_X_DROP_EDITS - 1) + 1e-6
    for word in words[:_LOOKAHEAD_WORDS]:
        if word in other_words:
            run_length, budget = run_length + 1, budget + 1
            if run_length + 1 >= edit_cost:
                return False
        elif budget < 0:
            return True
        else:
            run_length, budget = 0, budget + 1 - edit_cost
    return len(words) <= _LOOKAHEAD_WORDS


def _furthest_points(
    target: Sequence[int], source: Sequence[int], edit_cost: float
) -> Iterator[tuple[int, int, int]]:
    """Yield the furthest-reaching point on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    best_score = 0.0
    x_drop = edit_cost * (_X_DROP_EDITS - 1)
    n_target, n_source = len(target), len(source)
    for edits in count():
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            limit = n_target if n_target + diagonal < n_source else n_source - diagonal
            if offset > limit:
                continue
            while offset < limit and target[offset] == source[offset + diagonal]:
                offset += 1
            yield edits, offset, offset + diagonal
            score = offset - edit_cost * edits
            if score > best_score:
                best_score = score
            if score > best_score - x_drop:
                if next_wavefront.get(diagonal - 1, -1) <= offset:
                    next_wavefront[diagonal - 1] = offset + 1
                if next_wavefront.get(diagonal, -1) <= offset:
                    next_wavefront[diagonal] = offset + 1
                if next_wavefront.get(diagonal + 1, -1) < offset:
                    next_wavefront[diagonal + 1] = offset
        if not next_wavefront:
            return
        wavefront = next_wavefront
