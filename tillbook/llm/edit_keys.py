"""Locality-sensitive hash (LSH) keys for matching passages by word-level edit distance.

At each step, a CGK random walk (Chakraborty, Goldenberg and Koucký, 2016) emits the current word,
then advances or stays based on a hash of the step and the word. Walks over similar texts
resynchronise after each edit, so a small edit distance maps to a small Hamming distance. Hashing a
sample of the steps then gives a key that similar texts are likely to share.

Items are bucketed by length, and each size class uses enough walks to reach the target recall.
The hashing scheme is data-independent.
"""

import dataclasses
import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import expand_group_indices, random_odd_multipliers, mix64
from tillbook.llm.words import Words

SAMPLES_PER_WALK = 6
STEPS_PER_SAMPLE = 5
RECALL_TRIALS = 600
MAX_WALKS = 256
MAX_GRAM_WORDS = 3
# Longer items use overlapping windows based on this size, but are still verified in full.
LARGEST_WINDOW_SIZE = 94

_WINDOWS_PER_BATCH = 16384
_DENSITY_BANDS = 8
_GRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# (words removed, words inserted) for each edit type.
_EDIT_OPERATIONS = {"deletion": (1, 0), "insertion": (0, 1), "substitution": (1, 1)}


@dataclass(frozen=True)
class Tolerance:
    """Edit distance threshold and target recall for leak detection.

    A passage leaks an item if their word-level edit distance is at most ``edit_rate`` times the
    item's word count. Case, punctuation and whitespace are ignored. A misspelt word counts as one
    edit, so a copy with a typo in every fourth word needs a rate of 0.25.

    Exact copies are always detected. Copies with the maximum number of edits, of any type, are
    detected with probability ``recall``. A recall of 1 detects every leak by matching exact word
    sequences instead of CGK walks, at the cost of many more candidates.
    """

    edit_rate: float = 0.2
    recall: float = 0.95
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_rate <= 0.25
            and (0 < self.recall <= 0.99 or self.recall == 1)
        ):
            raise ValueError(
                "need an edit rate up to 0.25, and a recall up to 0.99 or of 1"
            )

    def max_edits(self, words: int) -> int:
        return int(words * self.edit_rate + 1e-9)


class CgkWalk:
    """A CGK embedding for windows of ``window`` words, with sampled steps hashed into keys."""

    def __init__(self, window: int, seed: int, number: int):
        rng = np.random.default_rng([seed, window, number])
        # A walk averages two steps per word. Further steps would only repeat the last word.
        self.coins = random_odd_multipliers(rng, 2 * window - 1, np.int32)
        self.samples = [[] for _ in self.coins]
        for sample in range(SAMPLES_PER_WALK):
            steps = rng.permutation(len(self.coins))[:STEPS_PER_SAMPLE]
            for step, multiplier in zip(
                steps, random_odd_multipliers(rng, len(steps), np.int32)
            ):
                self.samples[step].append((sample, multiplier))

    def keys(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return keys indexed by sample and window, vectorising each step across all windows.

        Windows must be in ascending order, and ``ends`` is inclusive.
        """
        keys = np.zeros((SAMPLES_PER_WALK, len(starts)), np.int32)
        symbols = ids[starts[0] : ends[-1] + 1].astype(np.int32)
        positions, ends = (
            (bounds - starts[0]).astype(np.int32) for bounds in (starts, ends)
        )
        for step_multiplier, samples in zip(self.coins, self.samples):
            word = symbols.take(positions, mode="wrap")
            for sample, multiplier in samples:
                keys[sample] += word * multiplier
            word *= step_multiplier
            positions -= word >> 31
            np.minimum(positions, ends, out=positions)
        return keys


@dataclass(frozen=True)
class ExactWindow:
    """Exact-match alternative to ``CgkWalk`` that hashes all words in a window into one key."""

    window: int

    def keys(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        words = (
            ids[np.minimum(starts + offset, ends)] for offset in range(self.window)
        )
        return functools.reduce(lambda key, word: mix64(key) + word, words)[None]


@dataclass(frozen=True)
class SizeClass:
    """Key generation scheme for items of the given ``lengths`` and their candidate passages.

    ``densities`` maps each word n-gram size, largest first, to ``(count, span)`` thresholds. For
    each size, every leak meets at least one threshold: at least ``count`` of its first ``span``
    n-grams occur in the item.
    """

    lengths: range
    tolerance: Tolerance
    densities: dict[int, set[tuple[int, int]]]
    window: int
    stride: int
    walks: dict[int, CgkWalk | ExactWindow]

    @property
    def reach(self) -> int:
        """Maximum length of a leak, in words."""
        return self.lengths[-1] + self.tolerance.max_edits(self.lengths[-1])

    def grams(self, ids: np.ndarray, words: int) -> np.ndarray:
        """Hash the n-gram of length ``words`` at each position, salted by size class."""
        hashes = ids + self.lengths[0]
        for offset in range(1, words):
            hashes = hashes * _GRAM_HASH_MULTIPLIER + np.roll(ids, -offset)
        return mix64(hashes)

    def possible_starts(
        self, texts: Words, is_known: Callable[[np.ndarray], np.ndarray]
    ) -> set[tuple[int, int]]:
        """Return (text index, word offset) for each ``reach``-word block where a leak may start.

        ``is_known`` flags n-grams that may occur in an item. Shorter n-grams are only checked for
        texts that pass the longer n-gram filters.
        """
        candidates, text_indices, remaining = None, np.arange(len(texts.counts)), texts
        for ngram_size, densities in self.densities.items():
            hits = np.flatnonzero(is_known(self.grams(remaining.ids, ngram_size)))
            rows = remaining.text_at(hits)
            blocks = set(
                self._dense(
                    text_indices[rows], hits - remaining.offsets[rows], densities
                )
            )
            if not (
                candidates := blocks if candidates is None else candidates & blocks
            ):
                break
            text_indices = np.array(sorted({text_idx for text_idx, _ in candidates}))
            remaining = Words.joined([texts.of(text_idx) for text_idx in text_indices])
        return candidates

    def item_keys(self, items: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (item indices, keys) for windows every ``stride`` words, plus one at the end."""
        max_starts = items.counts - self.window
        item_idx, window_idx = expand_group_indices(-(-max_starts // self.stride) + 1)
        return self._keys(
            items, item_idx, np.minimum(window_idx * self.stride, max_starts[item_idx])
        )

    def passage_keys(self, passages: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (passage indices, keys) for sliding windows with a stride of one word."""
        window_counts = np.maximum(
            passages.counts - self.window // 2, passages.counts > 0
        )
        return self._keys(passages, *expand_group_indices(window_counts))

    def _dense(
        self, text_idx: np.ndarray, offsets: np.ndarray, densities: set
    ) -> Iterator[tuple]:
        """Yield candidate (text index, block offset) pairs for each dense run of n-gram hits.

        A leak starts at or before the run's first hit, and within ``span`` words of its last.
        """
        for count, span in densities:
            ends = offsets[count - 1 :]
            starts = offsets[: len(ends)]
            run_texts = text_idx[: len(ends)]
            is_dense = (ends - starts < span) & (run_texts == text_idx[count - 1 :])
            for bound in (np.maximum(ends[is_dense] - span + 1, 0), starts[is_dense]):
                yield from zip(
                    run_texts[is_dense].tolist(), (bound - bound % self.reach).tolist()
                )

    def _keys(
        self, words: Words, text_idx: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            starts = words.offsets[text_idx[batch]] + offsets[batch]
            ends = (
                np.minimum(starts + self.window, words.offsets[text_idx[batch] + 1]) - 1
            )
            for walk_id, walk in self.walks.items():
                keys = walk.keys(words.ids, starts, ends)
                base_table_id = (
                    self.lengths[0] * MAX_WALKS + walk_id
                ) * SAMPLES_PER_WALK
                tagged_keys = keys + (
                    (base_table_id + np.arange(len(keys))[:, None]) << 32
                )
                yield np.tile(text_idx[batch], len(keys)), mix64(tagged_keys.ravel())


def size_of(words: int) -> int:
    """Return the minimum length of the size class that contains the given word count."""
    size = 0
    while _next_size(size) <= words:
        size = _next_size(size)
    return size


@functools.cache
def size_class(size: int, tolerance: Tolerance) -> SizeClass:
    lengths = range(size, _next_size(size))
    # Pigeonhole principle: k edits leave at least one of k + 1 runs of words unchanged.
    run_length = min(
        LARGEST_WINDOW_SIZE, *(n // (tolerance.max_edits(n) + 1) for n in lengths)
    )
    ngram_sizes = range(min(run_length, MAX_GRAM_WORDS), 0, -1)
    args = (
        lengths,
        tolerance,
        {n: _densities(lengths, n, tolerance) for n in ngram_sizes},
    )
    if tolerance.recall == 1:
        return SizeClass(
            *args,
            window=run_length,
            stride=run_length,
            walks={0: ExactWindow(run_length)},
        )
    stride = max(min(size, LARGEST_WINDOW_SIZE) // 4, 1)
    template = SizeClass(
        *args, min(size, LARGEST_WINDOW_SIZE) - stride + 1, stride, walks={}
    )
    worst_case_length = max(lengths, key=lambda n: tolerance.max_edits(n) / n)
    trial_lengths = {min(n, 3 * LARGEST_WINDOW_SIZE) for n in (size, worst_case_length)}
    num_walks = max(
        _estimate_walks_for_recall(template, length, edit)
        for length in trial_lengths
        for edit in _EDIT_OPERATIONS
    )
    return _with_walks(template, range(num_walks))


def _next_size(size: int) -> int:
    return max(size + 1, size * 3 // 2)


def _densities(
    lengths: range, ngram_size: int, tolerance: Tolerance
) -> set[tuple[int, int]]:
    """Compute the ``(count, span)`` density threshold for each band of item lengths.

    Each edit removes at most ``ngram_size`` n-grams and introduces at most that many.
    """
    max_changed = ngram_size * np.array(
        [tolerance.max_edits(length) for length in lengths]
    )
    min_shared = np.array(lengths) - (ngram_size - 1) - max_changed
    bands = np.array_split(np.arange(len(lengths)), min(len(lengths), _DENSITY_BANDS))
    return {
        (min_shared[band].min(), min_shared[band].min() + max_changed[band].max())
        for band in bands
    }


def _with_walks(template: SizeClass, walk_ids: range) -> SizeClass:
    walks = {i: CgkWalk(template.window, template.tolerance.seed, i) for i in walk_ids}
    return dataclasses.replace(template, walks=walks)


def _estimate_walks_for_recall(template: SizeClass, length: int, edit: str) -> int:
    """Estimate the number of walks needed to reach the target recall.

    Simulates leaks with the maximum number of edits of one type, because the embedding's
    theoretical distortion bound is quadratic in the edit count and too loose to be useful. The
    measured recall must exceed the target by two standard errors.
    """
    tolerance = template.tolerance
    rng = np.random.default_rng([tolerance.seed, length, *_EDIT_OPERATIONS[edit]])
    items = random_odd_multipliers(rng, RECALL_TRIALS * length).reshape(-1, length)
    leaks = np.stack(
        [_simulate_leak(item, edit, tolerance.max_edits(length), rng) for item in items]
    )
    expected_misses = RECALL_TRIALS * (1 - tolerance.recall)
    max_misses = expected_misses - 2 * math.sqrt(expected_misses * tolerance.recall)
    for num_walks in range(1, MAX_WALKS + 1):
        scheme = _with_walks(template, range(num_walks - 1, num_walks))
        trial_idx, item_keys = np.hstack(list(scheme.item_keys(Words.joined(items))))
        leak_keys = np.sort(
            np.hstack(list(scheme.passage_keys(Words.joined(leaks))))[1]
        )
        matched = trial_idx[
            leak_keys.take(leak_keys.searchsorted(item_keys), mode="clip") == item_keys
        ]
        items, leaks = (np.delete(trials, matched, axis=0) for trials in (items, leaks))
        if len(items) <= max_misses:
            return num_walks
    raise ValueError(
        f"items of {length} words need fewer edits, a lower recall or a recall of 1"
    )


def _simulate_leak(
    item: np.ndarray, edit: str, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the item with edits at distinct random positions, padded with random words."""
    (num_removed, num_inserted), words = _EDIT_OPERATIONS[edit], item.tolist()
    random_words = random_odd_multipliers(rng, num_edits + len(item) // 2).tolist()
    for position in sorted(
        rng.permutation(len(item))[:num_edits].tolist(), reverse=True
    ):
        words[position : position + num_removed] = [random_words.pop()][:num_inserted]
    return np.array(words + random_words)
