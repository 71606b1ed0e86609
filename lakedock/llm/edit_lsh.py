"""Locality-sensitive hashing (LSH) for edit distance between sequences of word hashes.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk: each step emits the current word,
then advances or stays according to a random bit determined by the step and the word. After an edit, two walks diverge
until they resynchronize, so a small edit distance maps to a small Hamming distance. A key hashes a few sampled
coordinates of one embedding, and independent repetitions raise the collision probability of similar sequences.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from lakedock.llm.arrays import GOLDEN_GAMMA

MAX_WORDS = 64
MAX_REPETITIONS = 1024
SAMPLED_COORDINATES = 4

# The random walk takes two steps per word on average.
_STEPS_PER_WORD = 2
_TRIALS = 1_000
_TILE_WALKS = 1 << 14


def pad_sequences(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per range of words, zero-padded to ``width``."""
    indices = starts[:, None] + np.arange(width)
    return np.where(indices < ends[:, None], words.take(indices, mode="clip"), 0)


def lsh_keys(
    sequences: np.ndarray, lengths: np.ndarray, repetitions: range
) -> np.ndarray:
    """Compute one LSH key per zero-padded sequence and repetition. Keys are only comparable for equal ``lengths``."""
    rng = np.random.default_rng(0)
    multipliers = rng.integers(
        2**64, size=(MAX_REPETITIONS, _STEPS_PER_WORD * MAX_WORDS), dtype=np.uint64
    )
    # Multiply-shift hashing: each random bit is the top bit of a word's hash times an odd multiplier.
    multipliers = multipliers[repetitions] | 1
    sample_fractions = rng.random((SAMPLED_COORDINATES, 1, MAX_REPETITIONS))[
        :, :, repetitions
    ]
    keys = np.empty((len(sequences), len(repetitions)), np.uint64)
    for rows in np.array_split(np.argsort(lengths), 1 + keys.size // _TILE_WALKS):
        steps = (sample_fractions * _STEPS_PER_WORD * lengths[rows, None]).astype(
            np.intp
        )
        embeddings = _embed_sequences(
            sequences[rows], multipliers[:, : steps.max(initial=0) + 1]
        )
        key = lengths[rows, None].astype(np.uint64) * multipliers[:, 0]
        for coordinate in np.take_along_axis(embeddings, steps, 0):
            key = key * GOLDEN_GAMMA + coordinate
        keys[rows] = key
    return keys


@cache
def repetitions_for(recall: float, edit_rate: float) -> int:
    """Estimate the repetitions needed to reach ``recall`` in the worst case: maximum length and maximum edits.

    No formula gives a tight bound, so this simulates random insertions, deletions and substitutions on random sequences.
    """
    rng = np.random.default_rng(1)
    words = rng.integers(2**64, size=(_TRIALS, 3 * MAX_WORDS), dtype=np.uint64)
    originals = words[:, :MAX_WORDS]
    edited = np.empty((_TRIALS, MAX_WORDS), np.uint64)
    for trial, sequence in enumerate(words.tolist()):
        for position in sorted(
            rng.choice(MAX_WORDS, int(edit_rate * MAX_WORDS), replace=False),
            reverse=True,
        ):
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            sequence[position : position + num_deleted] = [
                sequence.pop()
            ] * num_inserted
        edited[trial] = sequence[:MAX_WORDS]

    for count in range(8, MAX_REPETITIONS + 1, 8):
        lengths = np.full(len(originals), MAX_WORDS)
        new_repetitions = range(count - 8, count)
        missed = (
            lsh_keys(originals, lengths, new_repetitions)
            != lsh_keys(edited, lengths, new_repetitions)
        ).all(1)
        originals = originals[missed]
        edited = edited[missed]
        if len(originals) <= (1 - recall) * _TRIALS:
            return count
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions do not reach a recall of {recall} at an edit rate of {edit_rate}"
    )


def substring_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Compute the exact edit distance from each padded pattern to the closest substring of its padded region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int16)
    costs = np.zeros((len(regions), len(columns)), np.int16)
    distances = np.zeros(len(regions), np.int64)
    for prefix_len in range(1, lengths.max(initial=0) + 1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (regions != patterns[:, prefix_len - 1, None]),
            costs[:, 1:] + 1,
        )
        costs[:, 0] = prefix_len
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == prefix_len] = costs[lengths == prefix_len].min(1)
    return distances


def _embed_sequences(sequences: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return CGK embeddings indexed by [step, sequence, repetition]. Walks never advance past the first padding zero."""
    words = np.pad(sequences, ((0, 0), (0, 1)))
    positions = np.repeat(
        np.arange(len(words))[:, None] * words.shape[1], len(multipliers), axis=1
    )
    embeddings = np.empty((multipliers.shape[1], *positions.shape), np.uint64)
    for step, step_multipliers in enumerate(np.ascontiguousarray(multipliers.T)):
        words.take(positions, out=embeddings[step], mode="clip")
        positions += ((embeddings[step] * step_multipliers) >> 63).view(np.int64)
    return embeddings
