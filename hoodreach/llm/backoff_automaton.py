"""An n-gram model as a weighted automaton with failure arcs, built and traversed inside a task.

States are the contexts seen in training (Allauzen, Mohri and Roark, "Generalized Algorithms for
Constructing Statistical Language Models", 2003). Each observed n-gram is an arc weighted by its smoothed
log-probability. If a state has no arc for a word, its failure arc leads to the next shorter context
and applies the backoff weight. The empty context has an arc for every word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from hoodreach.llm.words import extend_hash

# Token ids that mark the start and end of every text. BEGIN only ever appears as context.
BEGIN, END = 0, 1

_ROOT = 0
_TOKENS_PER_LANE = 64


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams of one order in a token stream. Id 0 consists of ``BEGIN`` alone.

    ``context`` and ``suffix`` hold the ids of the (n-1)-grams without the last and the first word, respectively.
    """

    hashes: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    word: np.ndarray


def index_ngrams(
    tokens: np.ndarray, word_hashes: np.ndarray, order: int
) -> tuple[list[Ngrams], np.ndarray]:
    """Return the n-grams of orders 1 to ``order``, and the id of the longest n-gram ending at each token.

    N-grams never cross text boundaries.
    """
    n_words = len(word_hashes)
    empty_context = np.zeros(n_words, np.int64)
    levels = [Ngrams(word_hashes, empty_context, empty_context, np.arange(n_words))]
    prev_ids = tokens
    for _ in range(1, order):
        contexts = np.roll(prev_ids, 1)
        contexts[tokens == BEGIN] = 0
        # An n-gram can only repeat if both its context and suffix do, so most n-grams skip the hash table.
        is_repeated = (np.bincount(prev_ids) > 1)[prev_ids]
        may_repeat = is_repeated & np.roll(is_repeated, 1) | (tokens == BEGIN)
        candidate_pos = np.flatnonzero(may_repeat)
        singleton_pos = np.flatnonzero(~may_repeat)
        ids = np.empty_like(tokens)
        ids[candidate_pos], distinct_keys = pd.factorize(
            contexts[candidate_pos] * n_words + tokens[candidate_pos]
        )
        ids[singleton_pos] = np.arange(
            len(distinct_keys), len(distinct_keys) + len(singleton_pos)
        )
        representative_pos = np.concatenate(
            (np.empty_like(distinct_keys), singleton_pos)
        )
        representative_pos[ids[candidate_pos]] = candidate_pos
        context = contexts[representative_pos]
        word = tokens[representative_pos]
        hashes = extend_hash(levels[-1].hashes[context], word_hashes[word])
        levels.append(Ngrams(hashes, context, prev_ids[representative_pos], word))
        prev_ids = ids
    return levels, prev_ids


@dataclass(frozen=True)
class SmoothingParams:
    """Corpus-level smoothing parameters of the model.

    Unigrams use add-one smoothing, with one extra count shared by all out-of-vocabulary words. Each higher
    order subtracts its entry of ``discounts`` from every count and redistributes that mass according to the
    next lower order (interpolated absolute discounting; Ney, Essen and Kneser, 1994).
    """

    n_tokens: int
    n_types: int
    discounts: tuple[float, ...]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_types + 1)


class BackoffAutomaton:
    """The part of the model's automaton that is reachable by one token stream.

    For each order, ``counts`` holds each n-gram's count in the full training corpus and
    ``followers`` the number of distinct words observed after it.
    """

    def __init__(
        self,
        levels: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        followers: Sequence[np.ndarray],
        model: SmoothingParams,
    ):
        self.order = len(levels)
        self.n_words = len(levels[0].word)
        state_offsets = np.cumsum(
            [_ROOT, 1, *(len(level.word) for level in levels[:-1])]
        )
        self.start = state_offsets[-2]
        self.failure = np.full(state_offsets[-1], _ROOT, np.int32)
        self.failure_weight = np.zeros(state_offsets[-1])

        labels, weights, targets = [], [], []
        probability = model.unigram(counts[0])
        arcs = np.arange(self.n_words)
        for depth, level in enumerate(levels):
            if depth:
                discount = model.discounts[depth - 1]
                totals = counts[depth - 1].astype(float)
                totals[BEGIN] = counts[0][END]
                backoff = np.divide(
                    discount * followers[depth - 1],
                    totals,
                    out=np.ones(len(totals)),
                    where=followers[depth - 1] > 0,
                )
                states = slice(state_offsets[depth], state_offsets[depth + 1])
                self.failure[states] = (
                    state_offsets[depth - 1] + levels[depth - 1].suffix
                )
                self.failure_weight[states] = np.log10(backoff)
                arcs = np.flatnonzero(counts[depth])
                probability = backoff[level.context] * probability[level.suffix]
                probability[arcs] += (counts[depth][arcs] - discount) / totals[
                    level.context[arcs]
                ]
            labels.append(
                (state_offsets[depth] + level.context[arcs]) * self.n_words
                + level.word[arcs]
            )
            weights.append(np.log10(probability[arcs]))
            is_max_order = depth + 1 == self.order
            target = (
                state_offsets[depth] + level.suffix[arcs]
                if is_max_order
                else state_offsets[depth + 1] + arcs
            )
            targets.append(target.astype(np.int32))
        self.arcs = pd.Index(np.concatenate(labels))
        self.arc_weight = np.concatenate(weights)
        self.arc_target = np.concatenate(targets)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the log10 probability for each (state, word) pair."""
        states = np.where(words == BEGIN, self.start, states)
        weights = np.zeros(len(words))
        pending = np.flatnonzero(words != BEGIN)
        while pending.size:
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_words + words[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        A state depends on at most the last ``order - 1`` words, so the stream is split into lanes
        that advance in vectorized steps, each starting that many words early to build up its context.
        """
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT)
        weights = np.empty((len(lane_starts), _TOKENS_PER_LANE))
        for offset in range(1 - self.order, _TOKENS_PER_LANE):
            states, weights[:, max(offset, 0)] = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        return weights.ravel()[: len(tokens)]
