"""A character-level bidirectional LSTM with a CRF output layer (Lample et al., 2016), in NumPy.

Tag 0 means "outside any span"; tag ``k`` is the k-th span kind. Gates and cells use the softsign activation,
``x / (1 + |x|)``, which trains as well as tanh here at a fifth of the cost. Arrays have shape
(position, direction, feature, window), so each time step is vectorized over windows and both directions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hoodreach.llm.pii_patterns import Span
from hoodreach.llm.words import lengths_to_offsets, positions_within_runs

# ASCII characters use their code point as id. One extra id covers all other characters, and one is for padding.
_OTHER, _PADDING = 128, 129

WINDOW_CHARS = 512
MARGIN_CHARS = 32
_WINDOW_BATCH_SIZE = 512


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


class Weights(NamedTuple):
    embedding: np.ndarray  # feature, character id
    gates: (
        np.ndarray
    )  # direction, 4 x hidden (input, forget, output, candidate), embedding + hidden + 1
    emission: np.ndarray  # direction, tag, hidden + 1
    transition: np.ndarray  # from tag, to tag


class _StepCache(NamedTuple):
    """Activations from one forward time step, cached for the backward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _OTHER
    ).astype(np.uint8)


def _softsign(values: np.ndarray, out: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    np.divide(values, scratch, out=out)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack((sequence, sequence[::-1]), axis=1)


def emission_scores(
    weights: Weights, char_ids: np.ndarray, caches: list[_StepCache] | None = None
) -> np.ndarray:
    """Compute (position, tag, window) scores from (position, window) character ids. Padding zeroes the state."""
    (n_positions, n_windows), dtype = char_ids.shape, weights.gates.dtype
    n_embedded = len(weights.embedding)
    n_hidden = weights.gates.shape[1] // 4
    inputs = np.zeros((2, n_embedded + n_hidden + 1, n_windows), dtype)
    inputs[:, -1] = 1
    hidden = inputs[:, n_embedded:-1]
    gates, scratch = np.empty((2, 2, 4 * n_hidden, n_windows), dtype)
    cell, cell_activation = np.zeros((2, 2, n_hidden, n_windows), dtype)
    control_gates = gates[:, : 3 * n_hidden]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    scores = np.zeros((n_positions, len(weights.transition), n_windows), dtype)

    bidir_ids = _stack_bidirectional(char_ids)
    for position, has_padding in enumerate((bidir_ids == _PADDING).any(axis=(1, 2))):
        for direction in (0, 1):
            weights.embedding.take(
                bidir_ids[position, direction],
                axis=1,
                out=inputs[direction, :n_embedded],
                mode="wrap",
            )
        np.matmul(weights.gates, inputs, out=gates)
        step_inputs = None if caches is None else inputs.copy()
        _softsign(gates, gates, scratch)
        control_gates += 1
        control_gates *= 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=cell_activation)
        if has_padding:
            cell *= (bidir_ids[position, :, None] != _PADDING).astype(dtype)
        _softsign(cell, cell_activation, cell_activation)
        np.multiply(output_gate, cell_activation, out=hidden)
        forward, backward = weights.emission @ inputs[:, n_embedded:]
        scores[position] += forward
        scores[-1 - position] += backward
        if caches is not None:
            caches.append(
                _StepCache(
                    step_inputs,
                    gates.copy(),
                    cell.copy(),
                    inputs[:, n_embedded:].copy(),
                )
            )
    return scores


def _mask_padding(scores: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
    position, window = np.nonzero(char_ids == _PADDING)
    scores[position, 1:, window] = -np.inf
    return scores


def _crf_loss(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of the tags and its gradients with the scaled forward-backward algorithm."""
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    likelihood = np.exp(shifted)
    exp_transition = np.exp(transition.astype(float))
    alpha = likelihood.copy()
    beta = np.ones_like(likelihood)
    scale = np.empty_like(likelihood[:, :1])
    for position in range(len(scores)):
        if position:
            alpha[position] *= exp_transition.T @ alpha[position - 1]
        scale[position] = alpha[position].sum(axis=0)
        alpha[position] /= scale[position]
    likelihood /= scale
    for position in range(len(scores) - 1, 0, -1):
        beta[position - 1] = exp_transition @ (likelihood[position] * beta[position])

    one_hot = (tags[:, None] == np.arange(len(transition))[:, None]).astype(float)
    observed_counts = np.einsum("pfw,ptw->ft", one_hot[:-1], one_hot[1:])
    expected_counts = exp_transition * np.einsum(
        "pfw,ptw->ft", alpha[:-1], (likelihood * beta)[1:]
    )
    loss = (
        np.log(scale).sum()
        - shifted[one_hot > 0].sum()
        - (observed_counts * transition).sum()
    )
    return (
        loss,
        (alpha * beta - one_hot).astype(scores.dtype),
        (expected_counts - observed_counts).astype(scores.dtype),
    )


def loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the CRF loss on (position, window) ids and tags, and its gradients by backpropagation through time."""
    caches: list[_StepCache] = []
    scores = _mask_padding(emission_scores(weights, char_ids, caches), char_ids)
    loss, d_scores, d_transition = _crf_loss(scores, weights.transition, tags)
    inputs, gates, cell, hidden = map(np.array, zip(*caches, strict=True))
    bidir_ids = _stack_bidirectional(char_ids)
    d_scores = _stack_bidirectional(d_scores)
    n_embedded = len(weights.embedding)

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    softsign_scale = 1 / (1 + np.abs(cell))
    prev_cell = np.concatenate((np.zeros_like(cell[:1]), cell[:-1]))

    def gate_grad(gate: np.ndarray) -> np.ndarray:
        return 2 * np.minimum(gate, 1 - gate) ** 2

    # Local gradients of the cell state (hidden state for the output gate). The loop only applies upstream gradients.
    local_grads = (
        candidate * gate_grad(input_gate),
        prev_cell * gate_grad(forget_gate),
        cell * softsign_scale * gate_grad(output_gate),
    )
    d_gates = np.concatenate(
        (*local_grads, input_gate * (1 - np.abs(candidate)) ** 2), axis=2
    )
    d_hidden_d_cell = output_gate * softsign_scale**2
    text_mask = (bidir_ids[:, :, None] != _PADDING).astype(cell.dtype)
    d_hidden_from_scores = weights.emission[:, :, :-1].mT @ d_scores
    d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), cell.dtype)
    d_cell = np.zeros_like(cell[0])
    for position in reversed(range(len(inputs))):
        d_hidden = (
            d_hidden_from_scores[position] + d_inputs[position + 1, :, n_embedded:-1]
        )
        d_cell = (d_cell + d_hidden * d_hidden_d_cell[position]) * text_mask[position]
        d_gates[position] *= np.concatenate((d_cell, d_cell, d_hidden, d_cell), axis=1)
        np.matmul(weights.gates.mT, d_gates[position], out=d_inputs[position])
        d_cell *= forget_gate[position]

    d_embedding = [
        np.bincount(bidir_ids.ravel(), d_inputs[:-1, :, row].ravel(), _PADDING + 1)
        for row in range(n_embedded)
    ]
    return loss, Weights(
        np.array(d_embedding, cell.dtype),
        (d_gates @ inputs.mT).sum(0),
        (d_scores @ hidden.mT).sum(0),
        d_transition,
    )


def _may_contain_span(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Return False for windows where no span can outscore "outside", even with the best tag and transition per step."""
    relative = transition - transition[0, 0]
    upper_bound = scores[:, 1:].max(axis=1, initial=-np.inf) - scores[:, 0]
    enter_score, extend_score, exit_score = (
        block.max(initial=-np.inf)
        for block in (relative[0, 1:], relative[1:, 1:], relative[1:, 0])
    )
    for position in range(1, len(upper_bound)):
        upper_bound[position] += np.maximum(
            upper_bound[position - 1] + extend_score, enter_score
        )
    return (upper_bound.max(axis=0) + exit_score > 0) | (upper_bound[-1] > 0)


def viterbi(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring (position, window) tags from (position, tag, window) scores."""
    tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
    if (windows := np.flatnonzero(_may_contain_span(scores, transition))).size:
        path_scores = scores.take(windows, axis=2)
        next_transition = 0
        for position in range(1, len(path_scores)):
            path_scores[position] += (
                path_scores[position - 1, :, None] + transition[:, :, None]
            ).max(axis=0)
        for position in reversed(range(len(path_scores))):
            tags[position, windows] = best_tags = (
                path_scores[position] + next_transition
            ).argmax(axis=0)
            next_transition = transition[:, best_tags]
    return tags


def _window_matrix(
    stream: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    """Stack a stream's windows as columns. Each ends in padding, so its tags are independent of the other windows."""
    steps = np.arange(lengths.max() + 1)[:, None]
    return np.where(
        steps < lengths, stream.take(starts + steps, mode="clip"), np.uint8(pad_value)
    )


class _Windows(NamedTuple):
    """Overlapping windows over concatenated texts. Each supplies the tags from ``own_start`` to ``own_end``."""

    start: np.ndarray
    length: np.ndarray
    own_start: np.ndarray
    own_end: np.ndarray

    @classmethod
    def over(cls, offsets: np.ndarray, width: int, margin: int) -> "_Windows":
        stride = width - 2 * margin
        if stride < 1:
            raise ValueError(
                f"a window of {width} characters has no room between margins of {margin}"
            )
        counts = -(-np.diff(offsets) // stride)
        text_start = np.repeat(offsets[:-1], counts)
        text_end = np.repeat(offsets[1:], counts)
        own_start = text_start + stride * positions_within_runs(counts)
        own_end = np.minimum(own_start + stride, text_end)
        start = np.maximum(own_start - margin, text_start)
        return cls(
            start, np.minimum(own_end + margin, text_end) - start, own_start, own_end
        )


@dataclass(frozen=True)
class Tagger:
    """A trained model with a few thousand parameters, regardless of the size of the training set."""

    kinds: tuple[str, ...]
    weights: Weights

    def find_spans(
        self,
        texts: Sequence[str],
        width: int = WINDOW_CHARS,
        margin: int = MARGIN_CHARS,
    ) -> list[list[Span]]:
        """Predict the spans in each text, using overlapping windows that cover every character.

        Where windows overlap, a character is tagged by the one with more surrounding context. Spans are
        then extracted from the whole text's tags, so a span that crosses a window boundary is not split.
        """
        stream = _encode_chars("".join(texts))
        offsets = lengths_to_offsets([len(text) for text in texts])
        windows = _Windows.over(offsets, width, margin)
        tags = np.zeros(len(stream), np.uint8)
        by_length = np.argsort(windows.length, kind="stable")
        for batch_idx in (
            by_length[i : i + _WINDOW_BATCH_SIZE]
            for i in range(0, len(by_length), _WINDOW_BATCH_SIZE)
        ):
            char_ids = _window_matrix(
                stream, windows.start[batch_idx], windows.length[batch_idx], _PADDING
            )
            scores = _mask_padding(emission_scores(self.weights, char_ids), char_ids)
            decoded = viterbi(scores, self.weights.transition)
            position, column = np.nonzero(decoded)
            window_idx = batch_idx[column]
            stream_idx = windows.start[window_idx] + position
            is_owned = (windows.own_start[window_idx] <= stream_idx) & (
                stream_idx < windows.own_end[window_idx]
            )
            tags[stream_idx[is_owned]] = decoded[position, column][is_owned]

        spans: list[list[Span]] = [[] for _ in texts]
        bounds = np.union1d(np.flatnonzero(tags[1:] != tags[:-1]) + 1, offsets)
        for run in np.flatnonzero(tags[bounds[:-1]]):
            text_idx = np.searchsorted(offsets, bounds[run], side="right") - 1
            spans[text_idx].append(
                Span(
                    self.kinds[tags[bounds[run]] - 1],
                    *(bounds[run : run + 2] - offsets[text_idx]).tolist(),
                )
            )
        return spans


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and the Adam schedule for training on windows of ``window_chars`` characters."""

    n_embedded: int = 8
    n_hidden: int = 16
    steps: int = 2000
    batch_windows: int = 32
    window_chars: int = 80
    learning_rate: float = 0.03
    seed: int = 0


def init_weights(
    n_tags: int, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    n_hidden = config.n_hidden
    n_inputs = config.n_embedded + config.n_hidden + 1
    embedding = rng.normal(0, 1, (config.n_embedded, _PADDING + 1))
    # Initialize each class (digits, lowercase, uppercase) with similar embeddings, so rare characters act like the rest.
    for in_class in (str.isdigit, str.islower, str.isupper):
        members = [char_id for char_id in range(_OTHER) if in_class(chr(char_id))]
        embedding[:, members] = embedding[:, members[:1]] + 0.1 * embedding[:, members]
    gates = rng.normal(0, n_inputs**-0.5, (2, 4 * n_hidden, n_inputs))
    gates[:, n_hidden : 2 * n_hidden, -1] = np.linspace(0, 6, n_hidden)
    emission = rng.normal(0, n_hidden**-0.5, (2, n_tags, n_hidden + 1))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embedding, gates, emission, 4 * np.eye(n_tags) - 4)
        )
    )


def _batches(
    examples: Sequence[Example],
    kinds: Sequence[str],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    stream = _encode_chars("".join(text for text, _ in examples))
    offsets = lengths_to_offsets([len(text) for text, _ in examples])
    if not len(stream):
        raise ValueError("there is no text to train on")
    tags = np.zeros(len(stream), np.uint8)
    for offset, example in zip(offsets, examples, strict=False):
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = kinds.index(kind) + 1
    windows = _Windows.over(offsets, config.window_chars, 0)
    for _ in range(config.steps):
        batch_idx = rng.integers(len(windows.start), size=config.batch_windows)
        starts = windows.start[batch_idx]
        lengths = windows.length[batch_idx]
        yield _window_matrix(stream, starts, lengths, _PADDING), _window_matrix(
            tags, starts, lengths, 0
        )


def train_tagger(
    examples: Sequence[Example], config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger for the span kinds labelled in the examples. Training is deterministic."""
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    rng = np.random.default_rng(config.seed)
    weights = init_weights(len(kinds) + 1, config, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (char_ids, tags) in enumerate(_batches(examples, kinds, config, rng), 1):
        _, gradients = loss_and_gradients(weights, char_ids, tags)
        grad_norm = sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        clip_scale = 1 / max(grad_norm, config.batch_windows)
        step_size = (
            config.learning_rate
            * min(1, 2 * (1 - step / config.steps))
            * (1 - 0.99**step) ** 0.5
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient * clip_scale - m)
            v += 0.01 * ((gradient * clip_scale) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return Tagger(kinds, weights)
