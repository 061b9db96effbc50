"""A gated recurrent language model over word ids, in numpy."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN, CLASS_WORDS, WINDOW = 24, 32, 32
#: Matrix products of up to so many multiplications stay in one thread. Spark runs a task per core, so more would only wait for each other.
ONE_THREAD = 1 << 18


def streams(lengths: np.ndarray, count: int) -> list[list[int]]:
    """Documents dealt to at most ``count`` streams of about equal length, longest stream first."""
    heap = [(0, i, []) for i in range(max(1, min(count, len(lengths))))]
    for doc in np.argsort(-lengths, kind="stable"):
        size, i, own = heapq.heappop(heap)
        own.append(int(doc))
        heapq.heappush(heap, (size + int(lengths[doc]), i, own))
    return [own for _, _, own in sorted(heap, key=lambda s: (-s[0], s[1])) if own]


class RecurrentModel:
    """Words 0 to n-1, most frequent first, have ids of their own; id n stands for every rarer word.

    Words of similar frequency form classes: the network gives the class, then
    the word within it. Rare words are a class without members. The biases
    start at the corpus frequencies, so an untrained model is a unigram model.
    """

    def __init__(self, counts: np.ndarray, rare: float, hidden: int = HIDDEN, flat: np.ndarray | None = None):
        self.words, self.hidden = len(counts), hidden
        classes = -(-self.words // CLASS_WORDS)
        self.shapes = {"inputs": (self.words + 2, 3 * hidden), "recurrent": (hidden, 3 * hidden), "inner": (hidden,),
                       "class_weights": (hidden, classes + 1), "class_bias": (classes + 1,),
                       "word_weights": (classes, hidden, CLASS_WORDS), "word_bias": (classes, CLASS_WORDS)}
        if flat is None:
            draw, flat = np.random.default_rng(1), np.zeros(sum(map(int, map(np.prod, self.shapes.values()))), np.float32)
            p = self._views(flat)
            p["inputs"][:] = draw.normal(0, 0.3, p["inputs"].shape)
            p["recurrent"][:] = draw.normal(0, hidden ** -0.5, p["recurrent"].shape)
            padded = np.zeros(classes * CLASS_WORDS)
            padded[:self.words] = np.asarray(counts) + 1.0
            p["class_bias"][:] = np.log(np.append(padded.reshape(classes, CLASS_WORDS).sum(axis=1), rare + 1.0) / (padded.sum() + rare + 1))
            p["word_bias"][:] = np.log(np.maximum(padded, 1e-12)).reshape(classes, CLASS_WORDS)
        self.flat, self.p = flat, self._views(flat)

    def _views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        views, at = {}, 0
        for name, shape in self.shapes.items():
            views[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return views

    def _forward(self, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray):
        n, p = self.hidden, self.p
        # A sigmoid is half of 1 + tanh(x / 2): halve the gates' inputs once for all steps.
        halves = np.repeat(np.array([0.5, 0.5, 1], np.float32), n)
        given, recurrent, starts = p["inputs"][inputs] * halves, p["recurrent"] * halves, fresh.any(axis=1)
        before, new = np.empty((2, *inputs.shape, n), np.float32)
        gates, inner = np.empty((*inputs.shape, 2 * n), np.float32), np.empty_like(new)
        for t in range(len(inputs)):
            before[t] = state
            if starts[t]:
                before[t, fresh[t]] = 0
            act = _product(before[t], recurrent)
            gate = np.tanh(given[t, :, :2 * n] + act[:, :2 * n], out=gates[t])
            gate *= 0.5
            gate += 0.5
            np.add(act[:, 2 * n:], p["inner"], out=inner[t])
            np.tanh(given[t, :, 2 * n:] + gate[:, n:] * inner[t], out=new[t])
            state = new[t] + gate[:, :n] * (before[t] - new[t])
        after = new + gates[..., :n] * (before - new)
        return before, after, gates, inner, new

    def _predict(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None):
        """Natural log-probability of each target; with ``grads``, also the loss gradient of the states."""
        p, rows = self.p, np.arange(len(targets))
        classes = targets // CLASS_WORDS
        classes[targets == self.words] = p["class_bias"].size - 1
        share = _product(states, p["class_weights"]) + p["class_bias"]
        result, back = _log_softmax(share, rows, classes, grads is not None), None
        if grads is not None:
            grads["class_weights"] += _inner_product(states, share)
            grads["class_bias"] += share.sum(axis=0)
            back = _product(share, p["class_weights"].T)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(p["class_bias"].size))
        for c, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if start < end:
                own = order[start:end]
                share = _product(states[own], p["word_weights"][c]) + p["word_bias"][c]
                result[own] += _log_softmax(share, np.arange(len(own)), targets[own] - c * CLASS_WORDS, grads is not None)
                if grads is not None:
                    grads["word_weights"][c] += _inner_product(states[own], share)
                    grads["word_bias"][c] += share.sum(axis=0)
                    back[own] += _product(share, p["word_weights"][c].T)
        return result, back

    def _windows(self, docs: list[np.ndarray], count: int) -> Iterator[tuple]:
        """Windows of the documents' streams: inputs, starts of documents, targets (-1: none) and documents' numbers."""
        lengths = np.array([len(d) for d in docs])
        dealt = streams(lengths, count)
        tokens = [np.concatenate([docs[i] for i in own]) for own in dealt]
        owners = [np.repeat(own, lengths[own]) for own in dealt]
        sizes = np.array([len(t) for t in tokens])
        for start in range(0, sizes.max(initial=0), WINDOW):
            live = int((sizes > start).sum())
            targets, owner = np.full((WINDOW, live), -1), np.full((WINDOW, live), -1)
            before = np.full((2, live), -1)
            for s in range(live):
                part = slice(start, start + WINDOW)
                targets[:len(tokens[s][part]), s], owner[:len(tokens[s][part]), s] = tokens[s][part], owners[s][part]
                if start:
                    before[:, s] = tokens[s][start - 1], owners[s][start - 1]
            fresh = owner != np.vstack([before[1], owner[:-1]])
            yield np.where(fresh, self.words + 1, np.vstack([before[0], targets[:-1]])), fresh, targets, owner

    def _even_windows(self, docs: list[np.ndarray], count: int) -> Iterator[tuple]:
        """Like ``_windows``, but from streams cut to one length wherever that falls, so that every step works on all of them."""
        lengths = np.array([len(d) for d in docs])
        length = max(WINDOW, -(-int(lengths.sum()) // count))
        fill = -int(lengths.sum()) % length
        tokens = np.append(np.concatenate(docs), np.full(fill, -1)).reshape(-1, length).T
        fresh = np.zeros(tokens.size, bool)
        fresh[np.cumsum(lengths) - lengths] = True
        fresh = fresh.reshape(-1, length).T.copy()
        fresh[0] = True
        inputs = np.where(fresh, self.words + 1, np.vstack([tokens[:1], tokens[:-1]]))
        for start in range(0, length, WINDOW):
            part = slice(start, start + WINDOW)
            yield inputs[part], fresh[part], tokens[part]

    def score(self, docs: list[np.ndarray], count: int = 512) -> np.ndarray:
        """Natural log-probability of each document; the state is carried through all windows of a document."""
        total, state = np.zeros(len(docs)), np.zeros((count, self.hidden), np.float32)
        for inputs, fresh, targets, owner in self._windows(docs, count):
            after = self._forward(inputs, fresh, state[:inputs.shape[1]])[1]
            state, real = after[-1], targets >= 0
            total += np.bincount(owner[real], self._predict(after[real], targets[real])[0], len(docs))
        return total

    def gradient(self, inputs, fresh, targets, state) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss of one window, its gradient (truncated at the window's start) and the state after it."""
        n, p, real = self.hidden, self.p, targets >= 0
        flat = np.zeros_like(self.flat)
        grads = self._views(flat)
        before, after, gates, inner, new = self._forward(inputs, fresh, state)
        loss, back = self._predict(after[real], targets[real], grads)
        errors = np.zeros_like(after)
        errors[real] = back
        update, reset, keep = gates[..., :n], gates[..., n:], (~fresh)[..., None].astype(np.float32)
        # How an error in a state changes the update gate, the reset gate and the new part, before their activations.
        slopes = np.empty((*inputs.shape, 3, n), np.float32)
        slopes[..., 0, :] = (before - new) * update * (1 - update)
        slopes[..., 2, :] = (1 - update) * (1 - new ** 2)
        slopes[..., 1, :] = slopes[..., 2, :] * inner * reset * (1 - reset)
        act_slopes = slopes.copy()
        act_slopes[..., 2, :] *= reset
        through, recurrent = update * keep, np.ascontiguousarray(p["recurrent"].T)
        for t in range(len(inputs) - 1, 0, -1):
            act = (errors[t, :, None] * act_slopes[t]).reshape(-1, 3 * n)
            errors[t - 1] += errors[t] * through[t] + _product(act, recurrent) * keep[t]
        given = (errors[:, :, None] * slopes).reshape(-1, 3 * n)
        act = (errors[:, :, None] * act_slopes).reshape(-1, 3 * n)
        grads["recurrent"] += _inner_product(before.reshape(-1, n), act)
        grads["inner"] += act[:, 2 * n:].sum(axis=0)
        order = np.argsort(inputs, axis=None, kind="stable")
        used, first = np.unique(inputs.reshape(-1)[order], return_index=True)
        grads["inputs"][used] = np.add.reduceat(given[order], first)
        return -loss.mean(), flat / real.sum(), after[-1]

    def train(self, docs: list[np.ndarray], least_updates: int, rate: float = 0.01, count: int = 256) -> None:
        """Truncated backpropagation over the documents, again and again until ``least_updates`` steps are done."""
        mean, square, step = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        while step < least_updates and any(map(len, docs)):
            state = np.zeros((count, self.hidden), np.float32)
            for inputs, fresh, targets in self._even_windows(docs, count):
                _, slope, state = self.gradient(inputs, fresh, targets, state[:inputs.shape[1]])
                step += 1
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                self.flat -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)


def _slices(rows: int, columns: int) -> Iterator[slice]:
    step = max(1, ONE_THREAD // columns)
    return (slice(i, i + step) for i in range(0, rows, step))


def _product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights``, in products that numpy computes in one thread."""
    result = np.empty((len(rows), weights.shape[1]), np.result_type(rows, weights))
    for part in _slices(len(rows), weights.size):
        np.matmul(rows[part], weights, out=result[part])
    return result


def _inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``, in products that numpy computes in one thread."""
    return sum(left[part].T @ right[part] for part in _slices(len(left), left.shape[1] * right.shape[1]))


def _log_softmax(logits: np.ndarray, rows: np.ndarray, chosen: np.ndarray, slope: bool) -> np.ndarray:
    """Log-probability of the chosen columns; with ``slope``, the logits become the gradient of the loss."""
    logits -= logits.max(axis=1, keepdims=True)
    result = logits[rows, chosen].astype(np.float64)
    np.exp(logits, out=logits)
    total = logits.sum(axis=1, keepdims=True)
    if slope:
        logits /= total
        logits[rows, chosen] -= 1
    return result - np.log(total[:, 0])
