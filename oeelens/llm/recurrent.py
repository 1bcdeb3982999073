"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(inputs: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"attend": np.zeros(2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
    for way in ("forward", "back"):
        weights[f"{way}_in"] = rng.normal(0, inputs**-0.5, (inputs, 3 * hidden))
        weights[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)) * 0.5
        weights[f"{way}_bias"] = np.zeros(3 * hidden)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _run(x: np.ndarray, weights: Weights, way: str, steps: list | None) -> np.ndarray:
    """States after each step of ``x`` (steps, windows, inputs); ``steps`` collects what training needs."""
    state_weights = weights[f"{way}_state"]
    hidden = len(state_weights)
    driven = x @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    states = np.empty((*x.shape[:2], hidden), np.float32)
    state = np.zeros((x.shape[1], hidden), np.float32)
    for t in range(len(x)):
        recurrent = state @ state_weights
        gates = _sigmoid(driven[t, :, : 2 * hidden] + recurrent[:, : 2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(driven[t, :, 2 * hidden :] + reset * recurrent[:, 2 * hidden :])
        if steps is not None:
            steps.append((state, recurrent[:, 2 * hidden :], keep, reset, new))
        state = new + keep * (state - new)
        states[t] = state
    return states


def _run_back(x: np.ndarray, weights: Weights, way: str, steps: list, gradient: np.ndarray) -> Weights:
    """Gradients of a direction's weights, given those of its states."""
    state_weights = weights[f"{way}_state"]
    to_state, to_driven = np.zeros_like(state_weights), np.empty((*x.shape[:2], 3 * len(state_weights)), np.float32)
    carried = np.zeros_like(gradient[0])
    for t in range(len(x) - 1, -1, -1):
        state, recurrent, keep, reset, new = steps[t]
        total = gradient[t] + carried
        d_new = total * (1 - keep) * (1 - new**2)
        d_keep = total * (state - new) * keep * (1 - keep)
        d_reset = d_new * recurrent * reset * (1 - reset)
        to_driven[t] = np.hstack([d_keep, d_reset, d_new])
        to_recurrent = np.hstack([d_keep, d_reset, d_new * reset])
        to_state += state.T @ to_recurrent
        carried = total * keep + to_recurrent @ state_weights.T
    flat = to_driven.reshape(-1, to_driven.shape[2])
    return {
        f"{way}_in": x.reshape(len(flat), -1).T @ flat,
        f"{way}_state": to_state,
        f"{way}_bias": flat.sum(axis=0),
    }


def _pool(states: np.ndarray, there: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the steps that are ``there`` and the states' sum under it."""
    strength = np.where(there, states @ weights["attend"], -1e9)
    attention = np.exp(strength - strength.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("tb,tbh->bh", attention, states)


def scores(x: np.ndarray, there: np.ndarray, weights: Weights) -> np.ndarray:
    """The probability of each window of ``x`` (steps, windows, inputs)."""
    states = np.concatenate([_run(x, weights, "forward", None), _run(x[::-1], weights, "back", None)[::-1]], axis=2)
    return _sigmoid(_pool(states, there, weights)[1] @ weights["out"] + weights["bias"])


def gradients(x: np.ndarray, there: np.ndarray, labels: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean log loss over the windows and its gradients."""
    ahead, behind = [], []
    states = np.concatenate(
        [_run(x, weights, "forward", ahead), _run(x[::-1], weights, "back", behind)[::-1]], axis=2
    )
    attention, pooled = _pool(states, there, weights)
    score = _sigmoid(pooled @ weights["out"] + weights["bias"])
    loss = -np.mean(np.log(np.where(labels, score, 1 - score) + 1e-9))
    d_score = ((score - labels) / len(labels)).astype(np.float32)
    d_pooled = d_score[:, None] * weights["out"]
    d_strength = attention * (np.einsum("tbh,bh->tb", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
    d_states = attention[:, :, None] * d_pooled + d_strength[:, :, None] * weights["attend"]
    hidden = states.shape[2] // 2
    return float(loss), {
        "attend": np.einsum("tb,tbh->h", d_strength, states),
        "out": d_score @ pooled,
        "bias": d_score.sum(keepdims=True),
        **_run_back(x, weights, "forward", ahead, d_states[:, :, :hidden]),
        **_run_back(x[::-1], weights, "back", behind, d_states[::-1, :, hidden:]),
    }


class Adam:
    """Steps of gradient descent with a step size per weight."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.count = weights, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradient: Weights) -> None:
        self.count += 1
        for name, value in gradient.items():
            self.mean[name] += 0.1 * (value - self.mean[name])
            self.square[name] += 0.01 * (value**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.count)
            square = self.square[name] / (1 - 0.99**self.count)
            self.weights[name] -= self.rate * mean / (np.sqrt(square) + 1e-8)
