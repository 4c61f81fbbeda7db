"""A small bidirectional gated recurrent network that labels every byte of a sequence.

One gated layer reads the bytes forwards and another backwards; at each position the two states
together give a probability for every label.  Training is backpropagation through time with the
Adam step.  All sequences of one call have the same length, so there is no padding.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class GatedTagger:
    """Weights of the network; ``labels`` are what a position can be labelled as."""

    def __init__(self, labels: list[str], width: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        n = len(labels)
        self.labels, self.width = labels, width
        self.weights = {
            **{f"input_{d}": rng.normal(0, 0.3, (3 * width, 256)).astype("f4") for d in "fb"},
            **{f"state_{d}": rng.normal(0, width**-0.5, (3 * width, width)).astype("f4") for d in "fb"},
            "out": rng.normal(0, 0.1, (n, 2 * width)).astype("f4"),
            "bias": np.zeros((n, 1), "f4"),
        }

    def _layer(self, x: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States of one layer after each step, ``(length, width, sequences)``."""
        w, win, wst = self.width, self.weights[f"input_{way}"], self.weights[f"state_{way}"]
        h = np.zeros((w, x.shape[1]), "f4")
        states = np.empty((len(x), *h.shape), "f4")
        for t, symbols in enumerate(x):
            a, u = win[:, symbols], wst @ h
            gates = a[: 2 * w]
            gates += u[: 2 * w]
            _sigmoid(gates)
            keep, reset, new = a[:w], a[w : 2 * w], a[2 * w :]
            new += reset * u[2 * w :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((h, keep, reset, new, u[2 * w :]))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def _states(self, x: np.ndarray, traces: dict | None = None) -> np.ndarray:
        forward = self._layer(x, "f", None if traces is None else traces["f"])
        backward = self._layer(x[::-1], "b", None if traces is None else traces["b"])[::-1]
        return np.concatenate([forward, backward], axis=1)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = self.weights["out"] @ states + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(self, x: np.ndarray) -> np.ndarray:
        """Label probabilities of every position of the sequences in the columns of ``x``."""
        return self._probabilities(self._states(x))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, with ``y`` the label of each sequence, and its slopes."""
        w, traces = self.width, {"f": [], "b": []}
        states = self._states(x, traces)
        p = self._probabilities(states)
        columns = np.arange(x.shape[1])
        loss = -float(np.log(p[:, y, columns] + 1e-9).mean())
        p[:, y, columns] -= 1
        p /= x.size
        slopes = {"out": np.einsum("tnb,tsb->ns", p, states), "bias": p.sum(axis=(0, 2))[:, None]}
        into = np.einsum("ns,tnb->tsb", self.weights["out"], p)
        for way, symbols, dstates in (("f", x, into[:, :w]), ("b", x[::-1], into[::-1, w:])):
            state = self.weights[f"state_{way}"]
            dstate, dinput = np.zeros_like(state), np.zeros((len(x), 3 * w, x.shape[1]), "f4")
            dh = np.zeros((w, x.shape[1]), "f4")
            for t in range(len(x) - 1, -1, -1):
                h, keep, reset, new, u = traces[way][t]
                dh = dh + dstates[t]
                dnew = dh * (1 - keep) * (1 - new * new)
                da = dinput[t]
                da[:w] = dh * (h - new) * keep * (1 - keep)
                da[w : 2 * w] = dnew * u * reset * (1 - reset)
                da[2 * w :] = dnew
                du = da.copy()
                du[2 * w :] *= reset
                dstate += du @ h.T
                dh = dh * keep + state.T @ du
            hot = np.zeros((x.size, 256), "f4")
            hot[np.arange(x.size), symbols.ravel()] = 1
            slopes[f"input_{way}"] = dinput.transpose(1, 0, 2).reshape(3 * w, -1) @ hot
            slopes[f"state_{way}"] = dstate
        return loss, slopes

    def train(self, sequences: list[bytes], labels: np.ndarray, steps: int = 700, batch: int = 256,
              rate: float = 0.01, seed: int = 7) -> float:
        """Fit to labelled byte sequences, each label equally often; returns the last mean loss."""
        rng = np.random.default_rng(seed)
        lengths = np.array([len(s) for s in sequences])
        weight = lengths / np.bincount(labels, lengths)[labels]
        per_length = np.bincount(lengths, weight)
        of_length = {n: np.flatnonzero(lengths == n) for n in np.flatnonzero(per_length)}
        bytes_of = {n: np.frombuffer(b"".join(sequences[i] for i in at), "u1").reshape(len(at), n) for n, at in of_length.items()}
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            n = int(rng.choice(len(per_length), p=per_length / per_length.sum()))
            at, chance = of_length[n], weight[of_length[n]]
            picked = rng.choice(len(at), batch, p=chance / chance.sum())
            loss, slopes = self.gradients(bytes_of[n][picked].T, labels[at[picked]])
            losses.append(loss)
            pace = rate * (1 - 0.9 * step / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope * slope - square[k])
                self.weights[k] -= pace * mean[k] / (np.sqrt(square[k]) + 1e-8)
        return float(np.mean(losses[-50:]))
