"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are embedded, read by one LSTM in each direction, and scored for
every tag; the CRF adds a score for each step from tag to tag. Training
maximises the likelihood of labelled windows of equal length with Adam.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SYMBOLS = 130  # padding, any character beyond ASCII, and the ASCII characters
EMBEDDING, HIDDEN = 12, 16


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where(codes < 128, codes + 2, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    def __init__(self, tags: int, seed: int = 7, precision: str = "float32"):
        make = np.random.default_rng(seed)
        scale = lambda *shape: make.normal(0, shape[0] ** -0.5, shape)
        self.p = {"embedding": make.normal(0, 0.3, (SYMBOLS, EMBEDDING)), "out": scale(2 * HIDDEN, tags), "out_bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for way in ("forward", "backward"):
            self.p[way] = scale(EMBEDDING + HIDDEN, 4 * HIDDEN)
            self.p[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # gates: input, forget, output; then the candidate
        self.p = {k: v.astype(precision) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction for inputs (time, window, embedding), with what the gradient needs."""
        h = c = np.zeros((x.shape[1], HIDDEN), x.dtype)
        states, kept = np.empty((*x.shape[:2], HIDDEN), x.dtype), []
        for t in range(len(x)):
            joined = np.concatenate((x[t], h), axis=1)
            z = joined @ self.p[way] + self.p[f"{way}_bias"]
            gates, candidate = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, c = c, f * c + i * candidate
            shape = np.tanh(c)
            states[t] = h = o * shape
            kept.append((joined, i, f, o, candidate, before, shape))
        return states, kept

    def _learn(self, kept: list, errors: np.ndarray, way: str, grads: dict) -> np.ndarray:
        """Gradients of one direction from the errors of its states; returns the errors of its inputs."""
        inputs = np.empty((*errors.shape[:2], EMBEDDING), errors.dtype)
        dh = dc = np.zeros(errors.shape[1:], errors.dtype)
        for t in range(len(errors) - 1, -1, -1):
            joined, i, f, o, candidate, before, shape = kept[t]
            dh = dh + errors[t]
            dc = dc + dh * o * (1 - shape**2)
            dz = np.concatenate((dc * candidate * i * (1 - i), dc * before * f * (1 - f), dh * shape * o * (1 - o), dc * i * (1 - candidate**2)), axis=1)
            grads[way] += joined.T @ dz
            grads[f"{way}_bias"] += dz.sum(axis=0)
            back = dz @ self.p[way].T
            inputs[t], dh, dc = back[:, :EMBEDDING], back[:, EMBEDDING:], dc * f
        return inputs

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (window, time, tag) of encoded windows (window, time)."""
        x = self.p["embedding"][windows.T]
        states = np.concatenate((self._read(x, "forward")[0], self._read(x[::-1], "backward")[0][::-1]), axis=2)
        return (states @ self.p["out"] + self.p["out_bias"]).transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        n, length = windows.shape
        x = self.p["embedding"][windows.T]
        ahead, kept_ahead = self._read(x, "forward")
        back, kept_back = self._read(x[::-1], "backward")
        states = np.concatenate((ahead, back[::-1]), axis=2)
        scores, step, gold = states @ self.p["out"] + self.p["out_bias"], self.p["step"], tags.T
        top = scores.max(axis=2, keepdims=True)
        here, onward = np.exp(scores - top), np.exp(step)
        # Chances of all ways up to and after each character, scaled to stay near 1.
        ahead_of, scale, behind = np.empty_like(here), np.empty((length, n, 1), here.dtype), np.ones_like(here)
        for t in range(length):
            some = here[t] * (ahead_of[t - 1] @ onward) if t else here[t]
            scale[t] = some.sum(axis=1, keepdims=True)
            ahead_of[t] = some / scale[t]
        for t in range(length - 2, -1, -1):
            behind[t] = (here[t + 1] * behind[t + 1] / scale[t + 1]) @ onward.T
        errors = ahead_of * behind
        at, rows = np.arange(length)[:, None], np.arange(n)[None, :]
        value = (np.log(scale) + top).sum() - scores[at, rows, gold].sum() - step[gold[:-1], gold[1:]].sum()
        errors[at, rows, gold] -= 1
        pairs = onward * np.tensordot(ahead_of[:-1], here[1:] * behind[1:] / scale[1:], ((0, 1), (0, 1)))
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)

        grads = {k: np.zeros_like(v) for k, v in self.p.items()} | {"step": pairs}
        grads["out"], grads["out_bias"] = np.tensordot(states, errors, ((0, 1), (0, 1))), errors.sum(axis=(0, 1))
        states_errors = errors @ self.p["out"].T
        inputs = self._learn(kept_ahead, states_errors[:, :, :HIDDEN], "forward", grads)
        inputs += self._learn(kept_back, states_errors[::-1, :, HIDDEN:], "backward", grads)[::-1]
        np.add.at(grads["embedding"], windows.T, inputs)
        return value / n, {k: g / n for k, g in grads.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.01, seed: int = 7) -> Tagger:
        make = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for n in range(1, steps + 1):
            chosen = make.integers(0, len(windows), batch)
            _, grads = self.gradients(windows[chosen], tags[chosen])
            size = np.sqrt(sum((g**2).sum() for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1, 5 / size)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] -= rate * (1 - n / (steps + 1)) * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-8)
        return self

    def best_tags(self, scores: Iterable[np.ndarray]) -> bytes:
        """The tags with the highest total score for one run of characters, whose scores may come one after another.

        For each character only the best way into every tag is kept, one byte each.
        """
        total, came = None, bytearray()
        for s in scores:
            if total is None:
                total = s
                continue
            options = total[:, None] + self.p["step"]
            came += options.argmax(axis=0).astype(np.uint8).tobytes()
            total = options.max(axis=0) + s
        found = bytearray([int(total.argmax())])
        for at in range(len(came) - len(total), -1, -len(total)):
            found.append(came[at + found[-1]])
        return bytes(reversed(found))
