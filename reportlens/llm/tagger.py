"""A character tagger in numpy: a bidirectional LSTM whose scores a conditional random field turns into labels."""

from __future__ import annotations

import numpy as np

WINDOW = 64
STEP = 32
CHARACTERS = 132  # ASCII, then other lower-case letters, other capitals, anything else, and padding


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    out = np.minimum(points, 130).astype(np.int64)
    for i in np.flatnonzero(points > 127):
        out[i] = 128 if text[i].islower() else 129 if text[i].isupper() else 130
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Labels 0 (none) to ``labels`` - 1 for each character; all weights are in ``w``."""

    def __init__(self, labels: int, hidden: int = 20, width: int = 12, seed: int = 7) -> None:
        draw, self.hidden = np.random.default_rng(seed), hidden
        new = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"letters": new(CHARACTERS, width) * 4, "out": new(2 * hidden, labels), "bias": np.zeros(labels, np.float32), "moves": np.zeros((labels, labels), np.float32)}
        for way in ("right", "left"):
            self.w |= {way: new(width + hidden, 4 * hidden), f"{way}_bias": np.repeat(np.float32([1, 0, 0, 0]), hidden)}

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """LSTM outputs for inputs of shape (time, rows, width), with what the backward pass needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        out, tape = np.empty((*x.shape[:2], self.hidden), np.float32), []
        for t, now in enumerate(x):
            joined = np.concatenate([now, h], 1)
            gates = joined @ self.w[way] + self.w[f"{way}_bias"]
            f, i, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, 1)
            g, before = np.tanh(gates[:, 3 * self.hidden :]), c
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            tape.append((joined, f, i, o, g, before, c))
        return out, tape

    def _back(self, tape: list, grad: np.ndarray, way: str, grads: dict) -> np.ndarray:
        width = self.w[way].shape[0] - self.hidden
        to_x = np.empty((*grad.shape[:2], width), np.float32)
        dh = dc = np.zeros(grad.shape[1:], np.float32)
        for t in range(len(tape) - 1, -1, -1):
            joined, f, i, o, g, before, c = tape[t]
            dh, cell = dh + grad[t], np.tanh(c)
            dc = dc + dh * o * (1 - cell**2)
            d = np.concatenate([dc * before * f * (1 - f), dc * g * i * (1 - i), dh * cell * o * (1 - o), dc * i * (1 - g**2)], 1)
            grads[way] += joined.T @ d
            grads[f"{way}_bias"] += d.sum(0)
            back = d @ self.w[way].T
            to_x[t], dh, dc = back[:, :width], back[:, width:], dc * f
        return to_x

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Per character of each window (rows, time) the score of every label."""
        x = self.w["letters"][chars.T]
        right, left = self._run(x, "right")[0], self._run(x[::-1], "left")[0][::-1]
        return (np.concatenate([right, left], 2) @ self.w["out"] + self.w["bias"]).transpose(1, 0, 2)

    def _gradients(self, chars: np.ndarray, labels: np.ndarray) -> dict:
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        x, moves = self.w["letters"][chars.T], self.w["moves"]
        (right, tape_r), (left, tape_l) = self._run(x, "right"), self._run(x[::-1], "left")
        both = np.concatenate([right, left[::-1]], 2)
        unary = both @ self.w["out"] + self.w["bias"]
        length, rows, k = unary.shape
        ahead, behind = np.empty_like(unary), np.zeros_like(unary)
        ahead[0] = unary[0]
        for t in range(1, length):
            ahead[t] = unary[t] + _total(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _total(moves + (unary[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _total(ahead[-1], 1)[None, :, None]
        wrong = np.exp(ahead + behind - whole) - np.eye(k, dtype=np.float32)[labels.T]
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (unary[1:] + behind[1:])[:, :, None, :] - whole[..., None]).sum((0, 1))
        np.subtract.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        grads["moves"] += pairs
        grads["out"] += np.tensordot(both, wrong, ((0, 1), (0, 1)))
        grads["bias"] += wrong.sum((0, 1))
        to_both = wrong @ self.w["out"].T
        to_x = self._back(tape_r, to_both[..., : self.hidden], "right", grads)
        to_x += self._back(tape_l, to_both[::-1, :, self.hidden :], "left", grads)[::-1]
        np.add.at(grads["letters"], chars.T, to_x)
        return {key: g / rows for key, g in grads.items()}

    def fit(self, chars: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.015, seed: int = 7) -> None:
        """Maximise the likelihood of the labels of windows (rows, time), by Adam on batches in random order."""
        draw, waiting = np.random.default_rng(seed), np.zeros(0, np.int64)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            if len(waiting) < min(batch, len(chars)):
                waiting = np.append(waiting, draw.permutation(len(chars)))
            rows, waiting = waiting[:batch], waiting[batch:]
            slower = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(chars[rows], labels[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.w[k] -= np.float32(slower) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)

    def label(self, texts: list[np.ndarray], most_rows: int = 512) -> list[np.ndarray]:
        """The best labels of each whole text, given as character codes.

        Overlapping windows are scored; where they overlap, a window counts the
        more the further a character is from its ends. One best path through the
        whole text then settles all windows together.
        """
        edge = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
        places = [(i, at) for i, text in enumerate(texts) for at in range(0, max(1, len(text) - WINDOW + STEP), STEP)]
        padded = [np.pad(text, (0, WINDOW + STEP), constant_values=131) for text in texts]
        sums = [np.zeros((len(text), len(self.w["bias"]) + 1), np.float32) for text in padded]
        for low in range(0, len(places), most_rows):
            part = places[low : low + most_rows]
            found = self.scores(np.stack([padded[i][at : at + WINDOW] for i, at in part]))
            for (i, at), score in zip(part, found, strict=True):
                sums[i][at : at + WINDOW, :-1] += edge * score
                sums[i][at : at + WINDOW, -1:] += edge
        return self._paths([s[: len(text), :-1] / s[: len(text), -1:] for s, text in zip(sums, texts, strict=True)])

    def _paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi for all texts at once, the longest first, so that those still going are a prefix."""
        order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
        lengths = np.array([len(scores[i]) for i in order])
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(scores)
        if not len(lengths) or not lengths[0]:
            return out
        best, back = np.stack([scores[i][0] for i in order if len(scores[i])]), []
        for t in range(1, lengths[0]):
            going = int((lengths > t).sum())
            via = best[:going, :, None] + self.w["moves"]
            back.append(via.argmax(1))
            best[:going] = via.max(1) + np.stack([scores[i][t] for i in order[:going]])
        for row, i in enumerate(order):
            path = [int(best[row].argmax())] if lengths[row] else []
            for t in range(lengths[row] - 2, -1, -1):
                path.append(int(back[t][row, path[-1]]))
            out[i] = np.array(path[::-1])
        return out
