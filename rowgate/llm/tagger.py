"""A character tagger in numpy: two LSTMs, one for each direction, under a conditional random field.

It learns from windows of characters with a tag each. Long stretches are read in overlapping windows; the
tag scores of a character are averaged over the windows that hold it, by how far it is from their edges,
and one best path of tags is then found for the whole stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW, STEP = 64, 32

#: Symbols: 0 padding, 1 lower case, 2 upper case, 3 beyond ASCII, then digit, space and every mark.
_SYMBOL = np.full(128, 1, np.int64)
_SYMBOL[65:91] = 2
_SYMBOL[48:58] = 4
_MARKS = [c for c in range(128) if not chr(c).isalnum()]
_SYMBOL[_MARKS] = np.arange(5, 5 + len(_MARKS))
SYMBOLS = 5 + len(_MARKS)


def symbols(text: str) -> np.ndarray:
    """The symbol of each character."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where(code < 128, _SYMBOL[np.minimum(code, 127)], 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """log(sum(exp(x)))."""
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights by name: input, recurrent and bias of each direction, output, and tag transitions."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(tags: int, hidden: int = 16, seed: int = 3) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        w = {"out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
        for side in ("ahead", "back"):
            w |= {f"{side}_in": draw(SYMBOLS, 4 * hidden), f"{side}_rec": draw(hidden, 4 * hidden)}
            w[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember at first
        return Tagger(w)

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States of one direction, (time, row, unit), and what its gradient needs."""
        given, rec = self.weights[f"{side}_in"], self.weights[f"{side}_rec"]
        n = len(rec)
        h, c = np.zeros((len(x), n), np.float32), np.zeros((len(x), n), np.float32)
        out, kept = np.zeros((x.shape[1], len(x), n), np.float32), []
        for t in range(x.shape[1]) if side == "ahead" else reversed(range(x.shape[1])):
            gate = given[x[:, t]] + h @ rec
            i, f, o = (_sigmoid(gate[:, k * n:(k + 1) * n]) for k in range(3))
            g = np.tanh(gate[:, 3 * n:])
            kept.append((t, h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
        return out, kept

    def _learn(self, x: np.ndarray, side: str, kept: list, slope: np.ndarray, grads: dict) -> None:
        """Gradient of one direction, back through its steps."""
        rec = self.weights[f"{side}_rec"]
        given = grads[f"{side}_in"] = np.zeros_like(self.weights[f"{side}_in"])
        again = grads[f"{side}_rec"] = np.zeros_like(rec)
        dh = dc = np.zeros_like(kept[0][1])
        for t, h, c, i, f, o, g in reversed(kept):
            now = np.tanh(f * c + i * g)
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - now**2)
            gate = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g**2)])
            np.add.at(given, x[:, t], gate)
            again += h.T @ gate
            dh, dc = gate @ rec.T, dc * f

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of windows of symbols: (time, row, tag)."""
        both = np.concatenate([self._read(x, side)[0] for side in ("ahead", "back")], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags of full windows, and its gradient."""
        (ahead, kept), (back, kept_back) = self._read(x, "ahead"), self._read(x, "back")
        both = np.concatenate([ahead, back], axis=2)
        score, move = both @ self.weights["out"] + self.weights["out_bias"], self.weights["next"]
        steps, rows, _ = score.shape
        into, onward = np.zeros_like(score), np.zeros_like(score)
        into[0] = score[0]
        for t in range(1, steps):
            into[t] = score[t] + _total(into[t - 1][:, :, None] + move, 1)
            onward[-t - 1] = _total(move + (score[-t] + onward[-t])[:, None], 2)
        whole = _total(into[-1], 1)
        slope = np.exp(into + onward - whole[None, :, None])
        at, row = np.arange(steps)[:, None], np.arange(rows)
        gold = tags.T
        slope[at, row, gold] -= 1
        step = np.exp(into[:-1, :, :, None] + move + (score[1:] + onward[1:])[:, :, None] - whole[None, :, None, None]).sum((0, 1))
        np.add.at(step, (gold[:-1], gold[1:]), -1)
        loss = whole.sum() - score[at, row, gold].sum() - move[gold[:-1], gold[1:]].sum()
        slope, step = slope / rows, step / rows
        grads = {"next": step, "out": np.tensordot(both, slope, ((0, 1), (0, 1))), "out_bias": slope.sum((0, 1))}
        inner = slope @ self.weights["out"].T
        half = ahead.shape[2]
        self._learn(x, "ahead", kept, inner[:, :, :half], grads)
        self._learn(x, "back", kept_back, inner[:, :, half:], grads)
        return float(loss / rows), grads

    def train(self, x: np.ndarray, tags: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 4) -> float:
        """Fit to windows of symbols with a tag for each; returns the last round's mean loss."""
        rng, step, loss = np.random.default_rng(seed), 0, 0.0
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(rounds):
            losses = []
            order = rng.permutation(len(x))
            for part in np.split(order, range(batch, len(x), batch)):
                loss, grads = self.gradient(x[part], tags[part])
                losses.append(loss)
                step += 1
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    self.weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def decode(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags of each stretch of symbols, whatever its length."""
        starts = [np.arange(0, max(len(s) - WINDOW + STEP, 1), STEP) for s in stretches]
        windows = np.zeros((sum(map(len, starts)), WINDOW), np.int64)
        k = 0
        for s, begin in zip(stretches, starts, strict=True):
            for a in begin:
                windows[k, :len(s[a:a + WINDOW])] = s[a:a + WINDOW]
                k += 1
        near = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0
        found, k = [], 0
        scores = np.concatenate([self.scores(windows[i:i + 2048]) for i in range(0, len(windows), 2048)], axis=1) if len(windows) else None
        for s, begin in zip(stretches, starts, strict=True):
            total, weight = np.zeros((begin[-1] + WINDOW, scores.shape[2])), np.zeros(begin[-1] + WINDOW)
            for a in begin:
                total[a:a + WINDOW] += near[:, None] * scores[:, k]
                weight[a:a + WINDOW] += near
                k += 1
            found.append(self._path(total[:len(s)] / weight[:len(s), None]))
        return found

    def _path(self, score: np.ndarray) -> np.ndarray:
        move, best, back = self.weights["next"], score[0], []
        for now in score[1:]:
            way = best[:, None] + move
            back.append(way.argmax(0))
            best = way.max(0) + now
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])
