"""A character-level bidirectional LSTM with CRF transitions, written in numpy."""

from __future__ import annotations

import numpy as np

from .quality import Adam

CHARACTERS = 129  # ASCII and one for all others


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Gives each character one of ``tags`` tags; inputs are arrays (batch, length) of character codes."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.3, (2 * hidden, tags)), "out_bias": np.zeros(tags),
                        "moves": np.zeros((tags, tags))}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (CHARACTERS, 4 * hidden))
            self.weights[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember at first
            self.weights[f"{side}_state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States (length, batch, hidden) in reading order, and what the way back needs."""
        h, (batch, length) = self.hidden, codes.shape
        state, cell = np.zeros((2, batch, h), np.float32)
        inputs, within = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        states, kept = np.zeros((length, batch, h), np.float32), []
        for t in range(length):
            z = inputs[codes[:, t]] + state @ within
            gates, new = _sigmoid(z), np.tanh(z[:, 2 * h:3 * h])
            before, earlier = cell, state
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            states[t] = state = gates[:, 3 * h:] * squashed
            kept.append((gates, new, before, squashed, earlier))
        return states, kept

    def _unread(self, codes: np.ndarray, side: str, kept: list, slope: np.ndarray, slopes: dict) -> None:
        h, within = self.hidden, self.weights[f"{side}_state"]
        d_in, d_within = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(within)
        d_state, d_cell = np.zeros((2, len(codes), h), np.float32)
        for t in reversed(range(len(kept))):
            gates, new, before, squashed, earlier = kept[t]
            take, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 3 * h:]
            d_state = d_state + slope[t]
            d_cell = d_cell + d_state * show * (1 - squashed**2)
            z = np.concatenate([d_cell * new * take * (1 - take), d_cell * before * keep * (1 - keep),
                                d_cell * take * (1 - new**2), d_state * squashed * show * (1 - show)], axis=1)
            np.add.at(d_in, codes[:, t], z)
            d_within += earlier.T @ z
            d_state, d_cell = z @ within.T, d_cell * keep
        slopes[f"{side}_in"], slopes[f"{side}_state"] = d_in, d_within

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_ahead = self._read(codes, "ahead")
        back, kept_back = self._read(codes[:, ::-1], "back")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, kept_ahead, kept_back

    def learn(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its slopes."""
        scores, both, kept_ahead, kept_back = self._scores(codes)
        moves, (length, batch, kinds), tags = self.weights["moves"], scores.shape, tags.T
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
            u = length - 1 - t
            back[u] = _log_sum(moves + (scores[u + 1] + back[u + 1])[:, None], 2)
        total = _log_sum(ahead[-1], 1)
        hot = np.eye(kinds, dtype=np.float32)[tags]
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None] - total[:, None, None])
        own = (scores * hot).sum() + moves[tags[:-1], tags[1:]].sum()
        slope = (np.exp(ahead + back - total[:, None]) - hot) / batch
        d_moves = pairs.sum((0, 1))
        np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
        slopes = {"moves": d_moves / batch, "out": np.einsum("tbh,tbk->hk", both, slope), "out_bias": slope.sum((0, 1))}
        d_both = slope @ self.weights["out"].T
        self._unread(codes, "ahead", kept_ahead, d_both[:, :, :self.hidden], slopes)
        self._unread(codes[:, ::-1], "back", kept_back, d_both[::-1, :, self.hidden:], slopes)
        return float(total.sum() - own) / batch, slopes

    def fit(self, batches, rate: float = 0.01) -> Tagger:
        adam = Adam(self.weights, rate)
        for codes, tags in batches:
            slopes = self.learn(codes, tags)[1]
            size = np.sqrt(sum((s**2).sum() for s in slopes.values()))
            adam.update({k: s * min(1, 5 / (size + 1e-9)) for k, s in slopes.items()})
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags (batch, length)."""
        scores = self._scores(codes)[0]
        best, came = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["moves"]
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.array(tags[::-1]).T
