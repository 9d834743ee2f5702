"""A small causal self-attention language model over subword ids, written in numpy.

The next token is predicted in two steps: attention gives a distribution over
classes of tokens, and within its class a token has its share of the counted
tokens. Long texts are read in windows that overlap, and each token is scored
once, in the first window that holds it.
"""

from __future__ import annotations

import numpy as np

from .quality import Adam

SPAN, CONTEXT = 32, 8  # tokens of a window, and of those the ones that only give context to the rest
CLASSES = 64
BOUND = 50  # of logits, so that their exponentials stay in range
LEAST_SLOPE = 1e-12  # a rare token has a small part in the mean over a batch, and is to learn from it all the same
_EARLIER = np.tri(SPAN, dtype=np.float32)


def _bounded(logits: np.ndarray) -> np.ndarray:
    within = logits.size == 0 or (logits.max() <= BOUND and logits.min() >= -BOUND)
    return logits if within else np.clip(logits, -BOUND, BOUND, out=logits)


def _turned(x: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed, as a copy: products with it are faster than with a view."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


class AttentionModel:
    def __init__(self, vocabulary: int, width: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.start, self.width = vocabulary, width
        shapes = {"tokens": (vocabulary + 1, width), "places": (SPAN, width), "ask": (width, width), "key": (width, width),
                  "value": (width, width), "mix": (width, width), "out": (width, CLASSES), "out_bias": (CLASSES,)}
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        self.classes = np.zeros(vocabulary, np.int64)
        self.shares = np.zeros(vocabulary, np.float32)  # log of a token's share of its class

    def _classify(self, ids: np.ndarray, times: np.ndarray | None = None) -> None:
        """Classes of about equal weight, from the most to the least frequent tokens.

        Each of ``ids`` counts once, or as often as ``times`` says.
        """
        counts = np.bincount(ids, times, len(self.classes)) + 0.05
        order = np.argsort(-counts, kind="stable")
        before = np.cumsum(counts[order]) - counts[order]
        self.classes[order] = (before / counts.sum() * CLASSES).astype(np.int64)
        self.shares = np.log(counts / np.bincount(self.classes, counts)[self.classes]).astype(np.float32)

    def rows(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All weights as rows of ``width`` numbers, and the tokens that each row learnt from, given how often each was ``seen``."""
        parts = {k: v.reshape(-1, self.width) for k, v in self.weights.items()}
        learnt = [seen if k == "tokens" else np.full(len(v), seen.sum()) for k, v in parts.items()]
        return np.concatenate(list(parts.values())), np.concatenate(learnt)

    def set_rows(self, at: np.ndarray, values: np.ndarray) -> None:
        rows = self.rows(np.zeros(self.start + 1, np.int64))[0]
        rows[at] = values
        ends = np.cumsum([v.size // self.width for v in self.weights.values()])[:-1]
        self.weights = {k: part.reshape(v.shape) for (k, v), part in zip(self.weights.items(), np.split(rows, ends))}

    def _products(self) -> tuple[np.ndarray, np.ndarray]:
        """What is asked of earlier places and what they give, each as one matrix: two of the weights never act apart."""
        w = self.weights
        return (w["ask"] @ w["key"].T) * w["ask"].dtype.type(self.width**-0.5), w["value"] @ w["mix"]

    def _forward(self, seen: np.ndarray, first: int = 0) -> tuple:
        """Exponentials of the class logits from place ``first`` on, their sums, and the steps that led there."""
        w, (asked, given) = self.weights, self._products()
        x = w["tokens"].take(seen, 0)
        x += w["places"]
        own = x[:, first:]
        ask = (own.reshape(-1, self.width) @ asked).reshape(own.shape)
        gift = (x.reshape(-1, self.width) @ given).reshape(x.shape)
        heed = _bounded(ask @ _turned(x))
        np.exp(heed, out=heed)
        heed *= _EARLIER[first:]
        heed /= (heed.reshape(-1, SPAN) @ np.ones(SPAN, x.dtype)).reshape(*own.shape[:2], 1)
        state = np.ones((*own.shape[:2], self.width + 1), x.dtype)  # the last column stands for the bias
        np.add(heed @ gift, own, out=state[:, :, :-1])
        logits = state.reshape(-1, self.width + 1) @ np.vstack([w["out"], w["out_bias"]])
        odds = np.exp(_bounded(logits), out=logits)
        return odds, odds @ np.ones(CLASSES, x.dtype), x, ask, gift, heed, state

    def learn(self, seen: np.ndarray, following: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the next tokens' classes, and its slopes. Where a text has ended nothing is learnt."""
        loss, slopes, tokens = self._learn(seen, following)
        every = np.zeros_like(self.weights["tokens"])
        every[tokens] = slopes["tokens"]
        return loss, slopes | {"tokens": every}

    def _learn(self, seen: np.ndarray, following: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """As ``learn``, but with slopes of the ``seen`` tokens only, and these tokens."""
        error, total, x, ask, gift, heed, state = self._forward(seen)
        w, (asked, given), scale = self.weights, self._products(), x.dtype.type(self.width**-0.5)
        following = following.ravel()
        counts = following < self.start
        own = self.classes.take(np.where(counts, following, 0)) + np.arange(0, error.size, CLASSES)
        weight = (counts / max(1, counts.sum())).astype(x.dtype)
        flat = error.reshape(-1)
        loss = -float((np.log(flat.take(own)) - np.log(total)) @ weight)
        error *= (weight / total)[:, None]
        flat[own] -= weight

        def across(a, b):
            return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

        d_state = (error @ w["out"].T).reshape(x.shape)
        d_heed = d_state @ _turned(gift)
        d_heed *= heed
        d_heed -= heed * (d_heed.reshape(-1, SPAN) @ np.ones(SPAN, x.dtype)).reshape(*seen.shape, 1)
        d_ask, d_gift = d_heed @ x, heed.transpose(0, 2, 1) @ d_state
        d_asked, d_given = across(x, d_ask) * scale, across(x, d_gift)
        d_out = (state.transpose(0, 2, 1) @ error.reshape(*seen.shape, CLASSES)).sum(0)
        slopes = {"out": d_out[:-1], "out_bias": d_out[-1],
                  "ask": d_asked @ w["key"], "key": d_asked.T @ w["ask"],
                  "value": d_given @ w["mix"].T, "mix": w["value"].T @ d_given}
        d_x = d_heed.transpose(0, 2, 1) @ ask
        d_x += d_state
        d_x = d_x.reshape(-1, self.width)
        d_x += d_ask.reshape(d_x.shape) @ asked.T
        d_x += d_gift.reshape(d_x.shape) @ given.T
        slopes["places"] = d_x.reshape(x.shape).sum(0)
        order = np.argsort(seen, axis=None)
        ordered = seen.ravel()[order]
        firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        slopes["tokens"] = np.add.reduceat(d_x.take(order, 0), firsts)
        return loss, slopes, ordered[firsts]

    def fit(self, texts: list[np.ndarray], steps: int | None = None, batch: int = 64,
            counted: tuple[np.ndarray, np.ndarray] | None = None, adam: Adam | None = None) -> AttentionModel:
        """Learn from windows of the texts' ids in random order.

        Every token is learnt once, or windows are drawn again until ``steps`` batches are done. ``counted`` holds ids and how
        often each occurs, if more texts than these are to be counted; a model without classes counts these texts.
        """
        texts = [t for t in texts if len(t)]
        if counted or not self.shares.any():
            self._classify(*counted or [np.concatenate([np.zeros(0, np.int64), *texts])])
        if not texts:
            return self
        stream = np.concatenate([np.append(self.start, t) for t in texts] + [np.full(2 * SPAN, self.start)]).astype(np.int64)
        rng, adam, done = np.random.default_rng(2), adam or Adam(self.weights, 0.01, LEAST_SLOPE), 0
        while not done or done < (steps or 0):
            starts = rng.permutation(np.arange(rng.integers(SPAN) if done else 0, len(stream) - SPAN, SPAN))
            for at in range(0, len(starts), batch):
                seen = stream[starts[at:at + batch, None] + np.arange(SPAN + 1)]
                _, slopes, tokens = self._learn(seen[:, :-1], seen[:, 1:])
                adam.update(slopes, {"tokens": tokens})
                done += 1
                if done == steps:
                    break
        return self

    def score(self, texts: list[np.ndarray], batch: int = 128) -> np.ndarray:
        """Natural log-probability of each text's ids."""
        total = np.zeros(len(texts))
        lengths = np.array([len(t) for t in texts], np.int64)
        if not lengths.sum():
            return total
        stream = np.concatenate([np.append(self.start, t) for t in texts] + [np.full(SPAN, self.start)]).astype(np.int64)
        firsts = np.cumsum(lengths + 1) - lengths - 1
        step = SPAN - CONTEXT
        windows = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - SPAN) // step)), 0)
        text = np.repeat(np.arange(len(texts)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        for later in (False, True):  # all but a text's first window score only what follows their context
            chosen, first = np.flatnonzero((number > 0) == later), CONTEXT * later
            for start in range(0, len(chosen), batch):
                own = text[chosen[start:start + batch]]
                offset = number[chosen[start:start + batch], None] * step + np.arange(SPAN)
                at = np.minimum(firsts[own, None] + offset, len(stream) - 2)
                odds, whole = self._forward(stream[at], first)[:2]
                new = offset[:, first:] < lengths[own, None]
                following = np.where(new, stream[at[:, first:] + 1], 0)
                picked = odds.reshape(-1).take(self.classes[following].ravel() + np.arange(0, odds.size, CLASSES))
                picked = (np.log(picked) - np.log(whole)).reshape(new.shape) + self.shares[following]
                total += np.bincount(own, np.where(new, picked, 0).sum(axis=1, dtype=np.float64), len(texts))
        return total
