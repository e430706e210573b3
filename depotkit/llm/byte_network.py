"""A small bidirectional gated recurrent network over bytes, in numpy.

It gives every byte position of a text a distribution over labels. One layer
reads forwards, one backwards; a position's scores add both states. Gates use
x / (1 + |x|) as their curve, which costs a fraction of tanh.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 128  # positions that are read in one go, from an empty state
BLOCK = 2048  # windows that are read side by side


@dataclass
class Layer:
    """Weights of one reading direction for a state of ``h`` numbers: what
    each byte adds to the update gate, reset gate and candidate (256 x 3h),
    what the state adds (h x 3h), and the labels' scores (h x labels)."""

    byte: np.ndarray
    state: np.ndarray
    score: np.ndarray


@dataclass
class Network:
    labels: list[str]
    ahead: Layer
    back: Layer
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.byte, self.ahead.state, self.ahead.score,
                self.back.byte, self.back.state, self.back.score, self.bias]


def _curve(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _forward(layer: Layer, text: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each of the (time, sequence) bytes, and what the gradient needs."""
    h = layer.state.shape[0]
    given = layer.byte[text]
    state = np.zeros((text.shape[1], h), np.float32)
    states, steps = np.empty((*text.shape, h), np.float32), []
    for t in range(len(text)):
        own = state @ layer.state
        gate = 0.5 + 0.5 * _curve(given[t, :, :2 * h] + own[:, :2 * h])
        new = _curve(given[t, :, 2 * h:] + gate[:, h:] * own[:, 2 * h:])
        steps.append((state, gate, own[:, 2 * h:], new))
        state = state + gate[:, :h] * (new - state)
        states[t] = state
    return states, steps


def _backward(layer: Layer, text: np.ndarray, steps: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte and state weights, through time from the last step."""
    h = layer.state.shape[0]
    given, by_state = np.empty((*text.shape, 3 * h), np.float32), np.zeros_like(layer.state)
    carry = np.zeros_like(grad[0])
    for t in range(len(text) - 1, -1, -1):
        state, gate, own, new = steps[t]
        carry = carry + grad[t]
        into_new = carry * gate[:, :h] * (1 - np.abs(new)) ** 2
        into_gate = np.concatenate((carry * (new - state), into_new * own), 1) * 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
        given[t] = np.concatenate((into_gate, into_new), 1)
        total = np.concatenate((into_gate, into_new * gate[:, h:]), 1)
        by_state += state.T @ total
        carry = carry * (1 - gate[:, :h]) + total @ layer.state.T
    flat, by_byte = given.reshape(-1, 3 * h), np.zeros_like(layer.byte)
    order = np.argsort(text, axis=None, kind="stable")
    seen, first = np.unique(text.reshape(-1)[order], return_index=True)
    by_byte[seen] = np.add.reduceat(flat[order], first)
    return by_byte, by_state


def gradients(net: Network, text: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross entropy over all positions and its gradient for every weight.

    ``text`` is (time, sequence); ``weight`` is 0 where a sequence has ended.
    """
    ahead, ahead_steps = _forward(net.ahead, text)
    back, back_steps = _forward(net.back, text[::-1])
    back = back[::-1]
    share = _softmax(ahead @ net.ahead.score + back @ net.back.score + net.bias)
    scale = weight / weight.sum()
    every = np.arange(len(label))
    loss = float(-(np.log(share[:, every, label] + 1e-9) * scale).sum())
    share[:, every, label] -= 1
    share *= scale[:, :, None]
    sums = lambda states: np.einsum("tbh,tbl->hl", states, share, optimize=True)
    ahead_byte, ahead_state = _backward(net.ahead, text, ahead_steps, share @ net.ahead.score.T)
    back_byte, back_state = _backward(net.back, text[::-1], back_steps, (share @ net.back.score.T)[::-1])
    return loss, [ahead_byte, ahead_state, sums(ahead), back_byte, back_state, sums(back), share.sum((0, 1))]


def train(texts: list[bytes], labels: list[str], hidden: int = 8, steps: int = 150, batch: int = 256,
          length: int = 96, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to text samples by backpropagation through time (Adam)."""
    rnd, names = np.random.default_rng(seed), sorted(set(labels))
    draw = lambda *shape: rnd.normal(0, 0.3, shape).astype(np.float32)
    layer = lambda: Layer(draw(256, 3 * hidden), draw(hidden, 3 * hidden), draw(hidden, len(names)))
    net = Network(names, layer(), layer(), np.zeros(len(names), np.float32))
    text = np.zeros((length, len(texts)), np.uint8)
    weight = np.zeros(text.shape, np.float32)
    for k, t in enumerate(texts):
        own = np.frombuffer(t[:length], np.uint8)
        text[:len(own), k], weight[:len(own), k] = own, 1
    label = np.array([names.index(x) for x in labels])
    mean, square = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        pick = rnd.integers(0, len(texts), batch)
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(net.weights(), gradients(net, text[:, pick], label[pick], weight[:, pick])[1], mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and size of all windows of the texts that begin and
    end at the offsets ``at``, the longest windows first."""
    count = -(-np.diff(at) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    begin = at[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    size = np.minimum(at[owner + 1] - begin, WINDOW)
    order = np.argsort(-size, kind="stable")
    return owner[order], begin[order], size[order]


def position_shares(net: Network, raw: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Label distribution of every position of the given windows of ``raw``
    (position, window, label); 0 beyond a window's end."""
    # windows end in order of their size, so those still open are the first ones
    still = len(size) - np.searchsorted(size[::-1], np.arange(1, size[0] + 1), "left")
    share = _read(net.ahead, raw, begin, 1, still)
    back = _read(net.back, raw, begin + size - 1, -1, still)
    full = int(still[-1])
    share[:, :full] += back[::-1, :full]
    for k in range(full, len(size)):
        share[:size[k], k] += back[size[k] - 1::-1, k] if size[k] < len(back) else back[::-1, k]
    share += net.bias
    np.exp(share, share)  # states lie within -1 and 1, so nothing overflows
    share /= (share.reshape(-1, share.shape[2]) @ np.ones((share.shape[2], 1), np.float32)).reshape(*share.shape[:2], 1)
    for k in range(full, len(size)):
        share[size[k]:, k] = 0
    return share


def _read(layer: Layer, raw: np.ndarray, place: np.ndarray, step: int, still: np.ndarray) -> np.ndarray:
    """One direction's label scores after each step, all windows side by side."""
    h = layer.state.shape[0]
    tables = [np.ascontiguousarray(layer.byte[:, k * h:(k + 1) * h]) for k in range(3)]
    states = [np.ascontiguousarray(layer.state[:, k * h:(k + 1) * h]) for k in range(3)]
    state = np.zeros((len(place), h), np.float32)
    room = [np.empty_like(state) for _ in range(5)]
    scores = np.zeros((len(still), len(place), layer.score.shape[1]), np.float32)
    for t, n in enumerate(still):
        seen, own = raw[place[:n] + t * step], state[:n]
        update, reset, new, size, part = (x[:n] for x in room)
        for gate, table, weights in ((update, tables[0], states[0]), (reset, tables[1], states[1])):
            np.take(table, seen, 0, gate, "clip")
            gate += np.matmul(own, weights, part)
            np.abs(gate, size)
            size += 1
            gate /= size
            gate += 1
            gate *= 0.5
        np.take(tables[2], seen, 0, new, "clip")
        np.matmul(own, states[2], part)
        part *= reset
        new += part
        np.abs(new, size)
        size += 1
        new /= size
        new -= own
        new *= update
        own += new
        np.matmul(own, layer.score, scores[t, :n])
    return scores
