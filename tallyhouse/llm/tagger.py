"""Character-level bidirectional LSTM with conditional-random-field transitions, in numpy.

The network is small on purpose: it reads every character of a collection.
Texts are cut into overlapping windows of equal length that run through the
network side by side, one character of each per step. Every character then
takes its tag from the window in which it stands furthest from an edge, so a
span that crosses windows comes out whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm import crf

WINDOW, OVERLAP = 256, 32

# Character classes: 0 padding, 1 other characters, 2 digits, 3-28 letters, then ASCII punctuation and white space.
_PUNCTUATION = " \t\n\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES = 29 + len(_PUNCTUATION)
_CLASS_OF = np.ones(256, np.uint8)
for _i in range(10):
    _CLASS_OF[48 + _i] = 2
for _i in range(26):
    _CLASS_OF[65 + _i] = _CLASS_OF[97 + _i] = 3 + _i
for _i, _c in enumerate(_PUNCTUATION):
    _CLASS_OF[ord(_c)] = 29 + _i
_ONE_HOT = np.eye(CLASSES, dtype=np.float32)


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS_OF[np.where(codes < 128, codes, 200).astype(np.uint8)]


def _bend(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: the shape of tanh at a fraction of its cost."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=x)


@dataclass
class Tagger:
    """Weights per direction: inputs (4h x CLASSES), recurrent (4h x h); then output (tags x 2h) and transitions.

    Gate rows are input, forget and output gates, then the cell's candidate.
    """

    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, self.output, self.bias, self.transitions]

    def run(self, side: int, chars: np.ndarray, record: list | None = None) -> np.ndarray:
        """Hidden states (steps, h, windows) of one direction over (steps, windows) character classes."""
        table, recurrent = self.inputs[side], self.recurrent[side]
        h = recurrent.shape[1]
        steps, n = chars.shape
        states = np.empty((steps, h, n), table.dtype)
        hidden, cell = np.zeros((h, n), table.dtype), np.zeros((h, n), table.dtype)
        for t in range(steps):
            gates = table.take(chars[t], 1, mode="clip")
            if t:
                gates += recurrent @ hidden
            _bend(gates)
            gates[:3 * h] += 1
            gates[:3 * h] *= 0.5
            before = cell
            cell = gates[h:2 * h] * before
            cell += gates[:h] * gates[3 * h:]
            bent = _bend(cell.copy())
            hidden = np.multiply(gates[2 * h:3 * h], bent, out=states[t])
            if record is not None:
                record.append((gates, before, bent))
        return states

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores (steps, tags, windows)."""
        h = self.recurrent[0].shape[1]
        out = self.output[:, :h] @ self.run(0, chars)
        out += (self.output[:, h:] @ self.run(1, chars[::-1]))[::-1]
        out += self.bias[:, None]
        return out

    def tags(self, chars: np.ndarray) -> np.ndarray:
        """Viterbi tags of windows (steps, windows); tag 0 is "no span"."""
        scores = self.scores(chars)
        tags = np.zeros(chars.shape, np.int8)
        # A path that leaves tag 0 gains at most this much: windows without such a gain are all 0.
        gain = scores[:, 1:].max(1) - scores[:, 0] + 2 * max(0.0, float(self.transitions.max() - self.transitions[0, 0]))
        unsure = np.flatnonzero(gain.max(0) > 0)
        if len(unsure):
            tags[:, unsure] = crf.viterbi(scores[..., unsure].transpose(0, 2, 1), self.transitions)
        return tags

    def tag_texts(self, texts: list[str], batch: int = 2048) -> list[np.ndarray]:
        """Tags of every character of every text, reconciled over the overlapping windows."""
        step = WINDOW - OVERLAP
        chars = [char_classes(t) for t in texts]
        starts = [range(0, max(1, len(c) - OVERLAP), step) for c in chars]
        tags = [np.zeros(len(c), np.int8) for c in chars]
        where = [(i, s) for i, own in enumerate(starts) for s in own if len(chars[i])]
        for first in range(0, len(where), batch):
            part = where[first:first + batch]
            windows = np.zeros((len(part), WINDOW), np.uint8)
            for k, (i, s) in enumerate(part):
                piece = chars[i][s:s + WINDOW]
                windows[k, :len(piece)] = piece
            found = self.tags(np.ascontiguousarray(windows.T))
            for k in np.flatnonzero(found.any(0)).tolist():
                i, s = part[k]
                low = OVERLAP // 2 if s else 0
                high = WINDOW - OVERLAP // 2 if s + WINDOW < len(chars[i]) else len(chars[i]) - s
                tags[i][s + low:s + high] = found[low:high, k]
        return tags


def train(chars: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 8, epochs: int = 15, batch: int = 256,
          rate: float = 0.05, seed: int = 3) -> Tagger:
    """Fit to windows of character classes and their tags, both (windows, steps), with Adam."""
    rng = np.random.default_rng(seed)
    small = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    model = Tagger([small(4 * hidden, CLASSES) for _ in range(2)], [small(4 * hidden, hidden) for _ in range(2)],
                   small(n_tags, 2 * hidden), np.zeros(n_tags, np.float32), np.zeros((n_tags, n_tags), np.float32))
    for table in model.inputs:
        table[hidden:2 * hidden] += 0.5  # remember by default
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    total, step = epochs * -(-len(chars) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(chars))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            step += 1
            gradients = _gradients(model, np.ascontiguousarray(chars[rows].T), tags[rows].T.astype(np.int64))
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradients))
            for w, g, (m, v) in zip(model.weights(), gradients, moments, strict=True):
                g = g * min(1.0, 1 / (norm + 1e-9))
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - 0.9 * step / total) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def _gradients(model: Tagger, chars: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    steps, n = chars.shape
    h, k = model.recurrent[0].shape[1], len(model.bias)
    order = [chars, chars[::-1]]
    records: list[list] = [[], []]
    states = [model.run(side, order[side], records[side]) for side in range(2)]
    both = np.concatenate([states[0], states[1][::-1]], 1)
    lengths = np.full(n, steps)
    scores = (model.output @ both + model.bias[:, None]).transpose(0, 2, 1)
    expected, pairs = crf.marginals(scores, lengths, model.transitions)
    error = ((expected - np.eye(k, dtype=np.float32)[tags]) / n).astype(np.float32).transpose(0, 2, 1)
    back = model.output.T @ error
    inputs, recurrents = [], []
    for side in range(2):
        pull = back[:, :h] if side == 0 else back[::-1, h:]
        recurrent = model.recurrent[side]
        table, moved = np.zeros_like(model.inputs[side]), np.zeros_like(recurrent)
        to_hidden, to_cell = np.zeros((h, n), np.float32), np.zeros((h, n), np.float32)
        for t in range(steps - 1, -1, -1):
            gates, before, bent = records[side][t]
            enter, keep, leave, new = (gates[i * h:(i + 1) * h] for i in range(4))
            to_hidden = to_hidden + pull[t]
            to_cell = to_cell + to_hidden * leave * (1 - np.abs(bent)) ** 2
            raw = np.concatenate([to_cell * new, to_cell * before, to_hidden * bent, to_cell * enter])
            # The slope of x / (1 + |x|) is (1 - |y|) squared; gates are (1 + y) / 2.
            raw[:3 * h] *= 0.5 * (1 - np.abs(2 * gates[:3 * h] - 1)) ** 2
            raw[3 * h:] *= (1 - np.abs(new)) ** 2
            table += raw @ _ONE_HOT[order[side][t]]
            if t:
                moved += raw @ states[side][t - 1].T
            to_hidden, to_cell = recurrent.T @ raw, to_cell * keep
        inputs.append(table)
        recurrents.append(moved)
    transitions = (pairs - crf.observed_pairs(tags, lengths, k)) / n
    output = np.einsum("tkb,thb->kh", error, both)
    return [*inputs, *recurrents, output, error.sum((0, 2)), transitions.astype(np.float32)]
