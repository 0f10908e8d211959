"""A small bidirectional LSTM that tells a page's article blocks from the rest.

Each block enters as the mean vector of its hashed tag path, the mean vector of
its hashed words and a few measures.  One recurrent pass runs from the top of
the page and one from its end, so every block is judged in the light of all
others.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

from keelson.llm.page_blocks import Block

BUCKETS = 2048
PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 16, 6, 5, 16
INPUT = PATH_SIZE + WORD_SIZE + MEASURES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _hashed(words) -> np.ndarray:
    return np.fromiter(map(crc32, map(str.encode, words)), dtype=np.int64) % BUCKETS


class Encoded:
    """One page's blocks as hashed features."""

    def __init__(self, blocks: list[Block], paths: dict[tuple[str, ...], np.ndarray] | None = None):
        paths = {} if paths is None else paths
        self.paths = []
        for block in blocks:
            if block.path not in paths:
                if len(paths) > 50_000:
                    paths.clear()
                # Inner elements say more than outer ones, which most blocks of a page share.
                paths[block.path] = _hashed([*block.path, *("/" + w for w in block.path[-4:])])
            self.paths.append(paths[block.path])
        self.words = [_hashed(b.text.lower().split()) for b in blocks]
        n = len(blocks)
        size = np.array([len(b.text) for b in blocks], dtype=np.float64)
        self.measures = np.stack([
            np.log1p(size) / 5, np.array([b.linked for b in blocks]),
            np.array([b.text[-1] in ".!?:;\"'" for b in blocks], dtype=np.float64),
            size / max(1.0, size.max(initial=0)), np.full(n, min(n, 50) / 50)], axis=1) if n else np.zeros((0, MEASURES))


def _bag_means(table: np.ndarray, bags: list[np.ndarray]) -> np.ndarray:
    """Mean row of table for each bag of indices; zero for an empty bag."""
    sizes = np.array([len(b) for b in bags])
    out = np.zeros((len(bags), table.shape[1]))
    full = np.flatnonzero(sizes)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        out[full] = np.add.reduceat(table[np.concatenate([bags[i] for i in full])], starts) / sizes[full, None]
    return out


class BlockLabeller:
    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 3):
        rng = np.random.default_rng(seed)
        gates = lambda: rng.normal(0, 0.2, (INPUT + HIDDEN + 1, 4 * HIDDEN))
        self.w = weights or {
            "path": rng.normal(0, 0.3, (BUCKETS, PATH_SIZE)), "word": rng.normal(0, 0.1, (BUCKETS, WORD_SIZE)),
            "down": gates(), "up": gates(), "out": rng.normal(0, 0.2, 2 * HIDDEN + 1)}

    def _inputs(self, pages: list[Encoded]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs as steps x pages x features, and a mask of the steps that exist."""
        lengths = np.array([len(p.paths) for p in pages])
        flat = np.concatenate([
            _bag_means(self.w["path"], [b for p in pages for b in p.paths]),
            _bag_means(self.w["word"], [b for p in pages for b in p.words]),
            np.concatenate([p.measures for p in pages])], axis=1)
        mask = np.arange(lengths.max(initial=0))[:, None] < lengths
        x = np.zeros((*mask.shape, INPUT))
        x.transpose(1, 0, 2)[mask.T] = flat
        return x, mask

    @staticmethod
    def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one LSTM pass; steps outside the mask leave the state as it was."""
        steps, pages, _ = x.shape
        h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        from_input = x @ w[:INPUT] + w[-1]
        out = np.zeros((steps, pages, HIDDEN))
        for t in range(steps):
            z = from_input[t] + h @ w[INPUT:-1]
            gates = _sigmoid(z[:, :3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            g = np.tanh(z[:, 3 * HIDDEN:])
            live = mask[t][:, None]
            new_c = np.where(live, f * c + i * g, c)
            tanh_c = np.tanh(new_c)
            if keep is not None:
                keep.append((h, c, i, f, o, g, tanh_c, live))
            h, c = np.where(live, o * tanh_c, h), new_c
            out[t] = h
        return out

    @staticmethod
    def _back(d_out: np.ndarray, x: np.ndarray, w: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights and inputs of _run from those of its states."""
        d_w, d_x = np.zeros_like(w), np.zeros_like(x)
        d_h, d_c = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in range(len(kept) - 1, -1, -1):
            h, c, i, f, o, g, tanh_c, live = kept[t]
            d_h = d_h + d_out[t]
            own_h, own_c = np.where(live, d_h, 0), np.where(live, d_c, 0)
            own_c = own_c + own_h * o * (1 - tanh_c**2)
            d_z = np.concatenate([own_c * g * i * (1 - i), own_c * c * f * (1 - f),
                                  own_h * tanh_c * o * (1 - o), own_c * i * (1 - g**2)], axis=1)
            d_w[:INPUT] += x[t].T @ d_z
            d_w[INPUT:-1] += h.T @ d_z
            d_w[-1] += d_z.sum(axis=0)
            d_x[t] = d_z @ w[:INPUT].T
            d_h = np.where(live, 0, d_h) + d_z @ w[INPUT:-1].T
            d_c = np.where(live, own_c * f, d_c)
        return d_w, d_x

    def _forward(self, pages: list[Encoded], keep: tuple[list, list] | None = None):
        x, mask = self._inputs(pages)
        down = self._run(x, mask, self.w["down"], keep and keep[0])
        up = self._run(x[::-1], mask[::-1], self.w["up"], keep and keep[1])[::-1]
        states = np.concatenate([down, up], axis=2)
        return x, mask, states, _sigmoid(states @ self.w["out"][:-1] + self.w["out"][-1])

    def predict(self, pages: list[Encoded]) -> list[np.ndarray]:
        """Per page, each block's probability of belonging to the article."""
        if not pages:
            return []
        _, _, _, p = self._forward(pages)
        return [p[:len(page.paths), k] for k, page in enumerate(pages)]

    def loss_and_gradient(self, pages: list[Encoded], labels: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        keep: tuple[list, list] = ([], [])
        x, mask, states, p = self._forward(pages, keep)
        y = np.zeros(mask.shape)
        y.T[mask.T] = np.concatenate(labels)
        n = mask.sum()
        loss = -np.log(np.clip(np.where(y > 0, p, 1 - p), 1e-12, None))[mask].sum() / n
        d = np.where(mask, p - y, 0) / n
        d_states = d[:, :, None] * self.w["out"][:-1]
        down_w, down_x = self._back(d_states[:, :, :HIDDEN], x, self.w["down"], keep[0])
        up_w, up_x = self._back(d_states[::-1, :, HIDDEN:], x[::-1], self.w["up"], keep[1])
        d_x = (down_x + up_x[::-1]).transpose(1, 0, 2)[mask.T]
        grad = {"down": down_w, "up": up_w,
                "out": np.append(np.tensordot(d, states, axes=([0, 1], [0, 1])), d.sum()),
                "path": np.zeros_like(self.w["path"]), "word": np.zeros_like(self.w["word"])}
        for name, bags, part in (("path", [b for q in pages for b in q.paths], d_x[:, :PATH_SIZE]),
                                 ("word", [b for q in pages for b in q.words], d_x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE])):
            sizes = np.array([len(b) for b in bags])
            np.add.at(grad[name], np.concatenate(bags), np.repeat(part / np.maximum(sizes, 1)[:, None], sizes, axis=0))
        return float(loss), grad

    def fit(self, pages: list[Encoded], labels: list[np.ndarray], epochs: int = 12, batch: int = 32,
            rate: float = 0.01, seed: int = 4) -> float:
        """Train with Adam on batches of pages of like length; returns the last epoch's mean loss."""
        rng = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.w.items()}
        v = {k: np.zeros_like(x) for k, x in self.w.items()}
        by_length = np.argsort([len(p.paths) for p in pages], kind="stable")
        batches = [by_length[i:i + batch] for i in range(0, len(pages), batch)]
        step, mean = 0, 0.0
        for epoch in range(epochs):
            losses = []
            for k in rng.permutation(len(batches)):
                loss, grad = self.loss_and_gradient([pages[i] for i in batches[k]], [labels[i] for i in batches[k]])
                losses.append(loss)
                step += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for name, g in grad.items():
                    g = np.clip(g, -1, 1)
                    m[name] = 0.9 * m[name] + 0.1 * g
                    v[name] = 0.999 * v[name] + 0.001 * g * g
                    self.w[name] = self.w[name] - pace * m[name] / (np.sqrt(v[name]) + 1e-8)
            mean = float(np.mean(losses))
        return mean
