"""A two-layer LSTM regressor in NumPy: forward pass, backpropagation through time, Adam.

Gate layout per layer follows the common (input, forget, cell, output) order with
two bias vectors per gate, so 8 inputs and 64 units give 52,289 parameters with
the linear head. Everything here works on one batch of samples and is called
inside executor tasks; it never sees a DataFrame.
"""

from __future__ import annotations

import numpy as np

INPUT_SIZE = 8
HIDDEN = 64
SEQ_LEN = 14
DROPOUT = 0.2


def param_shapes(input_size: int = INPUT_SIZE, hidden: int = HIDDEN) -> list[tuple[str, tuple[int, ...]]]:
    g = 4 * hidden
    return [
        ("l0.w_ih", (g, input_size)), ("l0.w_hh", (g, hidden)), ("l0.b_ih", (g,)), ("l0.b_hh", (g,)),
        ("l1.w_ih", (g, hidden)), ("l1.w_hh", (g, hidden)), ("l1.b_ih", (g,)), ("l1.b_hh", (g,)),
        ("head.w", (1, hidden)), ("head.b", (1,)),
    ]


def n_params(input_size: int = INPUT_SIZE, hidden: int = HIDDEN) -> int:
    return int(sum(np.prod(s) for _, s in param_shapes(input_size, hidden)))


def init_params(seed: int, input_size: int = INPUT_SIZE, hidden: int = HIDDEN) -> np.ndarray:
    """Uniform(-1/sqrt(hidden), 1/sqrt(hidden)) for every weight and bias."""
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(hidden)
    return rng.uniform(-k, k, n_params(input_size, hidden))


def unpack(flat: np.ndarray, input_size: int = INPUT_SIZE, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shape in param_shapes(input_size, hidden):
        size = int(np.prod(shape))
        out[name] = flat[pos:pos + size].reshape(shape)
        pos += size
    return out


def _sigmoid(z: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    out = np.multiply(z, 0.5, out=out)
    np.tanh(out, out=out)
    out += 1.0
    out *= 0.5
    return out


def _layer_forward(xt: np.ndarray, w_ih, w_hh, b_ih, b_hh):
    """One layer over time-major input ``xt`` (T, B, I); returns states and activated gates."""
    t_len, b, _ = xt.shape
    h_dim = w_hh.shape[1]
    dt = xt.dtype
    pre = (xt.reshape(t_len * b, -1) @ w_ih.T + (b_ih + b_hh)).reshape(t_len, b, 4 * h_dim)
    w_hh_t = np.ascontiguousarray(w_hh.T)
    hs = np.zeros((t_len + 1, b, h_dim), dtype=dt)
    cs = np.zeros((t_len + 1, b, h_dim), dtype=dt)
    gates = np.empty((t_len, b, 4 * h_dim), dtype=dt)
    tcs = np.empty((t_len, b, h_dim), dtype=dt)
    for t in range(t_len):
        z = pre[t]
        z += hs[t] @ w_hh_t
        act = gates[t]
        _sigmoid(z[:, :2 * h_dim], out=act[:, :2 * h_dim])
        np.tanh(z[:, 2 * h_dim:3 * h_dim], out=act[:, 2 * h_dim:3 * h_dim])
        _sigmoid(z[:, 3 * h_dim:], out=act[:, 3 * h_dim:])
        i, f, g, o = (act[:, k * h_dim:(k + 1) * h_dim] for k in range(4))
        np.multiply(f, cs[t], out=cs[t + 1])
        cs[t + 1] += i * g
        np.tanh(cs[t + 1], out=tcs[t])
        np.multiply(o, tcs[t], out=hs[t + 1])
    return hs, (cs, gates, tcs)


def _layer_backward(xt: np.ndarray, dhs: np.ndarray, hs, cache, w_ih, w_hh):
    """Gradients of one layer given the gradient ``dhs`` (T, B, H) of its outputs."""
    cs, gates, tcs = cache
    t_len, b, _ = xt.shape
    h_dim = w_hh.shape[1]
    dt = xt.dtype
    dz_all = np.empty((t_len, b, 4 * h_dim), dtype=dt)
    dh_next = np.zeros((b, h_dim), dtype=dt)
    dc_next = np.zeros((b, h_dim), dtype=dt)
    for t in reversed(range(t_len)):
        act = gates[t]
        i, f, g, o = (act[:, k * h_dim:(k + 1) * h_dim] for k in range(4))
        tc = tcs[t]
        dh = dhs[t] + dh_next
        dc = dc_next + dh * o * (1.0 - tc * tc)
        dz = dz_all[t]
        np.multiply(dc * g, i * (1.0 - i), out=dz[:, :h_dim])
        np.multiply(dc * cs[t], f * (1.0 - f), out=dz[:, h_dim:2 * h_dim])
        np.multiply(dc * i, 1.0 - g * g, out=dz[:, 2 * h_dim:3 * h_dim])
        np.multiply(dh * tc, o * (1.0 - o), out=dz[:, 3 * h_dim:])
        dc_next = dc * f
        dh_next = dz @ w_hh
    flat_dz = dz_all.reshape(t_len * b, -1)
    dw_hh = flat_dz.T @ hs[:-1].reshape(t_len * b, -1)
    dw_ih = flat_dz.T @ xt.reshape(t_len * b, -1)
    db = flat_dz.sum(axis=0)
    dx = (flat_dz @ w_ih).reshape(t_len, b, -1)
    return dx, dw_ih, dw_hh, db


def forward(flat: np.ndarray, x: np.ndarray, keep: np.ndarray | None = None,
            dropout: float = DROPOUT, input_size: int = INPUT_SIZE, hidden: int = HIDDEN):
    """Predictions for a batch ``x`` of shape (B, T, input_size); ``keep`` (B, T, hidden) is the dropout mask."""
    p = unpack(flat, input_size, hidden)
    xt = np.ascontiguousarray(np.transpose(x, (1, 0, 2)))
    hs1, c1 = _layer_forward(xt, p["l0.w_ih"], p["l0.w_hh"], p["l0.b_ih"], p["l0.b_hh"])
    out1 = hs1[1:]
    scale = None
    if keep is not None:
        scale = (np.transpose(keep, (1, 0, 2)) / (1.0 - dropout)).astype(x.dtype)
        out1 = out1 * scale
    hs2, c2 = _layer_forward(out1, p["l1.w_ih"], p["l1.w_hh"], p["l1.b_ih"], p["l1.b_hh"])
    pred = hs2[-1] @ p["head.w"][0] + p["head.b"][0]
    return pred, (p, xt, hs1, out1, c1, hs2, c2, scale)


def sse_and_grad(flat: np.ndarray, x: np.ndarray, y: np.ndarray, keep: np.ndarray | None = None,
                 dropout: float = DROPOUT, input_size: int = INPUT_SIZE, hidden: int = HIDDEN):
    """Sum of squared errors over the batch and its gradient, so partitions can be summed."""
    pred, (p, xt, hs1, out1, c1, hs2, c2, scale) = forward(flat, x, keep, dropout, input_size, hidden)
    err = pred - y
    dpred = 2.0 * err
    grads = {"head.w": (dpred @ hs2[-1])[None, :], "head.b": np.array([dpred.sum()], dtype=x.dtype)}
    dh2 = np.zeros_like(hs2[1:])
    dh2[-1] = dpred[:, None] * p["head.w"][0][None, :]
    dout1, grads["l1.w_ih"], grads["l1.w_hh"], db1 = _layer_backward(out1, dh2, hs2, c2, p["l1.w_ih"], p["l1.w_hh"])
    grads["l1.b_ih"] = grads["l1.b_hh"] = db1
    dh1 = dout1 * scale if scale is not None else dout1
    _, grads["l0.w_ih"], grads["l0.w_hh"], db0 = _layer_backward(xt, dh1, hs1, c1, p["l0.w_ih"], p["l0.w_hh"])
    grads["l0.b_ih"] = grads["l0.b_hh"] = db0
    flat_grad = np.concatenate([grads[name].ravel() for name, _ in param_shapes(input_size, hidden)])
    return float(err.astype(np.float64) @ err.astype(np.float64)), flat_grad.astype(np.float64)


_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def _mix(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = z + _M1
        z = (z ^ (z >> np.uint64(30))) * _M2
        z = (z ^ (z >> np.uint64(27))) * _M3
        return z ^ (z >> np.uint64(31))


def dropout_keep(seed: int, epoch: int, sample_ids: np.ndarray, t_len: int, hidden: int,
                 rate: float = DROPOUT) -> np.ndarray:
    """Dropout mask from (seed, epoch, sample id, step, unit): the same whatever the partitioning."""
    with np.errstate(over="ignore"):
        base = _mix(np.array([seed * 1_000_003 + epoch], dtype=np.uint64))[0]
        per_sample = _mix(sample_ids.astype(np.int64).view(np.uint64) ^ base)
        cells = np.arange(t_len * hidden, dtype=np.uint64)
        z = _mix(per_sample[:, None] * np.uint64(0x100000001B3) + cells[None, :])
    u = (z >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)
    return (u >= rate).reshape(-1, t_len, hidden)


class Adam:
    """Adam on a flat parameter vector (model-sized state, kept by the Spark driver)."""

    def __init__(self, size: int, lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = self.b1 * self.m + (1 - self.b1) * grad
        self.v = self.b2 * self.v + (1 - self.b2) * grad * grad
        m_hat = self.m / (1 - self.b1 ** self.t)
        v_hat = self.v / (1 - self.b2 ** self.t)
        return params - self.lr * m_hat / (np.sqrt(v_hat) + self.eps)
