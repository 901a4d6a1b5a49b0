"""Plain-Python versions of the rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math

M32 = 0xFFFFFFFF


def space_tokens(value: str | None):
    if value is None:
        return None
    if value == "":
        return [""]
    trimmed = value.rstrip(" ")
    if trimmed == "":
        return []
    return trimmed.split(" ")


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & M32


def _mix_k1(k: int) -> int:
    k = (k * 0xCC9E2D51) & M32
    k = _rotl(k, 15)
    return (k * 0x1B873593) & M32


def _mix_h1(h: int, k: int) -> int:
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & M32


def murmur3_bytes(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 with each tail byte mixed as its own (sign-extended) block."""
    h = seed & M32
    n4 = len(data) // 4 * 4
    for i in range(0, n4, 4):
        h = _mix_h1(h, _mix_k1(int.from_bytes(data[i : i + 4], "little")))
    for b in data[n4:]:
        signed = b - 256 if b >= 128 else b
        h = _mix_h1(h, _mix_k1(signed & M32))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & M32
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, n: int) -> int:
    return murmur3_bytes(token.encode("utf-8")) % n


def bernoulli_scores(rows, k, d, present, smooth_prior=False):
    """rows: list of (label, vector); returns per-row list of K raw scores."""
    n = len(rows)
    n_c = [0] * k
    n_cj = [[0] * d for _ in range(k)]
    for label, x in rows:
        c = int(label)
        n_c[c] += 1
        for j in range(d):
            if present(x[j]):
                n_cj[c][j] += 1
    out = []
    for _, x in rows:
        scores = []
        for c in range(k):
            top = n_c[c] + 1 if smooth_prior else n_c[c]
            raw = math.log(top) - math.log(n + k) if top > 0 else -math.inf
            for j in range(d):
                theta = math.log(n_cj[c][j] + 1) - math.log(n_c[c] + 2)
                neg = math.log(1 - math.exp(theta))
                raw += theta if present(x[j]) else neg
            scores.append(raw)
        out.append(scores)
    return out
