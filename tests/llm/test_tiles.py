"""Comparison of one tile of a crowded bucket, against all pairs in plain Python."""

import numpy as np
import pyarrow as pa

from wearcast.llm.near import _similar_roots
from wearcast.llm.words import char_shingles


def test_similar_roots_equal_all_pairs():
    draw = np.random.default_rng(1)
    links = 0
    for _ in range(100):
        n, base = draw.integers(2, 30), draw.integers(-50, 50, 12)
        items = [set(np.where(draw.random(12) < 0.1, draw.integers(-50, 50, 12), base).tolist()) for _ in range(n)]
        items[0] = set()
        roots = draw.integers(-5, 6, n)
        expected = {
            (int(roots[i]), int(roots[j]))
            for i in range(n)
            for j in range(n)
            if roots[i] < roots[j] and items[i] & items[j] and len(items[i] & items[j]) >= 0.8 * len(items[i] | items[j])
        }
        a, b = _similar_roots(roots, pa.array([sorted(x) for x in items], pa.list_(pa.int32())), 0.8)
        assert set(zip(a.tolist(), b.tolist(), strict=True)) == expected
        links += len(expected)
    assert links


def test_char_shingles_tell_equal_windows_from_others():
    texts = ["abcdefgh", "", None, "abc", "xabcdefy", "é", "abc"]
    hashes, text = char_shingles(pa.array(texts), 6)
    seen = {}
    for value, index in zip(hashes.tolist(), text.tolist(), strict=True):
        seen.setdefault(index, []).append(value)
    windows = {}
    for index, content in enumerate(texts):
        data = (content or "").encode()
        windows[index] = [data[k : k + 6] for k in range(max(1, len(data) - 5))] if data else []
    assert {k: len(v) for k, v in seen.items()} == {k: len(v) for k, v in windows.items() if v}
    names = {}
    for index, values in seen.items():
        for value, window in zip(values, windows[index], strict=True):
            assert names.setdefault(value, window) == window
    assert len(names) == len({w for v in windows.values() for w in v})
