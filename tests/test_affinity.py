"""Per-task pair counting against brute force, with sessions split across batches."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pandas as pd

from starmart.operators.affinity import _pair_counts


def test_pair_counts_match_brute_force_across_batches():
    rng = random.Random(7)
    tools = [f"t{i}" for i in range(12)] + ["Merge", " merge", "é"]  # odd names on purpose
    rows = []
    for s in range(300):
        used = sorted(set(rng.sample(tools, rng.randint(1, 9))))
        rows += [(f"s{s:04d}", t) for t in used]
    frame = pd.DataFrame(rows, columns=["session_id", "tool_name"]).sort_values(
        ["session_id", "tool_name"], ignore_index=True)
    # Cut into uneven Arrow-like batches so sessions straddle batch edges.
    cuts = sorted(rng.sample(range(1, len(frame)), 40))
    batches = [frame.iloc[a:b] for a, b in zip([0] + cuts, cuts + [len(frame)])]
    got = Counter()
    for out in _pair_counts(iter(batches)):
        for a, b, n in out.itertuples(index=False):
            got[(a, b)] += n
    want = Counter()
    for _, g in frame.groupby("session_id"):
        for a, b in itertools.combinations(sorted(g.tool_name), 2):
            want[(a, b)] += 1
    assert got == want
