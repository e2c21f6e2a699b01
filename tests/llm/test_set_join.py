import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tillroll.llm import set_join


@pytest.mark.parametrize("crowds", [1, 4, 40, 150])
def test_block_join_batches_probe_rows_and_counts_links_exactly(monkeypatch, crowds):
    rng = random.Random(crowds)
    base_sets = [rng.sample(range(3000), 80) for _ in range(crowds)]
    sets = [
        {
            *rng.sample(rng.choice(base_sets), 80 - edits),
            *rng.sample(range(3000), edits // 2),
        }
        for edits in rng.choices(range(12), k=400)
    ]
    rows = [
        {"node": node, "fingerprint": node, "size": len(tokens), "copies": node % 3 + 1}
        | {"tokens": sorted(tokens), "block": 0, "is_visitor": is_probe}
        for is_probe in (False, True)
        for node, tokens in enumerate(sets)
    ]
    calls = []
    original_overlaps = set_join._BlockIndex._overlaps
    monkeypatch.setattr(
        set_join._BlockIndex,
        "_overlaps",
        lambda *args: calls.append(1) or original_overlaps(*args),
    )
    batches = iter([pa.RecordBatch.from_pylist(rows)])
    link_counts = Counter()
    for batch in set_join._link_blocks(
        batches, set_join.JaccardThreshold(Fraction(17, 20))
    ):
        for row in batch.to_pylist():
            link_counts[row["node"]] += row["links"]
    for node, a in enumerate(sets):
        matches = [
            n
            for n, b in enumerate(sets)
            if n != node and 20 * len(a & b) >= 17 * len(a | b)
        ]
        assert link_counts[node] == sum(n % 3 + 1 for n in matches)
    assert link_counts.total() > 0 and len(calls) < 5
