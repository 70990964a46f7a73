import random
from collections import Counter, defaultdict
from itertools import combinations

from salesmart.operators import dependencies
from salesmart.operators.dependencies import smallest_determinants


def test_sets_equal_those_of_a_full_search(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(400):
        a, b = rng.choice("xyz"), rng.choice([None, "1", "2"])
        rows.append((a, b, f"{a}{b}" if rng.random() > 0.04 else "odd", "same" if a == "x" else b, rng.choice("pq")))
    columns = ["a", "b", "both", "part", "free"]
    found = set()
    for target in range(5):
        sizes = {}
        for size in range(1, 5):
            for by in combinations([k for k in range(5) if k != target], size):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[k] for k in by)][r[target]] += 1
                n = len(rows) - sum(max(g.values()) for g in groups.values())
                if n <= 0.05 * len(rows) and not any(set(s) < set(by) for s in sizes):
                    sizes[by] = n
        found |= {(columns[target], ",".join(columns[k] for k in by), n) for by, n in sizes.items()}
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert len(found) > 3 and {tuple(r) for r in smallest_determinants(frame, columns).collect()} == found
    assert smallest_determinants(frame.where("false"), columns).collect() == []


def test_no_set_is_counted_for_a_target_that_all_others_leave_open(spark, monkeypatch):
    rng = random.Random(3)
    frame = spark.createDataFrame([tuple(rng.choice("xy") for _ in range(5)) for _ in range(500)], "a string, b string, c string, d string, e string")
    sizes, count = [], dependencies._exceptions
    monkeypatch.setattr(dependencies, "_exceptions", lambda coded, columns, tried, *rest: (
        sizes.extend(len(by) for by, _ in tried), count(coded, columns, tried, *rest))[1])
    assert smallest_determinants(frame, list("abcde")).collect() == []
    assert set(sizes) == {1, 4}
