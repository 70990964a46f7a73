import random

from salesmart.operators.spelling import similar_spellings


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_pairs_equal_a_comparison_of_all_with_all(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abC +") for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 14])))
    listed = [word() for _ in range(120)] + ["FUEL FORECOURT", "Farm Shop", None]
    sold = [word() for _ in range(120)] + ["fuel forecuort", "FAMR SHOP", "farm  shop", None, *listed[:5]]
    frame = lambda texts, name: spark.createDataFrame([(t, 1) for t in texts], f"{name} string, size int")
    got = similar_spellings(frame(sold, "text"), frame(listed, "other"), "text", "other").collect()
    pairs = {(a, b, distance(a.lower(), b.lower())) for a in sold if a is not None for b in listed if b is not None}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == {p for p in pairs if p[2] <= 2}
