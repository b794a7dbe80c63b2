import random
import statistics

from pyspark.sql import functions as F

from tapline.operators.fuzzy import least_distance, letter_bits, nearest_by_edit_distance, one_edit_groups
from tapline.operators.sampling import sample_per_group
from tapline.operators.stats import exact_median
from tapline.plans.reports import heavy_hitters


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_exact_median_matches_python(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), float(rng.randint(0, 20))) for _ in range(301)] + [("hot", 1.0)] * 50 + [("hot", 9.0)] * 49
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        assert got[g] == (len(vals), statistics.median(vals))


def test_sample_sizes_exact_and_rows_distinct(spark):
    rows = [(g, i) for g, n in (("big", 2000), ("mid", 149), ("tiny", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "location string, i long")
    def size(n):
        return F.greatest(F.lit(1), F.floor((n + 50) / 100)).cast("long")

    got = sample_per_group(df, ["location"], size, seed=5).collect()
    counts = {}
    for r in got:
        counts[r.location] = counts.get(r.location, 0) + 1
    assert counts == {"big": 20, "mid": 1, "tiny": 1}
    assert len({tuple(r) for r in got}) == len(got)
    again = sample_per_group(df, ["location"], size, seed=5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_heavy_hitters_bounds(spark):
    rows = [("a",)] * 60 + [("b",)] * 30 + [("c",)] * 9 + [("d",)]
    df = spark.createDataFrame(rows, "drink string")
    got = {r.drink: r.est_sales for r in heavy_hitters(df, share=0.05).collect()}
    assert got == {"a": 60.0, "b": 30.0, "c": 9.0}


def brute_groups(names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in names:
        for b in names:
            if a < b and levenshtein(a, b) <= 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_one_edit_groups_match_brute_force(spark):
    rng = random.Random(11)
    base = ["Iron Nog", "Iron Fog", "Irons Nog", "Bitter Glow", "Bitter Glo", "Mule", "Mules", "Mole", "Ab", "Ba", "A", ""]
    names = set(base)
    for _ in range(40):
        w = list(rng.choice(base))
        if w:
            w[rng.randrange(len(w))] = rng.choice("aeiou ")
        names.add("".join(w))
    names = sorted(names)
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.group_name, r.group_size) for r in one_edit_groups(df).collect()}
    assert got == brute_groups(names)


def test_nearest_matches_brute_force(spark):
    targets = ["Iron Nog", "Dusky Mule", "Bitter Glow", "Rusty Mule", "Amber Fix"]
    queries = ["iron nog ", "Dusky Haze", "Rusty Mule ", "x" * 300, "", "Amber  Fix", "zzz"]
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    t = spark.createDataFrame([(x,) for x in targets], "target string")
    got = {r.query: (r.target, r.distance) for r in nearest_by_edit_distance(q, t, key=F.lower).collect()}
    for x in queries:
        best = min((levenshtein(x.lower(), y.lower()), y) for y in targets)
        assert got[x] == (best[1], best[0])


def test_least_distance_leaves_out_most_targets_of_a_long_name(spark):
    rng = random.Random(5)
    targets = ["".join(rng.choice("abcdefghijklmnop é") for _ in range(rng.randrange(15))) for _ in range(60)] + ["x" * 20]
    note = "iron nog - note: " + "ice extra " * 20  # made up, like a remark typed into the drink's field
    names = ["", "a", "aab", "iron nog", note]
    rows = spark.createDataFrame([(a, b) for a in names for b in targets], "a string, b string").select("a", "b", least_distance(
        F.length("a"), letter_bits(F.col("a")), F.length("b"), letter_bits(F.col("b"))).alias("least")).collect()
    assert all(r.least <= levenshtein(r.a, r.b) for r in rows)
    nearest = min(levenshtein(note, b) for b in targets)
    assert sum(r.least <= nearest for r in rows if r.a == note) < len(set(targets)) / 4
