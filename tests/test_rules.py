"""Itemsets and rules against a brute-force enumeration of basket subsets."""

import itertools
import random
from fractions import Fraction

import pytest

from shoplytics.operators import rules as R
from shoplytics.operators.rules import association_rules, frequent_itemsets


def brute(baskets, min_support, min_conf):
    n = len(baskets)
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for sub in itertools.combinations(sorted(b), k):
                counts[sub] = counts.get(sub, 0) + 1
    freq = {s: c for s, c in counts.items() if c / n >= min_support}
    rules = {}
    frac = Fraction(str(min_conf))
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                cons = tuple(x for x in s if x not in a)
                if c * frac.denominator >= freq[a] * frac.numerator:
                    rules[(a, cons)] = (freq[a] / n, freq[cons] / n, c / n)
    return freq, rules


@pytest.mark.parametrize("seed", [1, 2])
def test_rules_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    items = ["a", "b", "c", "d", "e", " a", "A"]
    baskets = [sorted(set(rnd.sample(items, rnd.randint(1, 4)))) for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sets, n = frequent_itemsets(df, "items", 0.05)
    exp_sets, exp_rules = brute(baskets, 0.05, 0.4)
    got_sets = {tuple(r["items"]): r["basket_count"] for r in sets.collect()}
    assert got_sets == exp_sets
    rules = association_rules(sets, n, 0.4).collect()
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.antecedent_support, r.consequent_support, r.support)
           for r in rules}
    assert got.keys() == exp_rules.keys()
    for k, v in got.items():
        assert v == pytest.approx(exp_rules[k])
    for r in rules:
        assert r.confidence == pytest.approx(r.support / r.antecedent_support)
        assert r.lift == pytest.approx(r.confidence / r.consequent_support)
        if r.confidence == 1:
            assert r.conviction is None


def test_support_threshold_is_exact(spark):
    # 7 of 100 baskets hold "x": support exactly 0.07 must be kept.
    baskets = [["x"]] * 7 + [["y"]] * 93
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sets, n = frequent_itemsets(df, "items", 0.07)
    assert {tuple(r["items"]) for r in sets.collect()} == {("x",), ("y",)}


def test_equal_baskets_are_mined_once(spark, monkeypatch):
    mined, mine = [], R.itemsets_of_counted_sets
    monkeypatch.setattr(R, "itemsets_of_counted_sets", lambda sets, *args: mined.append(sets.count()) or mine(sets, *args))
    df = spark.createDataFrame([(b,) for b in [["a", "b"]] * 50 + [["b"]] * 50 + [[]]], "items array<string>")
    sets, n = frequent_itemsets(df, "items", 0.5)
    assert {tuple(r["items"]): r["basket_count"] for r in sets.collect()} == {("a",): 50, ("b",): 100, ("a", "b"): 50}
    assert (mined, n) == ([2], 100)


def test_confidence_threshold_is_exact(spark):
    # count(A u C) = 3, count(A) = 5: confidence exactly 0.6 is kept.
    baskets = [["a", "b"]] * 3 + [["a"]] * 2 + [["b"]] * 5
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sets, n = frequent_itemsets(df, "items", 0.1)
    rules = association_rules(sets, n, 0.6).collect()
    assert {(tuple(r.antecedent), tuple(r.consequent)) for r in rules} == {(("a",), ("b",))}


def apriori(baskets, min_support):
    """Exact level-wise enumeration (each candidate counted over all baskets)."""
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    freq = {}
    level = {frozenset([i]) for b in sets for i in b}
    k = 1
    while level:
        counts = {c: sum(1 for b in sets if c <= b) for c in level}
        cur = {c: v for c, v in counts.items() if v / n >= min_support}
        freq.update(cur)
        k += 1
        level = {a | b for a in cur for b in cur if len(a | b) == k
                 and all(frozenset(s) in cur for s in itertools.combinations(a | b, k - 1))}
    return freq


@pytest.mark.parametrize("kind", ["category", "payment", "refund"])
def test_rules_on_export_match_apriori(spark, data_root, kind):
    import os
    from shoplytics.plans import patterns
    data = os.path.join(data_root, "sf0.001")
    build, col, support, confidence = patterns.RULE_SETTINGS[kind]
    baskets = [tuple(r[col]) for r in getattr(patterns, f"{kind}_baskets")(spark, data).collect()]
    freq = apriori(baskets, support)
    got = {tuple(r["items"]): r["basket_count"] for r in getattr(patterns, f"{kind}_itemsets")(spark, data).collect()}
    assert got == {tuple(sorted(s)): c for s, c in freq.items()}
    frac = Fraction(str(confidence))
    expected = {(a, tuple(sorted(s - set(a))))
                for s, c in freq.items() for k in range(1, len(s))
                for a in itertools.combinations(sorted(s), k)
                if c * frac.denominator >= freq[frozenset(a)] * frac.numerator}
    rules = {(tuple(r.antecedent), tuple(r.consequent))
             for r in getattr(patterns, f"{kind}_rules")(spark, data).collect()}
    assert rules == expected
