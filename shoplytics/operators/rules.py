"""Frequent itemsets and association rules.

Itemsets come from frequent-pattern growth over counted baskets. Rules are
derived from the itemsets by splitting every frequent itemset into all
non-empty antecedent / consequent pairs. Thresholds are applied
exactly: support as ``count / n >= min_support`` in doubles, confidence as
``count(A u C) >= min_confidence * count(A)`` in exact rational arithmetic.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import store

ITEMSET_SCHEMA = "items array<string>, basket_count bigint, support double"
RULE_COLUMNS = ["antecedent", "consequent", "antecedent_support", "consequent_support",
                "support", "confidence", "lift", "leverage", "conviction", "zhangs_metric",
                "jaccard", "certainty", "kulczynski", "representativity"]

def frequent_itemsets(baskets: DataFrame, items_col: str, min_support: float) -> tuple[DataFrame, int]:
    """All itemsets with support ``basket_count / n >= min_support``.

    Returns ``(itemsets, n)``. Empty baskets do not count, and a repeated item counts
    once. Equal baskets are counted first, so that each different one is mined once.
    """
    sets = store(baskets.where(F.size(items_col) > 0).groupBy(F.col(items_col).alias("basket")).agg(F.count(F.lit(1)).alias("n"))
                 .select(F.array_sort(F.array_distinct("basket")).alias("basket"), "n"), "counted-baskets")
    n = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return itemsets_of_counted_sets(sets, "basket", "n", min_support), n


def itemsets_of_counted_sets(sets: DataFrame, items_col: str, count_col: str, min_support: float) -> DataFrame:
    """Frequent itemsets where each different basket comes as a sorted array, with its number.

    Frequent-pattern growth: itemsets grow by one item a round. Each keeps what follows
    it in the baskets that hold it, and equal remainders are counted as one.
    """
    n = sets.agg(F.coalesce(F.sum(count_col), F.lit(0))).first()[0]
    found = []
    held = sets.select(F.array().cast("array<string>").alias("items"), F.col(items_col).alias("rest"), F.col(count_col).alias("n"))
    while n:
        grown = store(held.select("items", "rest", "n", F.posexplode("rest").alias("at", "item"))
                      .select(F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n")
                      .groupBy("items", "rest").agg(F.sum("n").alias("n")), "grown-itemsets")
        frequent = (grown.groupBy("items").agg(F.sum("n").cast("bigint").alias("basket_count"))
                    .withColumn("support", F.col("basket_count") / F.lit(float(n))).where(F.col("support") >= F.lit(float(min_support))))
        if frequent.isEmpty():
            break
        found.append(frequent)
        held = grown.where(F.size("rest") > 0).join(frequent.select("items"), "items", "left_semi")
    # Rule generation reads the itemsets several times.
    return store(reduce(DataFrame.union, found), "itemsets") if found else sets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Every split of a frequent itemset into antecedent => consequent, with metrics.

    A split is a bit mask over the items. Its high and low half are expanded one
    after the other, so that large itemsets need no array of all their masks.
    Subsets of a frequent itemset are frequent, so both sides' counts are
    looked up by joining back to the itemsets on the sorted item array.
    """
    frac = Fraction(str(min_confidence))
    cand = (itemsets.where(F.size("items") >= 2)
            .select("items", F.col("basket_count").alias("n_ac"), F.expr("size(items) div 2").cast("int").alias("low"))
            .select("*", F.explode(F.expr("sequence(0L, (1L << (size(items) - low)) - 1)")).alias("high_mask"))
            .select("*", F.explode(F.expr("sequence(0L, (1L << low) - 1)")).alias("low_mask"))
            .withColumn("mask", F.expr("(high_mask << low) | low_mask"))
            .where("mask > 0 AND mask < (1L << size(items)) - 1")
            .select("n_ac",
                    F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
                    F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent")))
    counts = itemsets.select("items", "basket_count")
    a = counts.select(F.col("items").alias("antecedent"), F.col("basket_count").alias("n_a"))
    c = counts.select(F.col("items").alias("consequent"), F.col("basket_count").alias("n_c"))
    rules = (cand.join(a, "antecedent").join(c, "consequent")
             .where(F.col("n_ac") * F.lit(frac.denominator) >= F.col("n_a") * F.lit(frac.numerator)))
    return rule_metrics(rules, n)


def rule_metrics(rules: DataFrame, n: int) -> DataFrame:
    nn = F.lit(float(n))
    a = F.col("n_a") / nn
    c = F.col("n_c") / nn
    s = F.col("n_ac") / nn
    conf = F.col("n_ac") / F.col("n_a")
    lev = s - a * c
    zden = F.greatest(s * (F.lit(1.0) - a), a * (c - s))
    out = rules.select(
        "antecedent", "consequent",
        a.alias("antecedent_support"), c.alias("consequent_support"), s.alias("support"),
        conf.alias("confidence"),
        (F.col("n_ac") * nn / (F.col("n_a") * F.col("n_c"))).alias("lift"),
        lev.alias("leverage"),
        F.when(F.col("n_ac") != F.col("n_a"), (F.lit(1.0) - c) / (F.lit(1.0) - conf)).alias("conviction"),
        F.when(zden == 0, F.lit(0.0)).otherwise(lev / zden).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(F.col("n_c") == F.lit(n), F.lit(0.0)).otherwise((conf - c) / (F.lit(1.0) - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"),
        F.lit(1.0).alias("representativity"))
    return out


def empty_rules(spark) -> DataFrame:
    schema = ("antecedent array<string>, consequent array<string>, " +
              ", ".join(f"{c} double" for c in RULE_COLUMNS[2:]))
    return spark.createDataFrame([], schema)


def rules_about(rules: DataFrame, item: str) -> DataFrame:
    """Rules naming ``item`` exactly on either side."""
    return rules.where(F.array_contains("antecedent", item) | F.array_contains("consequent", item))


def joined(c: Column | str) -> Column:
    return F.array_join(c, ", ")


def top_itemsets(itemsets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most supported itemsets per kind (needs a ``kind`` column)."""
    w = Window.partitionBy("kind").orderBy(F.desc("support"), joined("items"))
    return (itemsets.withColumn("rank", F.row_number().over(w).cast("int"))
                    .where(F.col("rank") <= n).select("kind", "rank", "items", "support"))


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rules of highest lift per kind (needs a ``kind`` column)."""
    w = Window.partitionBy("kind").orderBy(F.desc("lift"), joined("antecedent"), joined("consequent"))
    return (rules.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= n)
                 .select("kind", "rank", "antecedent", "consequent", "support", "confidence", "lift"))


def _four(c: Column) -> Column:
    return F.format_string("%.4f", c)


def itemset_listing(itemsets: DataFrame) -> DataFrame:
    """All itemsets per kind by support, as text lines with four decimals."""
    text = joined("items")
    w = Window.partitionBy("kind").orderBy(F.desc("support"), text)
    return itemsets.select(
        "kind", F.row_number().over(w).cast("int").alias("rank"),
        text.alias("itemset_text"),
        F.concat(F.lit("支持度: "), _four(F.col("support"))).alias("support_text"))  # "support: "


def rule_listing(rules: DataFrame) -> DataFrame:
    """All rules per kind by lift, as text lines with four decimals."""
    text = F.concat(joined("antecedent"), F.lit(" => "), joined("consequent"))
    w = Window.partitionBy("kind").orderBy(F.desc("lift"), text)
    # Labels: 支持度 support, 置信度 confidence, 提升度 lift.
    stats = F.format_string("支持度: %.4f, 置信度: %.4f, 提升度: %.4f", "support", "confidence", "lift")
    return rules.select("kind", F.row_number().over(w).cast("int").alias("rank"),
                        text.alias("rule_text"), stats.alias("stats_text"))
