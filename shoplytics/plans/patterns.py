"""Baskets, frequent itemsets, association rules and ordered pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import baskets as B
from shoplytics.operators import rules as R
from shoplytics.operators import sequences as S
from shoplytics.operators.purchases import FOCUS_CATEGORY, purchase_items, purchases_of
from shoplytics.plans import tables as T
from shoplytics.session import store

# (basket builder, item column, minimum support, minimum confidence) per kind.
RULE_SETTINGS = {
    "category": (B.category_baskets, "categories", 0.02, 0.5),
    "payment": (B.payment_baskets, "tokens", 0.01, 0.6),
    "refund": (B.refund_baskets, "categories", 0.005, 0.4),
}


def category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.category_baskets(T.items(spark, data_dir, row_no=False))


def category_pair_lift_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of category pairs bought on one day, per calendar quarter."""
    return B.pair_lift_by_quarter(category_baskets(spark, data_dir))


def payment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.payment_baskets(T.items(spark, data_dir, row_no=False))


def refund_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.refund_baskets(T.items(spark, data_dir, row_no=False))


def basket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    it = T.items(spark, data_dir, row_no=False)
    return B.basket_vocabulary({kind: build(it).select(col)
                                for kind, (build, col, _, _) in RULE_SETTINGS.items()})


def mine(items: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Itemsets and rules of one basket kind at its preset thresholds."""
    build, col, support, confidence = RULE_SETTINGS[kind]
    sets, n = R.frequent_itemsets(build(items), col, support)
    if n == 0:
        return sets, R.empty_rules(items.sparkSession)
    return sets, R.association_rules(sets, n, confidence)


def _itemsets(kind: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return mine(T.items(spark, data_dir, row_no=False), kind)[0]
    query.__name__ = f"{kind}_itemsets"
    query.__doc__ = f"Frequent {kind} itemsets at the preset minimum support."
    return query


def _rules(kind: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return mine(T.items(spark, data_dir, row_no=False), kind)[1]
    query.__name__ = f"{kind}_rules"
    query.__doc__ = f"Association rules among {kind} baskets at the preset thresholds."
    return query


category_itemsets = _itemsets("category")
payment_itemsets = _itemsets("payment")
refund_itemsets = _itemsets("refund")
category_rules = _rules("category")
payment_rules = _rules("payment")
refund_rules = _rules("refund")


def electronics_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rules naming the focus category on either side."""
    return R.rules_about(category_rules(spark, data_dir), FOCUS_CATEGORY)


def _all_kinds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    # Written once: each kind would decode every purchase anew.
    it = store(T.items(spark, data_dir, row_no=False).select("user_id", "ts", "payment_method", "payment_status", "category"), "basket-items")
    sets, rules = None, None
    for kind in RULE_SETTINGS:
        s, r = mine(it, kind)
        s = s.select(F.lit(kind).alias("kind"), "*")
        r = r.select(F.lit(kind).alias("kind"), "*")
        sets = s if sets is None else sets.unionByName(s)
        rules = r if rules is None else rules.unionByName(r)
    return sets, rules


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_itemsets(_all_kinds(spark, data_dir)[0])


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_rules(_all_kinds(spark, data_dir)[1])


def itemset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.itemset_listing(_all_kinds(spark, data_dir)[0])


def rule_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_listing(_all_kinds(spark, data_dir)[1])


def high_value_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rules over the day baskets of high-value users only."""
    from shoplytics.plans.segments import high_value_users
    users = (high_value_users(spark, data_dir).where(F.col("id").isNotNull())
             .select(F.col("id").alias("user_id")).distinct())
    return mine(purchase_items(purchases_of(T.headers(spark, data_dir), users), T.catalog(spark, data_dir)), "category")[1]


def user_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.user_sequence(T.items(spark, data_dir))


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pair_counts(T.items(spark, data_dir), categories=T.category_domain(spark, data_dir))


def per_user_sequence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pair_counts(T.items(spark, data_dir), per_user=True,
                         categories=T.category_domain(spark, data_dir))


def top_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_sequences(sequential_patterns(spark, data_dir))
