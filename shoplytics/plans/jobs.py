"""The end-to-end jobs.

Each ``run_*`` function computes a job's tables from a data folder and writes
them under ``out_dir``; the same-named query functions return the job's main
table without writing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import baskets as B
from shoplytics.operators import customers as C
from shoplytics.operators import purchases as P
from shoplytics.operators import quality as Q
from shoplytics.operators import recommend as V
from shoplytics.operators import rules as R
from shoplytics.operators import sequences as S
from shoplytics.operators.cleaning import clean
from shoplytics.plans import accounts as AP
from shoplytics.plans import distributions as DP
from shoplytics.plans import patterns as PP
from shoplytics.plans import sales as MP
from shoplytics.plans import segments as SP
from shoplytics.plans import tables as T
from shoplytics.session import materialize
from shoplytics.sources import sinks
from shoplytics.sources.exports import check_files, merge_folder, shopper_columns, with_row_no


# --- quality and cleaning -----------------------------------------------------

def quality_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned user export (six ordered steps)."""
    rows, _ = clean(T.shoppers(spark, data_dir))
    return rows.select(*shopper_columns(rows))


def run_quality_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Profile, clean, profile again; write cleaned table, both profiles and the audit.

    The cleaned table is written also when nothing was deleted; the audit
    records whether any row or column was.
    """
    raw = T.shoppers(spark, data_dir)
    rows, audit = clean(raw)
    cleaned_path = sinks.write_parquet(rows.select(*shopper_columns(rows)), os.path.join(out_dir, "cleaned"))
    cleaned = spark.read.parquet(cleaned_path)
    return {
        "cleaned": cleaned_path,
        "profile_raw": sinks.write_json(Q.quality_report(raw), os.path.join(out_dir, "profile_raw")),
        "profile_cleaned": sinks.write_json(Q.quality_report(cleaned), os.path.join(out_dir, "profile_cleaned")),
        "audit": sinks.write_json(audit, os.path.join(out_dir, "audit")),
    }


# --- high-value selection ----------------------------------------------------------

def high_value_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.high_value_selection_job(spark, data_dir)


def run_high_value_selection(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the selected rows as CSV (skipped when empty) and the segment report as JSON."""
    seg, report = SP.high_value_selection(spark, data_dir)
    return {
        "users": sinks.write_csv(seg, os.path.join(out_dir, "high_value_users")),
        "report": sinks.write_json(report, os.path.join(out_dir, "segment_report")),
    }


# --- distributions ---------------------------------------------------------

def distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DP.distribution_job(spark, data_dir)


def run_distributions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write each chart's figure table as CSV."""
    m, genders = None, None
    for df in (T.shoppers(spark, data_dir), T.legacy(spark, data_dir)):
        part = DP.measures(df).drop("file_path", "row_index")
        m = part if m is None else m.unionByName(part)
        g = df.select("gender")
        genders = g if genders is None else genders.unionByName(g)
    m = materialize(m)
    return {name: sinks.write_csv(fig, os.path.join(out_dir, name), skip_empty=False)
            for name, fig in DP.distribution_figures(m, genders).items()}


# --- purchase patterns -------------------------------------------------------

def all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-enriched items of both exports."""
    catalog = T.catalog(spark, data_dir)
    parts = []
    exports = (T.shoppers(spark, data_dir, row_no=True), with_row_no(T.legacy(spark, data_dir)))
    for i, df in enumerate(exports):
        # Row numbers of the second export follow those of the first.
        df = df.withColumn("row_no", F.col("row_no") + F.lit(i << 40))
        parts.append(P.purchase_items(P.purchase_headers(df), catalog)
                     .select("user_id", "row_no", "ts", "payment_method", "payment_status", "pos",
                             "item_id", "category", "price"))
    return parts[0].unionByName(parts[1])


def purchase_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_items(spark, data_dir).drop("row_no")


def run_purchase_patterns(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write itemsets, rules, matrices, pairs, refund rates, payment counts and listings.

    The item table is cut from its lineage once (shared checkpoint folder) and
    every output is derived from it.
    """
    items = materialize(all_items(spark, data_dir))
    out: dict = {}

    def csv(name: str, df: DataFrame):
        out[name] = sinks.write_csv(df, os.path.join(out_dir, name))

    sets_all, rules_all = None, None
    for kind in PP.RULE_SETTINGS:
        sets, rules = PP.mine(items, kind)
        csv(f"{kind}_itemsets", sets)
        csv(f"{kind}_rules", rules)
        if kind == "category":
            csv("electronics_rules", R.rules_about(rules, P.FOCUS_CATEGORY))
        s = sets.select(F.lit(kind).alias("kind"), "*")
        r = rules.select(F.lit(kind).alias("kind"), "*")
        sets_all = s if sets_all is None else sets_all.unionByName(s)
        rules_all = r if rules_all is None else rules_all.unionByName(r)
    csv("quarterly_matrix", P.period_matrix(P.quarterly_categories(items), "quarter"))
    csv("monthly_matrix", P.period_matrix(P.monthly_categories(items), "month"))
    csv("weekday_matrix", P.period_matrix(P.weekday_categories(items), "weekday", list(range(7))))
    patterns = S.sequential_patterns(items)
    csv("sequential_patterns", patterns)
    csv("top_sequences", S.top_sequences(patterns))
    csv("refund_rates", P.refund_rates(items).orderBy(F.desc("refund_rate"), "category"))
    csv("high_value_payments", P.high_value_payments(items).orderBy(F.desc("item_count"), "payment_method"))
    csv("top_itemsets", R.top_itemsets(sets_all))
    csv("top_rules", R.top_rules(rules_all))
    out["itemset_listing"] = sinks.write_listing(R.itemset_listing(sets_all),
                                                 os.path.join(out_dir, "itemset_listing"))
    out["rule_listing"] = sinks.write_listing(R.rule_listing(rules_all), os.path.join(out_dir, "rule_listing"))
    return out


# --- customers ---------------------------------------------------------------

def customer_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer of both exports bought."""
    catalog = T.catalog(spark, data_dir)
    exports = (T.shoppers(spark, data_dir, row_no=True), with_row_no(T.legacy(spark, data_dir)))
    current, older = (P.purchase_items(C.distinct_purchases(df), catalog) for df in exports)
    return C.customer_value(current.unionByName(older))


def run_customer_value(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the graded customers."""
    return {"customers": sinks.write_parquet(customer_value_job(spark, data_dir), os.path.join(out_dir, "customers"))}


def _main_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = T.shoppers(spark, data_dir, row_no=True)
    return C.purchase_categories(C.distinct_purchases(rows, texts=("categories",)))


def next_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual category of the last purchase of each returning customer."""
    return C.tested_next_categories(materialize(_main_categories(spark, data_dir)))


def run_next_category(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the tested predictions, the share of right ones, and every customer's expected next category."""
    purchases = materialize(_main_categories(spark, data_dir))
    tested = sinks.write_parquet(C.tested_next_categories(purchases), os.path.join(out_dir, "tested"))
    right = F.avg((F.col("actual_category") == F.col("predicted_category")).cast("int")).alias("share_right")
    return {
        "tested": tested,
        "quality": sinks.write_json(spark.read.parquet(tested).agg(F.count("*").alias("customers"), right),
                                    os.path.join(out_dir, "quality")),
        "expected": sinks.write_parquet(C.next_categories(purchases), os.path.join(out_dir, "expected")),
    }


def _bought_products(spark: SparkSession, data_dir: str, catalog: DataFrame) -> DataFrame:
    """Catalog products of each purchase, written once; repeated rows of the export count once."""
    return materialize(V.known_items(C.distinct_purchases(T.shoppers(spark, data_dir, row_no=True)), catalog))


def product_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each returning customer, learned without anyone's last purchase."""
    catalog = T.catalog(spark, data_dir)
    return V.tested_recommendations(_bought_products(spark, data_dir, catalog), catalog)[0]


def run_product_recommendation(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the tested recommendations, the share of customers with a hit, and ten products for every customer."""
    catalog = T.catalog(spark, data_dir)
    items = _bought_products(spark, data_dir, catalog)
    advice, hits = V.tested_recommendations(items, catalog)
    quality = hits.agg(F.count("*").alias("customers"), F.avg(F.col("hit").cast("int")).alias("share_with_hit"))
    return {
        "tested": sinks.write_parquet(advice, os.path.join(out_dir, "tested")),
        "quality": sinks.write_json(quality, os.path.join(out_dir, "quality")),
        "recommended": sinks.write_parquet(V.recommend(items, catalog), os.path.join(out_dir, "recommended")),
    }


# --- sales and accounts --------------------------------------------------------

def run_sales_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write best sellers per quarter, returning customers per first month, and revenue with subtotals as CSV."""
    reports = {"best_sellers": MP.best_sellers_by_quarter, "retention": MP.cohort_retention, "revenue": MP.revenue_report}
    return {name: sinks.write_csv(report(spark, data_dir), os.path.join(out_dir, name), skip_empty=False) for name, report in reports.items()}


def run_customer_accounts(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one current profile per customer, and which rows of the exports belong to one person."""
    people = os.path.join(out_dir, "people")
    AP.linked_accounts(spark, data_dir).write.mode("overwrite").parquet(people)  # with the row numbers
    return {"profiles": sinks.write_parquet(AP.customer_master(spark, data_dir), os.path.join(out_dir, "profiles")), "people": people}


def run_anonymous_export(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the figures for outside analysts as CSV with a header."""
    return {"figures": sinks.write_csv(AP.anonymous_figures(spark, data_dir), os.path.join(out_dir, "figures"), skip_empty=False)}


# --- folders of export files -------------------------------------------------

def run_export_folder(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the files of a folder as one table, and the name of each file that is damaged with the reason.

    A damaged file is left out whole, wherever the damage is.
    """
    files = materialize(check_files(spark, folder, whole=True))
    merged = os.path.join(out_dir, "merged")
    merge_folder(spark, files).write.mode("overwrite").parquet(merged)  # every column the files have
    return {
        "merged": merged,
        "skipped": sinks.write_json(files.where("reason IS NOT NULL").select("file", "reason"), os.path.join(out_dir, "skipped")),
    }
