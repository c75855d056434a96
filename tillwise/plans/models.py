"""Learned and mined reports: customer segments, churn scores, demand forecast, co-purchases.

All training runs on Spark: features are grouped aggregations over the
fact, and the models are Spark ML estimators (k-means, logistic regression),
so nothing is collected to the driver except model parameters (five centres, a
handful of coefficients).
"""

from __future__ import annotations

import datetime as _dt
from itertools import permutations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import as_date
from tillwise.plans.customers import customer_totals
from tillwise.plans.marts import DEFAULT_AS_OF, monthly_category_revenue
from tillwise.sources.store import Run, shared_root
from tillwise.sources.tables import read_table

FEATURES = ("f_recency", "f_frequency", "f_monetary")
#: k-means always settles; needing more rounds than this is treated as an error.
MOST_ROUNDS = 1000


def rfm_features(sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ln(1 + x) of recency, frequency and spend, standardized over all customers."""
    totals = customer_totals(sales, as_of)
    raw = totals.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("orders").cast("double")).alias("f_frequency"),
        F.log1p(F.col("revenue").cast("double")).alias("f_monetary"))
    moments = raw.agg(*[x for f in FEATURES for x in (F.avg(f).alias(f"{f}_mean"),
                                                      F.stddev_pop(f).alias(f"{f}_sd"))]).first()
    out = raw
    for f in FEATURES:
        mean, sd = moments[f"{f}_mean"] or 0.0, moments[f"{f}_sd"] or 0.0
        out = out.withColumn(f, (F.col(f) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0))
    return out


def _distance(center: list[float]) -> Column:
    return sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, center))


def _assign(df: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre per row (squared Euclidean distance), ties to the lower index."""
    dists = [_distance(c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        better = dists[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return df.withColumn("segment", best.cast("int"))


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means segments that have settled: every centre is its members' mean and every
    customer sits at its nearest centre.

    Spark ML's k-means supplies the start.  Further rounds, each one grouped
    average over the customers, run until no customer changes segment.  A segment
    that loses all members takes the customer farthest from its own centre.  With
    fewer than ``k`` different customers, segments stay empty.
    """
    shared_root(features.sparkSession)
    features = features.checkpoint(eager=True)
    k = min(k, features.select(*FEATURES).distinct().limit(k).count())
    if k < 2:
        return features.withColumn("segment", F.lit(0))
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(MOST_ROUNDS):
        assigned = _assign(features, centers)
        members = {row["segment"]: [float(row[f]) for f in FEATURES] for row in assigned.groupBy("segment").agg(
            *[F.avg(f).alias(f) for f in FEATURES]).collect()}
        means = [members.get(i) for i in range(k)]
        for i in (i for i in range(k) if means[i] is None):
            own = F.least(*[_distance(c) for c in means if c is not None])
            means[i] = list(features.orderBy(own.desc(), "customer_id").select(*FEATURES).first())
        moved = _assign(assigned.withColumnRenamed("segment", "_before"), means).where("segment != _before")
        if len(members) == k and moved.isEmpty():
            return assigned
        centers = means
    raise RuntimeError(f"segments have not settled after {MOST_ROUNDS} rounds")


def customer_segments_kmeans(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five customer segments by recency, frequency and spend (standardized log features)."""
    features = rfm_features(read_table(spark, data_dir, "core_sales"), as_of)
    return kmeans_segments(features).select("customer_id", "segment", *FEATURES)


def segment_changes(sales: DataFrame, earlier: str | _dt.date, later: str | _dt.date) -> DataFrame:
    """Each customer's segment at two dates, with the later labels renamed to match the earlier ones.

    Labels of two k-means runs are arbitrary, so of all renamings the one that
    leaves the fewest customers changed is taken.  Customers without a sale by the
    earlier date have no earlier segment.
    """
    runs = {}
    for name, date in (("before", earlier), ("after", later)):
        known = sales.where(F.col("date") <= F.lit(as_date(date)))
        runs[name] = kmeans_segments(rfm_features(known, date)).select(
            "customer_id", F.col("segment").alias(f"segment_{name}"), *[F.col(f).alias(f"{f}_{name}") for f in FEATURES])
    both = runs["after"].join(runs["before"], "customer_id", "left").checkpoint(eager=True)
    pairs = {(r[0], r[1]): r[2] for r in both.where("segment_before is not null").groupBy("segment_before", "segment_after").count().collect()}
    labels = range(1 + max([0, *(x for pair in pairs for x in pair)]))
    best = max(permutations(labels), key=lambda names: sum(pairs.get((names[a], a), 0) for a in labels))
    renamed = F.element_at(F.array(*[F.lit(x) for x in best]), F.col("segment_after") + 1)
    return both.withColumn("segment_after", renamed).select(
        "customer_id", "segment_before", "segment_after", (F.col("segment_before") != F.col("segment_after")).alias("changed"),
        *[f"{f}_{name}" for name in runs for f in FEATURES])


def customer_segments_kmeans_stability(spark: SparkSession, data_dir: str, earlier: str = "2024-09-10",
                                       later: str = "2024-12-10", root: str | None = None) -> DataFrame:
    """Which customers change segment between two dates; writes the number per pair of segments."""
    run = Run.start(spark, root, "segment_stability")
    changes = run.write(segment_changes(read_table(spark, data_dir, "core_sales"), earlier, later), "customers")
    run.write(changes.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers")), "segment_pairs")
    run.publish()
    return changes


def category_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' revenue per category: last year's same month scaled by the recent trend.

    The seasonal profile is the category's revenue in the same calendar month
    a year earlier; the level factor is the ratio of the last three observed
    months to the same three months a year before.  Categories without a
    year of history fall back to their mean over the last three months, which is 0
    without any sale in them.
    """
    sales, products = read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products")
    mcr = (monthly_category_revenue(sales, products)
           .select("category", "month", F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue")))
    # The same months for every category, also for one without recent sales.
    last = mcr.select("category").distinct().crossJoin(mcr.agg(F.max("month").alias("_last")))
    hist = mcr.join(last, "category")
    recent = hist.where(F.col("month") > F.add_months("_last", -3))
    year_ago = hist.where((F.col("month") > F.add_months("_last", -15)) & (F.col("month") <= F.add_months("_last", -12)))
    level = (recent.groupBy("category").agg(F.sum("revenue").alias("_recent"), F.avg("revenue").alias("_recent_avg"))
             .join(year_ago.groupBy("category").agg(F.sum("revenue").alias("_year_ago")), "category", "left"))
    steps = last.select("category", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    targets = steps.withColumn("month", F.add_months("_last", F.col("step")))
    seasonal = mcr.select("category", F.add_months("month", 12).alias("month"), F.col("revenue").alias("_season"))
    joined = targets.join(level, "category", "left").join(seasonal, ["category", "month"], "left")
    factor = F.when(F.col("_year_ago") > 0, F.col("_recent") / F.col("_year_ago"))
    forecast = F.when(F.col("_season").isNotNull() & factor.isNotNull(), F.col("_season") * factor) \
        .otherwise(F.coalesce("_recent_avg", F.lit(0.0)))
    method = F.when(F.col("_season").isNotNull() & factor.isNotNull(), F.lit("seasonal_trend")) \
        .otherwise(F.lit("recent_mean"))
    return joined.select("category", "month", "step", forecast.alias("forecast_revenue"), method.alias("method"))


def _history_features(sales: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Per customer features from sales on or before ``cutoff``."""
    before = sales.where(F.col("date") <= F.lit(cutoff))
    t = customer_totals(before, cutoff)
    return t.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("recency"),
        F.log1p(F.col("orders").cast("double")).alias("frequency"),
        F.log1p(F.col("revenue").cast("double")).alias("monetary"),
        F.log1p(F.datediff(F.lit(cutoff), F.col("first_date")).cast("double")).alias("tenure"))


def customer_churn_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window_days: int = 90) -> DataFrame:
    """Probability that a customer makes no purchase in the next ``window_days`` days.

    A logistic regression learns from a snapshot ``window_days`` before
    ``as_of``: features from the sales up to that cutoff, label 1 when the
    customer bought nothing in the following window.  The model then scores
    every customer on features from all sales up to ``as_of``.
    """
    end = as_date(as_of)
    cutoff = end - _dt.timedelta(days=window_days)
    sales = read_table(spark, data_dir, "core_sales").where(F.col("customer_id").isNotNull())
    cols = ["recency", "frequency", "monetary", "tenure"]
    train = _history_features(sales, cutoff)
    active = (sales.where((F.col("date") > F.lit(cutoff)) & (F.col("date") <= F.lit(end)))
              .select("customer_id").distinct().withColumn("_active", F.lit(1.0)))
    train = train.join(active, "customer_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    learner = LogisticRegression(maxIter=1000, regParam=0.01, standardization=True)
    model = learner.fit(assembler.transform(train))
    if model.summary.totalIterations >= learner.getMaxIter():
        raise RuntimeError("the churn model has not converged")
    scored = model.transform(assembler.transform(_history_features(sales, end)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"),
                         F.col("recency").alias("log_recency_days"))


def product_copurchase_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Product pairs bought by the same customer on the same day in at least ``min_baskets`` baskets.

    Products in fewer baskets than that can be in no such pair and are left out
    first.  The rest is paired within each basket; very large baskets are split by
    Spark's skew join.  Pairs are summed per customer first, which gives baskets and customers together.
    """
    sales = (read_table(spark, data_dir, "core_sales")
             .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()))
    items = sales.select("customer_id", "date", "product_id").distinct()
    n_baskets = items.select("customer_id", "date").distinct().count()
    often = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_baskets)
    kept = items.join(often.select("product_id"), "product_id", "left_semi")
    pairs = (kept.withColumnRenamed("product_id", "product_a")
             .join(kept.withColumnRenamed("product_id", "product_b"), ["customer_id", "date"])
             .where(F.col("product_a") < F.col("product_b")))
    return (pairs.groupBy("product_a", "product_b", "customer_id").agg(F.count(F.lit(1)).alias("_baskets"))
            .groupBy("product_a", "product_b")
            .agg(F.sum("_baskets").cast("long").alias("baskets"), F.count(F.lit(1)).cast("long").alias("customers"))
            .where(F.col("baskets") >= min_baskets)
            .withColumn("support_pct", F.lit(100.0) * F.col("baskets") / F.lit(float(n_baskets))))
