"""Association rules: frequent item sets, rules with lift, class rules,
redundancy pruning and rule-based prediction.

Transactions are short arrays of ``attribute=value`` items.  Equal transactions
are counted first; item sets are then counted by exploding each distinct one
into its non-empty subsets, which is exact; for wide transactions the
MLlib FP-growth miner is used instead.  Rule matching is an equi-join between
the subsets of a row's items and the rule antecedents, never a theta join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.items import joined, nonempty_subsets
from quarry.operators.relational import broadcast_if_small

# Transactions up to this many items are mined by subset explosion (2^n - 1 per row).
MAX_EXPLODE_WIDTH = 12


def frequent_itemsets(transactions: DataFrame, items_col: str = "items", min_count: int = 5) -> DataFrame:
    """Every item set contained in at least ``min_count`` transactions.

    Columns: itemset (sorted), size, n, support (n over all transactions).
    """
    tx = transactions.select(F.array_sort(F.array_distinct(F.col(items_col))).alias("items"))
    alike = tx.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    stats = alike.agg(F.sum("n").alias("n"), F.max(F.size("items")).alias("w")).first()
    total, width = stats["n"] or 0, stats["w"] or 0
    if total == 0:
        return tx.sparkSession.createDataFrame([], "itemset array<string>, size int, n bigint, support double")
    if width <= MAX_EXPLODE_WIDTH:
        counted = (alike.select("n", F.explode(nonempty_subsets(F.col("items"))).alias("itemset"))
                   .groupBy("itemset").agg(F.sum("n").alias("n")))
    else:
        from pyspark.ml.fpm import FPGrowth
        # minSupport slightly below m/N so sets seen exactly m times survive rounding.
        fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total, minConfidence=1.0)
        counted = (fp.fit(tx).freqItemsets
                   .select(F.array_sort("items").alias("itemset"), F.col("freq").alias("n")))
    return (counted.where(F.col("n") >= min_count)
            .select("itemset", F.size("itemset").alias("size"), F.col("n").cast("long").alias("n"),
                    (F.col("n") / F.lit(float(total))).alias("support")))


def association_rules(itemsets: DataFrame, total: int | Column, min_lift: float = 1.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Every split A -> S minus A of a frequent set S (size >= 2) with lift at
    least ``min_lift``; lift >= 1 is judged exactly on integer counts.

    Both sides of a frequent set are frequent, so their counts come from two
    equi-joins with the item-set table. With columns ``by``, each of their groups
    has rules of its own, and ``total`` is a column.
    """
    base = itemsets.select(*by, "itemset", "n")
    total, share = F.lit(total), F.lit(total).cast("double")
    splits = (itemsets.where(F.col("size") >= 2)
              .select(*by, *([total.alias("_total")] if by else []), F.col("itemset").alias("s"), F.col("n").alias("n_ab"),
                      F.explode(nonempty_subsets(F.col("itemset"))).alias("antecedent"))
              .where(F.size("antecedent") < F.size("s"))
              .withColumn("consequent", F.array_except("s", "antecedent")))
    if by:
        total, share = F.col("_total"), F.col("_total").cast("double")
    a = base.select(*by, F.col("itemset").alias("antecedent"), F.col("n").alias("n_a"))
    b = base.select(*by, F.col("itemset").alias("consequent"), F.col("n").alias("n_b"))
    rules = splits.join(a, [*by, "antecedent"]).join(b, [*by, "consequent"])
    big = "decimal(38,0)"
    if min_lift == 1.0:
        keep = (F.col("n_ab").cast(big) * total.cast(big)) >= (F.col("n_a").cast(big) * F.col("n_b").cast(big))
    else:
        keep = F.col("n_ab") * share >= F.lit(min_lift) * F.col("n_a") * F.col("n_b")
    return rules.where(keep).select(
        *by, "antecedent", "consequent", "n_ab", "n_a", "n_b",
        (F.col("n_ab") / share).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence"),
        (F.col("n_ab") * share / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def class_rules(rules: DataFrame, classes: dict[str, str], single_consequent: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Rules whose consequent contains a class item; ``classes`` maps class
    letter to its item.  Ranked per class by confidence, antecedent size
    (larger first), then antecedent and consequent text; within each group of ``by``."""
    cls = None
    for letter, it in classes.items():
        cond = F.array_contains("consequent", it)
        cls = F.when(cond, F.lit(letter)) if cls is None else cls.when(cond, F.lit(letter))
    out = rules.withColumn("class", cls).where(F.col("class").isNotNull())
    if single_consequent:
        out = out.where(F.size("consequent") == 1)
    # The rule set is bounded by the item vocabulary, not by the row count, so a
    # per-class window is a small task.
    w = Window.partitionBy(*by, "class").orderBy(F.desc("confidence"), F.desc(F.size("antecedent")),
                                            joined(F.col("antecedent")), joined(F.col("consequent")))
    return out.withColumn("rank", F.row_number().over(w))


def prune_rules(ranked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Drop a rule when a higher-ranked rule of its class has an antecedent
    containing all of its items; number survivors per class (``T1``, ...), within
    each group of ``by``.

    Each rule lists the subsets of its antecedent with its rank; the best rank
    holding a given antecedent as a subset tells whether a higher rule covers
    it -- an equi-join instead of a pairwise containment test.
    """
    holders = (ranked.select(*by, "class", "rank", F.explode(nonempty_subsets(F.col("antecedent"))).alias("antecedent"))
               .groupBy(*by, "class", "antecedent").agg(F.min("rank").alias("best")))
    kept = ranked.join(holders, [*by, "class", "antecedent"]).where(F.col("best") == F.col("rank")).drop("best")
    w = Window.partitionBy(*by, "class").orderBy("rank")
    num = F.row_number().over(w)
    return kept.withColumn("rule_no", num).withColumn("rule_id", F.concat(F.col("class"), F.col("rule_no").cast("string")))


def match_rules(rows: DataFrame, rules: DataFrame, items_col: str = "items") -> DataFrame:
    """Each distinct item set of ``rows`` with ``n_rows``, the rows that have it, and
    each rule whose antecedent it contains."""
    sets = rows.groupBy(items_col).agg(F.count(F.lit(1)).alias("n_rows"))
    subsets = sets.select("*", F.explode(nonempty_subsets(F.col(items_col))).alias("antecedent"))
    return subsets.join(broadcast_if_small(rules), "antecedent")


def predict_by_rules(rows: DataFrame, rules: DataFrame, class_order: list[str], items_col: str = "items") -> DataFrame:
    """The deciding rule per row: highest confidence, then class priority, then
    lower rule number; rows without a matching rule get nulls."""
    prio = F.create_map(*[x for i, c in enumerate(class_order) for x in (F.lit(c), F.lit(-i))])
    hits = match_rules(rows, rules.select("antecedent", "rule_id", "class", "confidence", "rule_no"), items_col)
    best = hits.groupBy(items_col).agg(F.max_by(F.struct("rule_id", "class"),
                                                F.struct(F.col("confidence"), prio[F.col("class")], -F.col("rule_no")))
                                       .alias("_b"))
    return rows.join(broadcast_if_small(best), items_col, "left").select(
        *rows.columns, F.col("_b.rule_id").alias("rule_id"), F.col("_b.class").alias("pred_class"))
