"""Student enrolment outcomes: validation, profiles, association with the
target, CHAID level grouping, forward-selected multinomial logit, its
predictions and evaluation, and a binary logit of dropout."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stats import Z_975, chi2_logsf
from quarry.operators.chaid import chaid_groups
from quarry.operators.evaluation import confusion_table
from quarry.operators.logit import Design, PatternSource, fit_logits, sweep_aliased, term_expr, weighted_gram
from quarry.operators.profile import chi_square_by_predictor, describe_long
from quarry.session import cut_lineage, output_dir
from quarry.sources import read_table

TARGETS = ("Dropout", "Enrolled", "Graduate")
FLAGS = ("daytime_evening_attendance", "displaced", "educational_special_needs", "debtor",
         "tuition_fees_up_to_date", "gender", "scholarship_holder", "international")
# Code domains of the student table, in table order: (column, low, high).
DOMAINS = (
    ("marital_status", 1, 6), ("course", 1, 17),
    ("daytime_evening_attendance", 0, 1), ("displaced", 0, 1), ("educational_special_needs", 0, 1),
    ("debtor", 0, 1), ("tuition_fees_up_to_date", 0, 1), ("gender", 0, 1), ("scholarship_holder", 0, 1),
    ("age_at_enrollment", 17, 70), ("international", 0, 1), ("curricular_units_1st_sem_approved", 0, 26),
)
PREDICTORS = tuple(c for c, _, _ in DOMAINS)
NOMINAL_GROUPED = ("course", "marital_status")
# Ordinal predictors grouped after capping: (column, cap).
ORDINAL_CAPS = (("age_at_enrollment", 55), ("curricular_units_1st_sem_approved", 15))
GROUPED = set(NOMINAL_GROUPED) | {c for c, _ in ORDINAL_CAPS}
ENTRY_P = 0.05
# Binary dropout model defaults.
DROPOUT_CATEGORICAL = ("debtor", "tuition_fees_up_to_date", "scholarship_holder")
DROPOUT_NUMERIC = ("curricular_units_1st_sem_approved",)
EVENT = "Dropout"


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_records")


# ---------------------------------------------------------------- validation and profiles

def validation(df: DataFrame) -> DataFrame:
    """valid flag and the first failing column (table order) per student."""
    checks = [("student_id", F.col("student_id").isNotNull())]
    checks += [(c, F.col(c).isNotNull() & F.col(c).between(lo, hi)) for c, lo, hi in DOMAINS]
    checks.append(("target", F.col("target").isNotNull() & F.col("target").isin(*TARGETS)))
    reason = None
    for c, ok in checks:
        fail = ~F.coalesce(ok, F.lit(False))
        reason = F.when(fail, F.lit(c)) if reason is None else reason.when(fail, F.lit(c))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def student_records_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows and quarantine the others; returns validity per student."""
    out = output_dir(spark, "student_records_validate", out_dir)
    raw = _students(spark, data_dir)
    cols = raw.columns
    checked = cut_lineage(validation(raw))
    checked.where(F.col("valid")).select(*cols).write.mode("overwrite").parquet(f"{out}/valid")
    checked.where(~F.col("valid")).select(*cols, "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("student_id", "valid", "reason")


def student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _students(spark, data_dir)
    cols = [c for c in df.columns if c not in ("student_id", "target")]
    return describe_long(df, cols, (0.25, 0.5, 0.75), ["target"], "column")


def student_cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _students(spark, data_dir)
    cols = [c for c in df.columns if c not in ("student_id", "target")]
    return chi_square_by_predictor(df, cols, "target", "int").select("predictor", "levels", "chi2", "v")


def column_profile(spark: SparkSession, data_dir: str, table: str = "student_records") -> DataFrame:
    """Type, missing and distinct counts of every column of ``table``."""
    from quarry.operators.profile import column_profile as profile
    return profile(read_table(spark, data_dir, table))


# ---------------------------------------------------------------- CHAID grouping

def capped(df: DataFrame) -> DataFrame:
    """Cap the ordinal predictors (a missing value stays missing)."""
    for c, cap in ORDINAL_CAPS:
        df = df.withColumn(c, F.when(F.col(c) > cap, F.lit(cap)).otherwise(F.col(c)))
    return df


def group_map(df: DataFrame) -> DataFrame:
    return chaid_groups(capped(df), NOMINAL_GROUPED, [c for c, _ in ORDINAL_CAPS], "target")


def student_chaid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_map(_students(spark, data_dir))


def chaid_leaves(df: DataFrame, groups: DataFrame) -> DataFrame:
    from quarry.operators.relational import unpivot_columns
    long = unpivot_columns(capped(df), ["target"], list(GROUPED), "predictor", "level", "int")
    counts = long.groupBy("predictor", "level", "target").agg(F.count(F.lit(1)).alias("n"))
    node_counts = counts.join(groups, ["predictor", "level"]).groupBy("predictor", "node", "target") \
        .agg(F.sum("n").alias("n"))
    levels = groups.groupBy("predictor", "node").agg(F.array_sort(F.collect_list("level")).alias("levels"))
    grid = levels.select("predictor", "node", "levels", F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"))
    full = grid.join(node_counts, ["predictor", "node", "target"], "left").fillna(0, ["n"])
    from pyspark.sql import Window
    return full.select("predictor", "node", "target", "levels", F.col("n").cast("long"),
                       F.sum("n").over(Window.partitionBy("predictor", "node")).cast("long").alias("node_n"))


def student_chaid_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _students(spark, data_dir)
    return chaid_leaves(df, group_map(df))


def recode(df: DataFrame, groups_rows: list) -> DataFrame:
    """Replace grouped predictors by their node numbers (levels not in the
    map become missing); the map is model-sized and enters as literals."""
    by_pred: dict = {}
    for r in groups_rows:
        by_pred.setdefault(r["predictor"], {})[r["level"]] = r["node"]
    out = capped(df)
    for p, m in by_pred.items():
        lookup = F.create_map(*[x for lv, node in sorted(m.items()) for x in (F.lit(lv), F.lit(node))])
        out = out.withColumn(p, lookup[F.col(p)])
    return out


# ---------------------------------------------------------------- null model

def null_logit(counts: list[tuple[str, int]], baseline: str | None = None) -> tuple[str, list, float, int]:
    """Intercept-only multinomial logit from category counts: baseline,
    (category, intercept) rows, log-likelihood and df."""
    n = sum(c for _, c in counts)
    if baseline is None:
        baseline = sorted(counts, key=lambda x: (-x[1], x[0]))[0][0]
    nb = dict(counts)[baseline]
    rows = [(k, math.log(c / nb)) for k, c in sorted(counts) if k != baseline]
    ll = sum(c * math.log(c / n) for _, c in counts if c > 0)
    return baseline, rows, ll, len(counts) - 1


def student_null_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    cnt = [(r[0], r[1]) for r in _students(spark, data_dir).groupBy("target").count().collect()]
    base, rows, ll, df = null_logit(cnt)
    return spark.createDataFrame([(t, base, b, ll, df) for t, b in rows],
                                 "target string, baseline string, intercept double, loglik double, df int")


def null_logit_counts(spark: SparkSession, data_dir: str, baseline: str = "II") -> DataFrame:
    cnt = [(r["target_category"], r["count"]) for r in read_table(spark, data_dir, "label_counts").collect()]
    _, rows, ll, df = null_logit(cnt, baseline)
    return spark.createDataFrame([(t, b, ll, df) for t, b in rows],
                                 "target_category string, intercept double, loglik double, df int")


# ---------------------------------------------------------------- multinomial logit

class StudentModelling:
    """Shared state of the multinomial modelling: grouped codes, pattern
    counts over all twelve predictors, level lists and the baseline."""

    def __init__(self, df: DataFrame, groups_rows: list):
        self.groups_rows = groups_rows
        self.coded = recode(df, groups_rows)
        pats = self.coded.groupBy(*PREDICTORS, "target").agg(F.count(F.lit(1)).alias("w"))
        self.patterns = pattern_partitions(pats)
        levels = {}
        lv_rows = self.patterns.select(
            *[F.array_sort(F.collect_set(p)).alias(p) for p in PREDICTORS]).first()
        for p in PREDICTORS:
            levels[p] = list(lv_rows[p])
        self.levels = levels
        counts = [(r["target"], r["n"]) for r in self.patterns.groupBy("target").agg(F.sum("w").alias("n")).collect()]
        self.counts = dict(counts)
        base = sorted(counts, key=lambda x: (-x[1], x[0]))[0][0]
        self.labels = [base] + sorted(t for t, _ in counts if t != base)
        self._source: PatternSource | None = None

    def design(self, predictors) -> Design:
        return Design.build([(p, self.levels[p]) for p in predictors])

    def fit(self, models: dict[str, list[str]], start: dict | None = None):
        designs = {name: self.design(preds) for name, preds in models.items()}
        if self._source is None:
            # One size check (and, when small, one collect) serves every fit.
            self._source = PatternSource(self.patterns)
        return fit_logits(self._source, designs, "target", self.labels, start=start)

    def null_coef(self) -> np.ndarray:
        """Intercepts of the intercept-only model, a starting point for fits."""
        base = self.counts[self.labels[0]]
        return np.array([[math.log(self.counts[t] / base) for t in self.labels[1:]]])

    def null(self):
        return null_logit(list(self.counts.items()), self.labels[0])


def pattern_partitions(patterns: DataFrame, per_partition: int = 50_000, max_partitions: int = 64) -> DataFrame:
    """Cache a pattern-count table in partitions sized by its row count.

    Pattern tables are bounded by the predictors' level domains, so a few
    partitions suffice; each Newton pass then runs few, well-filled tasks and
    returns few partial sums.
    """
    n = patterns.count()
    parts = max(1, min(max_partitions, -(-n // per_partition)))
    return patterns.repartition(parts).cache()


def forward_selection(sm: StudentModelling, candidates=PREDICTORS, entry_p: float = ENTRY_P) -> list[tuple]:
    """Steps of forward selection by likelihood-ratio tests.

    Every remaining candidate of a step is fitted in the same Newton passes;
    candidates compete on log p-value (underflow-safe), ties by list order.
    """
    _, _, ll0, df0 = sm.null()
    steps = [(0, "Intercept", ll0, df0, None, None, None)]
    chosen: list[str] = []
    cur_ll, cur_df = ll0, df0
    remaining = list(candidates)
    prev_coef = sm.null_coef()
    while remaining:
        # Each candidate starts from the accepted model, its new levels at 0.
        start = {c: np.vstack([prev_coef, np.zeros((len(sm.levels[c]), prev_coef.shape[1]))]) for c in remaining}
        fits = sm.fit({c: chosen + [c] for c in remaining}, start)
        best = None
        for order, c in enumerate(remaining):
            f = fits[c]
            test_df = f.df - cur_df
            if test_df <= 0:
                continue
            chi2 = max(2.0 * (f.loglik - cur_ll), 0.0)
            lp = chi2_logsf(chi2, test_df)
            key = (lp, order)
            if best is None or key < best[0]:
                best = (key, c, f, chi2, test_df, lp)
        if best is None or not best[5] < math.log(entry_p):
            break
        _, c, f, chi2, test_df, lp = best
        chosen.append(c)
        remaining.remove(c)
        cur_ll, cur_df = f.loglik, f.df
        prev_coef = f.coef
        steps.append((len(steps), c, f.loglik, f.df, chi2, test_df, math.exp(lp)))
    return steps


_STEP_SCHEMA = ("step int, predictor string, loglik double, df int, chi2 double, test_df int, p_value double")


def _modelling(spark: SparkSession, data_dir: str) -> StudentModelling:
    df = _students(spark, data_dir)
    return StudentModelling(df, group_map(df).collect())


def student_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    sm = _modelling(spark, data_dir)
    return spark.createDataFrame(forward_selection(sm), _STEP_SCHEMA)


def coefficient_rows(sm: StudentModelling, fit) -> list[tuple]:
    rows = []
    for k, t in enumerate(sm.labels[1:]):
        for j, term in enumerate(fit.design.names):
            rows.append((t, term, bool(fit.aliased[j]), float(fit.coef[j, k]), float(fit.loglik), fit.df))
    return rows


_COEF_SCHEMA = "target string, term string, aliased boolean, coefficient double, loglik double, df int"


def selected_model(sm: StudentModelling, predictors: list[str] | None = None):
    if predictors is None:
        predictors = [s[1] for s in forward_selection(sm)[1:]]
    fit = sm.fit({"m": list(predictors)})["m"]
    return list(predictors), fit


def student_multinomial_logit(spark: SparkSession, data_dir: str, predictors: list[str] | None = None) -> DataFrame:
    sm = _modelling(spark, data_dir)
    _, fit = selected_model(sm, predictors)
    return spark.createDataFrame(coefficient_rows(sm, fit), _COEF_SCHEMA)


def class_probabilities(df: DataFrame, sm: StudentModelling, predictors: list[str], fit) -> list:
    """Probability columns (one per target, in TARGETS order) as expressions:
    linear predictors from literal coefficient maps, softmax with the maximum
    subtracted."""
    etas = {sm.labels[0]: F.lit(0.0)}
    names = fit.design.names
    for k, t in enumerate(sm.labels[1:]):
        eta = F.lit(float(fit.coef[0, k]))
        for p in predictors:
            m = {lv: float(fit.coef[names.index(f"{p}={lv}"), k]) for lv in sm.levels[p]}
            lookup = F.create_map(*[x for lv, v in m.items() for x in (F.lit(lv), F.lit(v))])
            eta = eta + lookup[F.col(p)]
        etas[t] = eta
    top = F.greatest(*etas.values())
    ex = {t: F.exp(e - top) for t, e in etas.items()}
    total = None
    for e in ex.values():
        total = e if total is None else total + e
    return [ex[t] / total for t in TARGETS]


def predictions(sm: StudentModelling, predictors: list[str], fit) -> DataFrame:
    probs = class_probabilities(sm.coded, sm, predictors, fit)
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(-i).alias("o"), F.lit(t).alias("t"))
                                 for i, (t, p) in enumerate(zip(TARGETS, probs))]))
    return sm.coded.select("student_id", *[p.alias(f"p_{t.lower()}") for t, p in zip(TARGETS, probs)],
                           best["t"].alias("predicted"), F.col("target").alias("actual"))


def student_logit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    sm = _modelling(spark, data_dir)
    preds, fit = selected_model(sm)
    return predictions(sm, preds, fit)


def student_logit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_table(student_logit_predict(spark, data_dir), "actual", "predicted", list(TARGETS))


def top_profiles(sm: StudentModelling, predictors: list[str], fit) -> DataFrame:
    """Per target, the observed predictor combination with the highest
    probability (ties by the combination's text); min_by keeps it a partial
    aggregation instead of a per-target sort."""
    combos = sm.coded.groupBy(*predictors).agg(F.count(F.lit(1)).alias("n"))
    probs = class_probabilities(combos, sm, predictors, fit)
    text = F.concat_ws("|", *[F.col(p).cast("string") for p in predictors])
    profile = F.create_map(*[x for p in predictors for x in (F.lit(p), F.col(p).cast("string"))])
    recs = F.array(*[F.struct(F.lit(t).alias("target"), pr.alias("probability")) for t, pr in zip(TARGETS, probs)])
    long = combos.select(F.inline(recs), text.alias("_text"), profile.alias("profile"), "n")
    best = long.groupBy("target").agg(F.min_by(F.struct("probability", "profile", "n"),
                                               F.struct(-F.col("probability"), F.col("_text"))).alias("b"))
    return best.select("target", "b.probability", "b.profile", "b.n")


def student_top_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    sm = _modelling(spark, data_dir)
    preds, fit = selected_model(sm)
    return top_profiles(sm, preds, fit)


def student_aliased_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design columns (intercept, then each predictor's observed raw levels)
    that are linear combinations of earlier columns, by the sweep operator on
    X'X summed over pattern counts."""
    df = _students(spark, data_dir)
    pats = pattern_partitions(df.groupBy(*PREDICTORS).agg(F.count(F.lit(1)).alias("w")))
    lv = pats.select(*[F.array_sort(F.collect_set(p)).alias(p) for p in PREDICTORS]).first()
    design = Design.build([(p, list(lv[p])) for p in PREDICTORS])
    xtx = weighted_gram(pats, {"d": design})["d"]
    aliased = sweep_aliased(xtx)
    return spark.createDataFrame([(i + 1, n, bool(a)) for i, (n, a) in enumerate(zip(design.names, aliased))],
                                 "position int, term string, aliased boolean")


# ---------------------------------------------------------------- binary dropout logit

class DropoutModel:
    def __init__(self, df: DataFrame, categorical=DROPOUT_CATEGORICAL, numeric=DROPOUT_NUMERIC, least_gain: float | None = None):
        self.categorical, self.numeric = list(categorical), list(numeric)
        preds = self.categorical + self.numeric
        rows = df.na.drop(subset=preds + ["target"])
        self.patterns = (rows.groupBy(*preds).agg(F.count_if(F.col("target") == EVENT).alias("n_event"),
                                                  F.count(F.lit(1)).alias("n"))
                         .withColumn("n_nonevent", F.col("n") - F.col("n_event")))
        self.patterns = pattern_partitions(self.patterns)
        long = self.patterns.select(*preds, F.inline(F.array(
            F.struct(F.lit("event").alias("y"), F.col("n_event").alias("w")),
            F.struct(F.lit("nonevent").alias("y"), F.col("n_nonevent").alias("w"))))).where(F.col("w") > 0)
        self.long = long.cache()
        lv = self.patterns.select(*[F.array_sort(F.collect_set(p)).alias(p) for p in self.categorical]).first() \
            if self.categorical else {}
        self.design = Design.build([(p, list(lv[p])) for p in self.categorical], self.numeric)
        fits = fit_logits(self.long, {"m": self.design}, "y", ["nonevent", "event"], least_gain=least_gain)
        self.fit = fits["m"]
        tot = self.patterns.agg(F.sum("n").alias("n"), F.sum("n_event").alias("e")).first()
        self.n, self.n_event = int(tot["n"]), int(tot["e"])

    def estimates(self) -> list[tuple]:
        cov = self.fit.covariance()
        rows = []
        for j, term in enumerate(self.design.names):
            est = float(self.fit.coef[j, 0])
            if self.fit.aliased[j]:
                rows.append((term, True, 0.0, None, None, None, self.fit.loglik, self.n))
            else:
                se = float(np.sqrt(cov[j, j]))
                rows.append((term, False, est, se, est - Z_975 * se, est + Z_975 * se, self.fit.loglik, self.n))
        return rows

    def prob_expr(self):
        eta = F.lit(0.0)
        for j, t in enumerate(self.design.terms):
            eta = eta + F.lit(float(self.fit.coef[j, 0])) * term_expr(t)
        return 1.0 / (1.0 + F.exp(-eta))


def _dropout(spark: SparkSession, data_dir: str) -> DropoutModel:
    return DropoutModel(_students(spark, data_dir))


def dropout_binary_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(_dropout(spark, data_dir).estimates(),
                                 "term string, aliased boolean, estimate double, std_error double, lower double, "
                                 "upper double, loglik double, n bigint")


def dropout_logit_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _dropout(spark, data_dir)
    cov = m.fit.covariance()
    names = m.design.names
    rows = []
    for a, ta in enumerate(names):
        for b, tb in enumerate(names):
            c = float(cov[a, b])
            den = math.sqrt(cov[a, a] * cov[b, b]) if cov[a, a] > 0 and cov[b, b] > 0 else 0.0
            rows.append((ta, tb, c, c / den if den else 0.0))
    return spark.createDataFrame(rows, "term_a string, term_b string, covariance double, correlation double")


def dropout_pattern_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _dropout(spark, data_dir)
    p = m.prob_expr()
    return m.patterns.select(*m.categorical, *m.numeric, F.col("n_event").cast("long"),
                             F.col("n_nonevent").cast("long"), F.col("n").cast("long"),
                             p.alias("p_event"), (1.0 - p).alias("p_nonevent"))


def dropout_logit_fit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _dropout(spark, data_dir)
    n, e = m.n, m.n_event
    ne = n - e
    l0 = (e * math.log(e / n) if e else 0.0) + (ne * math.log(ne / n) if ne else 0.0)
    ll = m.fit.loglik
    p = m.prob_expr()
    t = m.patterns.agg(F.sum(F.col("n_event") * p).alias("pe"), F.sum(F.col("n_nonevent") * p).alias("pn")).first()
    tjur = (t["pe"] / e if e else 0.0) - (t["pn"] / ne if ne else 0.0)
    cox = 1.0 - math.exp(2.0 * (l0 - ll) / n)
    # With a single class there is nothing to explain, and the ratios are undefined.
    mcfadden, nag = (1.0 - ll / l0, cox / (1.0 - math.exp(2.0 * l0 / n))) if l0 else (None, None)
    return spark.createDataFrame([(mcfadden, cox, nag, tjur)],
                                 "mcfadden double, cox_snell double, nagelkerke double, tjur double")


def dropout_logit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _dropout(spark, data_dir)
    rows = [(h["iteration"], h["loglik"], h["halvings"], [float(x) for x in h["coef"]])
            for h in m.fit.history]
    return spark.createDataFrame(rows, "iteration int, loglik double, halvings int, coefficients array<double>") \
        .withColumn("terms", F.array(*[F.lit(n) for n in m.design.names]))


# ---------------------------------------------------------------- whole job

def student_outcome_modelling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: validate, profile, group levels, null model, forward
    selection, final fit, predictions and confusion table, each written."""
    out = output_dir(spark, "student_outcome_modelling", out_dir)
    student_records_validate(spark, data_dir, out)
    valid = spark.read.parquet(f"{out}/valid")
    cols = [c for c in valid.columns if c not in ("student_id", "target")]
    describe_long(valid, cols, (0.25, 0.5, 0.75), ["target"], "column").write.mode("overwrite") \
        .parquet(f"{out}/profile")
    groups = group_map(valid)
    groups.write.mode("overwrite").parquet(f"{out}/group_map")
    sm = StudentModelling(valid, spark.read.parquet(f"{out}/group_map").collect())
    base, rows, ll, df = sm.null()
    spark.createDataFrame([(t, base, b, ll, df) for t, b in rows],
                          "target string, baseline string, intercept double, loglik double, df int") \
        .write.mode("overwrite").parquet(f"{out}/null_model")
    steps = forward_selection(sm)
    spark.createDataFrame(steps, _STEP_SCHEMA).write.mode("overwrite").parquet(f"{out}/selection")
    preds = [s[1] for s in steps[1:]]
    _, fit = selected_model(sm, preds)
    spark.createDataFrame(coefficient_rows(sm, fit), _COEF_SCHEMA).write.mode("overwrite") \
        .parquet(f"{out}/coefficients")
    predictions(sm, preds, fit).write.mode("overwrite").parquet(f"{out}/predictions")
    conf = confusion_table(spark.read.parquet(f"{out}/predictions"), "actual", "predicted", list(TARGETS))
    conf.write.mode("overwrite").parquet(f"{out}/confusion")
    acc = spark.read.parquet(f"{out}/confusion").select("accuracy").first()[0]
    return spark.read.parquet(f"{out}/selection").select("step", "predictor", "loglik", "df", "p_value",
                                                         F.lit(acc).alias("accuracy"))
