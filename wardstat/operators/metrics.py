"""Evaluation metrics over a scored table ``(model, label, score)``.

Metrics are grouped by ``model`` and do not depend on the learner.  Counts at
fixed thresholds are conditional counts in one aggregate pass (no join with a
threshold table); the ROC curve and exact AUC aggregate to distinct scores
first and use range-split running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.cleaning import keep_best
from wardstat.operators.ordered import sliced, with_earlier
from wardstat.operators.running import running_sums
from wardstat.spec import THRESHOLD_GRID


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def decisions(scored: DataFrame, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Add ``decision``: 1 when score > threshold (or >= when ``inclusive``)."""
    s = F.col("score")
    hit = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return scored.withColumn("decision", hit.cast("int"))


def confusion_counts(scored: DataFrame, threshold: float = 0.5, inclusive: bool = False,
                     by: str = "model") -> DataFrame:
    """TN, FP, FN and TP per model at one decision threshold."""
    s, y = F.col("score"), F.col("label")
    hit = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return scored.groupBy(by).agg(
        F.count_if((y == 0) & ~hit).alias("tn"), F.count_if((y == 0) & hit).alias("fp"),
        F.count_if((y == 1) & ~hit).alias("fn"), F.count_if((y == 1) & hit).alias("tp"))


def accuracy(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    c = confusion_counts(scored, threshold)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return c.select("model", n.alias("n"), ((F.col("tp") + F.col("tn")) / n).alias("accuracy"))


def precision(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    c = confusion_counts(scored, threshold)
    return c.select("model", _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def recall(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    c = confusion_counts(scored, threshold)
    return c.select("model", _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def f1_expr(tp, fp, fn):
    return _ratio(2 * tp, 2 * tp + fp + fn)


def _score_counts(scored: DataFrame, by: str = "model") -> DataFrame:
    return scored.groupBy(by, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                           F.count_if(F.col("label") == 0).alias("neg"))


def auc_from_counts(counts: DataFrame, by, ranges: int | None = None) -> DataFrame:
    """Exact AUC per ``by`` group from ``(by..., score, pos, neg)`` counts, one row per distinct score.

    ``sum(pos * (negatives below + neg / 2)) / (P * N)``, null when a class is
    absent.
    """
    by = [by] if isinstance(by, str) else list(by)
    cum = running_sums(counts, by, "score", ["neg"], ranges)
    below = F.col("cum_neg") - F.col("neg")
    part = F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / 2.0)
    return (cum.groupBy(*by)
            .agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(part).alias("_num"))
            .select(*by, "n_pos", "n_neg",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                    .alias("auc")))


def roc_auc(scored: DataFrame, by: str = "model", ranges: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per model; ties count one half."""
    return auc_from_counts(_score_counts(scored, by), by, ranges)


def approx_roc_auc(scored: DataFrame, by: str = "model", bins: int = 100_000,
                   max_error: float = 0.005) -> DataFrame:
    """ROC AUC with scores rounded into ``bins`` equal ranges per model, within ``max_error``.

    Pairs whose scores share a range count one half, while their exact
    credit is 0, 1/2 or 1, so the error is at most half the share of
    (positive, negative) pairs that share a range.  That bound is computed
    from the same counts; a model whose bound exceeds ``max_error`` gets the
    exact AUC instead.  The binned aggregate has at most ``bins`` rows per
    model whatever the data size.
    """
    s = F.col("score")
    bounds = scored.groupBy(by).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    b = F.when(span > 0, F.least(F.lit(bins - 1), F.floor((s - F.col("_lo")) / span * bins).cast("int"))
               ).otherwise(F.lit(0))
    binned = _score_counts(scored.join(F.broadcast(bounds), by).select(by, "label", b.alias("score")), by)
    auc = auc_from_counts(binned, by, ranges=1)
    shared = binned.groupBy(by).agg(F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_shared"))
    checked = auc.join(shared, by).withColumn(
        "_bound", F.when(F.col("auc").isNotNull(),
                         0.5 * F.col("_shared") / (F.col("n_pos").cast("double") * F.col("n_neg"))))
    checked = checked.cache()
    loose = [r[by] for r in checked.where(F.col("_bound") > max_error).select(by).collect()]
    out = checked.where(~F.col(by).isin(*loose)) if loose else checked
    out = out.select(by, "n_pos", "n_neg", "auc")
    if loose:
        out = out.unionByName(roc_auc(scored.where(F.col(by).isin(*loose)), by))
    return out


def roc_curve(scored: DataFrame, by: str = "model") -> DataFrame:
    """ROC points per model with both classes, collinear intermediate points dropped.

    Thresholds are the distinct scores, descending; point 0 is the origin
    with a null threshold.  A point other than the first and last is dropped
    when the steps into and out of it are equal.
    """
    down = F.desc("score")
    placed = sliced(_score_counts(scored, by), [by], down)
    step = F.struct("pos", "neg")
    # The first step of the next slice follows the last one of this slice.
    slices = placed.groupBy(by, "_slice").agg(F.max_by(step, "score").alias("_first"))
    after = slices.select(by, "_slice", F.lead("_first").over(Window.partitionBy(by).orderBy("_slice")).alias("_after"))
    totals = placed.groupBy(by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where("P > 0 AND N > 0")
    inside = Window.partitionBy(by, "_slice").orderBy(down)
    # Both tables have one row per model, or per model and slice.
    steps = (with_earlier(placed, [by], down, tp=F.col("pos"), fp=F.col("neg"))
             .join(F.broadcast(after), [by, "_slice"]).join(F.broadcast(totals), by)
             .withColumn("_next", F.coalesce(F.lead(step).over(inside), "_after"))
             .withColumn("_kept", ((F.col("tp") + F.col("fp") == 0) | F.col("_next").isNull() | (F.col("_next") != step))
                         .cast("long"))
             .select(by, "score", "_slice", "_kept", ((F.col("fp") + F.col("neg")) / F.col("N")).alias("fpr"),
                     ((F.col("tp") + F.col("pos")) / F.col("P")).alias("tpr")))
    points = (with_earlier(steps, [by], down, point=F.col("_kept")).where("_kept = 1")
              .select(by, (F.col("point") + 1).cast("int").alias("point"), F.col("score").alias("threshold"), "fpr", "tpr"))
    origin = totals.select(by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def threshold_sweep(scored: DataFrame, thresholds=THRESHOLD_GRID, by: str = "model") -> DataFrame:
    """TP, FP, FN, precision, recall and F1 per model at each threshold (score >= t)."""
    s, y = F.col("score"), F.col("label")
    aggs = [F.count_if(y == 1).alias("_p")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((y == 1) & (s >= F.lit(t))).alias(f"_tp{i}"),
                 F.count_if((y == 0) & (s >= F.lit(t))).alias(f"_fp{i}")]
    wide = scored.groupBy(by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_tp{i}").alias("tp"),
                              F.col(f"_fp{i}").alias("fp"), (F.col("_p") - F.col(f"_tp{i}")).alias("fn"))
                     for i, t in enumerate(thresholds)])
    long = wide.select(by, F.inline(rows))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(by, "threshold", "tp", "fp", "fn",
                       _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                       f1_expr(tp, fp, fn).alias("f1"))


def best_threshold(sweep: DataFrame, by: str = "model") -> DataFrame:
    """The swept threshold with the highest F1 per model; ties to the lowest threshold."""
    return (keep_best(sweep, by, [F.col("f1"), -F.col("threshold")])
            .select(by, "threshold", "precision", "recall", "f1"))


def compare_models(scored: DataFrame, threshold: float = 0.5, by: str = "model") -> DataFrame:
    """One row per model: rows scored, accuracy and F1 at the threshold, and exact AUC."""
    c = confusion_counts(scored, threshold, by=by)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    summary = c.select(by, n.alias("n"), ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
                       f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    return summary.join(roc_auc(scored, by), by).select(by, "n", "accuracy", "auc", "f1")


def subgroup_report(scored: DataFrame, attributes, by: str = "model", threshold: float = 0.5) -> DataFrame:
    """Performance per model within each value of each attribute column; null is a value of its own.

    Gives rows, positives, mean score, recall and false positive rate at score
    > ``threshold`` (0 without such rows) and exact AUC (null with one class).
    Everything is summed from counts per distinct score, so a value that most
    rows share is reduced before any shuffle.
    """
    # Values are prefixed so that null has a key that joins.
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"),
                                F.coalesce(F.concat(F.lit("="), F.col(a)), F.lit("")).alias("_value"))
                       for a in attributes])
    keys = [by, "attribute", "_value"]
    counts = (scored.select(by, "label", "score", F.inline(groups)).groupBy(*keys, "score")
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    pos, neg, hit = F.col("pos"), F.col("neg"), F.col("score") > threshold
    half_below = F.col("cum_neg") - neg / 2.0
    sums = running_sums(counts, keys, "score", ["neg"]).groupBy(*keys).agg(
        F.sum(pos + neg).alias("n"), F.sum(pos).alias("n_pos"), F.sum(neg).alias("_neg"),
        F.sum(F.col("score") * (pos + neg)).alias("_score"), F.sum(F.when(hit, pos).otherwise(0)).alias("_tp"),
        F.sum(F.when(hit, neg).otherwise(0)).alias("_fp"), F.sum(pos * half_below).alias("_wins"))
    return sums.select(
        by, "attribute", F.when(F.col("_value") != "", F.substring("_value", 2, 2 ** 31 - 1)).alias("value"),
        "n", "n_pos", (F.col("_score") / F.col("n")).alias("mean_score"),
        _ratio(F.col("_tp"), F.col("n_pos")).alias("recall"),
        _ratio(F.col("_fp"), F.col("_neg")).alias("false_positive_rate"),
        F.try_divide(F.col("_wins"), F.col("n_pos").cast("double") * F.col("_neg")).alias("auc"))


def calibration_deciles(scored: DataFrame, by: str = "model", groups: int = 10) -> DataFrame:
    """Per model, rows cut into ``groups`` equal-count score groups: mean score against observed rate.

    Rows are ranked by score, then encounter id, within each model; group
    ``g`` holds ranks with ``floor(groups * (rank - 1) / n) == g``.  The rank
    is the count of rows with a lower score (running sums over distinct
    scores) plus the row's place among rows sharing its score (running sums
    over encounter-id ranges), so even a score shared by a large share of
    all rows is ranked across many tasks.
    """
    counts = scored.groupBy(by, "score").agg(F.count(F.lit(1)).alias("_c"))
    below = running_sums(counts, by, "score", ["_c"]).select(
        by, "score", (F.col("cum__c") - F.col("_c")).alias("_below"))
    within = running_sums(scored.withColumn("_one", F.lit(1)), [by, "score"], "encounter_id", ["_one"])
    sizes = counts.groupBy(by).agg(F.sum("_c").alias("_n"))
    rank = F.col("_below") + F.col("cum__one")
    grp = F.floor(F.lit(groups) * (rank - 1) / F.col("_n")).cast("int")
    return (within.join(below, [by, "score"]).join(sizes, by)
            .groupBy(by, grp.alias("decile"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("label").cast("double")).alias("observed_rate"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score")))


def score_drift(events: DataFrame, by: str = "model", month: str = "month", limit: float = 0.25) -> DataFrame:
    """Population stability index of each month's scores against the model's first month.

    The first month's scores are cut into ten bins of equal count; ``psi``
    sums ``(p - q) ln(p / q)`` over the bins, with p a bin's share of the month
    and q its share of the first month, neither taken below 0.0001.
    ``drifted`` marks values above ``limit``.
    """
    first = F.broadcast(events.groupBy(by).agg(F.min(month).alias("_first")))  # one row per model
    counts = (events.join(first, by).where(F.col(month) == F.col("_first"))
              .groupBy(by, "score").agg(F.count(F.lit(1)).alias("n")))
    total = F.broadcast(counts.groupBy(by).agg(F.sum("n").alias("_n")))
    reached = [F.min(F.when(F.col("cum_n") * 10 >= F.col("_n") * k, F.col("score"))) for k in range(1, 10)]
    cuts = F.broadcast(running_sums(counts, by, "score", ["n"]).join(total, by).groupBy(by)
                       .agg(F.array(*reached).alias("_cuts")))
    binned = (events.join(cuts, by)
              .select(by, month, F.size(F.filter("_cuts", lambda c: c < F.col("score"))).alias("_bin")))
    shares = (binned.groupBy(by, month)
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("_bin") == b).alias(f"_{b}") for b in range(10)])
              .select(by, month, "n", F.array(*[F.greatest(F.col(f"_{b}") / F.col("n"), F.lit(0.0001))
                                                for b in range(10)]).alias("_p")))
    start = F.broadcast(shares.join(first, by).where(F.col(month) == F.col("_first")).select(by, F.col("_p").alias("_q")))
    terms = F.zip_with("_p", "_q", lambda p, q: (p - q) * F.log(p / q))
    return (shares.join(start, by)
            .select(by, month, "n", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("psi"))
            .withColumn("drifted", F.col("psi") > limit))


def _placements(pairs: DataFrame, side: str) -> DataFrame:
    """For each score of a pair's model: the share of negatives below it and of positives above it, ties half."""
    keys, score = ["model_a", "model_b"], f"score_{side}"
    counts = pairs.groupBy(*keys, score).agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    totals = F.broadcast(pairs.groupBy(*keys).agg(  # one row per pair of models
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")))
    return running_sums(counts, keys, score, ["pos", "neg"]).join(totals, keys).select(
        *keys, score, F.try_divide(F.col("cum_neg") - F.col("neg") / 2, "_neg").alias(f"_below_{side}"),
        F.try_divide(F.col("_pos") - F.col("cum_pos") + F.col("pos") / 2, "_pos").alias(f"_above_{side}"))


def auc_differences(scored: DataFrame) -> DataFrame:
    """DeLong's test of the AUCs of each pair of models, over the encounters that both scored.

    Scores count by their order alone.  An encounter's placement is how much of
    the other class it is ranked apart from; its difference between the models
    varies less than the AUCs themselves, since both judge the same patients.
    """
    pairs = (scored.groupBy("encounter_id", "label").agg(F.array_sort(F.collect_list(F.struct("model", "score"))).alias("_s"))
             .select("label", F.explode(F.flatten(F.transform("_s", lambda a, i: F.transform(
                 F.slice("_s", i + 2, F.size("_s")), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("_p"))
             .select("label", F.col("_p.a.model").alias("model_a"), F.col("_p.b.model").alias("model_b"),
                     F.col("_p.a.score").alias("score_a"), F.col("_p.b.score").alias("score_b")))
    keys = ["model_a", "model_b"]
    placed = pairs
    for side in ("a", "b"):
        placed = placed.join(_placements(pairs, side), [*keys, f"score_{side}"])
    pos, neg = F.col("label") == 1, F.col("label") == 0
    measured = placed.groupBy(*keys).agg(
        F.count_if(pos).alias("n_pos"), F.count_if(neg).alias("n_neg"),
        F.avg(F.when(pos, F.col("_below_a"))).alias("auc_a"), F.avg(F.when(pos, F.col("_below_b"))).alias("auc_b"),
        F.var_samp(F.when(pos, F.col("_below_a") - F.col("_below_b"))).alias("_v1"),
        F.var_samp(F.when(neg, F.col("_above_a") - F.col("_above_b"))).alias("_v0"))
    se = F.when((F.col("n_pos") > 1) & (F.col("n_neg") > 1), F.sqrt(F.col("_v1") / F.col("n_pos") + F.col("_v0") / F.col("n_neg")))
    return (measured.withColumn("se", se)
            .withColumn("z", F.when(F.col("se") >= 1e-12, (F.col("auc_a") - F.col("auc_b")) / F.col("se"))).drop("_v1", "_v0"))
