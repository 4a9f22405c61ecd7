"""Exploration jobs over the study cohort: balance, histograms, box plots,
crosstab, correlations, modes, shapes and missing values.

The cohort is read from its written table, so each job is one or two
aggregate passes over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wardstat.operators import profiling
from wardstat.plans import sqltext
from wardstat.plans.cohort import cohort, encounters, loaded, outcomes, study_cohort
from wardstat.spec import CATEGORICAL_FEATURES, CORRELATION_COLUMNS

COHORT_COLUMNS = sqltext.LOADED_COLUMNS + ["age_numeric"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw feeds, the loaded table and the cohort."""
    return profiling.table_shape([
        ("encounters", encounters(spark, data_dir)),
        ("readmissions", outcomes(spark, data_dir)),
        ("loaded", loaded(spark, data_dir)),
        ("cohort", cohort(spark, data_dir)),
    ])


TABLE_SHAPE_SQL = (
    "SELECT 'encounters' AS stage, count(*) AS n_rows, 32 AS n_columns FROM encounters "
    "UNION ALL SELECT 'readmissions', count(*), 3 FROM readmissions "
    f"UNION ALL SELECT 'loaded', count(*), 34 FROM ({sqltext.LOADED_SQL}) "
    f"UNION ALL SELECT 'cohort', count(*), 35 FROM ({sqltext.COHORT_SQL})")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per cohort column after placeholders became null."""
    return profiling.missing_profile(cohort(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = sqltext.with_cohort(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {sqltext.q(c)} IS NULL) AS n_null, "
    "count(*) AS n_rows FROM cohort" for c in COHORT_COLUMNS))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows per outcome class and each class's share."""
    return profiling.class_distribution(study_cohort(spark, data_dir), "readmitted")


CLASS_DISTRIBUTION_SQL = sqltext.with_cohort(
    "SELECT readmitted, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
    "FROM cohort GROUP BY readmitted")


def positive_rate(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Share of readmitted rows overall and in the stratified train and test splits.

    The split's per-class sizes follow from the class counts alone, so this
    needs one aggregate of the cohort.
    """
    counts = {r["readmitted"]: r["n"] for r in
              study_cohort(spark, data_dir).groupBy("readmitted").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = profiling.split_quotas(counts, test_fraction)
    rows = []
    for split, size in (("all", lambda c: counts[c]), ("train", lambda c: counts[c] - quotas[c]),
                        ("test", lambda c: quotas[c])):
        n = sum(size(c) for c in counts)
        n_pos = sum(size(c) for c in counts if c == 1)
        rows.append((split, n, n_pos, n_pos / n if n else None))
    schema = StructType([StructField("split", StringType()), StructField("n", LongType()),
                         StructField("n_positive", LongType()), StructField("rate", DoubleType())])
    return spark.createDataFrame(rows, schema)


POSITIVE_RATE_SQL = sqltext.with_cohort(
    ", c AS (SELECT readmitted AS y, count(*) AS nc FROM cohort GROUP BY 1), "
    "t AS (SELECT sum(nc) AS n, CAST(ceil(0.2::DOUBLE * sum(nc)) AS BIGINT) AS n_test FROM c), "
    "b AS (SELECT y, nc, (nc * n_test) // n AS base, (nc * n_test) % n AS rem, n_test FROM c, t), "
    "r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, y) AS rk, "
    "n_test - sum(base) OVER () AS left_over FROM b), "
    "q AS (SELECT y, nc, base + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS nt FROM r) "
    "SELECT 'all' AS split, CAST(sum(nc) AS BIGINT) AS n, "
    "CAST(sum(CASE WHEN y = 1 THEN nc ELSE 0 END) AS BIGINT) AS n_positive, "
    "sum(CASE WHEN y = 1 THEN nc ELSE 0 END) / nullif(sum(nc), 0) AS rate FROM q "
    "UNION ALL SELECT 'train', CAST(sum(nc - nt) AS BIGINT), "
    "CAST(sum(CASE WHEN y = 1 THEN nc - nt ELSE 0 END) AS BIGINT), "
    "sum(CASE WHEN y = 1 THEN nc - nt ELSE 0 END) / nullif(sum(nc - nt), 0) FROM q "
    "UNION ALL SELECT 'test', CAST(sum(nt) AS BIGINT), CAST(sum(CASE WHEN y = 1 THEN nt ELSE 0 END) AS BIGINT), "
    "sum(CASE WHEN y = 1 THEN nt ELSE 0 END) / nullif(sum(nt), 0) FROM q")


def _histogram_sql(col: str, bins: int) -> str:
    return sqltext.with_cohort(
        f", v AS (SELECT readmitted, CAST({col} AS DOUBLE) AS x FROM cohort WHERE {col} IS NOT NULL), "
        "s0 AS (SELECT readmitted, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1), "
        "s AS (SELECT readmitted, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, "
        "CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM s0), "
        f"s2 AS (SELECT readmitted, lo, (hi - lo) / {bins} AS w FROM s), "
        f"k0 AS (SELECT v.readmitted, x, lo, w, least({bins - 1}, greatest(0, "
        "CAST(floor((x - lo) / w) AS INTEGER))) AS k0 FROM v JOIN s2 ON v.readmitted = s2.readmitted), "
        "k1 AS (SELECT *, CASE WHEN x < lo + k0 * w THEN k0 - 1 ELSE k0 END AS k1 FROM k0), "
        f"k AS (SELECT readmitted, CASE WHEN k1 < {bins - 1} AND x >= lo + (k1 + 1) * w "
        "THEN k1 + 1 ELSE k1 END AS bin FROM k1), "
        "c AS (SELECT readmitted, bin, count(*) AS n FROM k GROUP BY 1, 2), "
        f"g AS (SELECT readmitted, lo, w, CAST(unnest(range(0, {bins})) AS INTEGER) AS bin FROM s2) "
        "SELECT g.readmitted, g.bin AS bin, lo + g.bin * w AS bin_start, lo + (g.bin + 1) * w AS bin_end, "
        "coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON g.readmitted = c.readmitted AND g.bin = c.bin")


def age_histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of numeric age per class, each class over its own range."""
    return profiling.histogram_by_class(study_cohort(spark, data_dir), "age_numeric", "readmitted", bins)


AGE_HISTOGRAM_BY_CLASS_SQL = _histogram_sql("age_numeric", 10)


def stay_histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 14) -> DataFrame:
    """Fourteen-bin histogram of length of stay per class."""
    return profiling.histogram_by_class(study_cohort(spark, data_dir), "time_in_hospital", "readmitted", bins)


STAY_HISTOGRAM_BY_CLASS_SQL = _histogram_sql("time_in_hospital", 14)


def inpatient_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of prior inpatient visits per class."""
    return profiling.box_stats(study_cohort(spark, data_dir), "number_inpatient", "readmitted")


INPATIENT_BOX_STATS_SQL = sqltext.with_cohort(
    ", v AS (SELECT readmitted, CAST(number_inpatient AS DOUBLE) AS x FROM cohort "
    "WHERE number_inpatient IS NOT NULL), "
    "q AS (SELECT readmitted, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, "
    "quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q) "
    "SELECT f.readmitted, q1, median, q3, least(q1, min(x) FILTER (WHERE x >= lf)) AS whisker_low, "
    "greatest(q3, max(x) FILTER (WHERE x <= hf)) AS whisker_high, "
    "count(*) FILTER (WHERE x < lf OR x > hf) AS n_outliers "
    "FROM v JOIN f ON v.readmitted = f.readmitted GROUP BY f.readmitted, q1, median, q3")


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of prior inpatient visits per class, for very large cohorts."""
    return profiling.approx_box_stats(study_cohort(spark, data_dir), "number_inpatient", "readmitted")


def insulin_by_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmitted and not readmitted first encounters per insulin status."""
    return profiling.crosstab(study_cohort(spark, data_dir), "insulin", "readmitted")


INSULIN_BY_READMISSION_SQL = sqltext.with_cohort(
    "SELECT insulin, count(*) FILTER (WHERE readmitted = 0) AS n_0, "
    "count(*) FILTER (WHERE readmitted = 1) AS n_1 FROM cohort WHERE insulin IS NOT NULL GROUP BY insulin")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among seven numeric features and the label, long form."""
    return profiling.correlation_long(study_cohort(spark, data_dir), CORRELATION_COLUMNS)


def _correlation_sql() -> str:
    cols = list(CORRELATION_COLUMNS)
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            y, x = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            aggs += [f"regr_count({y}, {x}) AS n_{i}_{j}", f"regr_sxy({y}, {x}) AS sxy_{i}_{j}",
                     f"regr_sxx({y}, {x}) AS sxx_{i}_{j}", f"regr_syy({y}, {x}) AS syy_{i}_{j}"]
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            value = "1.0" if i == j else f"sxy_{lo}_{hi} / sqrt(sxx_{lo}_{hi} * syy_{lo}_{hi})"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN n_{lo}_{hi} >= 2 AND "
                         f"sxx_{lo}_{hi} > 0 AND syy_{lo}_{hi} > 0 THEN {value} END AS r FROM stats")
    return sqltext.with_cohort(f", stats AS (SELECT {', '.join(aggs)} FROM cohort) " + " UNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature (ties to the smallest)."""
    return profiling.column_modes(study_cohort(spark, data_dir), CATEGORICAL_FEATURES)


def modes_sql(source: str = "cohort") -> str:
    """Reference SQL body for the modes of the categorical features of ``source``."""
    long = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {sqltext.q(c)} AS value FROM {source}"
                              for c in CATEGORICAL_FEATURES)
    names = ", ".join(f"'{c}'" for c in CATEGORICAL_FEATURES)
    return (f"long AS ({long}), "
            "mc AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2), "
            "mr AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM mc), "
            f"names AS (SELECT unnest([{names}]) AS column_name), "
            "modes AS (SELECT names.column_name, mr.value AS mode, coalesce(mr.n, 0) AS n FROM names "
            "LEFT JOIN mr ON mr.column_name = names.column_name AND mr.rk = 1)")


COLUMN_MODES_SQL = sqltext.with_cohort(f", {modes_sql()} SELECT column_name, mode, n FROM modes")


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct patients per admission year (HyperLogLog++, 1% error)."""
    return profiling.approx_distinct_by_period(encounters(spark, data_dir), "admitted_at", "patient_nbr")


def profile_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploration results in one long table: ``section`` and the row as JSON.

    Sections: class_distribution, age_histogram_by_class,
    stay_histogram_by_class, inpatient_box_stats, insulin_by_readmission and
    correlation_matrix.
    """
    sections = [
        ("class_distribution", class_distribution),
        ("age_histogram_by_class", age_histogram_by_class),
        ("stay_histogram_by_class", stay_histogram_by_class),
        ("inpatient_box_stats", inpatient_box_stats),
        ("insulin_by_readmission", insulin_by_readmission),
        ("correlation_matrix", correlation_matrix),
    ]
    out = None
    for name, job in sections:
        part = job(spark, data_dir).select(F.lit(name).alias("section"),
                                           F.to_json(F.struct("*")).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def readmission_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """First encounters, readmissions and readmission rate per admitting specialty.

    Specialties are compared after trimming surrounding white space, so a
    value and its padded copies form one group; a null specialty is its own
    group.
    """
    c = cohort(spark, data_dir)
    spec = F.regexp_replace(F.col("medical_specialty"), r"^\s+|\s+$", "")
    return (c.groupBy(spec.alias("medical_specialty"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("readmitted") == 1).alias("n_readmitted"))
            .withColumn("rate", F.col("n_readmitted") / F.col("n")))


READMISSION_BY_SPECIALTY_SQL = sqltext.with_cohort(
    f", s AS (SELECT {sqltext.strip('medical_specialty')} AS medical_specialty, readmitted FROM cohort) "
    "SELECT medical_specialty, count(*) AS n, count(*) FILTER (WHERE readmitted = 1) AS n_readmitted, "
    "count(*) FILTER (WHERE readmitted = 1) / count(*) AS rate FROM s GROUP BY medical_specialty")
