"""Column roles and model settings of a readmission study."""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the encounter feature feed, in feed order.
ENCOUNTER_COLUMNS = (
    "encounter_id", "patient_nbr", "race", "gender", "age", "weight",
    "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "payer_code", "medical_specialty",
    "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient",
    "diag_1", "diag_2", "diag_3", "number_diagnoses", "max_glu_serum",
    "A1Cresult", "metformin", "glipizide", "glyburide", "insulin", "change",
    "diabetesMed", "admitted_at", "extracted_at",
)

# Columns of the outcome feed.
OUTCOME_COLUMNS = ("encounter_id", "readmitted", "recorded_at")

# Columns of the risk-score log.
SCORE_COLUMNS = ("score_id", "encounter_id", "model", "scored_at", "score")

# Categorical model features, label-encoded in sorted text order.
CATEGORICAL_FEATURES = ("race", "gender", "A1Cresult", "insulin", "change")

# The model feature vector, in order.
FEATURE_COLUMNS = (
    "race", "gender", "age_numeric", "admission_type_id",
    "discharge_disposition_id", "time_in_hospital", "num_lab_procedures",
    "num_procedures", "num_medications", "number_outpatient",
    "number_emergency", "number_inpatient", "number_diagnoses",
    "A1Cresult", "insulin", "change",
)

# Numeric cohort columns correlated with each other and the label.
CORRELATION_COLUMNS = (
    "age_numeric", "time_in_hospital", "num_lab_procedures", "num_medications",
    "number_inpatient", "number_emergency", "number_diagnoses", "readmitted",
)

# Decision thresholds swept when tuning: 0.10 to 0.75 in steps of 0.05.
THRESHOLD_GRID = (
    0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40,
    0.45, 0.50, 0.55, 0.60, 0.65, 0.70, 0.75,
)


@dataclass(frozen=True)
class StudySpec:
    """Column roles and settings shared by the study's jobs."""

    key: str = "encounter_id"
    patient: str = "patient_nbr"
    label: str = "readmitted"
    positive_value: str = "<30"
    age: str = "age"
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    features: tuple[str, ...] = FEATURE_COLUMNS
    seed: int = 42
    test_fraction: float = 0.2
    folds: int = 5
    # Logistic regression: inverse L2 strength C.
    logistic_c: float = 1.0
    # Random forest.
    forest_trees: int = 200
    forest_depth: int = 10
    forest_min_leaf: int = 10
    forest_features_per_split: int = 4
    # Gradient-boosted trees.
    boost_rounds: int = 300
    boost_depth: int = 6
    boost_rate: float = 0.05
    boost_row_fraction: float = 0.8
    boost_feature_fraction: float = 0.8
    # Leaves of boosted trees: L2 penalty on their values, and least sum of curvature in each.
    # Chosen by cross-validated AUC on a small training split; smaller values overfit there.
    boost_penalty: float = 200.0
    boost_min_curvature: float = 100.0
    # Largest training set, in rows, whose trees grow in one task.
    local_rows: int = 1_000_000
    thresholds: tuple[float, ...] = THRESHOLD_GRID
    extra: dict = field(default_factory=dict)
