"""The study's data dictionary: fields, codes, plausible values and the settings that all jobs share."""

# The fields of a source record, in file order.
FIELDS = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
    "num",
)

# Model features. The diagnosis `num` is excluded to prevent target leakage.
NUMERIC_FEATURES = (
    "age",
    "trestbps",
    "chol",
    "thalach",
    "oldpeak",
    "ca",
    "fbs",
    "exang",
)
CATEGORICAL_FEATURES = ("sex", "cp", "restecg", "slope", "thal")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
FEATURES_IN_FILE_ORDER = tuple(field for field in FIELDS if field in FEATURES)
LABEL = "target_binary"

# Continuous features are profiled as distributions, discrete features as counts per level.
CONTINUOUS_FEATURES = ("age", "trestbps", "chol", "thalach", "oldpeak", "ca")
DISCRETE_FEATURES = ("sex", "cp", "fbs", "restecg", "exang", "slope", "thal")

# The missing-value marker in source files, and the imputation method for the two fields that may be missing.
MISSING_MARKER = "?"
IMPUTATION_METHODS = {"ca": "median", "thal": "mode"}

# Code-to-label mappings for the categorical fields.
CODE_LABELS = {
    "sex": {0: "female", 1: "male"},
    "cp": {
        1: "typical_angina",
        2: "atypical_angina",
        3: "non_anginal_pain",
        4: "asymptomatic",
    },
    "restecg": {0: "normal", 1: "st_t_abnormality", 2: "lv_hypertrophy"},
    "slope": {1: "upsloping", 2: "flat", 3: "downsloping"},
    "thal": {3: "normal", 6: "fixed_defect", 7: "reversable_defect"},
}

# Allowed codes for the categorical, flag and count fields.
EXPECTED_CODES = {
    **{field: tuple(labels) for field, labels in CODE_LABELS.items()},
    "fbs": (0, 1),
    "exang": (0, 1),
    "ca": (0, 1, 2, 3),
    "num": (0, 1, 2, 3, 4),
}

# Fields validated by exact string match rather than by parsed code.
EXPECTED_RAW_VALUES = {
    "ca": ("0.0", "1.0", "2.0", "3.0"),
    "thal": ("3.0", "6.0", "7.0"),
}

# Clinically plausible measurement ranges (inclusive).
PLAUSIBLE_RANGES = {
    "age": (18, 100),
    "trestbps": (70, 220),
    "chol": (80, 700),
    "thalach": (50, 230),
    "oldpeak": (0, 7),
}

# Age bands in whole years (inclusive).
AGE_BANDS = {
    "<40": (1, 39),
    "40-49": (40, 49),
    "50-59": (50, 59),
    "60-69": (60, 69),
    "70+": (70, 120),
}

BASELINE_MODEL = "dummy"
LINEAR_MODEL = "logistic_regression"
FOREST_MODEL = "random_forest"

SEED = 42
FOLD_COUNT = 10
DECISION_THRESHOLD = 0.5
