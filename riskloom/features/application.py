"""Features derived only from application data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.functions.columns import derive_columns
from riskloom.functions.expressions import row_mean, row_min, signed_ratio
from riskloom.operators.keyed import get_first_row_per_key
from riskloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, SUBMISSION_ID

DAYS_PER_YEAR = 365

# Sort keys for ordering an applicant's applications; higher values are more recent.
APPLICATION_RECENCY_COLUMNS = ("submitted_at", SUBMISSION_ID)

ENGINEERED_FEATURES = {
    "credit_income_ratio": signed_ratio("amt_credit", "amt_income_total"),
    "annuity_income_ratio": signed_ratio("amt_annuity", "amt_income_total"),
    "credit_goods_ratio": signed_ratio("amt_credit", "amt_goods_price"),
    "age_years": f"days_birth / {DAYS_PER_YEAR}",
    "employed_years": f"days_employed / {DAYS_PER_YEAR}",
    "employment_ratio": signed_ratio("days_employed", "days_birth"),
    "ext_source_mean": row_mean(EXTERNAL_SCORES),
    "ext_source_min": row_min(EXTERNAL_SCORES),
}

# Source columns that each engineered feature must outperform to be kept.
ENGINEERED_COMPONENTS = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "credit_goods_ratio": ("amt_credit", "amt_goods_price"),
    "age_years": ("days_birth",),
    "employed_years": ("days_employed",),
    "employment_ratio": ("days_employed", "days_birth"),
    "ext_source_mean": EXTERNAL_SCORES,
    "ext_source_min": EXTERNAL_SCORES,
}


def add_engineered_features(applications_df: DataFrame) -> DataFrame:
    """Add affordability, age, employment and external score features to cleaned applications."""
    return derive_columns(applications_df, ENGINEERED_FEATURES)


def add_ext_source_mean(applications_df: DataFrame) -> DataFrame:
    """Add only the ``ext_source_mean`` feature."""
    return derive_columns(
        applications_df, {"ext_source_mean": ENGINEERED_FEATURES["ext_source_mean"]}
    )


def deduplicate_applications(intake_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered applications by submission ID."""
    return get_first_row_per_key(intake_df, [SUBMISSION_ID], [SUBMISSION_ID])


def get_latest_applications(intake_df: DataFrame) -> DataFrame:
    """Return the latest application for each applicant, regardless of arrival order."""
    return get_first_row_per_key(
        intake_df, [APPLICANT_ID], [desc(name) for name in APPLICATION_RECENCY_COLUMNS]
    )
