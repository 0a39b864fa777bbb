"""Schemas of the lender's source tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
CONTRACT_ID = "sk_id_prev"
SUBMISSION_ID = "submission_id"
TARGET = "target"

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
DOCUMENT_FLAGS = tuple(f"flag_document_{number}" for number in range(2, 22))

# Each measure of the applicant's building has an average, a mode and a median column.
BUILDING_STATISTICS = ("avg", "mode", "medi")
BUILDING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()
ENQUIRY_PERIODS = ("hour", "day", "week", "mon", "qrt", "year")

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


def _build_fields(*column_groups: tuple[DataType, str]) -> list[StructField]:
    """Build struct fields from (data type, space-separated column names) pairs."""
    return [
        StructField(name, data_type)
        for data_type, names in column_groups
        for name in names.split()
    ]


_FORM_FIELDS = _build_fields(
    (STRING, "name_contract_type code_gender flag_own_car flag_own_realty"),
    (INT, "cnt_children"),
    (DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (STRING, "name_type_suite name_income_type name_education_type"),
    (STRING, "name_family_status name_housing_type"),
    (DOUBLE, "region_population_relative"),
    (INT, "days_birth days_employed days_registration days_id_publish"),
    (DOUBLE, "own_car_age"),
    (
        INT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    (STRING, "occupation_type"),
    (DOUBLE, "cnt_fam_members"),
    (INT, "region_rating_client region_rating_client_w_city"),
    (STRING, "weekday_appr_process_start"),
    (INT, "hour_appr_process_start"),
    (
        INT,
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    (INT, "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"),
    (STRING, "organization_type"),
    (DOUBLE, " ".join(EXTERNAL_SCORES)),
    *(
        (DOUBLE, f"{measure}_{statistic}")
        for statistic in BUILDING_STATISTICS
        for measure in BUILDING_MEASURES
    ),
    (STRING, "fondkapremont_mode housetype_mode"),
    (DOUBLE, "totalarea_mode"),
    (STRING, "wallsmaterial_mode emergencystate_mode"),
    (DOUBLE, "obs_30_cnt_social_circle def_30_cnt_social_circle"),
    (DOUBLE, "obs_60_cnt_social_circle def_60_cnt_social_circle"),
    (INT, "days_last_phone_change"),
    (INT, " ".join(DOCUMENT_FLAGS)),
    *((DOUBLE, f"amt_req_credit_bureau_{period}") for period in ENQUIRY_PERIODS),
)

_BUREAU_FIELDS = _build_fields(
    (BIGINT, "sk_id_bureau sk_id_curr"),
    (STRING, "credit_active credit_type"),
    (INT, "days_credit days_credit_enddate"),
    (DOUBLE, "amt_credit_max_overdue"),
    (INT, "cnt_credit_prolong"),
    (DOUBLE, "amt_credit_sum amt_credit_sum_debt"),
)

_TABLE_FIELDS = {
    "application_train": _build_fields((BIGINT, APPLICANT_ID), (INT, TARGET))
    + _FORM_FIELDS,
    "application_intake": (
        _build_fields(
            (BIGINT, SUBMISSION_ID),
            (TIMESTAMP, "submitted_at received_at"),
            (BIGINT, APPLICANT_ID),
        )
        + _FORM_FIELDS
    ),
    "bureau": _BUREAU_FIELDS,
    "bureau_updates": (
        _build_fields((BIGINT, "update_id"), (TIMESTAMP, "reported_at received_at"))
        + _BUREAU_FIELDS
    ),
    "bureau_balance": _build_fields(
        (BIGINT, BUREAU_LOAN_ID), (INT, "months_balance"), (STRING, "status")
    ),
    "previous_application": _build_fields(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (STRING, "name_contract_type"),
        (DOUBLE, "amt_annuity amt_credit amt_down_payment"),
        (STRING, "name_goods_category name_contract_status"),
        (INT, "days_decision"),
        (STRING, "code_reject_reason name_client_type"),
        (INT, "cnt_payment"),
        (STRING, "name_yield_group"),
        (INT, "days_termination"),
    ),
    "installments_payments": _build_fields(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (INT, "num_instalment_number days_instalment days_entry_payment"),
        (DOUBLE, "amt_instalment amt_payment"),
    ),
    "pos_cash_balance": _build_fields(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (INT, "months_balance"),
        (STRING, "name_contract_status"),
        (INT, "sk_dpd sk_dpd_def"),
    ),
    "credit_card_balance": _build_fields(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (INT, "months_balance"),
        (DOUBLE, "amt_balance amt_credit_limit_actual amt_drawings_atm_current"),
        (DOUBLE, "amt_inst_min_regularity amt_payment_current"),
        (INT, "sk_dpd"),
    ),
    "previous_csv_lines": _build_fields(
        (BIGINT, "line_id"),
        (STRING, "file_name"),
        (INT, "line_no"),
        (STRING, "raw_line"),
    ),
}

SCHEMAS = {name: StructType(fields) for name, fields in _TABLE_FIELDS.items()}

FORM_COLUMNS = tuple(field.name for field in _FORM_FIELDS)
APPLICATION_COLUMNS = (APPLICANT_ID, TARGET, *FORM_COLUMNS)

HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
SOURCE_TABLES = ("application_train", *HISTORY_TABLES)

# Columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    "application_train": (APPLICANT_ID,),
    "application_intake": (APPLICANT_ID,),
    "bureau": (BUREAU_LOAN_ID,),
    "bureau_balance": (BUREAU_LOAN_ID, "months_balance"),
    "previous_application": (CONTRACT_ID,),
    "installments_payments": (CONTRACT_ID, "num_instalment_number"),
    "pos_cash_balance": (CONTRACT_ID, "months_balance"),
    "credit_card_balance": (CONTRACT_ID, "months_balance"),
}
