"""Streaming jobs over incoming application forms.

``history_table`` comes from ``materialize_history_features``. It is aggregated once before a stream
starts, and each micro-batch reads only the partitions that contain its applicants.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applicant import (
    join_history_features,
    build_history_for_all_applicants,
)
from riskloom.features.application import (
    APPLICATION_RECENCY_COLUMNS,
    deduplicate_applications,
    get_latest_applications,
    add_engineered_features,
)
from riskloom.functions.cleaning import clean_table
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import array_of, quoted
from riskloom.modeling.model import DefaultModel
from riskloom.operators.keyed import KeySet, deduplicate_stream
from riskloom.operators.melt import lookup_by_position
from riskloom.operators.summaries import summarize_columns
from riskloom.operators.upsert_table import UpsertTable
from riskloom.profiling.structure import NULL_DROP_PCT, NULL_PCT
from riskloom.sources import files
from riskloom.sources.schemas import (
    APPLICANT_ID,
    FORM_COLUMNS,
    HISTORY_TABLES,
    SUBMISSION_ID,
)
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import checked_sources
from riskloom.streaming.runner import StreamJob

SECONDS_PER_DAY = 86_400

# Derived from epoch seconds so that the date is independent of the session time zone.
_UTC_DATE_EXPR = (
    f"date_from_unix_date(int(floor(unix_seconds(submitted_at) / {SECONDS_PER_DAY})))"
)


def materialize_history_features(spark: SparkSession, input_dir: str) -> UpsertTable:
    """Compute and store history features for all applicants from the six history tables."""
    history_df = build_history_for_all_applicants(
        checked_sources(spark, input_dir, HISTORY_TABLES)
    )
    return UpsertTable.of(
        history_df, create_scratch_folder(spark, "history"), APPLICANT_ID
    )


def build_application_feature_stream(
    forms_df: DataFrame, history_table: UpsertTable, output_dir: str
) -> StreamJob:
    """Build a streaming job that upserts one feature row per applicant from their latest form.

    The upsert keeps the most recent form, so late and duplicate forms need no streaming state.
    """

    def build_batch_features(batch_df: DataFrame, delivery_id: str) -> DataFrame:
        return join_history_features(
            get_latest_applications(batch_df),
            [history_table.look_up(KeySet(batch_df, APPLICANT_ID))],
        )

    schema = (
        join_history_features(forms_df, [history_table.read()])
        .drop("received_at")
        .schema
    )
    table_dir = files.join(output_dir, "application_features")
    table = UpsertTable(
        forms_df.sparkSession,
        table_dir,
        schema,
        [APPLICANT_ID],
        APPLICATION_RECENCY_COLUMNS,
    )
    return StreamJob(forms_df, table, build_batch_features)


def build_application_score_stream(
    forms_df: DataFrame,
    history_table: UpsertTable,
    model: DefaultModel,
    output_dir: str,
) -> StreamJob:
    """Build a streaming job that scores each form once, deduplicating against the output table."""

    def score(features_df: DataFrame) -> DataFrame:
        engineered_df = add_engineered_features(features_df)
        return model.predict(
            engineered_df, [SUBMISSION_ID], [APPLICANT_ID, "total_credit_sources"]
        )

    schema = score(join_history_features(forms_df, [history_table.read()])).schema
    table_dir = files.join(output_dir, "form_scores")
    table = UpsertTable(forms_df.sparkSession, table_dir, schema, [SUBMISSION_ID])

    def score_new_forms(batch_df: DataFrame, delivery_id: str) -> DataFrame:
        existing_scores_df = table.look_up(KeySet(batch_df, SUBMISSION_ID))
        new_forms_df = deduplicate_applications(batch_df).join(
            existing_scores_df, SUBMISSION_ID, "left_anti"
        )
        return score(
            join_history_features(
                new_forms_df, [history_table.look_up(KeySet(batch_df, APPLICANT_ID))]
            )
        )

    return StreamJob(forms_df, table, score_new_forms)


def build_null_rate_stream(
    forms_df: DataFrame, train_df: DataFrame, output_dir: str
) -> StreamJob:
    """Build a streaming job that tracks daily null rates per column against a training baseline.

    ``alert`` flags a column that exceeds the drop threshold on that day but not in ``train_df``.
    """
    train_null_pcts = dict(
        summarize_columns(clean_table(train_df))
        .selectExpr("column_name", NULL_PCT)
        .collect()
    )
    # Project each form to its null flags first to keep the deduplication shuffle small.
    null_flags_expr = array_of(f"{quoted(name)} IS NULL" for name in FORM_COLUMNS)
    null_flags_df = clean_table(forms_df).selectExpr(
        SUBMISSION_ID,
        f"{_UTC_DATE_EXPR} AS submitted_on",
        f"{null_flags_expr} AS marks",
    )
    deduplicated_df = deduplicate_stream(null_flags_df, SUBMISSION_ID)
    exploded_df = deduplicated_df.selectExpr(
        "submitted_on", "posexplode_outer(marks) AS (position, is_null)"
    )
    agg_exprs = {
        "n_submissions": "count(*)",
        "null_count": "count_if(is_null)",
        "null_pct": "100 * count_if(is_null) / count(*)",
    }
    null_rates_df = aggregate(
        exploded_df, ["submitted_on", "position"], agg_exprs
    ).selectExpr(
        "submitted_on",
        f"{lookup_by_position(FORM_COLUMNS)} AS column_name",
        *agg_exprs,
        f"double({lookup_by_position(train_null_pcts[name] for name in FORM_COLUMNS)}) AS train_null_pct",
    )
    alert_expr = (
        f"null_pct > {NULL_DROP_PCT} AND (train_null_pct > {NULL_DROP_PCT}) IS NOT TRUE"
    )
    output_df = null_rates_df.selectExpr("*", f"{alert_expr} AS alert")
    table_dir = files.join(output_dir, "intake_null_rates")
    keys = ["submitted_on", "column_name"]
    return StreamJob(
        output_df, UpsertTable(forms_df.sparkSession, table_dir, output_df.schema, keys)
    )
