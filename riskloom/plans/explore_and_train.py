"""Explore the raw tables, then train and evaluate a model on the recommended features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import add_engineered_features
from riskloom.functions.columns import get_string_columns
from riskloom.functions.expressions import case_when, is_any_of, literal
from riskloom.modeling.boosting import BoostingSettings
from riskloom.modeling.guards import MIN_TRAINING_ROWS
from riskloom.modeling.preparation import prepare_training_data
from riskloom.modeling.split import StratifiedSplit
from riskloom.modeling.tracking import RunStore
from riskloom.plans.exploration import run_exploration
from riskloom.plans.feature_table import FEATURE_TABLE
from riskloom.plans.model_report import run_model_report
from riskloom.plans.training import IMPORTANCES, train_and_record
from riskloom.profiling.selection import build_feature_decisions
from riskloom.sources import files
from riskloom.sources.publishing import publication
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Tables, read_table, write_table

FEATURE_TREATMENTS = "feature_treatments"
TARGET_ENCODED = "target_encoded"


def run_explore_and_train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Write ``exploration``, ``models`` and ``evaluation`` under the output directory.

    The result, published as ``feature_treatments``, lists each candidate column with whether it was
    kept, its encoding and its feature importance.
    """
    exploration_dir, model_dir, evaluation_dir = (
        files.join(output_dir, name) for name in ("exploration", "models", "evaluation")
    )
    exploration_reports = run_exploration(spark, input_dir, exploration_dir)
    candidates = add_engineered_features(
        read_table(spark, exploration_dir, FEATURE_TABLE)
    )
    treatments = materialize(
        recommend_treatments(exploration_reports, get_string_columns(candidates))
    )
    kept_treatments = dict(
        treatments.filter("kept").select("column_name", "treatment").collect()
    )

    selected = candidates.select(
        APPLICANT_ID, TARGET, *filter(kept_treatments.get, candidates.columns)
    )
    data = prepare_training_data(
        selected,
        StratifiedSplit.fit(selected, held_out_share=settings.held_out_share),
        target_encoded=[
            name for name in kept_treatments if kept_treatments[name] == TARGET_ENCODED
        ],
    )
    store = RunStore(spark, model_dir)
    run = train_and_record(data, store, "explored", settings, min_rows)
    model_report = run_model_report(
        spark, model_dir, evaluation_dir, store.register(run)
    )

    summary = read_table(spark, run.folder, "summary").first()
    importances = model_report[IMPORTANCES].selectExpr(
        "feature AS column_name", "importance"
    )
    overview = treatments.join(importances, "column_name", "left").selectExpr(
        "*",
        f"{summary.n_features} AS n_features",
        f"{literal(summary.n_train)} AS n_train",
        f"{literal(summary.n_test)} AS n_test",
        f"double({literal(summary.roc_auc)}) AS roc_auc",
    )
    with publication(spark, output_dir) as folder:
        return write_table(overview, folder, FEATURE_TREATMENTS)


def recommend_treatments(reports: Tables, string_columns: list[str]) -> DataFrame:
    """Return ``(column_name, kept, treatment)`` for the joined and engineered features.

    An engineered feature is kept only if it outperforms its components and is not on the
    application drop list.
    """
    application_drops = reports["application_drop_list"]
    joined_decisions = build_feature_decisions(
        reports["joined_overview"],
        reports["history_flag_signal"],
        application_drops,
        reports["joined_drop_list"],
    )
    engineered_decisions = (
        reports["engineered_vs_components"]
        .withColumnRenamed("feature", "column_name")
        .join(application_drops, "column_name", "left")
        .selectExpr("column_name", "outperforms AND reason IS NULL AS kept")
    )
    treatment_conditions = {
        "dropped": "NOT kept",
        TARGET_ENCODED: "high_cardinality",
        "ordinal": is_any_of("column_name", string_columns),
    }
    return (
        joined_decisions.select("column_name", "kept")
        .union(engineered_decisions)
        .join(reports["category_cardinality"], "column_name", "left")
        .selectExpr(
            "column_name",
            "kept",
            f"{case_when(treatment_conditions, 'numeric')} AS treatment",
        )
    )
