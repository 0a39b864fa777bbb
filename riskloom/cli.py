"""Run a riskloom job. Paths may be on any file system that Spark can access."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from riskloom.errors import CheckFailed, InputError
from riskloom.features.curated import CURATED_DROP_LIST
from riskloom.modeling.boosting import BoostingSettings
from riskloom.modeling.guards import MIN_TRAINING_ROWS
from riskloom.modeling.tracking import RunStore
from riskloom.plans import (
    experiments,
    exploration,
    feature_table,
    ingestion,
    model_inputs,
    model_report,
    refresh,
    scoring,
    selection,
    training,
)
from riskloom.plans.explore_and_train import run_explore_and_train
from riskloom.session import build_session
from riskloom.sources.tables import read_validated_source
from riskloom.streaming import history, intake
from riskloom.streaming.runner import StreamJob, read_source_stream


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the seven source CSV files into typed tables."""
    ingestion.run_csv_load(spark, args.input, args.output)


def ingest_lines(spark: SparkSession, args: Namespace) -> None:
    """Parse raw CSV lines from the branches and quarantine malformed records."""
    ingestion.run_branch_ingestion(spark, args.input, args.output)


def features(spark: SparkSession, args: Namespace) -> None:
    """Build the applicant feature table."""
    feature_table.run_feature_table(spark, args.input, args.output)


def profile_applications(spark: SparkSession, args: Namespace) -> None:
    """Profile only the application table."""
    exploration.run_application_profile(spark, args.input, args.output)


def profile_joined(spark: SparkSession, args: Namespace) -> None:
    """Validate and profile the joined feature table."""
    exploration.run_joined_profile(spark, args.input, args.output)


def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table and both profiles to a single report directory."""
    exploration.run_exploration(spark, args.input, args.output)["headline"].show(
        vertical=True
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report implausible values and the impact of division by zero on ratio features."""
    exploration.run_value_audit(spark, args.input, args.output)


def select(spark: SparkSession, args: Namespace) -> None:
    """Run data-driven feature selection and write the selected features."""
    selection.run_feature_selection(spark, args.input, args.output)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Write the numeric training matrix with its fitted encoders and medians."""
    model_inputs.run_preparation(spark, args.input, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the loan default classifier and register it as a new model version."""
    report_dir = args.drop_lists_from
    drop_list = (
        exploration.read_drop_lists(spark, report_dir)
        if report_dir
        else CURATED_DROP_LIST
    )
    settings = _build_boosting_settings(args)
    run = training.run_training(
        spark, args.input, args.models, settings, args.min_rows, drop_list
    )
    summaries_df = RunStore(spark, args.models).summaries()
    summaries_df.filter(summaries_df.run_id == run.run_id).show(
        truncate=False, vertical=True
    )


def explore_and_train(spark: SparkSession, args: Namespace) -> None:
    """Run exploratory analysis, then train and evaluate a model on the recommended features."""
    run_explore_and_train(
        spark, args.input, args.output, _build_boosting_settings(args), args.min_rows
    )


def prune(spark: SparkSession, args: Namespace) -> None:
    """Retrain without the least important features and compare against the baseline."""
    experiments.run_pruned_retraining(
        spark,
        args.input,
        args.models,
        _build_boosting_settings(args),
        args.min_rows,
        args.restore,
    ).show(truncate=False)


def uplift(spark: SparkSession, args: Namespace) -> None:
    """Compare models with and without the history features."""
    experiments.run_history_uplift(
        spark, args.input, args.models, _build_boosting_settings(args), args.min_rows
    ).show(truncate=False)


def runs(spark: SparkSession, args: Namespace) -> None:
    """List all completed training runs, most recent first."""
    summaries_df = RunStore(spark, args.models).summaries()
    summaries_df.orderBy(summaries_df.run_id.desc()).show(
        summaries_df.count(), truncate=False
    )


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the model from a completed run, such as a pruning run, as a new version."""
    store = RunStore(spark, args.models)
    print(f"registered as version {store.register(store.finished_run(args.run_id))}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model without retraining."""
    model_report.run_model_report(spark, args.models, args.output, args.version)


def explain_test(spark: SparkSession, args: Namespace) -> None:
    """Compute feature attributions for each applicant in the test set."""
    model_report.run_test_attributions(spark, args.models, args.output, args.version)


def export_trees(spark: SparkSession, args: Namespace) -> None:
    """Export a saved model as a table of tree nodes."""
    model_report.run_tree_export(spark, args.models, args.output, args.version)


def permute(spark: SparkSession, args: Namespace) -> None:
    """Compute permutation feature importance for a saved model."""
    model_report.run_permutation_importance(
        spark, args.models, args.output, args.version
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score each new applicant's latest application with a saved model."""
    scoring.run_scoring(spark, args.input, args.models, args.output, args.version)


def explain(spark: SparkSession, args: Namespace) -> None:
    """Compute feature attributions for each new applicant's score."""
    scoring.run_explanation(spark, args.input, args.models, args.output, args.version)


def refresh_bureau(spark: SparkSession, args: Namespace) -> None:
    """Merge bureau_updates into the stored loans and features, loading bureau on the first run."""
    feature_store = refresh.BureauFeatures(spark, args.output)
    if not feature_store.is_started():
        feature_store.start(read_validated_source(spark, args.input, "bureau"))
    feature_store.apply(
        args.delivery, read_validated_source(spark, args.input, "bureau_updates")
    )


def refresh_cards(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored card features from new credit_card_balance rows."""
    snapshots_df = read_validated_source(spark, args.input, "credit_card_balance")
    refresh.CardFeatures(spark, args.output).apply(args.delivery, snapshots_df)


def stream_installments(spark: SparkSession, args: Namespace) -> None:
    """Update repayment features from a stream of payment files."""
    payments_df = read_source_stream(
        spark, args.landing, "installments_payments", args.files_per_batch
    )
    _run_streaming_job(
        history.build_installment_feature_stream(payments_df, args.output), args
    )


def stream_bureau_balance(spark: SparkSession, args: Namespace) -> None:
    """Update external delinquency features from a stream of monthly status files."""
    statuses_df = read_source_stream(
        spark, args.landing, "bureau_balance", args.files_per_batch
    )
    bureau_df = read_validated_source(spark, args.input, "bureau")
    _run_streaming_job(
        history.build_bureau_balance_feature_stream(
            statuses_df, bureau_df, args.output
        ),
        args,
    )


def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Maintain one feature row per applicant from a stream of applications."""
    applications_df = read_source_stream(
        spark, args.landing, "application_intake", args.files_per_batch
    )
    history_features = intake.materialize_history_features(spark, args.input)
    _run_streaming_job(
        intake.build_application_feature_stream(
            applications_df, history_features, args.output
        ),
        args,
    )


def stream_null_rates(spark: SparkSession, args: Namespace) -> None:
    """Monitor daily null rates in a stream of applications."""
    applications_df = read_source_stream(
        spark, args.landing, "application_intake", args.files_per_batch
    )
    labelled_df = read_validated_source(spark, args.input, "application_train")
    _run_streaming_job(
        intake.build_null_rate_stream(applications_df, labelled_df, args.output), args
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score each application once as it arrives."""
    model = scoring.load_model(spark, args.models, args.version)
    applications_df = read_source_stream(
        spark, args.landing, "application_intake", args.files_per_batch
    )
    history_features = intake.materialize_history_features(spark, args.input)
    _run_streaming_job(
        intake.build_application_score_stream(
            applications_df, history_features, model, args.output
        ),
        args,
    )


_BOOSTING_OPTIONS = {
    field.name: {
        "type": field.type,
        "default": field.default,
        "help": "default: %(default)s",
    }
    for field in fields(BoostingSettings)
}
OPTIONS = {
    "input": {"required": True, "help": "folder of the source tables"},
    "output": {"required": True, "help": "folder to write to"},
    "models": {"required": True, "help": "folder of training runs and model versions"},
    "landing": {"required": True, "help": "folder in which new Parquet files appear"},
    "delivery": {"required": True, "help": "unique name of this delivery"},
    "run_id": {"required": True, "help": "id of a finished run"},
    "version": {"type": int, "help": "model version; default: the latest"},
    "min_rows": {
        "type": int,
        "default": MIN_TRAINING_ROWS,
        "help": "default: %(default)s",
    },
    "drop_lists_from": {
        "help": "report folder whose drop lists replace the curated one"
    },
    "restore": {
        "action": "store_true",
        "help": "bring features back until the loss is recovered",
    },
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    **_BOOSTING_OPTIONS,
}

_BATCH_OPTIONS = ("input", "output")
_TRAINING_OPTIONS = ("input", "models", "min_rows", *_BOOSTING_OPTIONS)
_SAVED_MODEL_OPTIONS = ("models", "output", "version")
_STREAM_OPTIONS = ("landing", "output", "files_per_batch", "interval")
COMMANDS = {
    load_csv: _BATCH_OPTIONS,
    ingest_lines: _BATCH_OPTIONS,
    features: _BATCH_OPTIONS,
    profile_applications: _BATCH_OPTIONS,
    profile_joined: _BATCH_OPTIONS,
    explore: _BATCH_OPTIONS,
    audit: _BATCH_OPTIONS,
    select: _BATCH_OPTIONS,
    prepare: _BATCH_OPTIONS,
    train: (*_TRAINING_OPTIONS, "drop_lists_from"),
    explore_and_train: (*_BATCH_OPTIONS, "min_rows", *_BOOSTING_OPTIONS),
    prune: (*_TRAINING_OPTIONS, "restore"),
    uplift: _TRAINING_OPTIONS,
    runs: ("models",),
    register: ("models", "run_id"),
    report: _SAVED_MODEL_OPTIONS,
    explain_test: _SAVED_MODEL_OPTIONS,
    export_trees: _SAVED_MODEL_OPTIONS,
    permute: _SAVED_MODEL_OPTIONS,
    score: (*_BATCH_OPTIONS, "models", "version"),
    explain: (*_BATCH_OPTIONS, "models", "version"),
    refresh_bureau: (*_BATCH_OPTIONS, "delivery"),
    refresh_cards: (*_BATCH_OPTIONS, "delivery"),
    stream_installments: _STREAM_OPTIONS,
    stream_bureau_balance: (*_STREAM_OPTIONS, "input"),
    stream_features: (*_STREAM_OPTIONS, "input"),
    stream_null_rates: (*_STREAM_OPTIONS, "input"),
    stream_scores: (*_STREAM_OPTIONS, "input", "models", "version"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        args.job(build_session(f"riskloom {args.command}"), args)
    except (InputError, CheckFailed) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(**{name: getattr(args, name) for name in _BOOSTING_OPTIONS})


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(args.interval).awaitTermination()
