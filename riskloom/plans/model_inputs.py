"""Build the preprocessed training matrix from the seven source tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import CheckFailed
from riskloom.features.applicant import applicant_features
from riskloom.features.curated import CURATED_DROP_LIST, curate_features
from riskloom.modeling.guards import MIN_TRAINING_ROWS
from riskloom.modeling.preparation import TrainingData, prepare_training_data
from riskloom.modeling.split import HELD_OUT_FRACTION, StratifiedSplit
from riskloom.session import run_concurrently, wide_rows
from riskloom.sources.publishing import publication
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import checked_sources, write_table

MODEL_INPUTS_TABLE = "model_inputs"


def run_preparation(
    spark: SparkSession, input_dir: str, output_dir: str
) -> TrainingData:
    """Publish the training matrix with its fitted encoders and medians, for use with any estimator."""
    curated, split = _curate_and_split(
        spark, input_dir, CURATED_DROP_LIST, HELD_OUT_FRACTION
    )
    with publication(spark, output_dir) as folder:
        write_matrix = partial(write_table, folder=folder, name=MODEL_INPUTS_TABLE)
        data = prepare_training_data(curated, split, write_matrix)
        data.preparation.save(spark, folder)
        return data


def load_training_data(
    spark: SparkSession,
    input_dir: str,
    min_rows: int = MIN_TRAINING_ROWS,
    drop_list: Iterable[str] = CURATED_DROP_LIST,
    held_out_share: float = HELD_OUT_FRACTION,
) -> TrainingData:
    """Join, curate, split and preprocess the source tables; raise if too few applicants remain."""
    curated, split = _curate_and_split(spark, input_dir, drop_list, held_out_share)
    if (n_rows := curated.count()) < min_rows:
        raise CheckFailed(f"only {n_rows} joined rows where training needs {min_rows}")
    return prepare_training_data(curated, split)


def _curate_and_split(
    spark: SparkSession, input_dir: str, drop_list: Iterable[str], held_out_share: float
) -> tuple[DataFrame, StratifiedSplit]:
    sources = checked_sources(spark, input_dir)
    applications = sources["application_train"]
    with wide_rows(spark):
        curated, split = run_concurrently(
            spark,
            lambda: materialize(
                curate_features(applicant_features(sources), drop_list)
            ),
            lambda: StratifiedSplit.fit(applications, held_out_share=held_out_share),
        )
    return curated, split
