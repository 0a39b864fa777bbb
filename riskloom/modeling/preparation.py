"""Encode and impute the curated feature table into a numeric matrix, fitting on train rows only."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import CheckFailed, InputError
from riskloom.functions.columns import (
    all_columns,
    derive_columns,
    numeric_columns,
    get_string_columns,
)
from riskloom.functions.expressions import array_of, literal, ratio_or_default
from riskloom.modeling.encoding import (
    HIGH_CARDINALITY_COLUMNS,
    OrdinalEncoder,
    TargetEncoder,
)
from riskloom.modeling.imputation import (
    fit_medians,
    imputed_array_expr,
    assert_no_missing_values,
)
from riskloom.modeling.split import IS_TEST, IS_TRAIN, N_FOLDS, StratifiedSplit
from riskloom.operators.codebook import Codebook
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table, write_tables

FEATURE_VALUES = "feature_values"
ARTIFACT_FILES = (
    "preparation.json",
    "ordinal_codes.parquet",
    "target_encodings.parquet",
)


@dataclass(frozen=True)
class Preparation:
    """Fitted encoders and imputation values. ``medians`` lists the features in matrix order.

    ``n_test_rows`` is the number of test applicants in the fitting data, used to detect leakage.
    """

    ordinal: OrdinalEncoder
    target: TargetEncoder
    medians: Mapping[str, float]
    n_test_rows: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        target_encoded: Collection[str],
    ) -> "Preparation":
        """Fit the encoders and medians. ``train_df`` must have ``split`` and ``fold`` columns."""
        numeric_cols = [name for name in numeric_columns(train_df) if name in features]
        string_cols = [
            name for name in get_string_columns(train_df) if name in features
        ]
        if unsupported_cols := sorted(set(features) - {*numeric_cols, *string_cols}):
            raise CheckFailed(
                f"features cannot be made numeric: {', '.join(unsupported_cols)}"
            )
        target_encoded_cols = [name for name in string_cols if name in target_encoded]
        ordinal_cols = [name for name in string_cols if name not in target_encoded_cols]

        def fit_ordinal_encoder() -> tuple[OrdinalEncoder, dict[str, float]]:
            encoder = OrdinalEncoder.fit(train_df, ordinal_cols)
            return encoder, encoder.medians()

        def fit_target_encoder() -> tuple[TargetEncoder, dict[str, float]]:
            encoder = TargetEncoder.fit(train_df, target_encoded_cols, N_FOLDS)
            categories_df = train_df.selectExpr(
                APPLICANT_ID, "fold", *target_encoded_cols
            )
            return encoder, fit_medians(
                encoder.encode(categories_df, [APPLICANT_ID], "fold"),
                target_encoded_cols,
            )

        (
            (ordinal, ordinal_medians),
            (target, target_medians),
            numeric_medians,
            n_test_rows,
        ) = run_concurrently(
            train_df.sparkSession,
            fit_ordinal_encoder,
            fit_target_encoder,
            lambda: fit_medians(train_df, numeric_cols),
            train_df.filter(IS_TEST).count,
        )
        medians = ordinal_medians | target_medians | numeric_medians
        return cls(
            ordinal, target, {name: medians[name] for name in features}, n_test_rows
        )

    @property
    def features(self) -> list[str]:
        """Feature names, in the order of the ``feature_values`` array."""
        return list(self.medians)

    def only(self, features: Collection[str]) -> "Preparation":
        """Return a copy restricted to ``features``. Each is fitted independently, so no refit is needed."""
        ordinal, target = (
            replace(
                encoder, columns=[name for name in encoder.columns if name in features]
            )
            for encoder in (self.ordinal, self.target)
        )
        medians = {
            name: median for name, median in self.medians.items() if name in features
        }
        return Preparation(ordinal, target, medians, self.n_test_rows)

    def encode(
        self, df: DataFrame, row_key: Sequence[str], fold: str = "NULL"
    ) -> DataFrame:
        """Encode the categorical columns. Unseen categories without a default become null."""
        return self.target.encode(self.ordinal.encode(df, row_key), row_key, fold)

    def transform(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        keep: Sequence[str] = (),
        fold: str = "NULL",
    ) -> DataFrame:
        """Return the ``row_key`` and ``keep`` columns with encoded, imputed ``feature_values``."""
        missing_cols = sorted(set(self.features) - set(df.columns))
        if missing_cols:
            raise InputError(
                f"the model needs columns that are missing: {', '.join(missing_cols)}"
            )
        values_expr = f"{imputed_array_expr(self.medians)} AS {FEATURE_VALUES}"
        matrix_df = self.encode(df, row_key, fold).selectExpr(
            *row_key, *keep, values_expr
        )
        return assert_no_missing_values(matrix_df, FEATURE_VALUES)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the codebooks as tables and everything else as one JSON document."""
        codebooks = {
            "ordinal_codes": self.ordinal.codebook.entries,
            "target_encodings": self.target.codebook.entries,
        }
        write_tables(spark, codebooks, folder)
        state = {
            "ordinal_columns": self.ordinal.columns,
            "target_columns": self.target.columns,
            "priors": self.target.priors,
            "medians": self.medians,
            "n_test_rows": self.n_test_rows,
        }
        files.write_text(
            spark, files.join(folder, "preparation.json"), json.dumps(state, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        """Load a preparation from the artifacts written by ``save``."""
        state = json.loads(
            files.read_text(spark, files.join(folder, "preparation.json"))
        )
        ordinal_codebook, target_codebook = run_concurrently(
            spark,
            lambda: Codebook(read_table(spark, folder, "ordinal_codes")),
            lambda: Codebook(read_table(spark, folder, "target_encodings")),
        )
        return cls(
            OrdinalEncoder(state["ordinal_columns"], ordinal_codebook),
            TargetEncoder(state["target_columns"], state["priors"], target_codebook),
            state["medians"],
            state["n_test_rows"],
        )


@dataclass(frozen=True)
class TrainingData:
    """A materialized feature matrix of all labelled applicants, with the fitted state behind it.

    ``matrix`` has the id, target, ``split``, ``held_out``, ``class_weight`` and ``feature_values``.
    ``assigned`` has the same rows before preparation, and ``n_test_rows_weighed`` is the number of
    test applicants included when computing the class weight, used to detect leakage.
    """

    matrix: DataFrame
    split: StratifiedSplit
    preparation: Preparation
    positive_weight: float
    n_test_rows_weighed: int
    assigned: DataFrame

    def only(self, features: Collection[str]) -> "TrainingData":
        """Return a copy restricted to ``features``, with the same applicants and split."""
        indexed_features = enumerate(self.preparation.features)
        subset_expr = array_of(
            f"{FEATURE_VALUES}[{i}]" for i, name in indexed_features if name in features
        )
        matrix_df = derive_columns(
            self.matrix, {FEATURE_VALUES: f"CAST({subset_expr} AS ARRAY<DOUBLE>)"}
        )
        return replace(
            self, matrix=matrix_df, preparation=self.preparation.only(features)
        )


def prepare_training_data(
    curated_df: DataFrame,
    split: StratifiedSplit,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    target_encoded: Collection[str] = HIGH_CARDINALITY_COLUMNS,
) -> TrainingData:
    """Split, encode, impute and weight a materialized table of id, target and features."""
    assigned_df = split.assign(curated_df)
    features = all_columns(curated_df, without=[APPLICANT_ID, TARGET])
    train_df = assigned_df.filter(IS_TRAIN)
    weight_expr = ratio_or_default(
        f"count_if({TARGET} = 0)", f"count_if({TARGET} = 1)", otherwise=1.0
    )
    preparation, (positive_weight, n_test_rows) = run_concurrently(
        curated_df.sparkSession,
        lambda: Preparation.fit(train_df, features, target_encoded),
        train_df.selectExpr(weight_expr, f"count_if({IS_TEST})").first,
    )
    keep = [
        TARGET,
        "split",
        "held_out",
        f"IF({TARGET} = 1, {literal(positive_weight)}, 1) AS class_weight",
    ]
    matrix_df = preparation.transform(assigned_df, [APPLICANT_ID], keep, "fold")
    return TrainingData(
        materialize_fn(matrix_df),
        split,
        preparation,
        positive_weight,
        n_test_rows,
        assigned_df,
    )
