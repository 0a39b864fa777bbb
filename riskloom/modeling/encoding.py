"""Categorical feature encoders. Each encoder learns only from the rows it is fitted on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.columns import aggregate, derive_columns
from riskloom.functions.expressions import array_of, literal, alias_exprs
from riskloom.operators.codebook import Codebook, code_of
from riskloom.operators.melt import lookup_by_position, melt
from riskloom.operators.running_totals import add_running_totals
from riskloom.operators.summaries import count_categories
from riskloom.sources.schemas import TARGET
from riskloom.sources.scratch import materialize

# Columns with too many categories for ordinal encoding.
HIGH_CARDINALITY_COLUMNS = ("organization_type",)
MISSING_CATEGORY = "nan"


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes categories as integers from 0 in code-point order. Null is treated as 'nan'."""

    columns: Sequence[str]
    codebook: Codebook

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "OrdinalEncoder":
        """Fit the codes for all columns in a single pass."""
        counts_df = count_categories(
            train_df.selectExpr(*alias_exprs(_fill_null_category_exprs(columns)))
        )
        with_ones_df = counts_df.selectExpr("*", "1 AS one")
        ranked_df = add_running_totals(with_ones_df, "position", "category", ["one"])
        code_expr = "int(running_one - 1) AS code"
        entries_df = ranked_df.selectExpr(
            "column_name", "category", "n_rows", code_expr
        )
        return cls(columns, Codebook(materialize(entries_df)))

    def encode(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Replace categories with their codes. Unseen categories become null."""
        coded_df = self.codebook.look_up(
            df, row_key, _fill_null_category_exprs(self.columns)
        )
        return _replace_with_encodings(
            coded_df, {name: code_of(name) for name in self.columns}
        )

    def medians(self) -> dict[str, float]:
        """Return each column's median code from its category counts, or 0 if it had no rows."""
        counts_df = self.codebook.entries.drop("category")
        ranked_df = add_running_totals(counts_df, "column_name", "code", ["n_rows"])
        lower_median, upper_median = (
            f"min(IF(running_n_rows > {rank}, double(code), NULL))"
            for rank in ("(total_n_rows - 1) div 2", "total_n_rows div 2")
        )
        medians_df = aggregate(
            ranked_df,
            ["column_name"],
            {"median": f"({lower_median} + {upper_median}) / 2"},
        )
        return dict.fromkeys(self.columns, 0.0) | dict(medians_df.collect())

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the categories in ``df`` not seen during fitting, with column and row count."""
        counts_df = count_categories(
            df.selectExpr(*alias_exprs(_fill_null_category_exprs(self.columns)))
        )
        unseen_df = counts_df.join(
            self.codebook.entries, ["column_name", "category"], "left_anti"
        )
        return unseen_df.select("column_name", "category", "n_rows")


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its default rate, shrunk towards the global rate by its uncertainty.

    This is the empirical Bayes estimate of Micci-Barreca (2001). Null is a separate category.
    Each category has one encoding fitted on all rows and, with ``n_folds``, one out-of-fold
    encoding per fold, so that training rows can be encoded without target leakage. ``priors``
    holds the global rates in the same order and is the fallback for unseen categories.
    """

    columns: Sequence[str]
    priors: Sequence[float | None]
    codebook: Codebook

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], n_folds: int = 0
    ) -> "TargetEncoder":
        """Fit the encodings. If ``n_folds`` is set, ``train_df`` must have a ``fold`` column."""
        id_cols = [TARGET, "fold"] if n_folds else [TARGET]
        label_exprs = [
            TARGET,
            *(f"IF(fold = {fold}, NULL, {TARGET})" for fold in range(n_folds)),
        ]
        priors = train_df.selectExpr(
            array_of(f"avg({label})" for label in label_exprs)
        ).first()[0]
        melted_df = melt(
            train_df, _null_safe_category_exprs(columns).values(), id_cols
        ).filter("value IS NOT NULL")
        agg_exprs = {
            "n_rows": "count(*)",
            "code": array_of(
                [*map(_smoothed_rate_expr, label_exprs, priors), "count(*)"]
            ),
        }
        entries_df = aggregate(melted_df, ["position", "value"], agg_exprs).selectExpr(
            f"{lookup_by_position(columns)} AS column_name",
            "string(value) AS category",
            *agg_exprs,
        )
        return cls(columns, priors, Codebook(materialize(entries_df)))

    def encode(
        self, df: DataFrame, row_key: Sequence[str], fold: str = "NULL"
    ) -> DataFrame:
        """Replace categories with their encodings, out-of-fold for rows with a ``fold``."""
        coded_df = self.codebook.look_up(
            df, row_key, _null_safe_category_exprs(self.columns)
        )
        return _replace_with_encodings(
            coded_df, {name: self._encoding(name, fold) for name in self.columns}
        )

    def explain(
        self, df: DataFrame, row_key: Sequence[str], column: str, fold: str = "NULL"
    ) -> DataFrame:
        """Add ``n_train`` (training rows in the category) and ``encoded``, keeping ``column``."""
        coded_df = self.codebook.look_up(
            df, row_key, _null_safe_category_exprs([column])
        )
        n_train = f"coalesce(bigint({code_of(column)}[{len(self.priors)}]), 0)"
        output_exprs = {"n_train": n_train, "encoded": self._encoding(column, fold)}
        return derive_columns(coded_df, output_exprs).drop(code_of(column))

    def _encoding(self, column: str, fold: str) -> str:
        priors = array_of(f"double({literal(prior)})" for prior in self.priors)
        return f"coalesce({code_of(column)}, {priors})[coalesce({fold} + 1, 0)]"


def _smoothed_rate_expr(label: str, prior: float | None) -> str:
    rate = f"avg({label})"
    global_rate = f"double({literal(prior)})"
    scaled_variance = f"count({label}) * {global_rate} * (1 - {global_rate})"
    weight = f"try_divide({scaled_variance}, {scaled_variance} + {rate} * (1 - {rate}))"
    return (
        f"coalesce({weight} * {rate} + (1 - {weight}) * {global_rate}, {global_rate})"
    )


def _fill_null_category_exprs(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"coalesce({name}, '{MISSING_CATEGORY}')" for name in columns}


def _null_safe_category_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Prefix values with '=' and map null to an empty string, so that the two cannot collide."""
    return {name: f"coalesce(concat('=', {name}), '')" for name in columns}


def _replace_with_encodings(
    coded_df: DataFrame, encoding_exprs: dict[str, str]
) -> DataFrame:
    return derive_columns(coded_df, encoding_exprs).drop(*map(code_of, encoding_exprs))
