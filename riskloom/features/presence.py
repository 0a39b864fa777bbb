"""Compute applicant coverage of each history table from key columns, without feature rollups."""

from pyspark.sql import DataFrame

from riskloom.features.applicant import HISTORY_FLAGS
from riskloom.functions.columns import aggregate
from riskloom.functions.expressions import binary_flag, alias_exprs, row_sum
from riskloom.operators.keyed import union_all
from riskloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    HISTORY_TABLES,
    TARGET,
)
from riskloom.sources.tables import Tables


def count_rows_per_applicant(sources: Tables) -> DataFrame:
    """Count history rows for every applicant ID in any source, with one column per history table.

    ``target`` is null for IDs without a labelled application. Orphan rows are grouped under a
    null ID.
    """
    history_dfs = [
        _get_applicant_rows(sources, name).selectExpr(
            APPLICANT_ID, f"{index} AS source", "n"
        )
        for index, name in enumerate(HISTORY_TABLES)
    ]
    labelled_df = sources["application_train"].select(APPLICANT_ID, TARGET)
    count_exprs = {
        name: f"sum(IF(source = {index}, n, 0))"
        for index, name in enumerate(HISTORY_TABLES)
    }
    agg_exprs = {TARGET: f"max({TARGET})", **count_exprs}
    return aggregate(union_all([*history_dfs, labelled_df]), [APPLICANT_ID], agg_exprs)


def build_history_flags(sources: Tables) -> DataFrame:
    """Return the target, presence flags and ``total_credit_sources`` per labelled applicant."""
    flag_exprs = {
        flag: binary_flag(f"{name} > 0")
        for flag, name in zip(HISTORY_FLAGS, HISTORY_TABLES)
    }
    source_count_expr = f"{row_sum(flag_exprs.values())} AS total_credit_sources"
    labelled_df = count_rows_per_applicant(sources).filter(f"{TARGET} IS NOT NULL")
    return labelled_df.selectExpr(
        APPLICANT_ID, TARGET, *alias_exprs(flag_exprs), source_count_expr
    )


def _get_applicant_rows(sources: Tables, name: str) -> DataFrame:
    """Return rows with an applicant ID and ``n``, the number of history rows each represents."""
    if APPLICANT_ID in sources[name].columns:
        return sources[name].selectExpr(APPLICANT_ID, "1L AS n")
    loan_counts_df = aggregate(sources[name], [BUREAU_LOAN_ID], {"n": "count(*)"})
    return loan_counts_df.join(sources["bureau"], BUREAU_LOAN_ID, "left")
