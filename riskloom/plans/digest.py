"""Summarize a report folder as Markdown and build a table of key exploration metrics."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.columns import numeric_columns
from riskloom.functions.expressions import as_double, literal
from riskloom.operators.keyed import union_all
from riskloom.operators.melt import lookup_by_position, melt
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.tables import Tables

DIGEST_FILE = "digest.md"
DECIMALS = 4


class DigestSection(NamedTuple):
    """Maps a findings table to an exploration digest section. All fields except ``title`` are SQL."""

    title: str
    item: str
    figure: str = "NULL"
    verdict: str = "NULL"
    n_applicants: str = "NULL"
    where: str = "true"


HEADLINE_SECTION = "exploration_report_run"
EXPLORATION_SECTIONS = {
    HEADLINE_SECTION: DigestSection("Headline figures", "name", "value"),
    "null_profile": DigestSection(
        "Application columns by share of nulls", "null_bucket", "n_in_bucket"
    ),
    "class_separation": DigestSection(
        "Numeric features that separate best",
        "feature",
        "norm_diff",
        where="separation_rank <= 10",
    ),
    "category_spread_top5": DigestSection(
        "Categories that differ most in risk", "column_name", "spread"
    ),
    "application_redundant_pairs": DigestSection(
        "Redundant application features", "pair", "abs_corr", "preferred"
    ),
    "engineered_vs_components": DigestSection(
        "Do engineered features beat their components?",
        "feature",
        "abs_corr",
        "outperforms",
    ),
    "application_drop_list": DigestSection(
        "Application columns to drop", "column_name", verdict="reason"
    ),
    "column_inventory": DigestSection(
        "Joined columns by source", "source_group", "n_in_source"
    ),
    "missingness_consistency_check": DigestSection(
        "Do absence flags agree with nulls?", "flag_name", "abs_diff", "status"
    ),
    "feature_range_check": DigestSection(
        "Expected ranges", "column_name", "n_violations", "status"
    ),
    "joined_target_ranking": DigestSection(
        "History features closest to default",
        "feature",
        "abs_corr",
        where="history_rank <= 10",
    ),
    "cross_features_vs_components": DigestSection(
        "Do cross-table features match their components?",
        "feature",
        "abs_corr",
        "recommendation",
    ),
    "history_flag_signal": DigestSection(
        "Missing history that predicts default",
        "flag_name",
        "abs_diff",
        where="informative",
    ),
    "no_history_segments": DigestSection(
        "Applicants by absent sources",
        "no_history_count",
        "default_rate",
        "NULL",
        "n_applicants",
    ),
    "joined_redundant_pairs": DigestSection(
        "Redundant joined features", "pair", "abs_corr", "preferred"
    ),
    "joined_drop_list": DigestSection(
        "Joined columns to drop", "column_name", verdict="reason"
    ),
}
_DIGEST_COLUMN_TYPES = {
    "item": "string",
    "figure": "double",
    "verdict": "string",
    "n_applicants": "bigint",
}


class ModelSection(NamedTuple):
    """A model summary section: ``table`` filtered by ``where`` and sorted ascending by ``order``.

    Both ``where`` and ``order`` are SQL expressions.
    """

    title: str
    table: str
    order: str
    where: str = "true"


MODEL_SECTIONS = (
    ModelSection("Test applicants", "overview", "n_scored"),
    ModelSection(
        "Best round on the held-out applicants",
        "validation_curve",
        "round_no",
        "is_best",
    ),
    ModelSection(
        "Precision and recall at the 0.5 threshold", "class_metrics", "support"
    ),
    ModelSection("Confusion counts", "confusion_counts", "(target, predicted)"),
    ModelSection(
        "The 30 most important features", "importances", "importance_rank", "top30"
    ),
)


def build_exploration_digest(findings: Tables) -> DataFrame:
    """Build unrounded ``(section, item, figure, verdict, n_applicants)`` rows from saved findings."""
    metric_cols = numeric_columns(findings["headline"])
    melted_df = melt(findings["headline"], map(as_double, metric_cols))
    tables = findings | {
        HEADLINE_SECTION: melted_df.selectExpr(
            "*", f"{lookup_by_position(metric_cols)} AS name"
        )
    }
    for name in ("application_redundant_pairs", "joined_redundant_pairs"):
        tables[name] = tables[name].selectExpr(
            "*", "concat(column_1, '|', column_2) AS pair"
        )
    section_dfs = (
        tables[section]
        .filter(spec.where)
        .selectExpr(
            f"{literal(section)} AS section",
            *(
                f"{dtype}({getattr(spec, name)}) AS {name}"
                for name, dtype in _DIGEST_COLUMN_TYPES.items()
            ),
        )
        for section, spec in EXPLORATION_SECTIONS.items()
    )
    return union_all(section_dfs).distinct()


def write_exploration_summary(digest_df: DataFrame, folder: str) -> None:
    """Write the full digest to ``digest.md``. Its size scales with the dataset's column count."""
    rows = sorted(digest_df.collect(), key=lambda row: (-(row.figure or 0), row.item))
    markdown_sections = []
    for section, spec in EXPLORATION_SECTIONS.items():
        display_cols = [
            name for name in _DIGEST_COLUMN_TYPES if getattr(spec, name) != "NULL"
        ]
        section_rows = [
            [row[name] for name in display_cols]
            for row in rows
            if row.section == section
        ]
        markdown_sections.append(
            _format_markdown_table(
                spec.title, [getattr(spec, name) for name in display_cols], section_rows
            )
        )
    _write_digest(digest_df.sparkSession, "Exploration", markdown_sections, folder)


def write_model_summary(
    spark: SparkSession, title: str, tables: Tables, folder: str
) -> None:
    """Write a model's evaluation results to ``digest.md``."""

    def render_section(section: ModelSection) -> str:
        df = tables[section.table].filter(section.where)
        return _format_markdown_table(
            section.title, df.columns, df.orderBy(expr(section.order)).collect()
        )

    markdown_sections = run_concurrently(
        spark, *(partial(render_section, section) for section in MODEL_SECTIONS)
    )
    _write_digest(spark, title, markdown_sections, folder)


def _write_digest(
    spark: SparkSession, title: str, markdown_sections: Sequence[str], folder: str
) -> None:
    text = "\n\n".join([f"# {title}", *markdown_sections])
    files.write_text(spark, files.join(folder, DIGEST_FILE), text + "\n")


def _format_markdown_table(
    title: str, header: Sequence[str], rows: Sequence[Sequence]
) -> str:
    lines = [header, ["---"] * len(header), *rows]
    markdown_table = "\n".join(
        f"| {' | '.join(map(_format_cell, line))} |" for line in lines
    )
    return f"## {title}\n\n{markdown_table if rows else 'This section has no rows.'}"


def _format_cell(value: object) -> str:
    if isinstance(value, float):
        return str(round(value, DECIMALS)).removesuffix(".0")
    return "" if value is None else str(value).replace("|", r"\|")
