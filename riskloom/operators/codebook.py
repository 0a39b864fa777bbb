"""Map categorical columns to codes using a fitted lookup table of any size."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, from_json, lit, try_element_at
from pyspark.sql.types import MapType, StringType

from riskloom.functions.columns import aggregate, derive_columns
from riskloom.operators.melt import lookup_by_position, melt

MAX_INLINE_ENTRIES = 1024
MAX_UNHASHED_BYTES = 64


def code_of(column: str) -> str:
    """Return the name of the code column that ``Codebook.look_up`` adds for ``column``."""
    return f"{column}_code"


class Codebook:
    """A lookup table ``(column_name, category, n_rows, code)`` with one entry per non-null category.

    Up to ``max_inline`` of the most frequent entries are inlined in the query plan. This resolves
    every hot category, and usually all categories, without a shuffle. If there are more entries,
    unresolved values are joined to the full table, and none of the known categories in that join
    is a hot key. In that case ``entries`` and the input DataFrame are each read twice, so both
    should be materialized.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self.entries = entries
        self._keyed = entries.withColumn("value", F.expr(_hash_if_long("category")))
        by_frequency_df = self._keyed.drop("category").orderBy(desc("n_rows"))
        top_entries = by_frequency_df.limit(max_inline + 1).collect()
        self._is_all_inline = len(top_entries) <= max_inline
        self._inline = defaultdict(dict)
        for entry in top_entries[:max_inline]:
            self._inline[entry.column_name][entry.value] = entry.code

    def look_up(
        self, df: DataFrame, row_key: Sequence[str], category_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Add a code column for each SQL expression in ``category_exprs``; null if no entry matches."""
        encoded_df = df.withColumns(
            {
                code_of(name): self._inline_code(name, expr)
                for name, expr in category_exprs.items()
            }
        )
        return (
            encoded_df
            if self._is_all_inline
            else self._complete(encoded_df, row_key, category_exprs)
        )

    def _inline_code(self, column: str, category_expr: str) -> Column:
        codes = self._inline[column]
        map_type = MapType(
            StringType(), self.entries.schema["code"].dataType
        ).simpleString()
        has_hashed_keys = any(len(key) > MAX_UNHASHED_BYTES for key in codes)
        lookup_key = F.expr(
            _hash_if_long(category_expr) if has_hashed_keys else category_expr
        )
        return try_element_at(from_json(lit(json.dumps(codes)), map_type), lookup_key)

    def _complete(
        self,
        encoded_df: DataFrame,
        row_key: Sequence[str],
        category_exprs: Mapping[str, str],
    ) -> DataFrame:
        unresolved_exprs = (
            f"IF({code_of(name)} IS NULL, {_hash_if_long(expr)}, NULL)"
            for name, expr in category_exprs.items()
        )
        column_name_expr = f"{lookup_by_position(category_exprs)} AS column_name"
        melted_df = melt(encoded_df, unresolved_exprs, row_key).selectExpr(
            "*", column_name_expr
        )
        matched_df = melted_df.join(self._keyed, ["column_name", "value"])
        pivot_aggs = {
            f"{name}_joined": f"first(IF(position = {position}, code, NULL), true)"
            for position, name in enumerate(category_exprs)
        }
        joined_df = encoded_df.join(
            aggregate(matched_df, row_key, pivot_aggs), list(row_key), "left"
        )
        code_exprs = {
            code_of(name): f"coalesce({code_of(name)}, {name}_joined)"
            for name in category_exprs
        }
        return derive_columns(joined_df, code_exprs).drop(*pivot_aggs)


def _hash_if_long(category_expr: str) -> str:
    """Return SQL that replaces long strings with their SHA-256 digest.

    The prefixed digest is longer than any unhashed string, so the two cannot collide.
    """
    digest_expr = f"concat('#', sha2({category_expr}, 256))"
    return f"IF(octet_length({category_expr}) > {MAX_UNHASHED_BYTES}, {digest_expr}, {category_expr})"
