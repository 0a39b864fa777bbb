"""Deterministic hash-based assignment of applicants to the test set, folds and samples.

Each applicant id is hashed with a seed. Within a class the lowest hashes form the test set, and
the rest are divided into folds. Only the few cutoffs between subsets have to be computed; after
that, assignment is a per-row comparison with no sort or shuffle. The hash is collision-free on
ids, so there are no ties and the subsets have exactly the intended sizes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.expressions import binary_flag, literal, alias_exprs, row_sum
from riskloom.operators.quantiles import compute_order_statistics
from riskloom.sources.schemas import APPLICANT_ID, TARGET

TRAIN, TEST = "train", "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"
SPLIT_COLUMNS = ("split", "fold", "held_out")

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5
HELD_OUT_FRACTION = 0.1
EXPLANATION_SAMPLE_SIZE = 2000


@dataclass(frozen=True)
class StratifiedSplit:
    """Class sizes and per-class hash cutoffs (``ends``) for the test set, held-out rows and folds."""

    seed: int
    test_share: float
    class_sizes: tuple[int, ...]
    ends: tuple[tuple[int | None, ...], ...]

    @classmethod
    def fit(
        cls,
        applicants_df: DataFrame,
        test_share: float = TEST_FRACTION,
        seed: int = SEED,
        held_out_share: float = HELD_OUT_FRACTION,
    ) -> "StratifiedSplit":
        """Compute the hash cutoffs, using only the id and target columns."""
        n_test = _test_size_expr("n", test_share)
        n_train = f"(n - {n_test})"
        cutoff_ranks = [
            n_test,
            f"{n_test} + round({n_train} * {literal(held_out_share)})",
            *(
                f"{n_test} + ({n_train} * {fold}) DIV {N_FOLDS}"
                for fold in range(1, N_FOLDS)
            ),
        ]
        hash_exprs = [
            f"IF({TARGET} = {label}, {_seeded_hash_expr('split', seed)}, NULL)"
            for label in (0, 1)
        ]
        class_stats = compute_order_statistics(applicants_df, hash_exprs, cutoff_ranks)
        class_sizes = tuple(stats.count for stats in class_stats)
        return cls(
            seed,
            test_share,
            class_sizes,
            tuple(zip(*(stats.values for stats in class_stats))),
        )

    def assign(self, applicants_df: DataFrame) -> DataFrame:
        """Add ``split``, and for train rows their ``fold`` and whether they are ``held_out``.

        Held-out rows are the train rows used as the validation set for early stopping.
        """
        is_test, below_held_out_cutoff, *below_fold_cutoffs = map(
            self._draws_below, self.ends
        )
        fold_expr = row_sum(
            binary_flag(f"NOT {is_below}") for is_below in below_fold_cutoffs
        )
        split_exprs = {
            "split": f"IF({is_test}, '{TEST}', '{TRAIN}')",
            "fold": f"IF({is_test}, NULL, {fold_expr})",
            "held_out": f"{below_held_out_cutoff} AND NOT {is_test}",
        }
        return applicants_df.selectExpr("*", *alias_exprs(split_exprs))

    def with_class_sizes(self, applicants_df: DataFrame) -> DataFrame:
        """Add the size of each applicant's class and of that class's test set."""
        n_class = "IF({} = 0, {}, {})".format(TARGET, *map(literal, self.class_sizes))
        size_exprs = {
            "n_class": n_class,
            "n_class_test": _test_size_expr(n_class, self.test_share),
        }
        return applicants_df.selectExpr("*", *alias_exprs(size_exprs))

    def _draws_below(self, cutoffs: tuple[int | None, ...]) -> str:
        hash_expr = _seeded_hash_expr("split", self.seed)
        conditions = (
            "true" if cutoff is None else f"{hash_expr} < {literal(cutoff)}"
            for cutoff in cutoffs
        )
        return "IF({} = 0, {}, {})".format(TARGET, *conditions)


def mark_explanation_sample(
    assigned_df: DataFrame, sample_size: int = EXPLANATION_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Add ``sampled`` and ``n_sampled`` for a uniform sample of up to ``sample_size`` test rows."""
    hash_expr = _seeded_hash_expr("explanation", seed)
    (stats,) = compute_order_statistics(
        assigned_df.filter(IS_TEST), [hash_expr], [f"least(n, {sample_size}) - 1"]
    )
    cutoff = stats.values[0]
    n_sampled = min(stats.count, sample_size)
    return assigned_df.selectExpr(
        "*",
        f"coalesce({IS_TEST} AND {hash_expr} <= {literal(cutoff)}, false) AS sampled",
        f"{literal(n_sampled)} AS n_sampled",
    )


def _seeded_hash_expr(salt: str, seed: int) -> str:
    return f"xxhash64({literal(salt)}, {literal(seed)}, bigint({APPLICANT_ID}))"


def _test_size_expr(class_size: str, test_share: float) -> str:
    return f"bigint(round({class_size} * {literal(float(test_share))}))"
