"""Join results for a subset of documents back to the corpus while shuffling as little text as possible.

An id set is stored as a sparse bitmap with one row per block of 64 consecutive ids. When ids are dense, the bitmap is
much smaller than the id list, so it can be broadcast even when the list cannot. As with every broadcast, its size is
checked first; a bitmap that is too large falls back to a shuffle join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.llm.tables import drop_null_ids
from quakesift.runtime import Sized, materialize_aggregate


@dataclass(frozen=True)
class IdSet:
    """An exact set of document ids. ``bitmap`` has columns (block, bits)."""

    bitmap: Sized

    @classmethod
    def of(cls, df: DataFrame) -> "IdSet":
        """Build a set from the non-null ``doc_id`` values. Duplicates are merged before the shuffle."""
        blocks = drop_null_ids(df).groupBy(
            F.expr("shiftright(bigint(doc_id), 6) AS block")
        )
        return cls(
            materialize_aggregate(
                blocks.agg(
                    F.expr("bit_or(shiftleft(1L, int(bigint(doc_id) & 63))) AS bits")
                )
            )
        )

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        doc_id = "bigint(docs.doc_id)"
        is_member = F.expr(
            f"shiftright({doc_id}, 6) = ids.block AND bit_get(ids.bits, int({doc_id} & 63)) = 1"
        )
        return docs.alias("docs").join(
            self.bitmap.for_join().alias("ids"), is_member, how
        )

    def inside(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is in the set, with all columns."""
        return self._join(docs, "left_semi")

    def outside(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is not in the set, including rows with a null id."""
        return self._join(docs, "left_anti")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and does not appear in ``excluded``."""
    return IdSet.of(excluded).outside(drop_null_ids(docs))


def join_doc_results(
    docs: DataFrame, results: DataFrame, keys: Sequence[str], keep_rest: bool = False
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``keys``, which must include ``doc_id``. ``keep_rest`` makes it a left join.

    If the results are too large to broadcast but their id bitmap is not, only documents with results are shuffled.
    """
    sized_results = materialize_aggregate(results)
    how = "left" if keep_rest else "inner"
    if (
        sized_results.fits_broadcast
        or not (result_ids := IdSet.of(sized_results.frame)).bitmap.fits_broadcast
    ):
        return docs.join(sized_results.for_join(), list(keys), how)
    joined = result_ids.inside(docs).join(sized_results.frame, list(keys), how)
    return (
        joined.unionByName(result_ids.outside(docs), allowMissingColumns=True)
        if keep_rest
        else joined
    )
