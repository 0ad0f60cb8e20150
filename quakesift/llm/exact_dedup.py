"""Exact deduplication using an extendible hash index, implemented with DataFrame functions only.

The leading bits of a text's 64-bit hash key select a directory slot, which maps to a bucket (a range of keys). While
any bucket exceeds its byte capacity, the directory doubles and that bucket splits. Splitting cannot separate copies of
the same text, so heavy keys get their own overflow pages instead. Each partition covers a range of buckets. Within a
partition, entries are grouped by key and compared byte for byte, so hash collisions never merge different texts.

Based on Fagin et al., "Extendible hashing", ACM TODS 4(3), 1979.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quakesift.llm.frames import skew_threshold, assign_salt, sum_column
from quakesift.llm.tables import drop_null_ids, select_texts
from quakesift.runtime import materialize, stash

BUCKET_BYTES = 64 * 2**20

# The directory and the heavy key table are broadcast, so cap each at 2 ** 21 narrow rows. A corpus that would need
# more gets larger buckets instead.
_MAX_DEPTH = 21
_BUCKETS_PER_PARTITION = 4
_ENTRY_BYTES = 64


def _text_as_binary() -> Column:
    return F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")


def _directory_slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth).alias("slot")


def _double_directory(directory: DataFrame, overfull: DataFrame) -> DataFrame:
    """Double the number of slots. Overfull slots split into two buckets; all other slots keep their bucket."""
    child_slots = F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1)).alias(
        "slot"
    )
    local_depth = F.col("local_depth") + F.col("load").isNotNull().cast("int")
    return directory.join(F.broadcast(overfull), "slot", "left").select(
        child_slots, local_depth.alias("local_depth")
    )


@dataclass(frozen=True)
class HashDirectory:
    """Maps hash keys to buckets. ``slots`` has (slot, local_depth, bucket) and ``heavy_keys`` has (key, pages)."""

    depth: int
    n_owners: int
    slots: DataFrame
    heavy_keys: DataFrame

    @classmethod
    def build(cls, key_loads: DataFrame, bucket_bytes: int) -> "HashDirectory":
        """Build a directory from a materialized (key, load) DataFrame and write it to shared storage."""
        total_bytes = sum_column(key_loads, "load")
        capacity = max(
            min(bucket_bytes, skew_threshold(key_loads, total_bytes)),
            total_bytes >> (_MAX_DEPTH - 2),
        )
        is_heavy = 4 * F.col("load") > capacity
        # Start at this depth because any shallower directory is guaranteed to overflow.
        depth = max(1, (total_bytes // capacity).bit_length() - 1)
        slots = key_loads.sparkSession.range(2**depth).select(
            F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
        )
        while depth < _MAX_DEPTH:
            slot_loads = (
                key_loads.where(~is_heavy)
                .groupBy(_directory_slot(depth))
                .agg(F.sum("load").alias("load"))
            )
            overfull = materialize(slot_loads.where(F.col("load") > capacity))
            if overfull.isEmpty():
                break
            slots = _double_directory(slots, overfull)
            depth = depth + 1
        first_slot = F.expr(
            f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"
        )
        heavy_keys = key_loads.where(is_heavy).select(
            "key", F.ceil(F.col("load") / capacity).alias("pages")
        )
        n_partitions = max(1, total_bytes // (_BUCKETS_PER_PARTITION * capacity))
        return cls(
            depth,
            n_partitions,
            stash(slots.withColumn("bucket", first_slot)),
            stash(heavy_keys),
        )

    def deal(self, entries: DataFrame) -> DataFrame:
        """Repartition entries by ``owner`` (the target partition id). ``is_split`` flags keys with multiple pages.

        Each partition covers a contiguous range of buckets. A heavy key's pages are spread over consecutive
        partitions, starting with the one that holds its bucket.
        """
        joined = entries.select("*", _directory_slot(self.depth)).join(
            F.broadcast(self.slots), "slot"
        )
        joined = joined.join(F.broadcast(self.heavy_keys), "key", "left").fillna(
            {"pages": 1}
        )
        base_partition = F.shiftright(F.col("bucket") * self.n_owners, self.depth)
        partition_id = (
            base_partition + assign_salt(["row.doc_id"], F.col("pages"))
        ) % self.n_owners
        routed = joined.select(
            "row",
            "key",
            partition_id.cast("int").alias("owner"),
            F.expr("pages > 1 AS is_split"),
        )
        return routed.repartitionById(self.n_owners, "owner")


def _duplicate_window(*partition_cols: str) -> WindowSpec:
    """Return a window over entries with the same hash key and content, ordered by descending id."""
    return Window.partitionBy(*partition_cols, "key", "content").orderBy(
        F.desc("doc_id")
    )


def _partition_and_rank_entries(
    docs: DataFrame, bucket_bytes: int, hash_key: Callable[[Column], Column]
) -> DataFrame:
    """Partition rows by hash key and add ``place``, the row number among identical texts in the partition."""
    entries = (
        drop_null_ids(docs)
        .select(F.struct("*").alias("row"))
        .withColumn("key", hash_key(_text_as_binary()))
    )
    key_loads = entries.groupBy("key").agg(
        F.sum(F.length(_text_as_binary()) + _ENTRY_BYTES).alias("load")
    )
    partitioned = HashDirectory.build(materialize(key_loads), bucket_bytes).deal(
        entries
    )
    with_content = partitioned.withColumns(
        {"content": _text_as_binary(), "doc_id": F.col("row.doc_id")}
    )
    return with_content.withColumn(
        "place", F.row_number().over(_duplicate_window("owner", "is_split"))
    )


def exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    hash_key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of ``docs``.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each duplicate group is
    kept. Repeated rows each count toward the group size, and at most one of them is marked ``kept``. Rows with a null
    id are dropped.
    """
    group_window = _duplicate_window("owner", "is_split").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    index = stash(
        _partition_and_rank_entries(select_texts(docs), bucket_bytes, hash_key).select(
            *["owner", "is_split", "key", "doc_id"],
            F.max("doc_id").over(group_window).alias("head_id"),
            F.count("*").over(group_window).alias("copies"),
            (F.col("place") == 1).alias("is_head"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("is_split") & (F.col("place") == 1), F.col("content")).alias(
                "content"
            ),
        )
    )
    # Merge the groups of a split key by comparing one representative text from each page.
    cross_page_window = Window.partitionBy("key", "content")
    merged = index.where("is_split AND is_head").select(
        *["owner", "key", "head_id"],
        F.max("head_id").over(cross_page_window).alias("keep_id"),
        F.sum("copies").over(cross_page_window).alias("group_size"),
    )
    unsplit = index.where("NOT is_split").withColumns(
        {"keep_id": F.col("head_id"), "group_size": F.col("copies")}
    )
    groups = unsplit.unionByName(
        index.where("is_split").join(merged, ["owner", "key", "head_id"])
    )
    return groups.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "is_head AND doc_id = keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    hash_key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns, using one shuffle and no join back."""
    deduped = _partition_and_rank_entries(docs, bucket_bytes, hash_key).where(
        "place = 1"
    )
    merged = (
        deduped.where("is_split")
        .withColumn("place", F.row_number().over(_duplicate_window()))
        .where("place = 1")
    )
    return deduped.where("NOT is_split").unionByName(merged).select("row.*")
