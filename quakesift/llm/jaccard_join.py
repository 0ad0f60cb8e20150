"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

Spark prunes the candidate pairs with filters that produce no false negatives:

1. Identical sets are grouped into an equivalence class, represented by its smallest id.
2. A set is pruned if its sketch has too many shingles that appear in no other sketch, since it cannot have a match.
3. The shingles of each remaining set are sorted rarest first. Similar sets must share a prefix shingle, so each set is
   assigned to the neighbourhood of each of its prefix shingles. A neighbourhood is keyed by the smallest id with that
   shingle in its prefix, so the many shingles shared by two near-duplicates map to a single neighbourhood.
4. Neighbourhoods are split into tiles of bounded size, and DivideSkip finds the similar pairs in each.

Shingles are compared by hashes of at least 58 bits, so the chance of a collision within a pair is negligible.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakesift.functions.draws import uniform
from quakesift.llm.batches import select_document_fields, apply_text_kernel
from quakesift.llm.components import connected_components
from quakesift.llm.frames import (
    all_salts,
    assign_salt,
    max_rows_per_salt,
    salt_count_per_key,
    sum_column,
    with_group_totals,
)
from quakesift.llm.id_sets import IdSet, exclude_ids
from quakesift.llm.kernels.divide_skip import find_similar_pairs, find_component_roots
from quakesift.llm.kernels.shingles import Similarity, sketches, whole_sets
from quakesift.llm.tables import drop_null_ids, select_texts
from quakesift.operators.joins import lookup_join
from quakesift.runtime import materialize, materialize_aggregate, stash

TILE_SETS = 128

_TILE_SHINGLES = 1_000_000
# The number of tiles searched grows by this factor on each pass.
_GROWTH_FACTOR = 16
# A shingle is classified as hot once it appears in about this many sampled documents.
_NUM_WITNESSES = 64
_CELL_KEYS = ["home", "tile", "block"]


def _group_identical_sets(sketched: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and class_id for each document. Each empty set forms its own class."""
    digests = sketched.select("doc_id", "n_shingles", "digest")
    first_id = F.min("doc_id").alias("first_id")
    grouped = with_group_totals(
        digests, "digest", first_id, salt=["doc_id"], least_rows=2, how="left"
    )
    class_id = F.expr("IF(n_shingles = 0, doc_id, coalesce(first_id, doc_id))")
    return grouped.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(class_id).alias("class_id")
    )


def _filter_candidates(sketched: DataFrame) -> DataFrame:
    """Return doc_id and size for the sets whose sketches overlap other sketches enough to allow a match."""
    postings = sketched.select("doc_id", F.explode("sketch").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("doc_id")
    )
    unshared_counts = shingle_counts.where("n_holders = 1").groupBy("doc_id").count()
    joined = sketched.select("doc_id", "n_shingles", "spare").join(
        unshared_counts, "doc_id", "left"
    )
    return (
        joined.where("coalesce(count, 0) <= spare")
        .selectExpr("doc_id", "n_shingles AS size")
        .distinct()
    )


def _with_frequencies(sets: DataFrame, n_postings: int) -> DataFrame:
    """Return (doc_id, shingle) postings with each shingle's document ``frequency``.

    Hot shingles, which have too many postings for one task, skip the shuffle. They are known to be shared and their
    frequency only affects the sort order, so an estimate is sufficient.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    max_rows = max_rows_per_salt(sets, n_postings)
    sample_rate = min(1.0, _NUM_WITNESSES / max_rows)
    sampled = postings.where(
        uniform(["doc_id"], 0, "hot shingles") < sample_rate
    ).groupBy("shingle")
    n_salts = salt_count_per_key(
        sampled.agg(F.ceil(F.count("*") / sample_rate).alias("n_rows")),
        "shingle",
        max_rows,
    )
    counted = postings.where(n_salts == 1).withColumn(
        "frequency", F.count("*").over(Window.partitionBy("shingle"))
    )
    return counted.union(
        postings.where(n_salts > 1).withColumn(
            "frequency", n_salts.cast("long") * max_rows
        )
    )


def _shared_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each candidate's doc_id, size and the ``shingles`` it shares with other candidates, rarest first."""
    sizes = materialize(candidates)
    candidate_texts = IdSet.of(sizes).inside(texts)
    sets = materialize(
        select_document_fields(
            candidate_texts,
            apply_text_kernel(partial(whole_sets, similarity), "shingles array<long>"),
        )
    )
    postings = _with_frequencies(sets, sum_column(sizes, "size")).where("frequency > 1")
    # Replace the hash's leading bits with the log frequency, so one value serves as both shingle id and sort key.
    sort_key = F.expr(
        "shiftleft(bigint(1.5 * log2(frequency)) - 32, 58) + shiftleft(shingle, 6) DIV 64"
    )
    shared = (
        postings.groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("shingles"))
        .join(sizes, "doc_id")
    )
    return shared.where(
        100 * F.size("shingles").cast("long") >= similarity.percent * F.col("size")
    )


def _build_neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Return home (the neighbourhood key), doc_id, size, reach and typical for each member of each neighbourhood.

    ``typical`` scores how common the member's prefix shingles are.
    """
    prefix = F.expr(
        f"slice(shingles, 1, size(shingles) + 1 - ({percent} * size + 99) DIV 100)"
    )
    postings = sets.select(
        "doc_id",
        "size",
        F.size("shingles").alias("n"),
        F.posexplode(prefix).alias("at", "shingle"),
    )
    # Positional filter: the size of the largest set that can still match if this is the first shared shingle.
    max_match_size = F.expr(
        f"(n - at) * {100 + percent}L DIV {percent} - size AS reach"
    )
    agg_exprs = (
        F.min("doc_id").alias("home"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    postings = postings.select("doc_id", "size", "shingle", max_match_size)
    with_stats = with_group_totals(
        postings, "shingle", *agg_exprs, salt=["doc_id"], least_rows=2
    )
    candidates = with_stats.where("reach >= least_size AND size <= most_reach")
    members = candidates.groupBy("home", "doc_id", "size")
    return members.agg(
        F.max("reach").alias("reach"), F.expr("sum(n_rows) / size AS typical")
    )


def _tile_count(tile_sets: int) -> Column:
    """Return an aggregate expression for the number of tiles that a group of sets needs."""
    return F.ceil(F.greatest(F.count("*") / tile_sets, F.sum("size") / _TILE_SHINGLES))


def _tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each member a ``tile`` out of ``tiles``. Only the hub (highest ``typical``) has ``reaches_hub`` set."""
    hub = F.max(F.struct("typical", "doc_id"))["doc_id"].alias("hub")
    with_stats = with_group_totals(
        members,
        "home",
        _tile_count(tile_sets).alias("tiles"),
        hub,
        salt=["doc_id"],
        least_rows=2,
    )
    tile = assign_salt(["doc_id"], F.col("tiles")).alias("tile")
    return with_stats.select(
        "home",
        "doc_id",
        "size",
        "reach",
        "tiles",
        tile,
        F.expr("doc_id = hub AS reaches_hub"),
    )


def _unpack_cell(cell: pa.Table) -> tuple[pa.Table, np.ndarray, list[int]]:
    """Deduplicate and sort a cell by doc_id, and return it with its shingle sets and their sizes."""
    cell = cell.take(np.unique(cell["doc_id"].to_numpy(), return_index=True)[1])
    return cell, cell["shingles"].to_numpy(), cell["size"].to_pylist()


def _find_roots_in_cell(similarity: Similarity, cell: pa.Table) -> pa.Table:
    cell, sets, sizes = _unpack_cell(cell)
    ids = cell["doc_id"].to_numpy()
    roots = ids[find_component_roots(sets, sizes, similarity)]
    reaches_hub = np.isin(roots, roots[cell["reaches_hub"].to_numpy()])
    return pa.table(
        {"home": cell["home"], "doc_id": ids, "root": roots, "reaches_hub": reaches_hub}
    )


def _find_similar_pairs_in_cell(similarity: Similarity, cell: pa.Table) -> pa.Table:
    cell, sets, sizes = _unpack_cell(cell)
    left, right, overlaps = (
        np.array(list(find_similar_pairs(sets, sizes, similarity)), np.int64)
        .reshape(-1, 3)
        .T
    )
    ids = cell["doc_id"].to_numpy()
    union_sizes = np.take(sizes, left) + np.take(sizes, right) - overlaps
    return pa.table(
        {
            "class_id": ids[left],
            "other_id": ids[right],
            "similarity": overlaps / union_sizes,
        }
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared Jaccard self-join. ``members`` has the doc_id, n_shingles and class_id of every document.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle length yields
    a single shingle. A null or blank text yields an empty set and matches nothing. The similarity threshold is
    inclusive. Duplicate rows count once, and rows with a null id are dropped.
    """

    similarity: Similarity
    tile_sets: int
    members: DataFrame
    _sets: DataFrame
    _tiles: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tile_sets: int = TILE_SETS,
    ) -> "JaccardJoin":
        """Scan the corpus twice and keep the candidate sets, in tiles of about ``tile_sets`` sets each."""
        texts = drop_null_ids(select_texts(docs))
        sketch_schema = "n_shingles long, digest binary, sketch array<long>, spare long"
        sketched = stash(
            select_document_fields(
                texts, apply_text_kernel(partial(sketches, similarity), sketch_schema)
            )
        )
        members = materialize(_group_identical_sets(sketched))
        representatives = exclude_ids(
            sketched.where("n_shingles > 0"), members.where("doc_id != class_id")
        )
        sets = materialize(
            _shared_shingles(texts, _filter_candidates(representatives), similarity)
        )
        tiles = _tiles(
            materialize(_build_neighbourhoods(sets, similarity.percent)), tile_sets
        )
        return cls(similarity, tile_sets, members, sets, materialize(tiles))

    def _search(self, cells: DataFrame, kernel, schema: str) -> DataFrame:
        similarity = self.similarity
        with_shingles = cells.select(*_CELL_KEYS, "reaches_hub", "doc_id").join(
            self._sets, "doc_id"
        )
        return with_shingles.groupBy(*_CELL_KEYS).applyInArrow(
            lambda cell: kernel(similarity, cell), schema
        )

    def _roots(self, cells: DataFrame) -> DataFrame:
        schema = "home long, doc_id long, root long, reaches_hub boolean"
        return materialize(self._search(cells, _find_roots_in_cell, schema))

    def _visits(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Build cells that pair each block of probes with each tile of size-compatible targets in its neighbourhood."""
        n_splits = _tile_count(self.tile_sets)
        probe_stats = materialize_aggregate(
            probes.groupBy("home").agg(
                n_splits.alias("blocks"), F.max("reach").alias("most_reach")
            )
        )
        targets = lookup_join(targets, probe_stats, ["home"]).where(
            "size <= most_reach"
        )
        grid_sizes = materialize_aggregate(
            targets.groupBy("home", "blocks").agg(n_splits.alias("tiles"))
        )

        def assign_cells(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
            with_grid = lookup_join(
                df.select("home", "doc_id", "reaches_hub"), grid_sizes, ["home"]
            )
            salted = with_grid.withColumn(
                salt_col, assign_salt(["doc_id", "home"], F.col(f"{salt_col}s"))
            )
            return salted.withColumn(
                replicate_col, F.explode(all_salts(F.col(f"{replicate_col}s")))
            )

        return assign_cells(targets, "tile", "block").unionByName(
            assign_cells(probes, "block", "tile")
        )

    def _spanning_links(self) -> DataFrame:
        """Return enough edges between classes to preserve the connected components of the similarity graph."""
        initial_tiles = F.when(
            F.col("reaches_hub"), all_salts(F.col("tiles"))
        ).otherwise(F.array("tile"))
        edge_dfs = [
            self._roots(
                self._tiles.withColumns(
                    {"tile": F.explode(initial_tiles), "block": F.lit(0)}
                )
            )
        ]
        members, tiles_searched = self._tiles, 0
        while True:
            connected = (
                edge_dfs[-1]
                .where("reaches_hub")
                .selectExpr("home", "doc_id", "true AS has_reached")
                .distinct()
            )
            pending = members.where(F.col("tiles") > max(1, tiles_searched)).join(
                connected, ["home", "doc_id"], "left"
            )
            updated = pending.withColumn(
                "reaches_hub", F.coalesce("has_reached", "reaches_hub")
            )
            members = materialize(updated.drop("has_reached"))
            unconnected = members.where("NOT reaches_hub")
            tile_limit = _GROWTH_FACTOR * max(1, tiles_searched)
            if unconnected.isEmpty():
                return reduce(DataFrame.union, edge_dfs).select("doc_id", "root")
            edge_dfs.append(
                self._roots(
                    self._visits(
                        unconnected,
                        members.where(
                            F.col("tile").between(tiles_searched, tile_limit - 1)
                        ),
                    )
                )
            )
            tiles_searched = tile_limit

    def pairs(self) -> DataFrame:
        """Return each pair of similar classes once, as (class_id, other_id, similarity) with class_id < other_id.

        A cluster of near-duplicates yields a quadratic number of pairs; ``components`` avoids enumerating them.
        """
        schema = "class_id long, other_id long, similarity double"
        return self._search(
            self._visits(self._tiles, self._tiles), _find_similar_pairs_in_cell, schema
        ).distinct()

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id (the smallest id in the component) and class_id for each document.

        Each tile is first searched together with the hub, the most typical member of its neighbourhood. Members
        connected to the hub share a component regardless of their other edges. Only the remaining members are compared
        with other tiles, in growing batches, until they connect to the hub or all tiles have been searched.
        """
        class_components = connected_components(self._spanning_links()).toDF(
            "class_id", "component_id"
        )
        component_id = "coalesce(component_id, class_id) AS component_id"
        labelled = lookup_join(
            self.members, materialize_aggregate(class_components), ["class_id"]
        )
        return labelled.selectExpr("doc_id", "n_shingles", component_id, "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the smallest id in each component, with all columns. Repeats of those rows are all kept."""
    return exclude_ids(
        docs,
        JaccardJoin.of(docs, similarity).components().where("doc_id != component_id"),
    )
