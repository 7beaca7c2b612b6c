"""Approximate nearest neighbour search by cosine similarity, for any number of queries against a `VectorIndex`.

The inverted lists are concatenated and split into cells of bounded size, so a large list spans several cells
and small lists share one. Each query is routed once to every cell that holds a list it probes, in groups of
bounded size. The cell of its nearest list is scanned first; the k-th score found there is a lower bound that
lets the scans of all other cells prune most candidates early.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskvane.llm.batches import expand_ranges
from riskvane.llm.dimension_scan import TopKNeighbours, prune_candidate_pairs
from riskvane.llm.groups import join_group_aggregate
from riskvane.llm.vector_index import (
    ROWS_PER_BATCH,
    Quantizer,
    VectorIndex,
    select_valid_vectors,
)
from riskvane.llm.vectors import normalize_rows
from riskvane.models.arrays import iter_equal_runs
from riskvane.storage.scratch import materialize

_TILE_ROWS = 256
_MIN_CELLS = 32
_NO_LOWER_BOUND = float("-inf")


@dataclass(frozen=True)
class _NeighbourSearch:
    """The executor-side steps of a nearest neighbour search."""

    quantizer: Quantizer
    list_sizes: np.ndarray
    k: int
    probes: int
    significance: float
    cell_rows: int

    def list_starts(self) -> np.ndarray:
        """Return the offset of each list's first row in the concatenated lists."""
        return np.cumsum(self.list_sizes) - self.list_sizes

    def cell_of_row(self) -> Column:
        """Return the cell of an indexed row, using a hash to assign its position within its list."""
        start, size = (
            F.get(F.lit(values), F.col("list").cast("int"))
            for values in (self.list_starts(), self.list_sizes)
        )
        return F.floor(
            (start + F.pmod(F.xxhash64("id", "vector"), size)) / self.cell_rows
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and `cell`, with the `lists` to probe and whether the cell is scanned `first`."""
        first_cells = self.list_starts() // self.cell_rows
        cell_counts = (
            (self.list_starts() + self.list_sizes - 1) // self.cell_rows
            - first_cells
            + 1
        )
        for queries in (
            b.slice(offset, _TILE_ROWS)
            for b in batches
            for offset in range(0, len(b), _TILE_ROWS)
        ):
            order = self.quantizer.list_order(self.quantizer.matrix(queries["vector"]))
            sizes = self.list_sizes[order]
            needs_more_candidates = (
                np.cumsum(sizes, axis=1) - sizes
                < self.k + queries["own_rows"].to_numpy()[:, None]
            )
            rows, ranks = np.nonzero(
                ((np.arange(order.shape[1]) < self.probes) | needs_more_candidates)
                & (sizes > 0)
            )
            lists = order[rows, ranks]
            cells = expand_ranges(first_cells[lists], cell_counts[lists])
            rows = np.repeat(rows, cell_counts[lists])
            lists = np.repeat(lists, cell_counts[lists])
            routes = pa.table(
                {
                    "row": rows,
                    "cell": cells,
                    "list": lists,
                    "first": np.diff(rows, prepend=-1) > 0,
                }
            )
            routes = routes.group_by(["row", "cell"], use_threads=False).aggregate(
                [("list", "list"), ("first", "any")]
            )
            for batch in routes.to_batches():
                columns = [
                    *queries.take(batch["row"]).columns,
                    batch["cell"],
                    batch["list_list"],
                    batch["first_any"],
                ]
                yield pa.record_batch(
                    columns, [*queries.schema.names, "cell", "lists", "first"]
                )

    def scan(self, queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Return each query's top `k` neighbours among its probed lists in one cell."""
        cell = cell.sort_by("id")
        query_vectors = self.quantizer.matrix(queries["vector"])
        query_blocks = self.quantizer.column_blocks(
            self.quantizer.rotate(query_vectors)
        )
        cell_blocks = [
            pc.list_flatten(cell[name]).to_numpy().reshape(-1, block.shape[1])
            for name, block in query_blocks.items()
        ]
        query_id_codes = (
            pc.index_in(queries["query_id"], cell["id"]).fill_null(-1).to_numpy()
        )
        cell_id_codes = pc.index_in(cell["id"], cell["id"]).to_numpy()
        cell_lists = cell["list"].to_numpy()
        top_k = TopKNeighbours(
            query_vectors,
            self.quantizer.matrix(cell["vector"]),
            queries["floor"].to_numpy(),
            self.k,
        )

        probed_lists = pc.list_flatten(queries["lists"]).to_numpy()
        sort_order = np.argsort(probed_lists)
        probed_lists = probed_lists[sort_order]
        probe_queries = pc.list_parent_indices(queries["lists"]).to_numpy()[sort_order]
        for start, end in iter_equal_runs(probed_lists):
            query_rows, list_rows = probe_queries[start:end], np.flatnonzero(
                cell_lists == probed_lists[start]
            )
            probe_blocks = [block[query_rows] for block in query_blocks.values()]
            for tile in (
                list_rows[offset : offset + _TILE_ROWS]
                for offset in range(0, len(list_rows), _TILE_ROWS)
            ):
                tile_blocks = [block[tile] for block in cell_blocks]
                rows, columns = prune_candidate_pairs(
                    probe_blocks,
                    tile_blocks,
                    top_k.radii(query_rows),
                    self.significance,
                )
                ids_differ = (
                    query_id_codes[query_rows[rows]] != cell_id_codes[tile[columns]]
                )
                top_k.offer(query_rows[rows[ids_differ]], tile[columns[ids_differ]])

        rows, ranks = np.nonzero(top_k.found >= 0)
        neighbours = queries.select(["query_id", "query"]).take(rows)
        neighbours = neighbours.append_column(
            "id", cell["id"].take(top_k.found[rows, ranks])
        )
        return neighbours.append_column("score", pa.array(top_k.scores[rows, ranks]))


def _select_top_k(
    candidates: DataFrame, k: int, query_cols: list[str], ties: str
) -> DataFrame:
    rank_window = Window.partitionBy(query_cols).orderBy(F.desc("score"), ties)
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_rows: int = 256,
) -> int:
    """Estimate the minimum number of probes needed to reach `recall`, using exact search on a query sample."""
    quantizer = index.quantizer
    sample = queries.orderBy(F.xxhash64("id", "vector")).limit(sample_rows).toArrow()
    query_vectors = quantizer.matrix(sample["vector"])
    query_ids = sample["id"].to_numpy()

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(query_vectors), k), -np.inf)
        lists = np.zeros((len(query_vectors), k), np.int64)
        for chunk in (
            b.slice(offset, ROWS_PER_BATCH)
            for b in batches
            for offset in range(0, len(b), ROWS_PER_BATCH)
        ):
            cosines = (
                normalize_rows(query_vectors)
                @ normalize_rows(quantizer.matrix(chunk["vector"])).T
            )
            cosines[
                query_ids[:, None] == chunk["id"].to_numpy(zero_copy_only=False)
            ] = -np.inf
            scores = np.hstack([scores, cosines])
            lists = np.hstack(
                [lists, np.broadcast_to(chunk["list"].to_numpy(), cosines.shape)]
            )
            top_indices = np.argpartition(-scores, k - 1)[:, :k]
            scores = np.take_along_axis(scores, top_indices, 1)
            lists = np.take_along_axis(lists, top_indices, 1)
        hits = np.nonzero(scores > -np.inf)
        yield pa.record_batch(
            [hits[0].copy(), lists[hits], scores[hits]], ["query", "list", "score"]
        )

    indexed_rows = index.rows.select("id", "vector", "list")
    candidates = indexed_rows.mapInArrow(
        find_partition_top_k, "query bigint, list bigint, score double"
    )
    ground_truth = _select_top_k(candidates, k, ["query"], ties="list").toArrow()
    if not len(ground_truth):
        return 1
    list_ranks = np.argsort(quantizer.list_order(query_vectors))[
        ground_truth["query"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return int(np.quantile(list_ranks, recall, method="higher")) + 1


def _scan_cells(
    routes: DataFrame, cells: DataFrame, search: _NeighbourSearch, group_rows: int
) -> DataFrame:
    """Scan each cell for the queries routed to it, salting them into groups of about `group_rows`."""
    groups = routes.groupBy("cell").agg(
        F.ceil(F.count("*") / group_rows).alias("groups")
    )
    salted_queries = (
        join_group_aggregate(routes, groups, "cell")
        .withColumn("group", F.pmod("query", "groups"))
        .drop("groups")
    )
    replicated_cells = cells.join(
        groups.selectExpr("cell", "explode(sequence(0, groups - 1)) AS group"), "cell"
    )
    id_type = cells.schema["id"].dataType.simpleString()
    cogrouped = salted_queries.groupBy("cell", "group").cogroup(
        replicated_cells.groupBy("cell", "group")
    )
    schema = f"query_id {id_type}, query bigint, id {id_type}, score double"
    return cogrouped.applyInArrow(
        lambda queries, cell: search.scan(queries, cell), schema
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    probes: int | None = None,
    significance: float = 2.1,
    cell_rows: int = 8192,
    group_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query, excluding indexed rows with the query's id.

    `probes` is the number of lists each query scans; if omitted, `estimate_probes_for_recall` determines it.
    The output columns are `query_id`, a one-based `rank`, the neighbour's id and `score`, the exact cosine
    similarity of the original vectors. Ties go to the smaller id. Queries that `build_index` would drop
    produce no rows. Queries are deduplicated, while duplicate indexed rows are counted separately. A query
    must not have more dimensions than the index.
    """
    valid_queries = select_valid_vectors(queries, id_col, vector_col)
    valid_queries = valid_queries.withColumn(
        "id", F.col("id").cast(index.rows.schema["id"].dataType)
    )
    probes = probes or estimate_probes_for_recall(index, valid_queries, k, recall)
    cell_rows = min(
        cell_rows, max(_TILE_ROWS, int(index.list_sizes.sum()) // _MIN_CELLS)
    )
    search = _NeighbourSearch(
        index.quantizer, index.list_sizes, k, probes, significance, cell_rows
    )

    unique_queries = valid_queries.groupBy(F.col("id").alias("query_id"), "vector").agg(
        F.count("*").alias("own_rows")
    )
    unique_queries = unique_queries.withColumn(
        "query", F.xxhash64("query_id", "vector")
    )
    route_schema = f"{unique_queries.schema.toNullable().toDDL()}, cell bigint, lists array<bigint>, first boolean"
    routes = materialize(unique_queries.mapInArrow(search.route, route_schema))

    cells = index.rows.withColumn("cell", search.cell_of_row())
    first_routes = routes.filter("first").withColumn("floor", F.lit(_NO_LOWER_BOUND))
    first_hits = materialize(_scan_cells(first_routes, cells, search, group_rows))

    lower_bounds = first_hits.groupBy("query_id", "query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    remaining_routes = (
        routes.filter("NOT first")
        .join(lower_bounds, ["query_id", "query"], "left")
        .fillna(_NO_LOWER_BOUND, "floor")
    )
    candidates = first_hits.unionByName(
        _scan_cells(remaining_routes, cells, search, group_rows)
    )
    ranked = _select_top_k(candidates, k, ["query_id", "query"], ties="id")
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
