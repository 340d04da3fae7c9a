"""Repeated multiplication of a graph's adjacency matrix by a few vectors, with one shuffle per product.

Vertices are hash-partitioned into blocks of bounded size. One endpoint of each edge is its pivot, and
a bundle is the group of edges that share a pivot and have their other endpoints in the same block. To
multiply, each of a bundle's two blocks pre-aggregates the values of its own endpoints and sends the
sum to the other. To avoid skew, a hub (high-degree vertex) is always the pivot: its edges stay
distributed across all blocks, and its own block receives only one bundle from each.

The edges are checkpointed once, partitioned by block, and cogrouped in place with the messages of each
product. After that, only vectors are shuffled or rewritten. A product sends up to one row per edge
endpoint, so messages are compressed, and long chains of products are checkpointed between segments to
release their shuffle files. A single product that exceeds the shuffle budget is computed in column
shards. When there are more blocks than cores, their retained arrays are rewritten in waves, so only
one wave is duplicated on disk at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from driftcut.operators.arrays import (
    prepare_grouping,
    sum_groups,
    sum_partials,
    to_matrix,
    to_vectors,
)
from driftcut.operators.compact import (
    QuantizedMatrix,
    get_column_shard,
    deflate,
    deflate_grouping,
    inflate,
    inflate_grouping,
    serialize,
    deserialize,
)
from driftcut.operators.graph import Graph
from driftcut.settings import BLOCK_CELLS, CHAIN_BYTES, CHAIN_CELLS
from driftcut.workspace import LoopState, materialize_keeping_partitioning

Batches = Iterator[pa.RecordBatch]

_TOPOLOGY_SCHEMA = pa.schema(
    {"block": pa.int32(), "vertices": pa.binary(), "edges": pa.binary()}
)
_STORED_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "data": pa.binary(),
        "kept": pa.binary(),
        "partial": pa.binary(),
    }
)

# Serialized floats do not benefit from Parquet's encodings.
_RAW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# A block's channel 2p carries the sums for bundles whose pivots are in block p, and channel 2p + 1
# for bundles whose other endpoints are in block p. Negative channels carry the block's own vectors.
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "channel": pa.int32(), "data": pa.binary()}
)
_STATE, _KEPT = -2, -1

# Building a block's edge index takes as much memory as a product with this many vectors.
_MIN_WIDTH = 6

# Minimum shuffle budget of a chain segment per edge endpoint, in bits per vector and in total bits.
# Shorter segments would save little relative to the stored vectors, and each checkpoint costs an edge scan.
_LEG_BITS_PER_VECTOR, _LEAST_LEG_BITS = 14, 180

_MAX_WAVES = 4


class Block(SimpleNamespace):
    """The vertices of one block, sorted by id. Vectors are stored as columns, with one row per vertex.

    ``state`` holds arrays that every step uses. ``kept`` holds large arrays that only the first and
    last steps of a chain need, and bypasses the shuffles in between. The edge fields, from
    ``ends_by_bundle`` to ``channel_starts``, are only available in steps that follow a product.
    """

    number: int
    ids: np.ndarray
    neighbours: np.ndarray
    has_loop: np.ndarray
    ends_by_bundle: tuple
    ends_by_vertex: tuple
    channels: np.ndarray
    channel_starts: np.ndarray
    state: dict
    kept: dict


@dataclass(frozen=True)
class SizedStep:
    """A step annotated with its product's number of ``columns`` and approximate ``bits`` per shuffled value.

    Unannotated steps are assumed to use the graph's full width and do not count towards the byte limit.
    """

    step: Callable
    columns: int
    bits: int

    def __call__(
        self, block: Block, product: np.ndarray
    ) -> np.ndarray | QuantizedMatrix:
        return self.step(block, product)


class BlockGraph:
    """A graph partitioned into blocks sized for ``width`` vectors at a time. Self-loops are ignored."""

    def __init__(self, graph: Graph, width: int):
        spark = graph.edges.sparkSession
        estimated_blocks = _estimate_block_count(graph, width)
        num_cores = spark.sparkContext.defaultParallelism
        # Use otherwise idle cores as long as each block stays at least a quarter full.
        parallelism = min(num_cores, math.ceil(4 * estimated_blocks))
        self.count = max(2, parallelism, math.ceil(estimated_blocks))
        self._width = width
        num_endpoints = max(1, 2 * graph.edge_count)
        self._columns_per_leg = max(2 * width, CHAIN_CELLS.get(spark) // num_endpoints)
        self._bits_per_leg = max(
            _LEG_BITS_PER_VECTOR * width,
            _LEAST_LEG_BITS,
            8 * CHAIN_BYTES.get(spark) // num_endpoints,
        )
        self._state = LoopState(spark, "blocks", _RAW_PARQUET_OPTIONS)
        self._stopover = LoopState(spark, "stopover", _RAW_PARQUET_OPTIONS)
        self._fixed = materialize_keeping_partitioning(
            self._by_block(_partition_graph(graph, self.count)).sortWithinPartitions(
                "block"
            )
        )
        wave_size = num_cores * math.ceil(self.count / (_MAX_WAVES * num_cores))
        self._waves = [
            col("block").between(start, start + wave_size - 1)
            for start in range(0, self.count, wave_size)
        ]
        self._wave_states = [
            LoopState(spark, "blocks", _RAW_PARQUET_OPTIONS) for _ in self._waves
        ]
        self._adopt(
            self._fixed.selectExpr("block", "vertices AS data", "binary(NULL) AS kept")
        )

    def _adopt(self, blocks_df: DataFrame) -> None:
        """Use ``blocks_df`` as the current state of all blocks and clear the per-wave checkpoints."""
        self._rows = blocks_df.drop("partial")
        self._wave_rows = [self._rows] * len(self._waves)
        for state in self._wave_states:
            state.clear()

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "block")

    def _at_blocks(
        self,
        messages_df: DataFrame,
        func: Callable,
        schema: pa.Schema,
        only: Column | None = None,
    ) -> DataFrame:
        topology_df = self._fixed
        if only is not None:
            messages_df = messages_df.where(only)
            topology_df = topology_df.where(only)
        grouped_messages = self._by_block(messages_df).groupBy("block")
        return grouped_messages.cogroup(topology_df.groupBy("block")).applyInArrow(
            func, from_arrow_schema(schema)
        )

    def chain(
        self, start: Callable, *steps: Callable, with_kept: bool = False
    ) -> DataFrame:
        """Return the query plan that ``advance`` runs when no intermediate checkpoint is needed."""
        return self._leg(self._started(start), *steps, with_kept=with_kept)

    def _started(self, start: Callable) -> DataFrame:
        return self._rows.mapInArrow(
            _make_first_stage(start), from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def _leg(
        self, messages_df: DataFrame, *steps: Callable, with_kept: bool = False
    ) -> DataFrame:
        messages_df = self._last_messages(messages_df, steps)
        if with_kept:
            messages_df = messages_df.union(_build_retained_messages(self._rows))
        return self._at_blocks(
            messages_df, _make_last_stage(steps[-1]), _STORED_BLOCK_SCHEMA
        )

    def _stop_after(
        self, messages_df: DataFrame, steps: Sequence[Callable]
    ) -> DataFrame:
        """Run a segment, then checkpoint each block's state and the next segment's input vectors."""
        return self._stopover.replace(
            self._at_blocks(
                self._last_messages(messages_df, steps),
                _make_pause_stage(steps[-1]),
                _MESSAGE_SCHEMA,
            )
        )

    def _last_messages(
        self, messages_df: DataFrame, steps: Sequence[Callable]
    ) -> DataFrame:
        for step in (None, *steps[:-1]):
            messages_df = self._at_blocks(
                messages_df, _make_middle_stage(step), _MESSAGE_SCHEMA
            )
        return messages_df

    def advance(
        self, start: Callable, *steps: Callable, with_kept: bool = False
    ) -> np.ndarray:
        """Run a chain of products and checkpoint the blocks as updated by the callbacks.

        ``start(block)`` returns the initial vectors to multiply, and each ``step(block, product)``
        returns the next ones. The last step returns an arbitrary array instead; these arrays are
        flattened and summed across blocks to give the result. In the last step, ``block.kept`` is
        empty unless ``with_kept`` is set. Vectors returned as a ``QuantizedMatrix`` take far fewer
        bytes, and multiplying them loses no additional precision.
        """
        start, *steps = self._in_shares(start, steps)
        messages_df, (*earlier_segments, final_segment) = self._started(
            start
        ), self._legs(steps)
        for segment in earlier_segments:
            messages_df = self._stop_after(messages_df, segment)
        if with_kept and len(self._waves) > 1:
            blocks_df = self._finish_in_waves(messages_df, final_segment)
        else:
            blocks_df = self._state.replace(
                self._leg(messages_df, *final_segment, with_kept=with_kept)
            )
            self._adopt(blocks_df)
        self._stopover.clear()
        return sum_partials(
            blocks_df.selectExpr("block AS part", "partial"), self.count
        )

    def _finish_in_waves(
        self, messages_df: DataFrame, steps: Sequence[Callable]
    ) -> DataFrame:
        """Checkpoint the last product, then run the last step one wave at a time, releasing each wave's old rows."""
        products_df = self._stop_after(
            messages_df, [*steps[:-1], lambda _, product: deflate(product)]
        )
        last_stage = _make_last_stage(steps[-1], paused=True)
        for index, (wave_filter, state) in enumerate(
            zip(self._waves, self._wave_states)
        ):
            wave_input_df = products_df.union(
                _build_retained_messages(self._wave_rows[index])
            )
            self._wave_rows[index] = state.replace(
                self._at_blocks(
                    wave_input_df, last_stage, _STORED_BLOCK_SCHEMA, only=wave_filter
                )
            )
        self._state.clear()
        blocks_df = reduce(DataFrame.union, self._wave_rows)
        self._rows = blocks_df.drop("partial")
        return blocks_df

    def _size_of(self, step: Callable) -> tuple[int, int]:
        """Return the column count of a step's product and the bits it sends per edge endpoint (0 if unknown)."""
        return (
            (step.columns, step.columns * step.bits)
            if isinstance(step, SizedStep)
            else (self._width, 0)
        )

    def _in_shares(self, start: Callable, steps: Sequence[Callable]) -> list[Callable]:
        """Return an equivalent chain in which products that exceed the segment budget are sharded by column."""
        chain = [start]
        for step in steps:
            num_columns, num_bits = self._size_of(step)
            if num_bits > self._bits_per_leg:
                chain += _split_product_steps(
                    chain.pop(),
                    step,
                    math.ceil(num_columns / (self._bits_per_leg // step.bits)),
                )
            else:
                chain.append(step)
        return chain

    def _legs(self, steps: Sequence[Callable]) -> list[list[Callable]]:
        """Split a chain into segments whose combined shuffle files fit within the disk budget."""
        segments = []
        remaining_columns = 0
        remaining_bits = 0
        for step in steps:
            num_columns, num_bits = self._size_of(step)
            if num_columns > remaining_columns or num_bits > remaining_bits:
                segments.append([])
                remaining_columns = self._columns_per_leg
                remaining_bits = self._bits_per_leg
            segments[-1].append(step)
            remaining_columns = remaining_columns - num_columns
            remaining_bits = remaining_bits - num_bits
        # The last product is on disk alongside both the old and new blocks, so it gets its own segment.
        if len(segments) > 1 and len(segments[-1]) > 1:
            segments.append([segments[-1].pop()])
        return segments

    def load(self, vectors_df: DataFrame, name: str) -> None:
        """Replace each block's state with the matrix ``name``, built from the ``vector`` of each ``vertex_id``."""

        def load_block(vectors: pa.Table, topology: pa.Table) -> pa.Table:
            state = {
                name: to_matrix(vectors.sort_by("vertex_id")["vector"].combine_chunks())
            }
            data = serialize(**deserialize(topology["vertices"][0]), state=state)
            return pa.table(
                [topology["block"], [data], [None], [None]], schema=_STORED_BLOCK_SCHEMA
            )

        keyed_df = vectors_df.selectExpr(
            f"{_block_id_sql('vertex_id', self.count)} AS block", "vertex_id", "vector"
        )
        self._adopt(
            self._state.replace(
                self._at_blocks(keyed_df, load_block, _STORED_BLOCK_SCHEMA)
            )
        )

    def reduce_to(self, name: str, selector: Callable[[Block], np.ndarray]) -> None:
        """Replace each block's ``state`` and ``kept`` arrays with ``selector(block)``, stored as the matrix ``name``."""

        def replace_state(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, data, retained in zip(
                    batch["block"], batch["data"], batch["kept"]
                ):
                    fields = deserialize(data) | {
                        "state": {name: selector(_deserialize_block(data, retained))}
                    }
                    yield pa.record_batch(
                        [[block_id], [serialize(**fields)], [None], [None]],
                        schema=_STORED_BLOCK_SCHEMA,
                    )

        self._adopt(
            self._state.replace(
                self._rows.mapInArrow(
                    replace_state, from_arrow_schema(_STORED_BLOCK_SCHEMA)
                )
            )
        )

    def total(self, func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to every block and return the element-wise sum of the flattened float arrays."""

        def compute_partials(batches: Batches) -> Batches:
            for block in _read_stored_blocks(batches):
                yield pa.record_batch(
                    {"part": [block.number], "partial": [func(block).tobytes()]}
                )

        return sum_partials(
            self._rows.mapInArrow(compute_partials, "part bigint, partial binary"),
            self.count,
        )

    def vectors(self, selector: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return each ``vertex_id`` with its ``vector``, the vertex's row of ``selector(block)``."""

        def extract_vectors(batches: Batches) -> Batches:
            for block in _read_stored_blocks(batches):
                yield pa.record_batch(
                    {"vertex_id": block.ids, "vector": to_vectors(selector(block))}
                )

        return self._rows.mapInArrow(
            extract_vectors, "vertex_id bigint, vector array<double>"
        )


def saturates_cluster(graph: Graph, width: int) -> bool:
    """Return whether a product with ``width`` vectors has at least one full block per core."""
    return (
        _estimate_block_count(graph, width)
        >= graph.edges.sparkSession.sparkContext.defaultParallelism
    )


def _estimate_block_count(graph: Graph, width: int) -> float:
    num_cells = (2 * graph.edge_count + 6 * graph.vertex_count) * (
        max(width, _MIN_WIDTH) + 2
    )
    return num_cells / BLOCK_CELLS.get(graph.edges.sparkSession)


def _block_id_sql(vertex_col: str, num_blocks: int) -> str:
    return f"int(pmod(xxhash64({vertex_col}), {num_blocks}))"


def _partition_graph(graph: Graph, num_blocks: int) -> DataFrame:
    def block_expr(vertex_col: str) -> str:
        return _block_id_sql(vertex_col, num_blocks)

    edges_df = graph.edges.where("src != dst")
    if graph.hubs is None:
        edges_df = edges_df.selectExpr("dst AS pivot", "src AS other")
    else:
        hubs_df = broadcast(graph.hubs.selectExpr("vertex_id AS src", "true AS hub"))
        edges_df = edges_df.join(hubs_df, "src", "left").selectExpr(
            "if(hub, src, dst) AS pivot", "if(hub, dst, src) AS other"
        )
    non_pivots_df = edges_df.selectExpr(
        f"{block_expr('other')} AS block",
        f"2 * {block_expr('pivot')} AS channel",
        "pivot",
        "other AS vertex",
    )
    pivots_df = non_pivots_df.selectExpr(
        block_expr("pivot"), "2 * block + 1", "pivot", "pivot AS vertex"
    ).distinct()
    vertices_df = graph.vertices.selectExpr(
        f"{block_expr('vertex_id')} AS number", "vertex_id", "neighbours", "has_loop"
    )
    return (
        vertices_df.repartitionById(num_blocks, "number")
        .groupBy("number")
        .cogroup(
            non_pivots_df.union(pivots_df)
            .repartitionById(num_blocks, "block")
            .groupBy("block")
        )
        .applyInArrow(_assemble_block, from_arrow_schema(_TOPOLOGY_SCHEMA))
    )


def _bundle_endpoints(
    ids: np.ndarray, ends: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each endpoint's index in ``ids`` and its bundle id, sorted by bundle, and each bundle's channel."""
    sort_order = pc.sort_indices(
        ends, [(name, "ascending") for name in ("channel", "pivot", "vertex")]
    ).to_numpy()

    def get_sorted_column(name: str, convert: Callable = np.asarray) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(0, np.int32),
                *(convert(chunk.to_numpy()) for chunk in ends[name].chunks),
            ]
        )[sort_order]

    channels = get_sorted_column("channel")
    pivots = get_sorted_column("pivot")
    is_bundle_start = np.ones(len(ends), dtype=bool)
    is_bundle_start[1:] = (channels[1:] != channels[:-1]) | (pivots[1:] != pivots[:-1])
    row_indices = get_sorted_column(
        "vertex", lambda vertices: ids.searchsorted(vertices).astype(np.int32)
    )
    return (
        row_indices,
        is_bundle_start.cumsum(dtype=np.int32) - 1,
        channels[is_bundle_start],
    )


def _assemble_block(vertices: pa.Table, ends: pa.Table) -> pa.Table:
    block_ids, ids, neighbours, has_loop = (
        c.to_numpy() for c in vertices.sort_by("vertex_id").columns
    )
    row_indices, bundle_ids, bundle_channels = _bundle_endpoints(ids, ends)
    num_bundles, (channels, channel_starts) = len(bundle_channels), np.unique(
        bundle_channels, return_index=True
    )
    serialized_vertices = serialize(
        number=int(block_ids[0]),
        ids=ids,
        neighbours=neighbours[:, None].astype(float),
        has_loop=has_loop[:, None],
    )
    serialized_edges = serialize(
        ends_by_bundle=deflate_grouping(
            prepare_grouping(row_indices, bundle_ids, num_bundles)
        ),
        ends_by_vertex=deflate_grouping(
            prepare_grouping(bundle_ids, row_indices, len(ids))
        ),
        channels=channels,
        channel_starts=np.append(channel_starts, num_bundles),
    )
    return pa.table(
        [block_ids[:1], [serialized_vertices], [serialized_edges]],
        schema=_TOPOLOGY_SCHEMA,
    )


def _deserialize_block(*parts: pa.BinaryScalar) -> Block:
    block = Block(state={}, kept={})
    for part in parts:
        if part.is_valid:
            vars(block).update(deserialize(part))
    return block


def _read_stored_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        yield from map(_deserialize_block, batch["data"], batch["kept"])


def _build_retained_messages(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.selectExpr("block", str(_KEPT), "kept")


def _encode_messages(block: Block, vectors: np.ndarray | QuantizedMatrix) -> pa.Table:
    """Encode one message per channel: each column's quantization unit, then the bundle sums in those units.

    Sender and receiver store their bundles in the same order, so no ids need to be sent.
    """
    if isinstance(vectors, QuantizedMatrix):
        vectors, unit = vectors.counts, vectors.unit
    else:
        unit = np.ones(vectors.shape[1], vectors.dtype)
    row_type = np.dtype((unit.dtype, unit.shape))
    state_message = pa.table(
        [[block.number], [_STATE], [serialize(state=block.state, row_type=row_type)]],
        schema=_MESSAGE_SCHEMA,
    )
    sums = sum_groups(vectors, block.ends_by_bundle)
    payloads = [
        unit.tobytes() + deflate(sums[begin:end])
        for begin, end in pairwise(block.channel_starts)
    ]
    peer_blocks, sides = np.divmod(block.channels, 2)
    return pa.concat_tables(
        [
            state_message,
            pa.table(
                [peer_blocks, 2 * block.number + 1 - sides, payloads],
                schema=_MESSAGE_SCHEMA,
            ),
        ]
    )


def _decode_messages(
    messages: pa.Table, topology: pa.Table
) -> tuple[Block, pa.ChunkedArray]:
    """Return the block with its own vectors restored, and the payload received on each of its channels."""
    sorted_messages = messages.cast(_MESSAGE_SCHEMA).sort_by("channel")
    payloads = sorted_messages["data"]
    num_self_messages = np.count_nonzero(sorted_messages["channel"].to_numpy() < 0)
    block = _deserialize_block(
        topology["vertices"][0], topology["edges"][0], *payloads[:num_self_messages]
    )
    block.ends_by_bundle, block.ends_by_vertex = map(
        inflate_grouping, (block.ends_by_bundle, block.ends_by_vertex)
    )
    return block, payloads[num_self_messages:]


def _compute_product(block: Block, payloads: pa.ChunkedArray) -> np.ndarray:
    sums = np.empty(block.channel_starts[-1], block.row_type)
    for payload, (begin, end) in zip(
        payloads, pairwise(block.channel_starts), strict=True
    ):
        data = payload.as_buffer()
        sums[begin:end] = inflate(data[block.row_type.itemsize :])
        sums[begin:end] *= np.frombuffer(data, block.row_type, 1)
    return sum_groups(sums, block.ends_by_vertex)


def _split_product_steps(
    previous_step: Callable, step: SizedStep, num_shards: int
) -> list[Callable]:
    """Wrap two consecutive steps so that the product between them is computed in ``num_shards`` column shards."""

    def emit_first_shard(
        block: Block, *product: np.ndarray
    ) -> np.ndarray | QuantizedMatrix:
        vectors = previous_step(block, *product)
        block.state = {"state": block.state, "vectors": vectors, "done": []}
        return get_column_shard(vectors, 0, num_shards)

    def collect_shard(
        block: Block, product: np.ndarray
    ) -> np.ndarray | QuantizedMatrix:
        completed_shards = block.state["done"]
        if len(completed_shards) + 1 < num_shards:
            completed_shards.append(deflate(product))
            return get_column_shard(
                block.state["vectors"], len(completed_shards), num_shards
            )
        block.state = block.state["state"]
        return step(block, np.hstack([*map(inflate, completed_shards), product]))

    first_step = (
        SizedStep(emit_first_shard, previous_step.columns, previous_step.bits)
        if isinstance(previous_step, SizedStep)
        else emit_first_shard
    )
    return [
        first_step,
        *[SizedStep(collect_shard, math.ceil(step.columns / num_shards), step.bits)]
        * num_shards,
    ]


def _make_first_stage(start: Callable) -> Callable[[Batches], Batches]:
    def run_stage(batches: Batches) -> Batches:
        for block in _read_stored_blocks(batches):
            initial_vectors = start(block)
            yield pa.record_batch(
                [
                    [block.number],
                    [_STATE],
                    [serialize(state=block.state, first=initial_vectors)],
                ],
                schema=_MESSAGE_SCHEMA,
            )

    return run_stage


def _make_middle_stage(
    step: Callable | None,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a stage that sends the output of ``step``, or the initial vectors if ``step`` is None."""

    def run_stage(messages: pa.Table, topology: pa.Table) -> pa.Table:
        block, payloads = _decode_messages(messages, topology)
        return _encode_messages(
            block,
            step(block, _compute_product(block, payloads)) if step else block.first,
        )

    return run_stage


def _make_pause_stage(step: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run_stage(messages: pa.Table, topology: pa.Table) -> pa.Table:
        block, payloads = _decode_messages(messages, topology)
        next_vectors = step(block, _compute_product(block, payloads))
        return pa.table(
            [
                [block.number],
                [_STATE],
                [serialize(state=block.state, first=next_vectors)],
            ],
            schema=_MESSAGE_SCHEMA,
        )

    return run_stage


def _make_last_stage(
    step: Callable, paused: bool = False
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the last stage of a chain. If ``paused`` is set, it reads each block's product from the checkpoint."""

    def run_stage(messages: pa.Table, topology: pa.Table) -> pa.Table:
        block, payloads = _decode_messages(messages, topology)
        product = inflate(block.first) if paused else _compute_product(block, payloads)
        partial = np.asarray(step(block, product), dtype=float).tobytes()
        data = serialize(**deserialize(topology["vertices"][0]), state=block.state)
        return pa.table(
            [[block.number], [data], [serialize(kept=block.kept)], [partial]],
            schema=_STORED_BLOCK_SCHEMA,
        )

    return run_stage
