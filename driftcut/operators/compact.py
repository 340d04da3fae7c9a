"""Matrix compression and quantization, for the vectors that iterative jobs shuffle repeatedly."""

import io
import pickle
import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

# Row count, column count, bytes stored per value, and dtype code.
_HEADER_FORMAT = "<IIBc"


def deflate(matrix: np.ndarray) -> bytes:
    """Losslessly compress a matrix of floats or signed integers.

    Each byte plane is compressed separately, so small integers take only the bits they need.
    """
    itemsize = matrix.itemsize
    words = np.ascontiguousarray(matrix).ravel()
    if matrix.dtype.kind == "i":
        words = (words << 1) ^ (words >> 8 * itemsize - 1)
    num_planes = max(
        1, (int(words.view(f"u{itemsize}").max(initial=0)).bit_length() + 7) // 8
    )
    codec = pa.Codec("zstd", 1)
    planes = (
        codec.compress(words.view(np.uint8)[byte_index::itemsize].copy())
        for byte_index in range(num_planes)
    )
    return b"".join(
        [
            struct.pack(
                _HEADER_FORMAT, *matrix.shape, num_planes, matrix.dtype.char.encode()
            ),
            *planes,
        ]
    )


def inflate(data: bytes | pa.Buffer) -> np.ndarray:
    num_rows, num_columns, num_planes, type_code = struct.unpack_from(
        _HEADER_FORMAT, data
    )
    dtype = np.dtype(type_code.decode())
    planes = pa.Codec("zstd").decompress(
        data[struct.calcsize(_HEADER_FORMAT) :], num_planes * num_rows * num_columns
    )
    *lower_planes, highest_plane = np.frombuffer(planes, np.uint8).reshape(
        num_planes, num_rows, num_columns
    )
    words = highest_plane.astype(f"u{dtype.itemsize}")
    for plane in reversed(lower_planes):
        words <<= 8
        words |= plane
    if dtype.kind == "i":
        words = (words >> 1) ^ -(words & 1)
    return words.view(dtype)


def deflate_grouping(grouping: tuple) -> tuple:
    """Losslessly compress the result of ``prepare_grouping``, delta-encoding its mostly consecutive positions."""
    index_tables, group_positions = grouping
    members = np.concatenate(
        [group_positions[:0], *(table.ravel() for table in index_tables)]
    )
    deltas = np.diff(group_positions, prepend=np.int32(0))
    return (
        [table.shape for table in index_tables],
        deflate(members[:, None]),
        deflate(deltas[:, None]),
    )


def inflate_grouping(deflated: tuple) -> tuple:
    shapes, members, deltas = deflated
    flat_tables = np.split(
        inflate(members),
        list(accumulate(size * num_groups for size, num_groups in shapes)),
    )
    return [table.reshape(shape) for table, shape in zip(flat_tables, shapes)], inflate(
        deltas
    ).cumsum(dtype=np.int32)


@dataclass(frozen=True)
class QuantizedMatrix:
    """A matrix stored as integer ``counts`` of a per-column ``unit``, so sums of its rows are compact and exact.

    Converting it to a NumPy array dequantizes it to floats of the unit's dtype.
    """

    counts: np.ndarray
    unit: np.ndarray

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        return np.multiply(self.counts, self.unit, dtype=dtype or self.unit.dtype)

    @cached_property
    def deflated(self) -> bytes:
        return deflate(self.counts)


def quantize(
    matrix: np.ndarray,
    bits: int,
    scale: np.ndarray | None = None,
    dither: np.random.Generator | None = None,
) -> QuantizedMatrix:
    """Quantize each column to ``bits`` bits of precision below its ``scale``, by default its root mean square.

    Values are never clipped; large ones just use more bits. With ``dither``, rounding errors are random
    with zero mean, so values far below the unit are preserved in expectation instead of all rounding to zero.
    """
    if scale is None:
        scale = np.sqrt(np.square(matrix, dtype=float).mean(axis=0))
    # Bound the unit from below so that no sum of rows can overflow.
    max_sums = abs(matrix).sum(axis=0, dtype=float)
    min_unit = np.maximum(max_sums / 2**60, np.finfo(matrix.dtype).tiny)
    unit = np.exp2(np.rint(np.log2(np.maximum(scale / 2**bits, min_unit)))).astype(
        matrix.dtype
    )
    count_dtype = np.int32 if (max_sums / unit < 2**29).all() else np.int64
    noise = dither.triangular(-1, 0, 1, matrix.shape) if dither else 0
    return QuantizedMatrix(np.rint(matrix / unit + noise).astype(count_dtype), unit)


def estimate_compressed_bits(bits: int) -> int:
    """Estimate the compressed size of a value quantized to ``bits``, including its sign and leading bits."""
    return bits + 3


def get_column_shard(
    matrix: np.ndarray | QuantizedMatrix, index: int, num_shards: int
) -> np.ndarray | QuantizedMatrix:
    if isinstance(matrix, QuantizedMatrix):
        return QuantizedMatrix(
            get_column_shard(matrix.counts, index, num_shards),
            get_column_shard(matrix.unit, index, num_shards),
        )
    return np.array_split(matrix, num_shards, axis=-1)[index]


class _CompressingPickler(pickle.Pickler):
    def persistent_id(self, value: object) -> tuple | None:
        return (
            (value.deflated, value.unit) if isinstance(value, QuantizedMatrix) else None
        )


class _DecompressingUnpickler(pickle.Unpickler):
    def persistent_load(self, pid: tuple) -> QuantizedMatrix:
        matrix = QuantizedMatrix(inflate(pid[0]), pid[1])
        # Cache the bytes so a forwarded matrix is not recompressed, and is serialized once however often it occurs.
        vars(matrix)["deflated"] = pid[0]
        return matrix


def serialize(**fields) -> bytes:
    """Serialize ``fields``, compressing every ``QuantizedMatrix`` they contain."""
    buffer = io.BytesIO()
    _CompressingPickler(buffer, pickle.HIGHEST_PROTOCOL).dump(fields)
    return buffer.getvalue()


def deserialize(data: pa.BinaryScalar) -> dict:
    return _DecompressingUnpickler(pa.BufferReader(data.as_buffer())).load()
