import numpy as np
import pyarrow as pa
import pytest

from driftcut.operators.compact import (
    deflate,
    inflate,
    serialize,
    quantize,
    deserialize,
)


@pytest.mark.parametrize("dtype", [np.int32, np.int64, np.float32, np.float64])
def test_compression_is_lossless(dtype):
    limits = np.iinfo(dtype) if np.issubdtype(dtype, np.integer) else np.finfo(dtype)
    extremes = np.array([[limits.min, limits.max], [0, -1], [128, -129]], dtype)
    for matrix in (
        extremes,
        extremes.T,
        extremes[1:],
        extremes[:0],
        np.zeros((3, 2), dtype),
    ):
        np.testing.assert_array_equal(inflate(deflate(matrix)), matrix, strict=True)


def test_quantization_scales_per_column_without_clipping():
    matrix = np.random.default_rng(0).normal(size=(10_000, 3)) * [1e-12, 1, 0]
    matrix[0, 1] = 300
    quantized = quantize(matrix, 4)
    assert (
        abs(np.asarray(quantized) - matrix) <= np.sqrt((matrix**2).mean(axis=0)) / 2**4
    ).all()
    serialized = serialize(state={"search": quantized}, vectors=quantized)
    assert len(serialized) < matrix.size
    np.testing.assert_array_equal(
        deserialize(pa.scalar(serialized))["state"]["search"], np.asarray(quantized)
    )


@pytest.mark.parametrize("bits, scale", [(15, None), (25, None), (16, np.zeros(1))])
def test_sums_of_quantized_rows_do_not_overflow(bits, scale):
    quantized = quantize(np.ones((100_000, 1)), bits, scale)
    assert (
        quantized.counts.sum(dtype=quantized.counts.dtype) * quantized.unit == 100_000
    )


def test_dithering_preserves_mean_of_small_values():
    matrix = np.full((100_000, 1), 0.1)
    assert not quantize(matrix, 0, np.ones(1)).counts.any()
    assert quantize(
        matrix, 0, np.ones(1), np.random.default_rng(0)
    ).counts.mean() == pytest.approx(0.1, abs=0.01)
