"""Tests for executor and Python worker memory usage when fitting models for a stream."""

import tracemalloc

import numpy as np
from shelfcast.models.blocks import Block

N_ROWS = 120_000


def test_moments_peak_memory_is_below_block_size():
    rng, n_rows = np.random.default_rng(0), 100_000
    values = rng.random((29, n_rows), np.float32)
    targets = rng.random((3, n_rows))
    block = Block(
        np.arange(29), np.zeros((0, n_rows), np.int32), np.arange(29), values, *targets
    )
    tracemalloc.start()
    moments = block.moments()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(moments, np.vstack([values, block.log_units]) @ values.T)
    assert peak_bytes < values.nbytes / 2
