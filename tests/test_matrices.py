import time

import pytest

from factorloom.operators import matrices


def consume_slowly(outputs) -> list:
    """Collect the outputs with a delay after each read to simulate backpressure from a blocked socket."""
    consumed = []
    for output in outputs:
        time.sleep(0.1)
        consumed.append(output)
    return consumed


def test_prefetch_yields_all_batches_in_order(monkeypatch):
    monkeypatch.setattr(matrices, "STALL_SECONDS", 0.01)
    assert consume_slowly(matrices.with_prefetch(iter)(range(5))) == [0, 1, 2, 3, 4]


def test_prefetch_propagates_read_error_during_stalled_write(monkeypatch):
    def failing_source():
        yield 1
        raise MemoryError("no room for the next batch")

    monkeypatch.setattr(matrices, "STALL_SECONDS", 0.01)
    with pytest.raises(MemoryError, match="no room"):
        consume_slowly(matrices.with_prefetch(iter)(failing_source()))
