import tracemalloc

import pyarrow as pa

from tripledger.llm.packing import Piece, iter_placement_tables


def test_buffering_pieces_has_low_peak_memory():
    doc_keys = pa.table({"doc_id": [5, 9], "variant": [0, 0]})
    n_pieces = 50_000
    pieces = (
        Piece(n % 2, n, 1000 + n, n << 32, 2000 + n, n / 2 if n % 2 else None)
        for n in range(n_pieces)
    )
    tracemalloc.start()
    try:
        (placements,) = iter_placement_tables(doc_keys, pieces)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * n_pieces and len(placements) == n_pieces
    first_rows = [tuple(row.values()) for row in placements[:2].to_pylist()]
    assert first_rows == [
        (5, 0, 0, 1000, 0, 2000, None),
        (9, 0, 1, 1001, 1 << 32, 2001, 0.5),
    ]
