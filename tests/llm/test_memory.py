"""What Python processes keep between tasks."""

from __future__ import annotations

import pyarrow as pa

from ledgerline.llm.rows import lean


def resident_mb() -> int:
    with open("/proc/self/status") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("VmRSS")) // 1024


def test_memory_of_finished_work_goes_back_to_the_system():
    kept, most = [], []

    def work(table: pa.Table) -> pa.Table:
        pieces = [b"x" * size for size in [2000] * 100_000]
        kept.append(pieces[-1])  # stands behind the others, which alone would not leave the heap
        most.append(resident_mb())
        return table

    assert lean(work, pa.table({"n": [1]})).num_rows == 1
    assert resident_mb() < most[0] - 150
