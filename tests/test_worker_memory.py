"""Tests that Python worker memory stays bounded regardless of task input size."""

import numpy as np
import pyarrow as pa

from tests import made_up
from wardlens.sources.files import read_folder


def test_read_folder_yields_whole_files_in_bounded_batches(spark, tmp_path):
    folder = made_up.folder(
        tmp_path / "in", {f"{i}.csv": bytes(500_000) for i in range(24)}
    )

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [sum(map(len, batch["file_bytes"].to_pylist()))]}
            )

    sizes = (
        read_folder(spark, str(folder))
        .coalesce(1)
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    )
    assert sum(size for (size,) in sizes) == 12_000_000 and max(sizes).size <= 3_000_000
