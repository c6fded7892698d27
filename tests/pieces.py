"""Tables dealt over several files, which a stream takes one by one in their order."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq


def deal(table_file: str, folder: str, parts: int, numbers=None) -> str:
    """Write the given parts (default: all) of a table into ``folder``, older parts with an older file time."""
    table = pq.read_table(table_file)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in numbers if numbers is not None else range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (time.time() - 3600 + i,) * 2)
    return folder
