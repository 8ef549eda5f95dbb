"""Brute-force reference implementations in pure Python. They share no code with the library under test."""

import pyarrow.parquet as pq


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def grouped(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups
