"""Writing job results: new table snapshots, quarantines and JSON lines.

Table changes never overwrite their input; a job writes a new snapshot folder
(one Parquet folder per table) that readers switch to once it is complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)


def write_snapshot(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write every table of a consistent snapshot under ``out_dir`` as ``<table>.parquet``."""
    for name, df in tables.items():
        write_table(df, os.path.join(out_dir, f"{name}.parquet"))


def write_split(checked: DataFrame, out_dir: str, failed_col: str = "failed") -> None:
    """Write rows that pass every rule and quarantined rows (with the rules they fail) apart."""
    from pyspark.sql import functions as F

    checked.filter(F.size(failed_col) == 0).drop(failed_col).write.mode("overwrite").parquet(
        os.path.join(out_dir, "valid"))
    checked.filter(F.size(failed_col) > 0).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantined"))


def write_json_lines(docs: DataFrame, path: str, column: str = "doc") -> None:
    """One JSON document per line, as text files under ``path``."""
    docs.select(column).write.mode("overwrite").text(path)
