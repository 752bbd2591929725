"""Stream buckets of text lines through an external command.

Rows are hash-partitioned by bucket and sorted by (bucket, order) within each
partition; each task then starts one process per bucket and feeds it the
bucket's lines as they stream past, so no bucket is held in memory whole.
"""

from __future__ import annotations

import subprocess
import threading
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Process:
    def __init__(self, command: Sequence[str]):
        self.proc = subprocess.Popen(
            list(command), stdin=subprocess.PIPE, stdout=subprocess.PIPE,
            stderr=subprocess.DEVNULL,
        )
        self.out: list[bytes] = []
        self.reader = threading.Thread(target=self._read, daemon=True)
        self.reader.start()
        self.open = True

    def _read(self):
        for chunk in iter(lambda: self.proc.stdout.readline(), b""):
            self.out.append(chunk)

    def write(self, text: str):
        if not self.open:
            return
        try:
            self.proc.stdin.write(text.encode("utf-8") + b"\n")
        except BrokenPipeError:
            self.open = False

    def finish(self) -> list[str]:
        try:
            self.proc.stdin.close()
        except BrokenPipeError:
            pass
        self.proc.wait()
        self.reader.join()
        lines = b"".join(self.out).decode("utf-8", errors="replace").split("\n")
        if lines and lines[-1] == "":
            lines.pop()
        return lines


def pipe_buckets(df: DataFrame, bucket: str, order: str, text: str, command: Sequence[str]) -> DataFrame:
    """One external process per bucket; one output row per printed line.

    Returns ``bucket``, ``out_no`` (0-based output line number) and ``output``.
    """
    bucket_type = df.schema[bucket].dataType.simpleString()
    ordered = (
        df.select(bucket, order, text)
        .repartition(bucket)
        .sortWithinPartitions(bucket, order)
    )

    def run(batches):
        current, proc = None, None
        rows: list = []

        def flush():
            for k, line in enumerate(proc.finish()):
                rows.append((current, k, line))

        for pdf in batches:
            for b, t in zip(pdf[bucket].tolist(), pdf[text].tolist()):
                if proc is None or b != current:
                    if proc is not None:
                        flush()
                    current, proc = b, _Process(command)
                proc.write("" if t is None else t)
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=[bucket, "out_no", "output"])
                rows = []
        if proc is not None:
            flush()
        if rows:
            yield pd.DataFrame(rows, columns=[bucket, "out_no", "output"])

    return ordered.mapInPandas(run, f"{bucket} {bucket_type}, out_no int, output string")


def first_lines(df: DataFrame, bucket: str, order: str, text: str) -> DataFrame:
    """Per bucket, the first line as printed by ``head -n 1``, trailing CR removed."""
    piped = pipe_buckets(df, bucket, order, text, ["head", "-n", "1"])
    return piped.where(F.col("out_no") == 0).select(
        bucket, F.regexp_replace("output", r"\r\z", "").alias("first_line")
    )
