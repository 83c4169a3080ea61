"""Small builders for test inputs."""

from __future__ import annotations


def vcf_lines(spark, files: dict[str, list[str]]):
    """A vcf_lines table from {source: [line, ...]} with 1-based line numbers."""
    rows = [(src, i + 1, line) for src, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source string, line_no bigint, line string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
