"""Read and write text files as tables of ``file_name``, 1-based ``line_no`` and ``raw_line``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, regexp_replace, struct

from rinkcast.functions.paths import safe_folder_name
from rinkcast.operators.ranking import number_presorted_rows


def logical_file(path: Column) -> Column:
    """Return the parent directory for a Spark part file, or the path itself for any other file."""
    return regexp_replace(path, r"/part-[0-9]{5,}-[^/]*\z", "")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the files under ``input_dir`` as numbered lines.

    A directory of Spark part files is treated as one file. Large files are still read in splits:
    lines are numbered within each split, then offset by the line counts of the preceding splits.
    """
    path = col("_metadata.file_path")
    # Part numbers can exceed their zero padding, so sort by path length first.
    split_key = struct(length(path), path, "_metadata.file_block_start")
    lines = spark.read.text(input_dir, recursiveFileLookup=True).select(
        logical_file(path).alias("file_name"),
        split_key.alias("split"),
        col("value").alias("raw_line"),
    )
    numbered = number_presorted_rows(
        lines, col("file_name"), col("split"), "line_no", start=1
    )
    return numbered.select("file_name", "line_no", "raw_line")


def write_lines(lines: DataFrame, output_dir: str, header_lines: int = 0) -> None:
    """Write lines as text to a new ``output_dir``, with one directory of part files per file.

    Large files are range-partitioned by line number. If any of a file's first ``header_lines``
    lines are missing, they are written as empty lines so that data never shifts into the header.
    """
    header_line_numbers = lit(list(range(1, header_lines + 1))).cast("array<bigint>")
    missing_headers = (
        lines.select("file_name")
        .distinct()
        .withColumn("line_no", explode(header_line_numbers))
        .join(
            lines.filter(col("line_no") <= header_lines),
            ["file_name", "line_no"],
            "left_anti",
        )
    )
    (
        lines.unionByName(missing_headers, allowMissingColumns=True)
        .select(safe_folder_name(col("file_name")).alias("file"), "line_no", "raw_line")
        .repartitionByRange("file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
        .write.partitionBy("file")
        .text(output_dir)
    )
