"""Read and write the daily archive as CSV."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year
from pyspark.sql.types import IntegerType, StructField, StructType

from sunledger.functions.timestamps import utc_date
from sunledger.operators.joins import join_summary
from sunledger.schemas import DAY_COLUMNS, INPUT_SCHEMAS
from sunledger.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as `file_id` (the file path), `line_no` (1-based) and `line`.

    Large files are read in blocks by multiple tasks. IDs are consecutive within a block, so a
    line's number is its position in the block plus the line count of the preceding blocks.
    """
    block_key = ["file_id", "block_start"]
    # The IDs depend on how the files are split, so materialize them before they are used twice.
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS id",
            "value AS line",
        )
    )
    running_line_count = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    blocks = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("size"), F.max("id").alias("last_id"))
        .withColumn("last_line_no", running_line_count)
    )
    return join_summary(lines, blocks, block_key).selectExpr(
        "file_id", "int(last_line_no - (last_id - id)) AS line_no", "line"
    )


def write_archive_csv(archive: DataFrame, path: str) -> None:
    """Write CSV files with headers in the import format, partitioned by UTC year."""
    (
        archive.select(*DAY_COLUMNS, year(utc_date("bucket_1d")).alias("export_year"))
        .write.partitionBy("export_year")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def read_archive_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_archive_csv`, failing on any malformed record."""
    schema = StructType(
        [*INPUT_SCHEMAS["archive_days"], StructField("export_year", IntegerType())]
    )
    return spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST").csv(path)
