"""Read and write CSV exports with a header row. Quotes are escaped by doubling; backslashes are literal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Gzip files are not splittable, so cap the rows per file to bound the input of each read task.
MAX_GZIPPED_ROWS = 250_000


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``df`` as a directory of CSV files, optionally gzipped, overwriting any existing content."""
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": MAX_GZIPPED_ROWS} if gzip else {}
    )
    df.write.mode("overwrite").options(**_CSV_OPTIONS, **compression_options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any value that does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
