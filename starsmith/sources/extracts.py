"""Parquet and CSV I/O for source tables, using their declared schemas."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsmith.sources.schemas import SOURCE_SCHEMAS
from starsmith.sources.staging import small_tasks_for

DEFAULT_BATCH_BYTES = 4 * 1024**3

# Spark reads both unquoted empty fields and the `nullValue` string as null. That option is empty by
# default, so quoted empty strings also become null. A Unicode noncharacter sentinel prevents this.
_NULL_SENTINEL = f"{chr(0xFDD0)}null{chr(0xFDD1)}"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the source table `<source_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        f"{source_dir}/{name}.parquet"
    )


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `<landing_dir>/<name>/` and its subdirectories."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    reader = reader.options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    return reader.parquet(f"{landing_dir}/{name}")


def ingest_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files, applying `schema` by position and skipping each file's header.

    Whitespace is preserved and quoting follows RFC 4180. An empty field is null if unquoted and an
    empty string if quoted. A malformed row fails the query that reads its columns.

    `options` are passed to Spark's CSV reader. Use `quote=""` to treat quotes as literal text, and
    `multiLine="true"` if values contain line breaks. Multiline files are not splittable, so such
    data should be delivered as several files.
    """
    defaults = {
        "header": "true",
        "mode": "FAILFAST",
        "escape": '"',
        "nullValue": _NULL_SENTINEL,
    }
    return spark.read.schema(schema).options(**(defaults | options)).csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> dict[str, str]:
    """Write CSV files to a new directory and return the `ingest_csv` options for a round trip.

    `options` are passed to Spark's CSV writer. The returned options keep the files splittable,
    unless a value contains a line break or the files are compressed.
    """
    row_text = F.concat_ws(
        "", *(df[i] for i, (_, dtype) in enumerate(df.dtypes) if dtype == "string")
    )
    multiline_count = F.count_if(row_text.contains("\n") | row_text.contains("\r"))
    observation = Observation()
    df.observe(observation, multiline_count.alias("breaks")).write.options(
        header="true",
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **options,
    ).csv(path)
    return {
        "lineSep": "\n",
        "multiLine": "true" if observation.get["breaks"] else "false",
    }


def write_gzipped_csv(df: DataFrame, path: str) -> dict[str, str]:
    """Run `write_csv` with gzip compression, keeping files small because gzip is not splittable."""
    with small_tasks_for(df):
        return write_csv(
            df, path, **{"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
        )
