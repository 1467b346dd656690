"""Parse raw claims extract files as they land in a folder.

Files are read line by line, in as many parts as Spark splits them into, and
parsed by the rules of the batch parser. Line numbers come from the number of
lines in each part. ``foreachBatch`` writes the parsed
rows and the quarantined lines into tables partitioned by extract file name,
overwriting only the partitions of the files in the batch: a file seen twice,
or a batch replayed after a restart, replaces its own rows instead of adding
them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxledger.sources.extract_parser import parse_extract_lines


#: Extract files are small, so a batch takes as many as hold this much text, at least one.
BATCH_BYTES = 256 * 1024 * 1024


def extract_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of extract files landing in a folder, as a stream, in the order of each part
    of a file. A batch takes ``files_per_batch`` files, or else as many as hold ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.option(*limit)
        .text(landing_dir, lineSep="\n")
        .select(
            F.col("_metadata.file_name").alias("extract_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("value").alias("line"),
        )
    )


def numbered(lines: DataFrame) -> DataFrame:
    """(extract_name, line_no, line) of a batch of ``extract_file_stream``."""
    lines = lines.withColumn("position", F.monotonically_increasing_id())  # grows by one within a part
    parts = lines.groupBy("extract_name", "part").agg(F.min("position").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("extract_name").orderBy("part")) - F.col("lines")
    line_no = F.col("position") - F.col("first") + F.col("before") + 1
    return lines.join(parts.withColumn("before", before), ["extract_name", "part"]).select(
        "extract_name", line_no.cast("int").alias("line_no"), "line"
    )


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_name")
        .parquet(path)
    )


def ingest_batch(lines: DataFrame, claims_dir: str, quarantine_dir: str) -> None:
    claims, quarantine = parse_extract_lines(lines)
    _overwrite_partitions(claims, claims_dir)
    _overwrite_partitions(quarantine, quarantine_dir)


def start_extract_ingest(
    spark: SparkSession,
    landing_dir: str,
    claims_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    writer = (
        extract_file_stream(spark, landing_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, _id: ingest_batch(numbered(batch), claims_dir, quarantine_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, claims_dir: str) -> DataFrame:
    """Parsed claim rows in the column order of the batch parser."""
    from rxledger.schemas import CLAIM_COLUMNS

    df = spark.read.parquet(claims_dir)
    return df.select("extract_name", F.col("line_no").cast("int"), *[F.col(n).cast(t) for n, t in CLAIM_COLUMNS])
