"""Read a folder's files as rows. Spark lists them once and bin-packs them into tasks by size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from tallyloom.folders import HadoopPath, literal_path
from tallyloom.staging import stage


def read_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Return ``file_name``, ``length`` and ``content`` for a file, or a folder's non-hidden files with this extension.

    The extension is case-insensitive. Content is read only if a query uses it. Spark's scan skips
    zero-byte files, so they are added back from its file listing to let jobs report them.
    """
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"No such source: {path}")
    case_insensitive_glob = "*." + "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    scan = spark.read.load(
        literal_path(path), "binaryFile", pathGlobFilter=case_insensitive_glob
    )
    non_empty_files = scan.select(
        _extract_file_name(col("_metadata.file_path")), "length", "content"
    )
    if non_empty_files.count() == len(scan._jdf.inputFiles()):
        return non_empty_files
    empty_files = stage(
        _list_file_uris(scan)
        .select(_extract_file_name(col("value")))
        .join(non_empty_files, "file_name", "left_anti")
    )
    return non_empty_files.union(empty_files.select("file_name", lit(0), lit(b"")))


def _list_file_uris(scan: DataFrame) -> DataFrame:
    """Return the URIs in a scan's file index. They stay in the JVM, whereas ``inputFiles`` would copy them to Python."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def _extract_file_name(uri: Column) -> Column:
    return url_decode(
        replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")
