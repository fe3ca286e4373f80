"""Reading lines of text, in batch or as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (``value string``).

    Lines end at LF only, so a CR or other control character stays inside
    its line; a final LF does not add an empty line.
    """
    return spark.read.option("lineSep", "\n").text(path)


def stream_files(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Text files arriving anywhere below ``path`` as a stream of lines, each with its file.

    ``source_file`` is the file's path below ``path``. A line ends at LF, CR
    or CR LF and is otherwise unchanged. Each micro-batch takes up to ``files_per_batch`` new files,
    oldest first; the checkpoint of the consuming query records which files are done. Files are
    taken however old they are, as copies often keep their dates.
    """
    lines = (spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
             .option("recursiveFileLookup", "true").text(path))
    # The folder may be given without its scheme, or with a trailing slash.
    below = "/" + path.split("://", 1)[-1].split("/", 1)[-1].strip("/") + "/"
    # Spark gives the path as part of an address.
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return lines.select(F.substr(name, F.locate(below, name) + F.lit(len(below))).alias("source_file"), "value")
