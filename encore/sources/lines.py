"""Raw line tables.

Every input family (plays, artists, aliases) arrives as text files landed one
row per line with the schema ``file_name STRING, line_no BIGINT, line STRING``.
``(file_name, line_no)`` identifies a line and also defines input order:
ascending file name in code-point order, then line number.  Nothing here
parses the text; the loaders in the sibling modules do.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
LINE_COLUMNS = ("file_name", "line_no", "line")

PLAY_LINES = "play_lines"
ARTIST_LINES = "artist_lines"
ALIAS_LINES = "alias_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed line table inside a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed line table (Parquet) with its three columns."""
    return spark.read.parquet(table_path(data_dir, name)).select(*LINE_COLUMNS)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files below a folder, numbered from 1 in each file.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r`` and keep none of them; a
    byte-order mark is dropped.  ``file_name`` is the path below ``folder``.
    Large files are read by many tasks. The lines are stored with their places in the
    blocks that the tasks read, so the text is read once; a line's number is its
    place in the block after the lines of the blocks before."""
    placed = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
        )
        .checkpoint()
    )
    blocks = placed.groupBy("_path", "_block").agg(F.min("_place").alias("_first"), F.count("line").alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_path", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    below = urlsplit(folder).path.rstrip("/") + "/"
    return placed.join(blocks, ["_path", "_block"]).select(
        path.substr(F.instr(path, below) + len(below), F.length(path)).alias("file_name"),
        (F.col("_place") + F.col("_shift")).alias("line_no"),
        "line",
    )


def input_position() -> Column:
    """Orderable input position of a line: later lines compare greater."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def fail_unless(valid: Column, message: Column) -> Column:
    """A filter condition that is true for valid rows and raises otherwise.

    Kept inside a ``filter`` so Catalyst cannot prune it away the way it can
    prune an unused projected column."""
    return F.when(valid, F.lit(True)).otherwise(F.raise_error(message))


def describe_line() -> Column:
    """``file_name:line_no`` for error messages."""
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
