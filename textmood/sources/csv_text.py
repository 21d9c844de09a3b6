"""Reading uploaded one-column CSV batches.

An uploaded batch is a headed CSV file (or a folder of part files) whose
first column holds one text per record; the header may name it anything.
Records equal to the header text are header repeats from concatenated
files and are dropped, as are null and empty records.

Quoted fields may contain newlines, commas and doubled quotes. A large file
is still read by many tasks; see ``csv_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmood.functions.text import has_word_char, is_blank

CSV_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def csv_records(spark: SparkSession, path: str, with_headers: bool = False, **options: str) -> DataFrame:
    """First column of every record of headed CSV files, with its place in the file.

    Returns ``file``, ``record`` (from 1; the header isn't counted), ``line`` (where
    it starts; the header is on line 1), ``text`` and the partition columns
    of ``path``. Empty lines are records with a null text. ``with_headers`` adds
    each file's header as record 0.

    Spark hands out a large file in byte ranges, which may begin inside a
    quoted field. A line belongs to the record before it if an odd number of
    quotes comes before it, so quotes are counted per range and added up along
    the file; only records of several lines are then put together.
    """
    read = spark.read.option("lineSep", "\n").text(path)
    keys = [name for name in read.columns if name != "value"]
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_range = Window.partitionBy("file", "start").orderBy("at")
    upto, before = in_range.rowsBetween(Window.unboundedPreceding, 0), in_range.rowsBetween(Window.unboundedPreceding, -1)
    lines = (
        read.select(
            *keys,
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),
            (quotes % 2).alias("odd"),
        )
        .withColumns({"row": F.row_number().over(in_range), "open": F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2})
        .withColumn("even_rows", F.count_if(F.col("open") == 0).over(upto))
    )
    placed = lines.join(_ranges(lines), ["file", "start"])
    inside = (F.col("open") + F.col("open_before")) % 2 == 1
    records_here = F.when(F.col("open_before") == 0, F.col("even_rows")).otherwise(F.col("row") - F.col("even_rows"))
    placed = placed.select(
        *keys, "file", (F.col("records_before") + records_here - 1).alias("record"), (F.col("rows_before") + F.col("row")).alias("line"), "value", (~inside & (F.col("odd") == 0)).alias("whole")
    )
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = (
        placed.where("not whole")
        .groupBy(*keys, "file", "record")
        .agg(F.min("line").alias("line"), F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"))
    )
    # A carriage return at the very end belongs to the line break: inside a field it stands in quotes.
    record = F.regexp_replace("value", "\\r\\z", "")
    text = F.from_csv(record, "text string", {**CSV_OPTIONS, **options})["text"]
    return placed.where("whole").drop("whole").unionByName(joined).where(F.col("record") >= (0 if with_headers else 1)).select(*keys, "file", "record", "line", text.alias("text"))


def _ranges(lines: DataFrame) -> DataFrame:
    """What comes before each byte range of a file: rows, records, and whether a quoted field is open."""
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)

    def before(count: Column) -> Column:
        return F.coalesce(F.sum(count).over(earlier), F.lit(0))

    records = F.when(F.col("open_before") == 0, F.col("even")).otherwise(F.col("rows") - F.col("even"))
    return (
        lines.groupBy("file", "start")
        .agg(F.sum("odd").alias("odd"), F.count("*").alias("rows"), F.count_if(F.col("open") == 0).alias("even"))
        .withColumns({"open_before": before(F.col("odd")) % 2, "rows_before": before(F.col("rows"))})
        .select("file", "start", "open_before", "rows_before", before(records).alias("records_before"))
    )


def unusable_records(records: DataFrame) -> DataFrame:
    """Records that cannot be analysed: ``dataset_id, file, record, line, reason``.

    ``records`` are ``csv_records`` of uploads by ``dataset_id``, headers included.
    The reason is the first that applies: ``blank`` (null, empty or only white
    space), ``header_repeat`` (equal to the file's header) or ``no_words``
    (no letter or number). Texts are compared with the header by their digests, so
    a large file's records spread over all tasks.
    """
    text, digest = F.col("text"), F.sha2("text", 256).alias("digest")
    headers = records.where("record = 0").select("file", digest, F.lit(True).alias("repeated"))
    blank, wordless = F.coalesce(is_blank(text), F.lit(True)), ~has_word_char(text)
    checked = records.where("record > 0").select("dataset_id", "file", "record", "line", digest, blank.alias("blank"), wordless.alias("wordless"))
    reason = F.when(F.col("blank"), "blank").when(F.col("repeated"), "header_repeat").when(F.col("wordless"), "no_words")
    found = checked.join(headers, ["file", "digest"], "left").withColumn("reason", reason)
    return found.where("reason IS NOT NULL").select("dataset_id", "file", "record", "line", "reason")


def read_text_csv(spark: SparkSession, path: str, **options: str) -> tuple[DataFrame, str]:
    """Read one headed CSV batch: ``(records with column text, header text)``.

    The first column is the text whatever its name (extra columns are
    dropped); records that are null, empty or equal to the header are
    removed. ``options`` override the reader defaults above.
    """
    header = spark.read.options(**{**CSV_OPTIONS, "header": "true", "multiLine": "true", **options}).csv(path).columns[0]
    text = csv_records(spark, path, **options).select("text")
    return text.where(F.col("text").isNotNull() & (F.col("text") != "") & (F.col("text") != F.lit(header))), header


def read_csv_batches(spark: SparkSession, batches: dict[int, str], **options: str) -> DataFrame:
    """Records of several CSV batches as ``dataset_id, text`` (repeats kept).

    ``batches`` maps a batch id to its file or folder. Each batch keeps its
    own header, so header repeats are recognised per batch.
    """
    parts = []
    for dataset_id, path in sorted(batches.items()):
        text, _ = read_text_csv(spark, path, **options)
        parts.append(text.select(F.lit(dataset_id).cast("bigint").alias("dataset_id"), "text"))
    if not parts:
        return spark.createDataFrame([], "dataset_id bigint, text string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_text_csv(df: DataFrame, header: str, path: str) -> None:
    """Write the ``text`` column as a headed one-column CSV (every field quoted).

    Quotes inside a field are doubled and white space is kept as is, so
    ``read_text_csv`` returns every record unchanged.
    """
    (
        df.select(F.col("text").alias(header))
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_uploads(spark: SparkSession, root: str, batches: DataFrame, **options: str) -> DataFrame:
    """All uploads under ``root`` in one scan: ``dataset_id, text`` (repeats kept).

    Uploads live in ``root/dataset_id=<id>/`` (one or more headed CSV files
    each); partition discovery supplies ``dataset_id``, so the number of
    uploads does not grow the plan. The first line of every file is its
    header and is skipped; ``batches`` (``dataset_id, header``) gives each
    upload's header text, and records equal to it, null or empty are
    dropped. Uploads missing from ``batches`` are left out.
    """
    raw = csv_records(spark, root, **options).select(F.col("dataset_id").cast("bigint"), "text")
    headers = batches.select("dataset_id", F.col("header").alias("_header"))
    return (
        raw.where(F.col("text").isNotNull() & (F.col("text") != ""))
        .join(headers, "dataset_id")
        .where(F.col("text") != F.col("_header"))
        .select("dataset_id", "text")
    )
