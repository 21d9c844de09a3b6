"""Publishing the tables of a run all together.

A run writes its tables into a folder of its own and, when all are there,
adds one small file that names them. Readers look for the newest such file,
so they see one complete run: never a mixture of two, nothing of a run that
was stopped, and no rows of batches that the newest run doesn't have.

    results/_published/<run>/                               names the run's tables
    results/<run>/batches/dataset_id=7/table=top_words/     one folder per batch, one subfolder per table
    results/<run>/tables/predictions/                       tables without a dataset_id

Earlier runs stay readable for those who have them open; delete their
folders when disk space is needed.
"""

from __future__ import annotations

import json
import uuid
from types import TracebackType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

BATCH = "dataset_id"
MARKER = "number long, name string, columns string, run string"


class NothingPublished(LookupError):
    """The folder has no complete run, or its newest one lacks the table."""


class Run:
    """One run's tables. As a context manager it publishes them unless an error ends it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = f"run-{uuid.uuid4().hex}"
        self.tables: dict[str, StructType] = {}

    def __enter__(self) -> Run:
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if kind is None:
            self.publish()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as it was stored, so later work doesn't compute it again."""
        if BATCH in df.columns:
            # A batch's rows go to few files; a large batch is split over several tasks.
            rows = df.withColumns({BATCH: F.col(BATCH).cast("long"), "table": F.lit(name)}).hint("rebalance", F.col(BATCH))
            rows.write.mode("append").partitionBy(BATCH, "table").parquet(f"{self.folder}/{self.name}/batches")
        else:
            df.write.parquet(f"{self.folder}/{self.name}/tables/{name}")
        self.tables[name] = df.schema
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """A table that this run has stored."""
        return _read(self.spark, self.folder, self.name, name, self.tables[name])

    def publish(self) -> None:
        """Make this run the one that readers see."""
        last = max((row.number for row in _markers(self.spark, self.folder)), default=0)
        rows = [(last + 1, name, schema.json(), self.name) for name, schema in self.tables.items()]
        self.spark.createDataFrame(rows, MARKER).coalesce(1).write.parquet(f"{self.folder}/_published/{self.name}")


def _markers(spark: SparkSession, folder: str) -> list:
    """Tables of all complete runs. One row per run and table: few enough for the Spark driver."""
    try:
        return spark.read.schema(MARKER).option("recursiveFileLookup", True).parquet(f"{folder.rstrip('/')}/_published").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _read(spark: SparkSession, folder: str, run: str, name: str, schema: StructType) -> DataFrame:
    path = f"{folder.rstrip('/')}/{run}"
    if BATCH not in schema.names:
        return spark.read.schema(schema).parquet(f"{path}/tables/{name}")
    stored = StructType([field for field in schema if field.name != BATCH]).add(BATCH, LongType()).add("table", StringType())
    try:
        # Only the table's own folders are listed, not those of all tables of all batches.
        found = spark.read.schema(stored).option("basePath", f"{path}/batches").parquet(f"{path}/batches/{BATCH}=*/table={name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], stored)
    return found.select(*schema.names)


def _published(spark: SparkSession, folder: str) -> dict[str, tuple[str, StructType]]:
    """Run and columns of each table of the newest complete run."""
    markers = _markers(spark, folder)
    newest = max(((row.number, row.run) for row in markers), default=None)
    return {row.name: (row.run, StructType.fromJson(json.loads(row.columns))) for row in markers if (row.number, row.run) == newest}


def published_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the newest complete run's tables."""
    return sorted(_published(spark, folder))


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the newest complete run in ``folder`` has table ``name``."""
    return name in _published(spark, folder)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete run in ``folder``."""
    tables = _published(spark, folder)
    if name not in tables:
        raise NothingPublished(f"{folder} has no published table {name}")
    run, schema = tables[name]
    return _read(spark, folder, run, name, schema)
