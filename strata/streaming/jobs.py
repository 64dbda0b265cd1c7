"""Streaming jobs over incident and rating feeds.

Each job reads a folder of Parquet files as a stream (``max_files`` bounds a
micro-batch), keeps its progress and state under a checkpoint folder on shared
storage, and merges every micro-batch into a stored keyed table. A ``run_``
function drives its job until everything available is processed; calling it
again with the same folders resumes where the checkpoint left off. A batch that
Spark repeats after a stop changes nothing, since the table takes it up again
under the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import parse_time, text_to_bool
from strata.sources.store import list_cells, put_cells, put_rows, read_rows
from strata.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _run(stream: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything that has arrived, one merged micro-batch after the other."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(merge)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _merge_totals(store: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Merge step for running totals: those of a later batch replace earlier ones."""
    return lambda batch, batch_id: put_rows(batch.withColumn("batch_id", F.lit(batch_id)), store, keys, "batch_id")


# ----------------------------------------------------------------------------- latest incident state

def run_latest_state(spark: SparkSession, source_dir: str, store: str, checkpoint: str, max_files: int = 1) -> None:
    """Keep the newest arrest and location of each incident, whatever the order of arrival."""
    updates = read_stream(spark, source_dir, "incidents", max_files).select(
        "incident_id", "updated_on", text_to_bool("arrest").alias("arrest"), "location_description")
    _run(updates, checkpoint, lambda batch, _: put_rows(batch, store, ["incident_id"], "updated_on"))


def latest_state_table(spark: SparkSession, store: str) -> DataFrame:
    return read_rows(spark, store, ["incident_id"])


# ----------------------------------------------------------------------------- incident cells

#: Columns of an incident that are stored as cells of their own.
INCIDENT_CELLS = ("case_number", "date_text", "block", "iucr", "primary_type", "location_description", "arrest", "domestic",
                  "beat", "district", "ward", "community_area")


def run_incident_cells(spark: SparkSession, source_dir: str, store: str, checkpoint: str, max_files: int = 1) -> None:
    """Keep the newest value of each single column of an incident; a missing value never erases an older one."""
    updates = read_stream(spark, source_dir, "incidents", max_files).select("incident_id", "updated_on", *INCIDENT_CELLS)
    _run(updates, checkpoint, lambda batch, _: put_cells(batch, store, ["incident_id"], "updated_on"))


def incident_cells_table(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored cell: incident_id, field, value, updated_on."""
    return list_cells(spark, store, ["incident_id"], "updated_on")


INCIDENT_CELL_STORE_SQL = """
WITH cells AS (UNPIVOT (SELECT incident_id, updated_on, """ + ", ".join(INCIDENT_CELLS) + """ FROM incidents)
               ON """ + ", ".join(INCIDENT_CELLS) + """ INTO NAME field VALUE value)
SELECT DISTINCT incident_id, field, value, updated_on FROM cells
QUALIFY updated_on = max(updated_on) OVER (PARTITION BY incident_id, field)"""


# ----------------------------------------------------------------------------- daily distinct incidents

def daily_counts_updates(stream: DataFrame) -> DataFrame:
    """Distinct incidents per (day, district), kept exact for late and repeated rows.

    Rows are deduplicated on (incident_id, day, district) in the state store
    with no watermark, so records years late are still counted, and repeats
    or corrections of an incident never count twice. In update mode each
    batch emits the new totals of the groups it changed.
    """
    rows = stream.select("incident_id", F.to_date(parse_time("date_text")).alias("day"), "district") \
        .where(F.col("day").isNotNull())
    return rows.dropDuplicates(["incident_id", "day", "district"]).groupBy("day", "district").agg(
        F.count(F.lit(1)).alias("incidents"))


def run_daily_counts(spark: SparkSession, source_dir: str, store: str, checkpoint: str, max_files: int = 1) -> None:
    _run(daily_counts_updates(read_stream(spark, source_dir, "incidents", max_files)), checkpoint,
         _merge_totals(store, ["day", "district"]), "update")


def daily_counts_table(spark: SparkSession, store: str) -> DataFrame:
    return read_rows(spark, store, ["day", "district"]).drop("batch_id")


# ----------------------------------------------------------------------------- movie scores

def movie_score_updates(stream: DataFrame) -> DataFrame:
    return stream.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                                          F.count_if(F.col("rating") > 3).alias("high"))


def run_movie_scores(spark: SparkSession, source_dir: str, store: str, checkpoint: str, max_files: int = 1) -> None:
    _run(movie_score_updates(read_stream(spark, source_dir, "ratings", max_files)), checkpoint,
         _merge_totals(store, ["movie_id"]), "update")


def movie_scores_table(spark: SparkSession, store: str) -> DataFrame:
    return read_rows(spark, store, ["movie_id"]).drop("batch_id")
