"""Declared schemas and the loader for the stored source tables.

Tables live as Parquet under one root folder, one ``<name>.parquet`` each.
Reading with a declared schema fixes column types up front (no inference
pass over the data) and makes a drifted file fail at read time instead of
deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import table_path

SCHEMAS: dict[str, str] = {
    "incidents": (
        "incident_id bigint, case_number string, date_text string, block string, iucr string, "
        "primary_type string, location_description string, arrest string, domestic string, "
        "beat string, district string, ward string, community_area string, latitude double, "
        "longitude double, updated_on timestamp_ntz"
    ),
    "offence_codes": "iucr string, primary_description string, secondary_description string, index_code string",
    "beat_demographics": (
        "beat string, population double, med_income double, num_white double, num_hispanic double, "
        "num_black double, num_asian double, num_mixed double, num_other double, bachelors double, "
        "high_school double, no_high_school double"
    ),
    "index_prices": "extract string, price_date string, close_text string",
    "trade_bars": (
        "trade_id bigint, bar_num int, profit double, time_stamp timestamp_ntz, direction string, rank int, "
        "var12 double, var15 double, var18 double, var21 double, var24 double, var27 double, "
        "var30 double, var33 double"
    ),
    "ngram_lines": "line string",
    "song_lines": "line string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rating_ts bigint",
    "mail_files": "path string, raw string",
    "passengers": (
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
        "sib_sp int, parch int, ticket string, fare double, embarked string"
    ),
    "graph_vertices": "vertex_id bigint, label string, name string",
    "graph_edges": "src bigint, dst bigint, edge_type string, weight double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labelled_vectors": "vec_id bigint, embedding array<float>, label int",
    "cloud_files": "path string, raw string",
    "cloud_sections": "path string, label int, first_line int, last_line int",
    "colour_images": "image_id bigint, batch string, pixels array<int>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    Column selection and filters applied afterwards are pushed into the
    Parquet scan by the optimizer, so callers only pay for what they use.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
