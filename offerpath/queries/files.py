"""Queries that read and write files: log folders, model releases and CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerpath.operators.quality import item_activity
from offerpath.plans.releases import import_release
from offerpath.queries import sql_parts as sql
from offerpath.queries.inputs import restore_log_files, restore_release_files
from offerpath.sources.catalog import load_table
from offerpath.sources.delimited import text_schema
from offerpath.sources.exports import export_csv, import_csv
from offerpath.sources.logs import POS_SEPARATOR, LogFolder
from offerpath.sources.models import export_model, import_model
from offerpath.workspace import new_job_folder


def scan_log_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the import folder's top-level files as one table, by column position, in line order."""
    logs_path = restore_log_files(spark, sf_dir, new_job_folder(spark, "scan-folder"))
    schema = text_schema(["transactid", "itemid", "transtype", "time_text", "channel"])
    folder = LogFolder(
        spark, f"{logs_path}/import", separator=POS_SEPARATOR, schema=schema
    )
    return folder.read_numbered()


SCAN_LOG_FOLDER_SQL = f"""
WITH {sql.log_files_cte()}
SELECT file_name, record_no, fields[1] AS transactid, fields[2] AS itemid, fields[3] AS transtype,
    fields[4] AS time_text, fields[5] AS channel
FROM file_lines WHERE record_no > 0"""


def scan_logs_by_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the import folder's ``.csv`` files by header name to avoid misaligned columns."""
    logs_path = restore_log_files(
        spark, sf_dir, new_job_folder(spark, "scan-extension")
    )
    folder = LogFolder(
        spark, f"{logs_path}/import", extension="csv", separator=POS_SEPARATOR
    )
    return folder.read_by_name().toDF("file_name", "transactid", "itemid", "transtype")


SCAN_LOGS_BY_EXTENSION_SQL = f"""
WITH {sql.log_files_cte()}
SELECT file_name, fields[list_position(header, 'transactID')] AS transactid,
    fields[list_position(header, 'itemID')] AS itemid,
    fields[list_position(header, 'transType')] AS transtype
FROM file_lines
WHERE record_no > 0 AND ends_with(file_name, '.csv')
    AND list_has_all(header, ['transactID', 'itemID', 'transType'])"""


def scan_headerless_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the headerless legacy logs with an explicit schema; malformed timestamps become null."""
    logs_path = restore_log_files(
        spark, sf_dir, new_job_folder(spark, "scan-headerless")
    )
    schema = (
        "transactid string, itemid string, transtype string, logged_at timestamp_ntz"
    )
    return LogFolder(spark, f"{logs_path}/legacy", header=False, schema=schema).read()


SCAN_HEADERLESS_LOGS_SQL = f"""
WITH {sql.log_files_cte("legacy", ",")}
SELECT file_name, fields[1] AS transactid, fields[2] AS itemid, fields[3] AS transtype,
    if(length(fields[4]) = 19, try_strptime(fields[4], '%Y-%m-%d %H:%M:%S'), NULL) AS logged_at
FROM file_lines"""


def scan_log_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same item statistics from Parquet, JSON and ORC log copies using one reader."""
    log = load_table(spark, sf_dir, "translog")
    folder = new_job_folder(spark, "log-formats")
    microsecond_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"

    def compute_item_stats(file_format: str) -> DataFrame:
        path = f"{folder}/{file_format}"
        log.write.option("timestampNTZFormat", microsecond_format).save(
            path, file_format
        )
        source = LogFolder(
            spark,
            path,
            file_format,
            schema=log.schema,
            timestamp_format=microsecond_format,
        )
        return item_activity(source.read()).select(
            lit(file_format).alias("log_format"), "*"
        )

    return reduce(DataFrame.union, map(compute_item_stats, ("parquet", "json", "orc")))


SCAN_LOG_FORMATS_SQL = """
SELECT unnest(['parquet', 'json', 'orc']) AS log_format, *
FROM (
    SELECT itemid, count(*) AS n_lines, count(*) FILTER (transtype = '-1') AS n_purchases,
        count(DISTINCT transactid) AS n_transactions, max(ts) AS last_ts
    FROM translog GROUP BY ALL)"""


def import_model_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import a release into model and quarantine tables and return each record with its status."""
    folder = new_job_folder(spark, "import-model")
    release_path = restore_release_files(spark, sf_dir, folder)
    records = import_release(
        spark, release_path, f"{folder}/model", f"{folder}/quarantine"
    )
    return records.drop("value_text")


IMPORT_MODEL_FILES_SQL = f"WITH {sql.RELEASE} SELECT * EXCLUDE (spelt) FROM records"


def model_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the live model to CSV and read it back. The round trip is lossless."""
    path = new_job_folder(spark, "model-export")
    export_model(load_table(spark, sf_dir, "model_actions"), path)
    return import_model(spark, path)


MODEL_CSV_ROUND_TRIP_SQL = "SELECT premise, conclusion, value FROM model_actions"


def export_table_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the assortment to CSV and read it back, preserving nulls and special characters."""
    assortment = load_table(spark, sf_dir, "assortment")
    path = new_job_folder(spark, "assortment-export")
    export_csv(assortment, path)
    return import_csv(spark, path, assortment.schema)


EXPORT_TABLE_CSV_SQL = (
    "SELECT itemid, category, title, on_offer, listed_on FROM assortment"
)
