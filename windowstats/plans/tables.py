"""Locating and loading the input tables of a job.

A tables folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Every loader applies the session settings the jobs need first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windowstats.schemas import READING
from windowstats.settings import ensure_job_settings
from windowstats.sources.messages import read_messages, read_raw_lines


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return read_messages(spark, table_path(tables_dir, "messages"))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return read_raw_lines(spark, table_path(tables_dir, "raw_lines"))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return spark.read.schema(READING).parquet(table_path(tables_dir, "readings"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_job_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))
