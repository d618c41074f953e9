"""Jobs over ``listing_fetches`` and ``csv_drops``, and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from varve.analytics import front_pages
from varve.functions.columns import any_of
from varve.functions.text import clean_text
from varve.functions.times import format_seconds
from varve.posts import FREE_TEXT_COLUMNS, POST_COLUMNS, POST_SCHEMA
from varve.quality import files
from varve.runtime.scratch import run_folder
from varve.sources import archive
from varve.sources.exports import read_export, read_for_parsing
from varve.sources.landing import read_landing_files, write_landing_files
from varve.sources.listings import convert_listings
from varve.storage.warehouse import Warehouse


def listing_to_csv_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert fetched listings to cleaned CSV landing files and return the posts read back from them."""
    landing_dir = run_folder(spark, "listing-drops")
    convert_listings(
        read_for_parsing(spark, sf_dir, "listing_fetches"), landing_dir, "all-fetches"
    )
    return read_landing_files(landing_dir, POST_SCHEMA)


def listing_fetch_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each fetch returned posts and, if not, the reason."""
    return front_pages.fetch_outcomes(
        read_for_parsing(spark, sf_dir, "listing_fetches")
    )


def fetch_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each community's periods of consecutive fetch failures and the duration of each coverage gap."""
    return front_pages.outages(
        read_for_parsing(spark, sf_dir, "listing_fetches"), run_folder(spark, "outages")
    )


def listing_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and types in the source payloads to detect schema drift."""
    return front_pages.profile_listing_fields(
        read_for_parsing(spark, sf_dir, "listing_fetches")
    )


def listing_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each community's front-page turnover between consecutive fetches."""
    return front_pages.turnover(
        read_for_parsing(spark, sf_dir, "listing_fetches"),
        run_folder(spark, "turnover"),
    )


def text_clean_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the free-text columns of every stored post and flag the posts that changed."""
    posts_df = read_for_parsing(spark, sf_dir, "stored_posts")
    cleaned_df = posts_df.withColumns(
        {
            "was": struct(*FREE_TEXT_COLUMNS),
            **{name: clean_text(name) for name in FREE_TEXT_COLUMNS},
        }
    )
    is_changed = any_of(
        col(name) != coalesce(col("was")[name], lit("")) for name in FREE_TEXT_COLUMNS
    )
    return cleaned_df.select("post_id", *FREE_TEXT_COLUMNS, is_changed.alias("changed"))


def csv_malformed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write records that a permissive read would silently corrupt to a reject table, and return counts per file."""
    work_dir = run_folder(spark, "malformed-records")
    rejected_df, counts_df = files.find_malformed(
        read_for_parsing(spark, sf_dir, "csv_drops"), POST_SCHEMA, work_dir
    )
    Warehouse(work_dir).write("rejects", rejected_df)
    return counts_df


def resent_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find redelivered files, one cause of duplicate rows in the raw table."""
    return files.find_duplicate_files(
        read_export(spark, sf_dir, "csv_drops"), run_folder(spark, "resent-drops")
    )


def csv_evolving_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load CSV files with varying schemas into one table by header name, keeping unknown columns in ``extras``."""
    records_df = archive.parse_archived_records(
        read_for_parsing(spark, sf_dir, "csv_drops")
    ).where(archive.is_data_record())
    posts_df = archive.with_named_fields(records_df, POST_SCHEMA).select(
        "drop_id", *POST_COLUMNS, archive.extra_fields(POST_SCHEMA).alias("extras")
    )
    warehouse = Warehouse(run_folder(spark, "evolving-ingest"))
    warehouse.write("raw", posts_df)
    return warehouse.read("raw")


def csv_export_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the clean posts as CSV for spreadsheets and return the posts read back from the export."""
    export_dir = run_folder(spark, "csv-export")
    posts_df = read_for_parsing(spark, sf_dir, "stored_posts").select(*POST_COLUMNS)
    write_landing_files(
        posts_df.withColumn("created_utc", format_seconds("created_utc")),
        export_dir,
        "posts",
    )
    return read_landing_files(export_dir, POST_SCHEMA)
