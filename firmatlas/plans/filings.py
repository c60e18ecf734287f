"""Trade register filings: parse and validate the inconsistently formatted CSV files, and aggregate their events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from firmatlas.functions.text import iso_date
from firmatlas.operators.skew import join_lookup
from firmatlas.plans.conforming import build_registrations
from firmatlas.sources.delimited import detect_file_layouts, parse_records
from firmatlas.sources.sinks import sink_parquet
from firmatlas.sources.storage import materialize, resolve_output_dir
from firmatlas.sources.tables import FILING_HEADERS, read_table


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all filing files into one table, tolerating different separators, different headers and ragged lines."""
    lines = read_table(spark, tables_dir, "csv_lines")
    return parse_records(lines, detect_file_layouts(lines), FILING_HEADERS).drop(
        "line_text", "surplus"
    )


def validate_delimited_files(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the filing files whose lines all match the header's field count, and return a validation report per file.

    Records from accepted files are written to ``accepted_filings.parquet``, and the malformed lines
    of rejected files to ``ragged_lines.parquet``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = read_table(spark, tables_dir, "csv_lines")
    layouts = materialize(detect_file_layouts(lines))
    malformed_records = parse_records(lines, layouts, FILING_HEADERS).filter(
        "surplus <> 0"
    )
    ragged_lines = sink_parquet(
        malformed_records.select(*lines.columns, "surplus"),
        f"{out_dir}/ragged_lines.parquet",
    )

    errors_by_file = ragged_lines.groupBy("file_name").agg(
        expr("count_if(surplus < 0) AS short_lines"),
        expr("count_if(surplus > 0) AS long_lines"),
        F.min("row_no").alias("first_bad_row"),
    )
    accepted_layouts = join_lookup(layouts, errors_by_file, "file_name", "left_anti")
    records = parse_records(lines, accepted_layouts, FILING_HEADERS).drop(
        "line_text", "surplus"
    )
    sink_parquet(records, f"{out_dir}/accepted_filings.parquet")

    return join_lookup(layouts, errors_by_file, "file_name").selectExpr(
        "file_name",
        "separator",
        "size(names) AS header_fields",
        "data_lines",
        "coalesce(short_lines, 0) AS short_lines",
        "coalesce(long_lines, 0) AS long_lines",
        "first_bad_row",
        "first_bad_row IS NULL AS accepted",
    )


def registration_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the sites registered and struck off per region and month, with a running net total."""
    sites = build_registrations(spark, tables_dir).filter("region IS NOT NULL")
    events = sites.unpivot(
        "region", ["registration_date", "radiation_date"], "event", "day"
    )
    monthly_counts = (
        events.withColumn("month_start", trunc(iso_date("day"), "month"))
        .filter("month_start IS NOT NULL")
        .groupBy("region", "month_start")
        .agg(
            expr("count_if(event = 'registration_date') AS registered"),
            expr("count_if(event = 'radiation_date') AS struck_off"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy("month_start")
    return monthly_counts.withColumn(
        "running_net", F.sum(expr("registered - struck_off")).over(cumulative_window)
    )
