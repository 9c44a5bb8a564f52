"""Payment feed processing: parsing, totals, routing, metrics and job records.

Each file is a row with `file_name` and `content`. Records are separated by blank lines and consist
of `Key: value` lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import parse_field
from tillhouse.operators.frames import pushdown_barrier
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.schema import Field, FieldType

# Maps each record key to its output column.
RECORD_FIELDS = {
    "Transaction ID": Field("transaction_id", FieldType.TEXT),
    "Customer": Field("customer", FieldType.TEXT),
    "Amount": Field("amount", FieldType.MONEY),
    "Status": Field("status", FieldType.TEXT),
    "Timestamp": Field("transaction_time", FieldType.TIME),
}
RECORD_COLUMNS = (
    "record_no",
    *(field.name for field in RECORD_FIELDS.values()),
    "is_good",
)
TOTALS = ("raw_lines", "records_ok", "transactions", "amount_total")

PROCESS_ID = "FileProcessor"
JOB_SCHEMA = """
    job_id string, process_id string, file string, start_date timestamp_ntz,
    input_processor struct<
        status: string, site_name: string, start_time: timestamp_ntz, end_time: timestamp_ntz,
        elapsed_time_in_millisecs: bigint, elapsed_time_in_secs: double,
        valid_transac_perc: double, tps: double,
        summary: struct<totals: struct<
            raw_lines: bigint, records_ok: bigint, transactions: bigint, amount_total: decimal(20,2)
        >>
    >
"""


def _extract_value(key: str) -> Column:
    """Extract the record's first value for `key`, or an empty string if the key is missing."""
    return F.expr(rf"trim(regexp_extract(concat('\n', record), r'\n{key}:([^\n]*)'))")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse `content` into one row per record, valid or not, keeping the file's other columns.

    A file without records produces one row with a null `record_no`. Missing or unparseable fields
    are null, and a record is valid (`is_good`) if it has no null fields.
    """
    file_columns = [column for column in files.columns if column != "content"]
    padded = r"concat('\n\n', replace(content, '\r\n', '\n'), '\n\n')"
    records = rf"array_remove(split({padded}, r'\n[ \t\n]*\n'), '')"
    is_valid = " AND ".join(
        f"{field.name} IS NOT NULL" for field in RECORD_FIELDS.values()
    )
    return (
        files.selectExpr(
            *file_columns, f"posexplode_outer({records}) AS (position, record)"
        )
        .withColumns(
            {field.name: _extract_value(key) for key, field in RECORD_FIELDS.items()}
        )
        .select(
            *file_columns,
            F.expr("position + 1 AS record_no"),
            pushdown_barrier(*map(parse_field, RECORD_FIELDS.values())),
        )
        .withColumn("is_good", F.expr(is_valid))
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse all files into typed payment records, flagging the invalid ones."""
    return parse_files(files.select("file_name", "content")).filter(
        "record_no IS NOT NULL"
    )


def aggregate_file_totals(parsed: DataFrame) -> DataFrame:
    """Aggregate `parse_files` output per file: record count (`raw_lines`), valid count and amount."""
    file_columns = [column for column in parsed.columns if column not in RECORD_COLUMNS]
    return parsed.groupBy(file_columns).agg(
        F.expr("count(record_no) AS raw_lines"),
        F.expr("count_if(is_good) AS records_ok"),
        F.expr("count_if(is_good) AS transactions"),
        F.expr("coalesce(sum(IF(is_good, amount, NULL)), 0) AS amount_total"),
    )


def with_routing(totals: DataFrame) -> DataFrame:
    """Add `outcome` and `status`. A file is marked as an error only if it has no valid records."""
    return totals.selectExpr(
        "*",
        "IF(records_ok > 0, 'ok', 'error') AS outcome",
        "IF(records_ok > 0, 'finished', 'error') AS status",
    )


def good_record_percentage() -> Column:
    """Return `records_ok` as an unrounded percentage of `raw_lines`, or 0 if there are no records."""
    return F.expr("100D * records_ok / greatest(raw_lines, 1)")


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add elapsed time from `start_time` to `end_time`, valid record percentage and throughput.

    `tps` is negative for a file without transactions, and treats zero elapsed time as one second.
    """
    milliseconds = "(end_time - start_time) DIV INTERVAL '0.001' SECOND"
    seconds = "IF(elapsed_time_in_secs = 0, 1, elapsed_time_in_secs)"
    return (
        totals.withColumn("elapsed_time_in_millisecs", F.expr(milliseconds))
        .withColumn("elapsed_time_in_secs", F.expr("elapsed_time_in_millisecs / 1000"))
        .withColumn("valid_transac_perc", good_record_percentage())
        .withColumn(
            "tps", F.expr(f"IF(transactions = 0, -1, transactions) / {seconds}")
        )
    )


def with_job_ids(files: DataFrame, start: int = 1, reverse: bool = False) -> DataFrame:
    """Add a sequential `job_id`, starting at `JOB_<start>` and ordered by file name."""
    order = F.desc("file_name") if reverse else F.asc("file_name")
    numbered = with_row_numbers(files, [order], "job_id", start)
    return numbered.withColumn("job_id", F.expr("concat('JOB_', job_id)"))


def build_job_records(totals: DataFrame) -> DataFrame:
    """Build the nested job record for each file.

    A file without an `end_time` is still `processing`, and its totals and metrics are null.
    """
    result_columns = (*TOTALS, "valid_transac_perc", "status")
    return (
        with_metrics(with_routing(totals))
        .withColumns(
            {
                name: F.expr(f"IF(end_time IS NULL, NULL, {name})")
                for name in result_columns
            }
        )
        .selectExpr(
            "job_id",
            f"'{PROCESS_ID}' AS process_id",
            "file_name AS file",
            "start_time AS start_date",
            f"""struct(
                coalesce(status, 'processing') AS status,
                nullif(site_name, '') AS site_name,
                start_time,
                end_time,
                elapsed_time_in_millisecs,
                elapsed_time_in_secs,
                valid_transac_perc,
                tps,
                struct(struct({", ".join(TOTALS)}) AS totals) AS summary
            ) AS input_processor""",
        )
    )


def build_open_job_records(started_files: DataFrame) -> DataFrame:
    """Build job records for files that have a `start_time` but no results yet."""
    zero_totals = [f"0L AS {name}" for name in TOTALS]
    return build_job_records(
        started_files.selectExpr(
            "*", *zero_totals, "CAST(NULL AS timestamp_ntz) AS end_time"
        )
    )
