"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
STRING = StringType()
STRINGS = ArrayType(STRING)
UTC_TIME = TimestampNTZType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by nullable fields of the given types."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


RUN = columns(ds=DATE)

RUN_LOG = columns(RUN, run_type=STRING, started_at=INSTANT)

RESPONSE = columns(
    response_id=BIGINT,
    ds=DATE,
    page=BIGINT,
    attempt=INT,
    fetched_at=INSTANT,
    http_status=INT,
    body=STRING,
)

RAW_RECORD = columns(RUN, src_pos=BIGINT, record=STRING)

LANDED_RECORD = columns(RAW_RECORD, page=BIGINT)

# Fields parsed from each market service record.
RECORD_FIELDS = columns(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    total_volume=DOUBLE,
    market_cap=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    last_updated=STRING,
)

QUOTE = columns(columns(RUN, src_pos=BIGINT), RECORD_FIELDS)

PARSED_RECORD = columns(QUOTE, is_object=BOOLEAN, bad_fields=STRINGS, missing=STRINGS)

UNLABELLED_SNAPSHOT = columns(
    RUN,
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    total_volume=DOUBLE,
    market_cap=DOUBLE,
    price_change_pct_24h=DOUBLE,
    api_last_updated=UTC_TIME,
    etl_run_id=STRING,
    etl_extracted_at=STRING,
)

SNAPSHOT = columns(UNLABELLED_SNAPSHOT, volume_rank=INT, subset=STRING)

# Zone rows also carry lineage, when known: their source delivery and their position within it.
ZONE = columns(SNAPSHOT, delivery=INT, src_pos=BIGINT)

# The current-state table: column types, maximum string lengths and NOT NULL columns.
STATE = columns(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DecimalType(20, 8),
    total_volume=DecimalType(30, 2),
    market_cap=DecimalType(30, 2),
    price_change_pct_24h=DecimalType(10, 4),
    api_last_updated=INSTANT,
    volume_rank=INT,
    subset=STRING,
    etl_run_id=STRING,
    etl_extracted_at=INSTANT,
    inserted_at=INSTANT,
)
# Stored rows also record the run that loaded them; this is null for the table's seed rows.
TRACKED_STATE = columns(STATE, loaded_ds=DATE)
STATE_TEXT_LIMITS = {"id": 100, "symbol": 20, "name": 200, "subset": 10}
STATE_NOT_NULL = ("id", "symbol", "name")
STATE_DECIMALS = {
    f.name: f.dataType for f in STATE if isinstance(f.dataType, DecimalType)
}

# Input columns for the summary aggregation.
SUMMARY_INPUT = columns(
    subset=STRING, current_price=DOUBLE, market_cap=DOUBLE, price_change_pct_24h=DOUBLE
)

SUMMARY_MEASURES = columns(
    coin_count=BIGINT,
    avg_price_usd=DOUBLE,
    total_market_cap=DOUBLE,
    avg_24h_change=DOUBLE,
)

SUMMARY = columns(columns(RUN, subset=STRING), SUMMARY_MEASURES)

STORED_SUMMARY = columns(SUMMARY, total_records=BIGINT, delivery=INT)

VERDICT = columns(
    RUN,
    n_rows=BIGINT,
    duplicates=BIGINT,
    bad_prices=BIGINT,
    null_cap_rate=DOUBLE,
    qc_passed=BOOLEAN,
    qc_issues=STRINGS,
)

AUDIT = columns(
    RUN,
    outcome=STRING,
    issues=STRINGS,
    error_stage=STRING,
    landed_rows=BIGINT,
    stopped_at=STRING,
    zone=STRING,
    zone_rows=BIGINT,
    loaded_rows=BIGINT,
)

QUARANTINE_ISSUE = columns(
    RUN, issue_no=INT, issue=STRING, zone=STRING, quarantined_rows=BIGINT
)

# Why a stage rejected a run, and how many pages or rows caused the rejection.
REJECTION = columns(RUN, reason=STRING, n_faults=BIGINT)

# The last page fetched when pagination stopped before the end of the listing.
CUTOFF = columns(RUN, page=BIGINT)

REMOVED_ROW = columns(
    RUN, src_pos=BIGINT, id=STRING, current_price=DOUBLE, reason=STRING
)

FINISHED_RUN = columns(RUN, zone=STRING, finished_in=INT)

# The numeric columns stored as integers in an external producer's file for a run.
IMPORTED_RUN = columns(RUN, integer_columns=STRINGS)

# The element count of a run's array in an external producer's raw archive.
IMPORTED_ARRAY = columns(RUN, n_elements=BIGINT)

# One load of the served state table: rows written to its files, and table totals queried via SQL right after the load.
SERVED_LOAD = columns(
    last_ds=DATE,
    written_rows=BIGINT,
    table_rows=BIGINT,
    highcap_rows=BIGINT,
    total_price=DecimalType(30, 8),
    total_market_cap=DecimalType(38, 2),
)
