"""Queries that profile and load the CSV files in the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.bucket import profile
from panelwright.bucket.files import Bucket
from panelwright.bucket.panel_files import PANEL_TYPES, checked_records, rejected
from panelwright.functions.csv_text import MISSING_MARKERS
from panelwright.jobs import profile_bucket as profile_job
from panelwright.jobs.load_deliveries import load_panel_files
from panelwright.plans.shared import NUMBER_STATISTICS_SQL, TEXT_STATISTICS_SQL
from panelwright.sources.tables import read_table
from panelwright.sources.workspace import work_folder


def _read_bucket(spark: SparkSession, data_dir: str) -> Bucket:
    return Bucket.from_table(read_table(spark, data_dir, "bucket_objects"))


_NUMBER_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

FILE_ROWS_SQL = rf"""files AS (
    SELECT * FROM bucket_objects
    WHERE contains(object_key, '.csv') AND NOT ends_with(object_key, '_stats.csv')
),
texts AS (
    SELECT object_key, regexp_extract_all(
        if(starts_with(body, chr(65279)), body[2:], body), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM files
),
records AS (
    SELECT object_key, generate_subscripts(records, 1) - 2 AS row_index,
           unnest(records) || ',' AS record
    FROM texts
),
parsed AS (
    SELECT object_key, row_index,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(record, '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM records
),
headers AS (SELECT object_key, fields AS header FROM parsed WHERE row_index = -1),
file_rows AS (
    SELECT *, [if(fields[i] IN {MISSING_MARKERS}, NULL, fields[i])
               FOR i IN generate_series(1, len(header))] AS cells,
           (len(header) - list_count(cells))::INT AS null_count
    FROM parsed JOIN headers USING (object_key) WHERE row_index >= 0
),
shapes AS (
    SELECT object_key, (SELECT count(*) FROM file_rows r WHERE r.object_key = files.object_key)
               AS row_count,
           coalesce(len(header), 0)::INT AS column_count
    FROM files LEFT JOIN headers USING (object_key)
)"""

_FILE_COLUMNS_SQL = f"""{FILE_ROWS_SQL},
named AS (
    SELECT object_key, generate_subscripts(header, 1)::INT - 1 AS position,
           unnest(header) AS column_name
    FROM headers
),
file_cells AS (
    SELECT *, if(regexp_full_match(text, {_NUMBER_SQL}), try_cast(text AS DOUBLE), NULL) AS number,
           if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS BIGINT), NULL) AS whole
    FROM (SELECT object_key, row_index, generate_subscripts(cells, 1) - 1 AS position,
                 unnest(cells) AS text FROM file_rows)
),
file_columns AS (
    SELECT object_key, named.position, column_name,
           CASE WHEN count(row_index) = 0 THEN 'string'
                WHEN count(whole) = count(*) THEN 'long'
                WHEN count(number) = count(text) THEN 'double'
                WHEN count_if(lower(text) IN ('true', 'false')) = count(*) THEN 'boolean'
                ELSE 'string' END AS data_type,
           count(text) AS value_count, count(row_index) - count(text) AS null_count,
           count(number) AS number_count
    FROM named LEFT JOIN file_cells USING (object_key, position) GROUP BY ALL
)"""


def list_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the object key and size of every CSV file."""
    return _read_bucket(spark, data_dir).files.select("object_key", "size_bytes")


LIST_CSV_FILES_SQL = f"""
WITH {FILE_ROWS_SQL} SELECT object_key, strlen(body) AS size_bytes FROM files
"""


def file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every CSV file."""
    return profile.shapes(_read_bucket(spark, data_dir))


FILE_SHAPES_SQL = f"WITH {FILE_ROWS_SQL} SELECT * FROM shapes"


def file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, positions and inferred types of every CSV file."""
    column_summary = profile.summarise_columns(_read_bucket(spark, data_dir))
    return column_summary.select(*profile.FILE_COLUMN_KEYS, "data_type")


FILE_SCHEMAS_SQL = f"""
WITH {_FILE_COLUMNS_SQL} SELECT object_key, position, column_name, data_type FROM file_columns
"""


def file_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of every CSV file."""
    column_summary = profile.summarise_columns(_read_bucket(spark, data_dir))
    return column_summary.select(*profile.FILE_COLUMN_KEYS, "null_count")


FILE_NULL_COUNTS_SQL = f"""
WITH {_FILE_COLUMNS_SQL} SELECT object_key, position, column_name, null_count FROM file_columns
"""


def file_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with missing values from every CSV file."""
    return profile.rows_with_nulls(_read_bucket(spark, data_dir))


FILE_ROWS_WITH_NULLS_SQL = f"""
WITH {FILE_ROWS_SQL}
SELECT object_key, row_index, null_count, cells FROM file_rows WHERE null_count > 0
"""


def header_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CSV files by header to show which can be read as one table."""
    return profile.summarise_headers(_read_bucket(spark, data_dir))


HEADER_GROUPS_SQL = f"""
WITH {FILE_ROWS_SQL}
SELECT min(object_key) AS first_key, header, count(*) AS file_count,
       sum(row_count)::BIGINT AS row_count
FROM headers JOIN shapes USING (object_key) GROUP BY header
"""


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise type drift and null counts across files for each column name."""
    return profile.type_drift(_read_bucket(spark, data_dir))


COLUMN_TYPE_DRIFT_SQL = f"""
WITH {_FILE_COLUMNS_SQL}
SELECT column_name, count(DISTINCT object_key) AS file_count,
       count(*) FILTER (data_type = 'long') AS long_columns,
       count(*) FILTER (data_type = 'double') AS double_columns,
       count(*) FILTER (data_type = 'boolean') AS boolean_columns,
       count(*) FILTER (data_type = 'string') AS string_columns,
       sum(null_count)::BIGINT AS null_count, sum(number_count)::BIGINT AS number_count,
       sum(value_count - number_count)::BIGINT AS text_count
FROM file_columns GROUP BY column_name
"""


def profile_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a column statistics file for every CSV file, then read the statistics back."""
    output_dir = work_folder(spark, "profile")
    bucket = _read_bucket(spark, data_dir)
    result = profile_job.profile_bucket(
        bucket, f"{output_dir}/statistics", f"{output_dir}/reports"
    )
    return result.statistics


PROFILE_BUCKET_SQL = f"""
WITH {_FILE_COLUMNS_SQL},
typed AS (
    SELECT *, data_type IN ('long', 'double') AS is_numeric,
           number - min(number) OVER (PARTITION BY object_key, position) AS above_min
    FROM file_cells JOIN file_columns USING (object_key, position) WHERE text IS NOT NULL
),
of_numbers AS (
    SELECT object_key, position, {NUMBER_STATISTICS_SQL} FROM typed WHERE is_numeric GROUP BY ALL
),
of_texts AS (
    SELECT object_key, position, {TEXT_STATISTICS_SQL}
    FROM (SELECT object_key, position, text, count(*) AS n FROM typed WHERE NOT is_numeric
          GROUP BY ALL)
    GROUP BY object_key, position
)
SELECT * EXCLUDE (number_count) FROM file_columns
LEFT JOIN of_texts USING (object_key, position) LEFT JOIN of_numbers USING (object_key, position)
"""


def load_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all panel files into one typed table, quarantining malformed records."""
    return load_panel_files(
        _read_bucket(spark, data_dir), work_folder(spark, "deliveries")
    )["panel"]


def _invalid_value_case_sql(column: str, data_type: str) -> str:
    number = f"try_cast({column} AS DOUBLE)"
    is_castable = f"isfinite({number}) AND try_cast({number} AS {data_type}) = {number}"
    is_valid = (
        f"coalesce(regexp_full_match({column}, {_NUMBER_SQL}) AND {is_castable}, false)"
    )
    return f"WHEN {column} IS NOT NULL AND NOT {is_valid} THEN '{column}'"


_PANEL_RECORDS_SQL = f"""{FILE_ROWS_SQL},
panel_cells AS (
    SELECT object_key, row_index, len(fields)::INT AS field_count, len(header) AS width,
           [lower(name) FOR name IN header] AS names,
           {", ".join(f"cells[list_position(names, '{c}')] AS {c}" for c in PANEL_TYPES)}
    FROM file_rows
    WHERE list_has_all(names, ['year', 'state', 'population', 'income', 'age', 'crime'])
),
panel_records AS (
    SELECT *, CASE WHEN field_count <> width THEN NULL
              {" ".join(_invalid_value_case_sql(c, t) for c, t in PANEL_TYPES.items() if t != "string")}
              END AS bad_column,
           CASE WHEN field_count <> width THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM panel_cells
)"""

LOAD_PANEL_CSV_SQL = f"""
WITH {_PANEL_RECORDS_SQL}
SELECT object_key, year::DOUBLE::INT AS year, state, population::DOUBLE::BIGINT AS population,
       income::DOUBLE AS income, age::DOUBLE AS age, crime::DOUBLE::BIGINT AS crime,
       state_abbreviation
FROM panel_records WHERE reason IS NULL
"""


def panel_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel file records that fail validation, with the rejection reason."""
    return rejected(checked_records(_read_bucket(spark, data_dir)))


PANEL_CSV_REJECTS_SQL = f"""
WITH {_PANEL_RECORDS_SQL}
SELECT object_key, row_index, field_count, reason, bad_column
FROM panel_records WHERE reason IS NOT NULL
"""
