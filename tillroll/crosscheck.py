"""DuckDB reference SQL that the tests use to verify query results.

Each package keeps its statements in `sql/`. They favour clarity over speed and build on the
shared CTEs defined here, which parse the input independently of the Spark code.
"""

from importlib.resources import files

from tillroll.layout import DESSERT_CATEGORIES, FIELDS


def crosscheck_sql(package: str, name: str) -> str:
    """Build a self-contained reference query over views named after a data folder's tables."""
    statement = (
        files("tillroll").joinpath(package, "sql", f"{name}.sql").read_text("utf-8")
    )
    return f"WITH {SHARED_CTES}\nSELECT * FROM (\n{statement})"


def crosscheck_names(package: str) -> list[str]:
    """List the names of a package's reference queries."""
    folder = files("tillroll").joinpath(package, "sql")
    return sorted(entry.name.removesuffix(".sql") for entry in folder.iterdir())


def _parse_integer_sql(field: str) -> str:
    return f"""CASE WHEN regexp_full_match({field}, '[+-]?[0-9０-９]+')
        THEN TRY_CAST(translate({field}, '０１２３４５６７８９', '0123456789') AS INTEGER) END"""


def _typed_records_sql(records: str) -> str:
    """Add `price`, `units`, `amount`, `sale_date`, `sold_at`, `clean_name` and `is_dessert`."""
    date_sql = "sale_year || '-' || sale_month || '-' || sale_day"
    time_sql = "sale_hour || ':' || sale_minute || ':' || sale_second"
    return rf"""
    SELECT *,
        {_parse_integer_sql("unit_price")} AS price,
        {_parse_integer_sql("item_count")} AS units,
        {_parse_integer_sql("line_price")} AS amount,
        CASE WHEN regexp_full_match({date_sql}, '(19|20)\d\d-\d\d?-\d\d?')
            THEN TRY_CAST({date_sql} AS DATE) END AS sale_date,
        CASE WHEN regexp_full_match({time_sql}, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN sale_date + to_hours(sale_hour::INT) + to_minutes(sale_minute::INT)
                + to_seconds(sale_second::INT) END AS sold_at,
        regexp_replace(item_name, '[ \t\n\v\f\r\x{{3000}}]+', ' ', 'g') AS clean_name,
        category IN {DESSERT_CATEGORIES} AS is_dessert
    FROM {records}"""


def _parse_lines_sql(lines: str) -> str:
    """Split `raw_line` into the named fields, and add `field_count` and `clean_line`."""
    projection = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(FIELDS, 1)
    )
    split_sql = f"""(
        SELECT *, CAST(len(fields) AS INTEGER) AS field_count, {projection}
        FROM (
            SELECT *, CASE WHEN regexp_full_match(raw_line, ',+') THEN []
                ELSE string_split(rtrim(raw_line, ','), ',') END AS fields
            FROM {lines}))"""
    return f"""
    SELECT *, array_to_string(fields[:12] || [clean_name] || fields[14:], ',') AS clean_line
    FROM ({_typed_records_sql(split_sql)})"""


def _valid_sales_sql(records: str) -> str:
    return f"SELECT * FROM {records} AND units IS NOT NULL AND amount IS NOT NULL"


SHARED_CTES = f"""
numbered_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no
    FROM receipt_text),
messages AS (SELECT DISTINCT * FROM receipt_feed),
latest_resends AS (
    SELECT *, count(*) OVER (PARTITION BY receipt_id) AS version_count
    FROM (SELECT DISTINCT * FROM receipt_resends WHERE receipt_id <> '' AND raw_lines IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY sent_at DESC, resend_id DESC) = 1),
resent_lines AS (SELECT resend_id, unnest(raw_lines) AS raw_line FROM latest_resends),
text_records AS ({_parse_lines_sql("numbered_lines")}),
feed_records AS ({_parse_lines_sql("messages")}),
resent_records AS ({_parse_lines_sql("resent_lines")}),
records AS ({_typed_records_sql("receipt_rows")}),
text_sales AS ({_valid_sales_sql("text_records WHERE field_count >= 20")}),
feed_sales AS ({_valid_sales_sql("feed_records WHERE field_count >= 20")}),
basket_items AS (
    SELECT DISTINCT receipt_id, item_name FROM receipt_rows
    WHERE receipt_id <> '' AND item_name <> ''),
report_slices AS (
    SELECT report_name, buyer_flag, unnest({list(DESSERT_CATEGORIES)}) AS category
    FROM (VALUES ('item', NULL), ('month', NULL), ('hour', NULL), ('sex', '1'), ('sex', '2'),
        ('age', '1'), ('age', '2'), ('age', '3'), ('age', '4')) AS kinds(report_name, buyer_flag))
"""
