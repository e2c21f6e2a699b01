"""Point-of-sale receipt cleaning, sales reports and basket analysis on Apache Spark."""

from tillroll.layout import AGE_FLAGS, DESSERT_CATEGORIES, FIELDS, SEX_FLAGS
from tillroll.operators.cleaning import clean_records, rejected_records
from tillroll.operators.filters import (
    Selection,
    drop_incomplete,
    filter_age,
    filter_category,
    filter_sex,
)
from tillroll.operators.ordering import keep_first, number_records
from tillroll.operators.records import (
    normalize_item_names,
    parse_measures,
    parse_records,
    select_measures,
    with_age_label,
    with_sex_label,
)
from tillroll.operators.reports import (
    REPORTS,
    item_sales,
    item_sales_by_age,
    item_sales_by_age_and_sex,
    item_sales_by_hour,
    item_sales_by_month,
    item_sales_by_sex,
)
from tillroll.operators.suite import sales_report_suite
from tillroll.plans.cleaning import run_cleaning
from tillroll.plans.reports import read_report, run_report, text_layout
from tillroll.plans.suite import run_suite
from tillroll.plans.tally import read_rejected
from tillroll.session import build_session
from tillroll.sinks.records import write_records
from tillroll.sinks.slices import (
    replace_slices,
    sort_report,
    write_report,
    write_slices,
)
from tillroll.sources.lines import read_lines, read_numbered_lines

__all__ = [
    "AGE_FLAGS",
    "DESSERT_CATEGORIES",
    "FIELDS",
    "REPORTS",
    "SEX_FLAGS",
    "Selection",
    "build_session",
    "clean_records",
    "drop_incomplete",
    "filter_age",
    "filter_category",
    "filter_sex",
    "item_sales",
    "item_sales_by_age",
    "item_sales_by_age_and_sex",
    "item_sales_by_hour",
    "item_sales_by_month",
    "item_sales_by_sex",
    "keep_first",
    "normalize_item_names",
    "number_records",
    "parse_measures",
    "parse_records",
    "read_lines",
    "read_numbered_lines",
    "read_rejected",
    "read_report",
    "rejected_records",
    "replace_slices",
    "run_cleaning",
    "run_report",
    "run_suite",
    "sales_report_suite",
    "select_measures",
    "sort_report",
    "text_layout",
    "with_age_label",
    "with_sex_label",
    "write_records",
    "write_report",
    "write_slices",
]
