"""Record filters. Strings are compared exactly: no trimming, case folding or normalisation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.layout import AGE_FLAGS, DESSERT_CATEGORIES, FIELD_COUNT, SEX_FLAGS


@dataclass(frozen=True)
class Selection:
    """The categories and buyer flags that a run reports on."""

    categories: Sequence[str] = DESSERT_CATEGORIES
    sexes: Sequence[str] = SEX_FLAGS
    ages: Sequence[str] = AGE_FLAGS

    def __post_init__(self):
        if any(
            isinstance(values, str)
            for values in (self.categories, self.sexes, self.ages)
        ):
            raise TypeError(
                "categories and flags are lists of strings, not single strings"
            )

    def values(self, column: str) -> list[str]:
        """Return the distinct selected values for `category`, `buyer_sex` or `buyer_age`."""
        selected = {
            "category": self.categories,
            "buyer_sex": self.sexes,
            "buyer_age": self.ages,
        }
        return list(dict.fromkeys(selected[column]))

    def matches(self, *flag_columns: str) -> Column:
        """Build a predicate requiring a selected value in `category` and each given flag column."""
        condition = col("category").isin(self.values("category"))
        for column in flag_columns:
            condition &= col(column).isin(self.values(column))
        return condition


DESSERTS = Selection()


def filter_category(
    records: DataFrame, categories: Sequence[str] = DESSERT_CATEGORIES
) -> DataFrame:
    """Filter records by category name. The category code is ignored."""
    return records.filter(Selection(categories).matches())


def filter_sex(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    sexes: Sequence[str] = SEX_FLAGS,
) -> DataFrame:
    """Filter records by category name and buyer sex flag."""
    return records.filter(Selection(categories, sexes=sexes).matches("buyer_sex"))


def filter_age(
    records: DataFrame,
    categories: Sequence[str] = DESSERT_CATEGORIES,
    ages: Sequence[str] = AGE_FLAGS,
) -> DataFrame:
    """Filter records by category name and buyer age flag."""
    return records.filter(Selection(categories, ages=ages).matches("buyer_age"))


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Keep parsed records that have all 20 fields. Extra fields are allowed."""
    return records.filter(col("field_count") >= FIELD_COUNT)
