"""Column expressions for validating JAN (EAN) barcodes."""

from pyspark.sql import Column
from pyspark.sql.functions import lpad, substring, when

from tillroll.functions.columns import ColumnOrName, as_column

_DIGIT_WEIGHTS = (1, 3) * 6 + (1,)


def check_digit_ok(code: ColumnOrName) -> Column:
    """Return whether the code is 8 or 13 ASCII digits and ends in a valid check digit."""
    padded = lpad(code, len(_DIGIT_WEIGHTS), "0")
    checksum = sum(
        substring(padded, position, 1).try_cast("int") * weight
        for position, weight in enumerate(_DIGIT_WEIGHTS, start=1)
    )
    is_well_formed = as_column(code).rlike(r"\A([0-9]{8}|[0-9]{13})\z")
    return when(is_well_formed, checksum % 10 == 0).otherwise(False)
