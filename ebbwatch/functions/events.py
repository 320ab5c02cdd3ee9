"""Column expressions for parsing user ids, classifying events and filling missing categories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import as_column
from ebbwatch.schema import CHURN_PAGES, UNDEFINED, UNKNOWN_GENDER

_INTEGER_TEXT = r"\A\s*[+-]?\d+\s*\z"


def parse_user_id(user_id: Column | str = "user_id") -> Column:
    """Parse the user id as a 32-bit integer, returning null for visitors and invalid values.

    `7`, ` 7 ` and `007` all parse to 7. Non-numeric, fractional and out-of-range values are null.
    """
    text = as_column(user_id).cast("string")
    # The cast alone would also trim control characters. A string that starts and ends with a digit
    # has none to trim, so nearly every row can skip the regex.
    has_digit_ends = (
        (text >= "0") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    return F.when(has_digit_ends | text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def is_churn(pages: Sequence[str] = CHURN_PAGES) -> Column:
    """Return whether the event is a cancellation or a downgrade; false for a null page."""
    page = F.col("page")
    return page.isNotNull() & page.isin(*pages)


def page_counts(pages: Mapping[str, str]) -> list[Column]:
    """Build an event count aggregate for each entry in a `{column name: page}` mapping."""
    page = F.col("page")
    return [F.count_if(page == value).alias(name) for name, value in pages.items()]


def fill_missing_gender(gender: Column | str = "gender") -> Column:
    """Replace a null gender with `U`. Other values, including the empty string, are unchanged."""
    return F.coalesce(gender, F.lit(UNKNOWN_GENDER))


def fill_missing_category(value: Column | str) -> Column:
    """Replace a null category with `Undefined`."""
    return F.coalesce(value, F.lit(UNDEFINED))
