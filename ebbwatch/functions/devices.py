"""Parse the operating system and browser from a user agent string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.events import fill_missing_category

# The OS is the first word in parentheses. The browser is the last product token, so a client
# that lists a compatible product after its own name is classified as that product.
OS_PATTERN = r"\((\w+);?\s+"
BROWSER_PATTERN = r'\s(\w+)/\d+.\d+"?$'


def parse_os(
    user_agent: Column | str = "user_agent", pattern: str = OS_PATTERN
) -> Column:
    """Extract the OS. Returns an empty string if there is no match, and null for null input."""
    return F.regexp_extract(user_agent, pattern, 1)


def parse_browser(
    user_agent: Column | str = "user_agent", pattern: str = BROWSER_PATTERN
) -> Column:
    """Extract the browser. Returns an empty string if there is no match, and null for null input."""
    return F.regexp_extract(user_agent, pattern, 1)


def fill_missing_os(os_name: Column | str) -> Column:
    """Replace a null OS with `Undefined`. The empty string remains a separate category."""
    return fill_missing_category(os_name)


def fill_missing_browser(browser: Column | str) -> Column:
    """Replace a null or empty browser with `Undefined`."""
    return fill_missing_category(F.nullif(browser, F.lit("")))


def device_columns(user_agent: Column | str = "user_agent") -> dict[str, Column]:
    """Return non-null `os` and `browser` expressions for use with `withColumns`."""
    return {
        "os": fill_missing_os(parse_os(user_agent)),
        "browser": fill_missing_browser(parse_browser(user_agent)),
    }
