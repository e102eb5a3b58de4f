"""CSV read and write options that round-trip every value losslessly."""

import uuid

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain newlines, so files are not splittable. Cap their size to bound each read task.
_MAX_ROWS_PER_FILE = 2_000_000

_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_options(compress: bool = False) -> dict[str, str]:
    """Return writer options that encode null as an empty field and an empty string as `""`."""
    options = {
        **_DIALECT,
        "emptyValue": '""',
        "maxRecordsPerFile": str(_MAX_ROWS_PER_FILE),
    }
    return options | _GZIP if compress else options


def read_options() -> dict[str, str]:
    """Return reader options that distinguish empty strings from nulls.

    Spark reads `""` as null when `nullValue` is empty, so it is set to a unique sentinel.
    """
    return {**_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
