"""File formats with read and write options that round-trip data unchanged."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


PARQUET_CODEC = "zstd"
PARQUET = FileFormat("parquet", write_options={"compression": PARQUET_CODEC})

# Write options for text formats. Readers detect compression from the file extension.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}

_CSV_COMMON_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

CSV = FileFormat(
    "csv",
    # Null is written as an empty field and '' as two quotes. The reader only distinguishes them
    # if nullValue is non-empty, so set it to a sentinel that cannot occur in the data.
    read_options={**_CSV_COMMON_OPTIONS, "multiLine": "true", "nullValue": "\0null\0"},
    write_options={
        **_CSV_COMMON_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

# One row per file, for CSV files that each have their own header.
WHOLE_TEXT = FileFormat(
    "text",
    read_options={"wholetext": "true"},
    write_options={"maxRecordsPerFile": "1", "lineSep": "\r\n"},
)


def with_gzip(text_format: FileFormat) -> FileFormat:
    return FileFormat(
        text_format.name,
        text_format.read_options,
        {**text_format.write_options, **FAST_GZIP_OPTIONS},
    )
