"""Build and parse delivery file names. Most names include the time range of the file's rows."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit, replace

from scoreloom.settings import Settings

STAMP_DIGITS = 14
MANIFEST_ENDING = "_000000_001.txt"


def extract_pattern(prefix: str) -> str:
    """Return the regular expression that matches ``<prefix>_<start>_<end>*.csv``."""
    return rf"(?s)\A{re.escape(prefix)}_([0-9]{{14}})_([0-9]{{14}}).*\.csv(?!.)"


def is_extract(file_name: Column, prefix: str) -> Column:
    """Check whether a file name matches the coded extract pattern."""
    return file_name.rlike(extract_pattern(prefix))


def parse_extract_name(file_name: Column, prefix: str) -> tuple[Column, Column]:
    """Parse the start and end timestamps from a coded extract's file name."""
    start_pos = len(prefix) + 2
    end_pos = start_pos + STAMP_DIGITS + 1
    return file_name.substr(start_pos, STAMP_DIGITS), file_name.substr(
        end_pos, STAMP_DIGITS
    )


def recency(file_name: Column, prefix: str) -> Column:
    """Return a sort key that orders extracts oldest first, by end timestamp and then by name."""
    return concat(parse_extract_name(file_name, prefix)[1], file_name)


def wide_shard_name(
    start: Column, end: Column, suffix: Column, settings: Settings
) -> Column:
    """Build a wide shard's file name. ``suffix`` disambiguates shards with equal timestamps."""
    return format_string("%s-%s-%s%s.csv", lit(settings.wide_stem), start, end, suffix)


def coded_name(
    start: Column, end: Column, suffix: Column, settings: Settings
) -> Column:
    """Build a coded shard's file name."""
    return format_string(
        "%s_%s_%s%s.csv", lit(settings.file_prefix), start, end, suffix
    )


def header_stem(settings: Settings) -> str:
    """Return the name prefix of a delivery's header file."""
    return f"{settings.file_prefix}_PROFILE_HEADER_"


def is_header(file_name: Column, settings: Settings) -> Column:
    """Check whether a file name has the delivery header prefix."""
    return file_name.startswith(header_stem(settings))


def header_name(start: Column, end: Column, settings: Settings) -> Column:
    """Build the header file name for a delivery that spans ``start`` to ``end``."""
    return format_string("%s%s_%s.enc", lit(header_stem(settings)), start, end)


def manifest_name(settings: Settings) -> str:
    """Build the manifest file name, which is dated the day before the run."""
    return f"{settings.file_prefix}_{settings.cohort()}{MANIFEST_ENDING}"


def encrypted_name(file_name: Column) -> Column:
    """Return the encrypted file's name for a plaintext extract."""
    return replace(file_name, lit(".csv"), lit(".enc"))


def format_manifest_line(entry_name: Column, count: Column) -> Column:
    """Format a manifest line as ``<entry_name>;<count>``."""
    return concat_ws(";", entry_name, count.cast("string"))
