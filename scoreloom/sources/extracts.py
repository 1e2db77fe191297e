"""Read and write coded extracts: quoted, semicolon-separated files, each with its own header."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    transform,
    try_element_at,
    unhex,
    when,
)

from scoreloom.functions.fields import (
    is_number,
    format_quoted_line,
    text_or_null,
    split_fields,
)
from scoreloom.functions.file_names import is_extract
from scoreloom.runtime import constant, materialize, run_concurrently
from scoreloom.settings import Settings
from scoreloom.sources.folders import Folder, get_work_folder
from scoreloom.sources.tables import Tables
from scoreloom.sources.text_files import (
    SPLIT_BYTES,
    number_lines,
    scan_lines,
    write_named_files,
)

log = logging.getLogger(__name__)

CREATED_HEADER = "Created timestamp"
LAST_UPDATE_HEADER = "Last Update"

# The tool that codes the extracts may replace the space in these two headers with a dot.
HEADER_REPAIRS = {
    "Created.timestamp": CREATED_HEADER,
    "Last.Update": LAST_UPDATE_HEADER,
}


def identity_columns(settings: Settings) -> dict[str, str]:
    """Map the alias of each identity (non-code) column to its header name."""
    return {
        "user_id": settings.user_column,
        "created": CREATED_HEADER,
        "last_update": LAST_UPDATE_HEADER,
    }


def repair_headers(names: Column) -> Column:
    """Replace dotted timestamp column names in a header with their canonical names."""
    replacements = constant(HEADER_REPAIRS, "map<string, string>")
    return transform(
        names, lambda name: coalesce(try_element_at(replacements, name), name)
    )


@dataclass(frozen=True)
class ExtractSet:
    """A set of coded extracts.

    Line 1 of a file is its header. A *record* is a data line with closed quotes and as many fields
    as the header. All other data lines are *bad*, as are all lines under a header that lacks the
    user column or has duplicate column names. *Codes* are the columns other than the user column
    and the two timestamps.

    Headers are long and there are many files, but most files share a header. Headers are
    deduplicated to keep the lookup side of the join small and avoid shuffling the lines.

    Attributes:
        lines: ``file_name``, ``line_no`` and ``line`` for each line. Lines read from a folder are
            materialized with their ``fields``, so that each is parsed only once.
        files: Each ``file_name`` with the ``layout`` key (a hash) of its header.
        layouts: For each ``layout``, the raw ``names`` array, the normalized ``columns``,
            ``codes`` (``columns`` with non-code entries set to null) and ``is_usable``.

    Filtering ``files`` or ``layouts`` filters the set, and columns added to either are joined
    onto its lines.
    """

    lines: DataFrame
    files: DataFrame
    layouts: DataFrame
    settings: Settings

    @classmethod
    def from_lines(cls, lines: DataFrame, settings: Settings) -> "ExtractSet":
        """Load extracts from a DataFrame of lines, ignoring non-extract file names."""
        lines = filter_extract_files(lines, settings)
        return cls(
            lines,
            *_materialize_files_and_layouts(lines.filter("line_no = 1"), settings),
            settings
        )

    @classmethod
    def from_folder(cls, folder: Folder, settings: Settings) -> "ExtractSet":
        """Load extracts from a folder, ignoring other files."""
        return cls.from_files(folder.require().files(), settings)

    @classmethod
    def from_files(
        cls, files: DataFrame, settings: Settings, split_bytes: int = SPLIT_BYTES
    ) -> "ExtractSet":
        """Load extracts from a file listing, ignoring other files."""
        parsed = split_fields(
            scan_lines(filter_extract_files(files, settings), split_bytes)
        )
        # Nearly every line can be rebuilt by quoting its fields, so store only those that cannot.
        rebuilt_line = format_quoted_line(col("fields"))
        materialized = materialize(
            parsed.withColumn("line", nullif("line", rebuilt_line))
        )
        materialized = materialized.withColumn("line", coalesce("line", rebuilt_line))
        header_lines = materialized.filter("split = 0 AND place = 0")
        lines, files_and_layouts, _ = run_concurrently(
            files.sparkSession,
            lambda: number_lines(materialized),
            lambda: _materialize_files_and_layouts(header_lines, settings),
            lambda: _warn_on_crlf_or_bom(header_lines),
        )
        return cls(lines, *files_and_layouts, settings)

    @property
    def headers(self) -> DataFrame:
        """Each ``file_name`` joined with its header layout."""
        return self.files.join(self.layouts, "layout")

    def select_codes(self, predicate: Callable[[Column], Column]) -> "ExtractSet":
        """Return a copy with only the codes that satisfy ``predicate``."""
        codes = transform("codes", lambda code: when(predicate(code), code))
        return replace(self, layouts=self.layouts.withColumn("codes", codes))

    def select_by_prefix(self, prefix: str) -> "ExtractSet":
        """Return a copy with only the codes that start with ``prefix``."""
        return self.select_codes(lambda code: code.startswith(prefix))

    def select_by_keep_list(self, keep_list: Sequence[str]) -> "ExtractSet":
        """Return a copy with only the codes in ``keep_list``, dropping files that lack any."""
        keep_array = constant(list(keep_list), "array<string>")
        complete_extracts = replace(
            self, layouts=self.layouts.filter(size(absent_codes(keep_list)) == 0)
        )
        return complete_extracts.select_codes(
            lambda code: array_contains(keep_array, code)
        )

    def judged(self) -> DataFrame:
        """Parse and validate all lines, adding ``fields`` and a ``reason`` for bad data lines.

        ``user_id``, ``created`` and ``last_update`` are null if the column or value is missing.
        """
        identity_headers = identity_columns(self.settings)
        column_indices = {
            alias: array_position("columns", name).cast("int") - 1
            for alias, name in identity_headers.items()
        }
        reason = (
            when(~col("is_usable"), "unusable header")
            .when(col("fields").isNull(), "unclosed quote")
            .when(size("fields") != size("codes"), "wrong field count")
        )
        lines = self.lines.join(self.files, "file_name")
        lines = lines.join(self.layouts.withColumns(column_indices), "layout")
        return (
            (lines if "fields" in lines.columns else split_fields(lines))
            .withColumns(
                {
                    alias: text_or_null(get("fields", alias))
                    for alias in identity_headers
                }
            )
            .withColumn("reason", reason)
        )

    def body(self) -> DataFrame:
        """Return the lines from ``judged``, excluding headers."""
        return self.judged().filter(col("line_no") > 1)

    def records(self) -> DataFrame:
        """Return the valid lines from ``body``, including duplicates."""
        return self.body().filter(col("reason").isNull()).drop("reason", "line")

    def bad_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no``, ``line`` and ``reason`` for each invalid data line."""
        invalid_lines = self.body().filter(col("reason").isNotNull())
        return invalid_lines.select("file_name", "line_no", "line", "reason")

    def cells(self) -> DataFrame:
        """Unpivot records to one row per numeric code value. ``column_no`` is 1-based."""
        return (
            self.records()
            .select(
                "file_name",
                "user_id",
                "codes",
                posexplode("fields").alias("place", "text"),
            )
            .withColumn("code", get("codes", "place"))
            .filter(
                (col("text") != "") & col("code").isNotNull() & is_number(col("text"))
            )
            .select(
                "file_name",
                "user_id",
                "code",
                (col("place") + 1).alias("column_no"),
                col("text").try_cast("double").alias("value"),
            )
        )

    def user_cells(self) -> DataFrame:
        """Return the rows from ``cells`` with a non-null ``user_id``."""
        return self.cells().filter(col("user_id").isNotNull())


def filter_extract_files(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep the rows whose ``file_name`` matches the coded extract naming convention."""
    return df.filter(is_extract(col("file_name"), settings.file_prefix))


def absent_codes(keep_list: Sequence[str]) -> Column:
    """Return the codes in ``keep_list`` that are missing from a layout."""
    return array_except(constant(list(keep_list), "array<string>"), "names")


def count_code_fields(predicate: Callable[[Column], Column]) -> Column:
    """Count a record's non-empty code fields that satisfy ``predicate``."""

    def is_match(field: Column, index: Column) -> Column:
        return (field != "") & get("codes", index).isNotNull() & predicate(field)

    return size(F.filter("fields", is_match)).cast("long")


def write_extracts(headers: DataFrame, records: DataFrame, folder: Folder) -> None:
    """Write coded extracts, with every field quoted and missing values left empty.

    ``headers`` has ``file_name`` and ``columns``; ``records`` has ``file_name``, ``fields`` and a
    ``line_no`` greater than 1 that determines the output order.
    """
    header_lines = headers.select(
        "file_name",
        lit(1).alias("line_no"),
        format_quoted_line(col("columns")).alias("line"),
    )
    data_lines = records.select(
        "file_name",
        "line_no",
        format_quoted_line(col("fields"), blank_missing=True).alias("line"),
    )
    write_named_files(data_lines.unionByName(header_lines), folder)


def resolve_extract_folder(
    spark: SparkSession, tables: Tables, path: str | None = None
) -> Folder:
    """Return the extract folder at ``path`` if given, or rebuild one from ``extract_lines``."""
    folder = get_work_folder(spark, "extracts", path)
    if path is None:
        write_named_files(tables["extract_lines"], folder)
    return folder


def _materialize_files_and_layouts(
    header_lines: DataFrame, settings: Settings
) -> list[DataFrame]:
    hashed_headers = header_lines.select(
        "file_name", "line", unhex(sha2("line", 256)).alias("layout")
    )
    identity_headers = list(identity_columns(settings).values())
    codes = transform("columns", lambda name: when(~name.isin(identity_headers), name))
    has_unique_names = size(array_distinct("names")) == size("names")

    def materialize_layouts() -> DataFrame:
        return materialize(
            split_fields(hashed_headers.select("layout", "line").distinct())
            .select("layout", coalesce("fields", array("line")).alias("names"))
            .withColumn("columns", repair_headers(col("names")))
            .withColumn("codes", codes)
            .withColumn(
                "is_usable",
                array_contains("names", settings.user_column) & has_unique_names,
            )
        )

    return run_concurrently(
        hashed_headers.sparkSession,
        lambda: materialize(hashed_headers.drop("line")),
        materialize_layouts,
    )


def _warn_on_crlf_or_bom(header_lines: DataFrame) -> None:
    line = col("line")
    affected_headers = header_lines.filter(
        line.startswith("\ufeff") | line.endswith("\r")
    )
    file_count, example_file = affected_headers.agg(
        count("*"), F.min("file_name")
    ).first()
    if file_count:
        log.warning(
            "%d files, such as %s, have CRLF line ends or a byte-order mark, and lose their last "
            "or first column. Normalize them first.",
            file_count,
            example_file,
        )
