"""Encode the wide shards: the step between export and delivery.

The recipient sees only codes, not attribute names. An optional, manually maintained mapping table
assigns a column to each code. Without one, demographic columns get codes ``D001``, ``D002``... and
interest or topic columns get ``I001``..., in column list order. Scores are passed through
unchanged; the profile id and columns without a code are dropped.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, get, transform

from scoreloom.functions.names import DEMOGRAPHIC_PREFIX, VOTE_PREFIX
from scoreloom.operators.reshape import WideLayout
from scoreloom.plans.export import Export, export_extract
from scoreloom.runtime import MAX_COLUMNS, collect_bounded, constant, create_local_df
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.extracts import (
    CREATED_HEADER,
    LAST_UPDATE_HEADER,
    ExtractSet,
    write_extracts,
)
from scoreloom.sources.folders import Folder, open_day_folder, get_work_folder
from scoreloom.sources.stored import store
from scoreloom.sources.tables import ParquetTables

INTEREST_CODE_PREFIX = "I"


class Code(NamedTuple):
    """A code, its label, and the wide column and cell position that it maps to."""

    code: str
    category: str
    subcategory: str | None
    column_name: str
    position: int


def assign_codes(layout: WideLayout, settings: Settings) -> list[Code]:
    """Assign codes to the layout's columns, returning demographic codes first.

    In ``family:category:rest``, ``rest`` is the subcategory. Appending columns to the layout
    does not change existing codes.
    """
    codes_by_prefix = {settings.demographic_prefix: [], INTEREST_CODE_PREFIX: []}
    for position, name in enumerate(layout.cell_names):
        if name.startswith(VOTE_PREFIX):
            continue
        is_demographic = name.startswith(DEMOGRAPHIC_PREFIX)
        prefix = settings.demographic_prefix if is_demographic else INTEREST_CODE_PREFIX
        category, _, subcategory = name.split(":", 1)[-1].partition(":")
        code = f"{prefix}{len(codes_by_prefix[prefix]) + 1:03d}"
        codes_by_prefix[prefix].append(
            Code(code, category, subcategory or None, name, position)
        )
    return [code for codes in codes_by_prefix.values() for code in codes]


def code_dictionary(spark: SparkSession, codes: list[Code]) -> DataFrame:
    """Build the code dictionary that the label jobs read."""
    schema = "code string, category string, subcategory string, column_name string, position int"
    return create_local_df(spark, codes, schema).drop("position")


def write_coded_extracts(
    export: Export, positions: Mapping[str, int | None], target_dir: Folder
) -> None:
    """Write a coded extract for each wide shard. Codes without a cell position are left empty."""
    header = [
        export.settings.user_column,
        CREATED_HEADER,
        LAST_UPDATE_HEADER,
        *positions,
    ]
    position_array = constant(list(positions.values()), "array<int>")
    scores = transform(position_array, lambda position: get("cells", position))
    records = (
        export.read_in_order()
        .join(export.shards, "file_name")
        .select(
            col("coded_name").alias("file_name"),
            "line_no",
            concat(array("foreign_key", "created", "last_update"), scores).alias(
                "fields"
            ),
        )
    )
    headers = export.shards.select(
        col("coded_name").alias("file_name"),
        constant(header, "array<string>").alias("columns"),
    )
    write_extracts(headers, records, target_dir)


def encode_shards(
    export: Export, target_dir: Folder, dictionary_dir: Folder
) -> DataFrame:
    """Encode the shards with generated codes, then store and return the code dictionary."""
    codes = assign_codes(export.layout, export.settings)
    write_coded_extracts(
        export, {code.code: code.position for code in codes}, target_dir
    )
    return store(
        code_dictionary(target_dir.spark, codes).hint("rebalance"), dictionary_dir
    )


def encode_shards_with_mapping(
    export: Export, code_columns: DataFrame, target_dir: Folder
) -> None:
    """Encode the shards with every ``code`` in a mapping table, in lexicographic order.

    A code whose ``column_name`` is not a score or vote column is left empty rather than dropped,
    because a file missing a retained code would produce no interest labels at all.
    """
    mapping_df = (
        code_columns.select("code", "column_name").dropna(subset="code").distinct()
    )
    column_by_code = dict(collect_bounded(mapping_df, MAX_COLUMNS, "codes"))
    positions = {
        name: position for position, name in enumerate(export.layout.cell_names)
    }
    write_coded_extracts(
        export,
        {code: positions.get(column_by_code[code]) for code in sorted(column_by_code)},
        target_dir,
    )


def code_wide_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export and encode yesterday's shards, and return the coded files' cells with their labels."""
    tables = ParquetTables(spark, data_dir)
    work_dir = open_day_folder(get_work_folder(spark, "coding", out_dir), settings)
    export = export_extract(tables, work_dir / "rows", work_dir / "shards", settings)
    dictionary_df = encode_shards(
        export, work_dir / "coded", work_dir / "code_dictionary"
    )
    cells = ExtractSet.from_folder(work_dir / "coded", settings).cells()
    return cells.join(dictionary_df, "code").select(
        "file_name",
        "user_id",
        "code",
        "column_name",
        "category",
        "subcategory",
        "value",
    )
