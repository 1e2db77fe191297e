"""Derive demographic and interest labels from the scores in coded extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, size

from scoreloom.functions.file_names import recency
from scoreloom.operators.filters import filter_threshold
from scoreloom.operators.ordered import first_per_group, keep_group_max
from scoreloom.runtime import MAX_COLUMNS, collect_bounded, materialize
from scoreloom.settings import Settings
from scoreloom.sources.extracts import ExtractSet, absent_codes

LABEL_COLUMNS = ["user_id", "category", "subcategory"]


def collect_allowed_codes(allowlist: DataFrame) -> list[str]:
    """Collect the interest codes to label. They are column names, so the list is small."""
    codes = allowlist.select("code").dropna().distinct()
    return sorted(row.code for row in collect_bounded(codes, MAX_COLUMNS, "kept codes"))


def join_dictionary(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each cell to every dictionary label for its code, dropping unmapped codes."""
    return cells.join(dictionary.select("code", "category", "subcategory"), "code")


def demographic_candidates(extracts: ExtractSet, dictionary: DataFrame) -> DataFrame:
    """Return the users' demographic cells with their categories and subcategories."""
    cells = extracts.select_by_prefix(extracts.settings.demographic_prefix).user_cells()
    return join_dictionary(cells, dictionary.filter(col("category").isNotNull()))


def demographic_precedence(settings: Settings) -> list[Column]:
    """Return the sort order: newest file, highest value, leftmost column, lowest subcategory."""
    return [
        recency(col("file_name"), settings.file_prefix).desc(),
        desc("value"),
        asc("column_no"),
        asc_nulls_last("subcategory"),
    ]


def build_demographic_labels(extracts: ExtractSet, dictionary: DataFrame) -> DataFrame:
    """Return the top label and its ``file_name`` per user and category, even if its score is 0."""
    candidates = demographic_candidates(extracts, dictionary)
    order_by = demographic_precedence(extracts.settings)
    return first_per_group(candidates, ["user_id", "category"], order_by).select(
        *LABEL_COLUMNS, "file_name"
    )


def find_rejected_files(
    extracts: ExtractSet, allowed_codes: Sequence[str]
) -> DataFrame:
    """Return files that yield no interest labels for lack of allowed codes (``absent_codes``)."""
    checked_files = extracts.headers.select(
        "file_name", absent_codes(allowed_codes).alias("absent_codes")
    )
    return checked_files.filter(size("absent_codes") > 0)


def build_interest_labels_by_file(
    extracts: ExtractSet, allowed_codes: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Return a label and its ``file_name`` for each allowlisted cell that meets the threshold."""
    cells = extracts.select_by_keep_list(allowed_codes).user_cells()
    qualifying_cells = filter_threshold(cells, extracts.settings.interest_threshold)
    return join_dictionary(qualifying_cells, dictionary).select(
        *LABEL_COLUMNS, "file_name"
    )


def build_interest_labels(
    extracts: ExtractSet, allowed_codes: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Return each user's labels from the latest file that has any for them, keeping duplicates."""
    labels = materialize(
        build_interest_labels_by_file(extracts, allowed_codes, dictionary)
    )
    with_recency = labels.withColumn(
        "recency", recency(col("file_name"), extracts.settings.file_prefix)
    )
    return keep_group_max(with_recency, ["user_id"], "recency").drop("recency")
