"""Tests for key set and wide extract rules, using cases small enough to verify by hand."""

import pytest

from scoreloom.operators.reshape import WideLayout
from scoreloom.operators.votes import AmbiguousBrandError, get_distinct_brands
from scoreloom.plans.keys import build_daily_key_set, get_backfill_history
from scoreloom.runtime import create_local_df, materialize
from scoreloom.settings import DEFAULT_SETTINGS
from scoreloom.sources.tables import SCHEMAS, ParquetTables
from tests.odd_tables import write_tables
from tests.support import to_sorted_rows

LAYOUT = WideLayout.from_names(
    [
        "Key",
        "Profile",
        "Created",
        "Updated",
        "demographics:age:75+",
        "tags:a.b `c`",
        "votes:acme",
    ]
)
AGE = ("demographics:age", "75+")
TAG = ("tags", "a.b `c`")


def key(name):
    return name.ljust(16, ".")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    scores = [
        ("versions", 100, *AGE, 0.1),
        ("versions", 100, *TAG, 0.1),
        ("versions", 200, *AGE, 0.25),
        ("versions", 200, *AGE, 0.75),
        ("versions", 200, *AGE, None),
        ("versions", 300, *TAG, 0.9),
        ("older", 100, *AGE, 0.1),
        ("newer", 200, *AGE, 0.2),
        ("tied-a", 200, *AGE, 0.3),
        ("tied-b", 200, *AGE, 0.4),
        ("unlisted", 200, "demographics:pets", "cats", 1.0),
        ("valueless", 200, *AGE, None),
    ]
    key_by_profile = {
        "older": "moved",
        "newer": "moved",
        "tied-a": "tied",
        "tied-b": "tied",
    }
    profiles = list(dict.fromkeys(score[0] for score in scores))
    votes = [("versions", 100, -1.0), ("versions", 200, 1.0), ("versions", 201, 0.0)]
    votes += [("newer", 150, 1.0), ("newer", 150, 0.0), ("valueless", 1, 1.0)]
    votes += [
        ("tied-a", 1, 1.0),
        ("tied-b", 1, -1.0),
        ("unlisted", 1, 1.0),
        ("unlisted", 2, None),
    ]
    rows_by_table = {
        "profile_scores": [
            (name, version, "20240115", *rest) for name, version, *rest in scores
        ],
        "profiles": [(name, 1_000 * i, "main") for i, name in enumerate(profiles)],
        "foreign_keys": [
            (key(key_by_profile.get(name, name)), name, "20171109") for name in profiles
        ]
        + [("k" * 15, "newer", "20171109"), (key("too early"), "newer", "20171108")],
        "brand_votes": [(name, 1, timestamp, vote) for name, timestamp, vote in votes],
        "brands": [(1, "Acme", "main")],
    }
    return ParquetTables(
        spark, write_tables(tmp_path_factory.mktemp("rules"), rows_by_table)
    )


@pytest.fixture(scope="module")
def keys(tables):
    return materialize(build_daily_key_set(tables, DEFAULT_SETTINGS))


def test_key_set_uses_latest_profiles_and_earliest_creation_time(keys):
    assert to_sorted_rows(keys) == [
        (key("moved"), "newer", 1_000, 200),
        (key("tied"), "tied-a", 3_000, 200),
        (key("tied"), "tied-b", 3_000, 200),
        (key("unlisted"), "unlisted", 5_000, 200),
        (key("valueless"), "valueless", 6_000, 200),
        (key("versions"), "versions", 0, 200),
    ]


@pytest.mark.parametrize("other_name", ["ACME", None])
def test_conflicting_brand_names_raise_error(spark, other_name):
    brands_df = create_local_df(
        spark, [(1, "Acme", "main"), (1, other_name, "main")], SCHEMAS["brands"]
    )
    with pytest.raises(AmbiguousBrandError, match="Brand 1"):
        get_distinct_brands(brands_df, "main")


def test_backfill_filters_history_before_aggregating(spark, tables):
    requests_df = create_local_df(
        spark, [(key("moved"),)], SCHEMAS["backfill_requests"]
    )
    backfill_tables = {name: tables[name] for name in SCHEMAS} | {
        "backfill_requests": requests_df
    }
    assert [
        row[0] for row in to_sorted_rows(get_backfill_history(backfill_tables))
    ] == ["newer", "older"]
