"""Small edge-case tables with ties, duplicates, nulls, near-identical strings and malformed files.

All data, including the corrupted lines, is synthetic.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.sources.tables import SCHEMAS

MINUTE_MS = 60_000
DAY_MS = 1_440 * MINUTE_MS
EXTRACT_DAY_MS = 1_705_276_800_000

PROFILE_IDS = ["p", "p ", "P", "", "é", "😀", "￮", *(f"p{n}" for n in range(25))]
FOREIGN_KEYS = [
    "k" * 15,
    "k" * 16,
    "k" * 16 + " ",
    "K" * 16,
    "é" * 15,
    "😀" * 15,
    "😀" * 16,
    "￮" * 16,
    ' crm;"old",\\ it\'s 1 ',
    "0" * 64,
    *(f"customer-key-{n:04d}" for n in range(16)),
]
ATTRIBUTES = [
    ("demographics:age", "24-27"),
    ("demographics:age", "75+"),
    ("demographics:gender", "man"),
    ("demographics:gender", "woman"),
    ("tags", "ball games"),
    ("tags", "gossip"),
    ("tags:ball games", 'it\'s a.b `c`, "d"'),
    ("tags:ball games", "golf"),
    ("interests:travel", "<3 trips"),
]
UNLISTED_ATTRIBUTES = [
    ("tags", "ball games:golf"),
    ("tags:", ":"),
    ("tags", "Gossip"),
    ("demographics", "age:75+"),
    ("Demographics:age", "75+"),
    ("demographics:age", None),
    (None, "golf"),
    ("tags_private", "hidden"),
    ("tags:private dining", "hidden"),
    ("votes", "acme"),
]
CATEGORIES = [
    "ball games",
    "far places",
    "nights out",
    "Gossip",
    "(none)",
    "a:b",
    "a",
    None,
]
CODES = ["D001", "D002", "D003", "D004", "d001", "I001", "I002", "I003", "I.4"]
CELL_VALUES = [
    "",
    "",
    "NA",
    "NaN",
    "0",
    "0",
    "0.1",
    "0.0999",
    "0.5",
    "0.5",
    "1e-04",
    "1.0E-1",
    "-0.02",
]
MALFORMED_CELL_VALUES = [
    "0,25",
    "#err",
    " 0.7",
    "1e999",
    "Infinity",
    "1d",
    "+.5",
    "5.",
    "0x1",
    'a"b',
    "1;2",
]

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path.

    Omitted tables are empty, except ``extract_columns``, which defaults to the identity columns.
    """
    identity_columns = ["Foreign Key", "Profile ID", "Created timestamp", "Last Update"]
    tables = {"extract_columns": list(enumerate(identity_columns, start=1))} | tables
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate table rows from low-cardinality values to force ties and key collisions."""
    rng = random.Random(seed)
    choice = rng.choice
    offsets = [
        0,
        1,
        999,
        10 * MINUTE_MS,
        10 * MINUTE_MS + 1,
        30 * MINUTE_MS,
        60 * MINUTE_MS + 1,
        DAY_MS - 1,
    ]

    scores = []
    for _ in range(220):
        profile_id, day = choice([*PROFILE_IDS, "p0", "p0", "ghost"]), choice(
            [-8, -2, -1, 0, 0, 0, 0, 1]
        )
        version = EXTRACT_DAY_MS + day * DAY_MS + choice(offsets)
        for _ in range(choice([1, 2, 12, 20])):
            cohort = str(20240115 + day + choice([0] * 9 + [1]))
            value = choice(
                [None, 0.0, 0.1, 0.125, 0.25, 0.5, 0.5, 0.75, 1.0, -0.25, 1.5]
            )
            scores.append(
                (
                    profile_id,
                    version,
                    cohort,
                    *choice(ATTRIBUTES * 3 + UNLISTED_ATTRIBUTES),
                    value,
                )
            )

    def make_vote() -> tuple:
        timestamp_ms = (
            EXTRACT_DAY_MS
            + choice([-40, -14, -1, 0, 0, 0, 1, 7]) * DAY_MS
            + choice(offsets)
        )
        profile_id = choice([*PROFILE_IDS, *["p0"] * 10, "ghost"])
        return (
            profile_id,
            rng.randint(1, 8),
            timestamp_ms,
            choice([None, -1.0, 0.0, 1.0, 1.0, 2.0]),
        )

    users = [*FOREIGN_KEYS, "stranger", ""]
    demographic_labels = {
        "age": ["24-27", "28-33", "75+", None],
        "gender": ["man", "woman", None],
        "Age": ["x"],
    }
    attribute_names = [":".join(attribute) for attribute in ATTRIBUTES]
    columns = [
        "Foreign Key",
        "Profile ID",
        "Created timestamp",
        "Last Update",
        "votes:acme",
    ]
    columns += [
        *attribute_names,
        "tags_private:hidden",
        "tags:absent",
        "votes:émile ",
        "votes:rival",
    ]
    return {
        "profiles": [
            (
                profile_id,
                choice(
                    [None, 0, -1, EXTRACT_DAY_MS - 1, EXTRACT_DAY_MS, 1_700_000_000_999]
                ),
                choice(["main"] * 12 + ["Main", "main ", None]),
            )
            for profile_id in PROFILE_IDS
        ],
        "profile_scores": scores + scores[:40],
        "foreign_keys": _with_duplicates(
            [
                (
                    choice([*FOREIGN_KEYS, *["0" * 64] * 4, None, ""]),
                    choice([*PROFILE_IDS, "ghost"]),
                    choice(["20171109"] * 8 + ["20171108", "20171108 ", None]),
                )
                for _ in range(70)
            ]
        ),
        "brand_votes": _with_duplicates([make_vote() for _ in range(900)]),
        "brands": [
            (1, "Acme", "main"),
            (1, "Acme", "main"),
            (1, "Other Acme", "other"),
            (2, "ACME", "main"),
            (3, "Émile ", "main"),
            (4, None, "main"),
            (5, "Rival", "other"),
            (6, "Unlisted", "main"),
            (7, "Nobody's", None),
            (9, "Unloved", "main"),
        ],
        "backfill_requests": [
            (key,) for key in [None, "", "unknown", *FOREIGN_KEYS[:10], FOREIGN_KEYS[1]]
        ],
        "extract_columns": [
            (pos + (pos > 6), name) for pos, name in enumerate(columns, start=1)
        ],
        "extract_lines": _make_extract_lines(rng),
        "code_dictionary": [
            ("D001", "age", "24-27"),
            ("D001", "age", "24-27"),
            ("D002", "age", None),
            ("D002", "age", "75+"),
            ("D003", "gender", None),
            ("D004", "gender", "man"),
            ("D004", None, "lost"),
            ("d001", "age", "lower case"),
            ("I001", "ball games", None),
            ("I001", "ball games", None),
            ("I002", None, None),
            ("I002", "a", "b"),
            ("I003 ", "padded", None),
            (None, "notes", None),
        ],
        "keep_list": [("I001",), ("I001",), ("I002",), ("I003",), (None,)],
        "code_columns": [
            *zip(["D002", "D001", "D003", "D004", "I001"], attribute_names),
            ("I002", "votes:acme"),
            ("I003", "Foreign Key"),
            ("d005", attribute_names[0]),
            ("I006", None),
        ],
        "user_demographics": [
            (user, category, choice(labels))
            for user in users
            for category, labels in demographic_labels.items()
            if rng.random() < 0.7
        ],
        "user_categories": [(FOREIGN_KEYS[1], "gossip", None)]
        + [
            (choice(users[1:]), choice(CATEGORIES), choice([None, None, "b"]))
            for _ in range(200)
        ],
    }


def format_quoted_line(fields: list[str], separator: str = ";") -> str:
    """Format fields as a quoted CSV line for a coded extract."""
    return separator.join('"' + field.replace('"', '""') + '"' for field in fields)


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[: len(rows) // 5]


def _make_extract_lines(rng: random.Random) -> list[tuple]:
    def make_lines(header: list[str], separator: str = ";") -> list[str]:
        def make_field(name: str) -> str:
            if name == "USER_ID":
                return rng.choice([*FOREIGN_KEYS, "", "NA", "NaN", " NA", "USER_ID"])
            if name in CODES:
                return rng.choice(CELL_VALUES * 3 + MALFORMED_CELL_VALUES)
            return rng.choice(
                ["2024-01-14 10:00:00", "2024-01-15 23:59:59", "NA", "", "15/01/2024"]
            )

        lines = [
            format_quoted_line([make_field(name) for name in header], separator)
            for _ in range(14)
        ]
        malformed_lines = [
            lines[0][:-1],
            lines[1] + ';"0"',
            "",
            lines[2].replace('"0"', "0"),
        ]
        return [
            format_quoted_line(header, separator),
            *lines,
            lines[3],
            *malformed_lines,
        ]

    default_header = ["USER_ID", "Created.timestamp", "Last.Update", *CODES]
    files = {
        "EXTRACT_20240114000000_20240114235959.csv": make_lines(default_header),
        "EXTRACT_20240101000000_20240115235959.csv": make_lines(
            default_header[::-1], "; "
        ),
        "EXTRACT_20240114000000_20240115235959.csv": make_lines(
            ["Last Update", "USER_ID", *CODES], ";  "
        ),
        "EXTRACT_20240114000000_20240115235959 [a+b] 5%.csv": make_lines(
            ["USER_ID", *CODES[:6]]
        ),
        "EXTRACT_20240112000000_20240112000001.csv": make_lines(default_header)[:1],
        "EXTRACT_20240112000000_20240112000002.csv": make_lines(default_header[1:]),
        "EXTRACT_20240112000000_20240112000003.csv": make_lines(
            [*default_header, "D001"]
        ),
        "EXTRACT_20240112000000_20240112000004.csv": [
            '"USER_ID";"D001',
            '"cut off";"1"',
        ],
        "EXTRACT_20240112000000_20240112000005.csv": ["USER_ID", "lone", "", '""'],
        "EXTRACT_20240112000000_20240112000006.csv": [
            "D001;USER_ID;D002;I001",
            ";bare;NA;0",
        ],
        "EXTRACT_20240115000000_20240115235959.csv.tmp": make_lines(default_header),
        "extract_20240115000000_20240115235959.csv": make_lines(default_header),
        "EXTRACT_2024_2024.csv": make_lines(default_header),
        "notes.log": ["coding started"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))
