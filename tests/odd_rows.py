"""Edge-case rows to append to the sample tables. All rows are synthetic, and malformed lines are intentional."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketweave.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
EARLY = datetime(2018, 3, 9, 23, 59)
LATE = datetime(2020, 3, 1)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = ["", " ", "a", "A", "a ", "it's", "～", "\U0001f35c"]
DATES = [
    "2018",
    "2018 x",
    "2018-02-30",
    "2018-03-02",
    "2018-03-01T",
    "20180-01-01",
    "2018\n",
    " 2018-01-01",
    "",
    None,
]
DATES += ["0000-01-01", "٢٠١٨-01-01", "2018-3-1", "2021-01-01"]
CITIES = ["Oak", "Oak Park", "", None, " Oak ", 'The "Old", Town', "～", "\U0001f332"]
STARS = [5.0, 4.5, NAN, INF, -INF, None, 0.0, 4.0, 7.0]


def _make_line_rows(file_name: str, lines: list[str]) -> list[tuple]:
    return [(file_name, line_number, line) for line_number, line in enumerate(lines, 1)]


def _make_review_json(review_id: str | None, **fields: object) -> str:
    return json.dumps(
        {
            "review_id": review_id,
            "user_id": "a",
            "business_id": "a",
            "stars": 3,
            **fields,
        }
    )


def _make_purchase_rows(
    day: str | None, customer: str | None, products: list, area: str | None = "Hill"
) -> list[tuple]:
    return [
        (day, customer, None, area, None, product, 1, [EARLY, LATE][i % 2])
        for i, product in enumerate(products)
    ]


REVIEWS = [
    (
        f"odd{i}",
        [*IDS, None][i % 9],
        [None, *IDS][i // 9 % 9],
        STARS[i * 4 // 3 % 9],
        DATES[i % 14],
        "a\r\nb",
        EARLY,
    )
    for i in range(170)
]

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    f"[{_make_review_json('x')}]",
    _make_review_json("x") + " trailing",
    _make_review_json("x") * 2,
]
MALFORMED_JSON += [
    _make_review_json("x")[:-1],
    "{'review_id': 'x'}",
    f"{_make_review_json('x')},{_make_review_json('y')}",
    _make_review_json("x") + "]}",
]

EDGE_CASE_ROWS = {
    "reviews": REVIEWS + REVIEWS[:20],
    "businesses": [
        (business, "Name", city, None) for business, city in zip(IDS, CITIES)
    ]
    + [
        ("a", None, "", []),
        ("a", "Name", "", []),
        ("A", "B", "Oak", None),
        ("idle", None, None, None),
    ]
    * 2,
    "review_lines": _make_line_rows(
        "zz-odd.json",
        [
            *MALFORMED_JSON,
            "{}",
            f"\t{_make_review_json('padded')} ",
            _make_review_json(None),
            *(
                _make_review_json("starred", stars=stars, date="2018")
                for stars in ("4", "NaN", True, [4], {"n": 4}, None, 2.5)
            ),
            *(
                _make_review_json(
                    f"odd{i}", date=DATES[i * 3 % 14], business_id=IDS[i % 8]
                )
                for i in range(42)
            ),
            *(_make_review_json("edited", date=date, user_id=date) for date in DATES),
            _make_review_json(
                "nested", reply={"user_id": "owner", "date": "2018-01-01", "stars": 1}
            ),
        ],
    )
    + _make_line_rows(
        "aa-odd.json",
        [
            _make_review_json("edited", date="2021-01-01"),
            _make_review_json("odd0", date="2018", stars=1),
        ],
    ),
    "business_lines": _make_line_rows(
        "zz-odd.json",
        [
            *MALFORMED_JSON,
            *(
                json.dumps({"business_id": key, "name": "Name", "city": city})
                for key, city in zip(IDS, CITIES)
            ),
            '{"business_id": "a", "head_office": {"city": "Elm"}}',
            '{"business_id": "idle"}',
            '{"city": "Elm"}',
        ],
    ),
    "visit_lines": _make_line_rows("header-only.csv", ["a,b"])
    + _make_line_rows(
        "odd.csv",
        ["", "", "a", ",", '"",b', '#a,"b""c"', " , ", '"x,y",\\,z', "007,7"]
        + [
            f"{user}{n},{business}"
            for user in IDS[-3:]
            for n in range(6)
            for business in IDS[-4:]
        ]
        + [
            f"{user},{business}{n}"
            for user in IDS[-3:]
            for n in range(6)
            for business in IDS[-3:]
        ],
    ),
    "till_lines": _make_line_rows("header-only.csv", [""])
    + _make_line_rows(
        "odd.csv",
        [
            "1/1/2020,1,,,,1",
            "",
            "1/1/2020,1,,,",
            '1/1/2020,"""",,,,1',
            '1/1/2020,1,"a,b,c,d"',
            "1/1,1,,,,1",
        ]
        + ['1/2/5,000,"a,b",,,0A0,x,y'] * 6
        + [
            f"1/2/2020,{IDS[-1]}{n},,,,{item}"
            for n in range(30)
            for item in ("00", "0", "01", "1", "1", IDS[-1])
        ],
    ),
    "edge_lines": _make_line_rows(
        "odd.txt",
        [
            "",
            "1",
            "1\t2",
            " 1 2",
            "1  2",
            "-1 2",
            "1 2.0",
            "v1 v2",
            "١ ٢",
            f"{10**18} 1",
            "9001 9001",
            "9002 9003\r",
        ]
        + [
            "0009002 9003 x",
            "9003 9002 ",
            f"{10**18 - 1} 9003",
            "9003 9003",
            f"{IDS[-1]} {IDS[-2]}",
        ]
        + [f"{a} {b}" for a, b in pairwise([*range(9995, 10007), 9995])]
        + [f"{a} {b}" for a, b in combinations(range(9100, 9105), 2)],
    ),
    "purchases": [
        *_make_purchase_rows("1/2/20", "0", ["7"] * 6),
        *_make_purchase_rows("01/02/2020", "00", list("12345")),
        *_make_purchase_rows(
            '"1/2/2020"', '"012"', ["0A0", "000", '"', "", None, " 7", '0"07']
        ),
        *_make_purchase_rows("123/45/6", " 1", ["7", "8"]),
        *(
            row
            for day in ("1/2/2020\n", "1/2", "2020-01-02", "", None)
            for row in _make_purchase_rows(day, "1", ["7"])
        ),
        *_make_purchase_rows("1/2/2020", None, ["7"]),
        *(
            row
            for n in range(7)
            for row in _make_purchase_rows(
                "2/3/2019", f"{IDS[-1]}{n}", IDS[-3:] + ["7"], area=None
            )
        ),
    ],
    "bundles": [
        (-1, None, None),
        (-2, None, []),
        (-3, None, [None]),
        (-4, None, ["7", None, IDS[-1], "7"]),
        (-5, None, [IDS[-1], "7"]),
        (-6, None, ["07"]),
        (-7, None, ["", "7"]),
    ],
    "friendships": [(a, b, EARLY) for a, b in pairwise(range(-30, 0))]
    + [
        (-40, -40, EARLY),
        (-41, None, EARLY),
        (None, None, None),
        (-42, -43, None),
        (2**62, -42, LATE),
        (-1, -2, LATE),
    ],
    "unfriendings": [(-2, -1, EARLY), (-3, -2, EARLY), (-4, -3, None)]
    + [(-5, None, LATE), (-40, -40, LATE), (-7, -9, LATE)],
    "members": [
        (-40, 1, True),
        (-41, None, True),
        (-29, 2, None),
        (-5, 3, False),
        (-42, None, True),
        (-1, None, None),
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        schema = pa.schema([field.with_nullable(True) for field in table.schema])
        edge_cases = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in EDGE_CASE_ROWS[name]],
            schema,
        )
        pq.write_table(
            pa.concat_tables([table.cast(schema), edge_cases]),
            target_dir / f"{name}.parquet",
        )
