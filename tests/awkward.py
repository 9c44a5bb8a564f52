"""Generate a small synthetic dataset with a high density of edge cases.

A few users and products interact at timestamps exactly on, or one microsecond off, the boundaries
used by the reports. The dates span the start of daylight saving time in the test time zone. Stored
rows violate constraints, and raw cells, request bodies and feed files are deliberately malformed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tillhouse.schema import EVENT_TYPES, ORDER_STATUSES, TABLES, Field, FieldType

EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0",
        "-0.0",
        "+3",
        "007",
        "7.0",
        "7.",
        ".5",
        "0.4",
        "2.5",
        "1e1",
        "1E+1",
        "120e-1",
    ),
    *(
        " 4 ",
        "\t4",
        "4\n",
        "-1",
        "-0.001",
        "-0.005",
        "1.005",
        "inf",
        "-Infinity",
        "NaN",
        "1d",
    ),
    *(
        "0x10",
        "1_0",
        "1,50",
        "$5",
        "٣",
        ".",
        "e3",
        "1e",
        "--1",
        "99999999.994",
        "99999999.995",
    ),
    *(
        "2147483647.4",
        "2147483647.5",
        "9223372036854775807",
        "9223372036854775808",
        "1e400",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-03-10",
        "2024-03-10T02",
        "2024-03-10 02:30",
        "2024-03-10T02:30Z",
        "2024-03-10T",
    ),
    *(
        "2024-03-10🌿02:30:15.250",
        "2024-03-10\n02:30:15.123456-08:00",
        "2024-03-10T02+05:30:10",
    ),
    *(
        "2024-03-10T02:30:15.5",
        "2024-03-10T24:00:00",
        "2024-03-10T23:59:60",
        "2024-03-10Z",
    ),
    *(
        "2024-03-10T02:30+24:00",
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "2024-3-5",
        "2024",
    ),
    *(
        " 2024-03-10",
        "2024-03-10T02:30:15\n",
        "20240310",
        "1582-10-10T12:00:00",
        "2024-13-01",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "NA",
    ),
    *(
        "null",
        "Ёлка 🌿",
        "#hash",
        '"',
        " ",
        "🌿" * 100,
        "🌿" * 101,
        "é" * 255,
        "x" * 256,
        "PAID",
    ),
]
EDGE_CASE_JSON = [
    *(
        "null",
        "true",
        "3.0",
        "3.5",
        "3e0",
        '"3"',
        '" +3 "',
        '"3.0"',
        '""',
        "[3]",
        '{"id": 3}',
    ),
    *(
        "99",
        "-1",
        '"Purchase"',
        '"2024-03-10T02:30:00+01:00"',
        "123456789012345678901234567890",
    ),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "[]",
        " [ ] ",
        "{}",
        "null",
        "7",
        '"[1]"',
        "[1",
        "[1] junk",
        "[1],[2]",
        "[1]]",
    ),
    *('[null, 7, "x", true, [], {}, 1.5]', "['single']", '[{"USER_ID": 1}]'),
]

_TIME_STEPS = [timedelta(minutes=minutes) for minutes in (0, 0, 10, 20, 30, 60, 90)]
_TIME_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
_NAMES = ["Ann Lee", " Ann Lee ", "ann lee", "Zoë Ng"]
_AMOUNTS = ["0.00", "0.01", "10.00", "10.00", "25.50", "99999999.99"]


class _EdgeCaseDataBuilder(Random):
    def time(self) -> datetime:
        start = self.choice([datetime(2024, 3, 3, 2), datetime(2024, 3, 2, 23, 30)])
        day_offset = timedelta(days=self.choice([0, 0, 1, 2, 6, 7, 7, 8, 14, 45, -35]))
        return (
            start + day_offset + self.choice(_TIME_STEPS) + self.choice(_TIME_JITTERS)
        )

    def skewed(self, max_id: int) -> int:
        return 1 if self.random() < 0.35 else self.randint(1, max_id)

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def stored(self) -> dict[str, list[tuple]]:
        categories = ["Toys", "toys", "Toys ", "Bath", "(none)", "", None]
        statuses = [*ORDER_STATUSES, *["paid"] * 6, "PAID"]
        emails = [
            "a@x.example",
            "A@x.example ",
            "é@x.example",
            "É@x.example",
            "b@x.example",
        ]
        return {
            "shop_users": [
                (user_id, self.choice(emails), self.choice(_NAMES), self.time())
                for user_id in range(1, 13)
            ],
            "shop_products": [
                (
                    product_id,
                    self.choice(EDGE_CASE_TEXTS),
                    self.choice(categories),
                    self.choice(_AMOUNTS),
                )
                for product_id in [*range(1, 25), 90, 91]
            ],
            "shop_orders": [
                (
                    order_id,
                    self.skewed(14),
                    self.time(),
                    self.choice(statuses),
                    self.choice(_AMOUNTS),
                )
                for order_id in range(1, 161)
            ],
            "shop_order_items": [
                (
                    item_id,
                    self.skewed(170),
                    self.skewed(27),
                    self.randint(1, 3),
                    self.choice(_AMOUNTS),
                )
                for item_id in range(1, 601)
            ],
            "shop_events": [
                (
                    event_id,
                    self.skewed(14),
                    self.mostly(self.choice(EVENT_TYPES), ["Purchase", ""], 0.04),
                    self.mostly(self.skewed(8), [None, 26]),
                    self.time(),
                    self.mostly(self.time(), [None]),
                )
                for event_id in range(1, 901)
            ],
        }

    def cell(self, field: Field, line_no: int) -> str | None:
        if field.kind is FieldType.ID:
            default = self.choice([1, 1000]) + self.randint(0, 12)
            default = 1000 + line_no if field.unique else default
            edge_cases = [*EDGE_CASE_NUMBERS, *["1001"] * 20]
        elif field.kind is FieldType.TIME:
            default = self.time().isoformat()
            edge_cases = EDGE_CASE_TIMESTAMPS
        elif field.kind is not FieldType.TEXT:
            default = self.randint(1, 9)
            edge_cases = EDGE_CASE_NUMBERS
        elif field.allowed:
            default = self.choice(field.allowed)
            edge_cases = EDGE_CASE_TEXTS
        else:
            default = f"n{line_no}@x.example"
            edge_cases = [*EDGE_CASE_TEXTS, ".@", ".@", "a@x.example"]
        return self.mostly(str(default), [*edge_cases, None, None, ""], 0.2)

    def delivery(self) -> dict[str, list[tuple]]:
        return {
            f"raw_{table.name}": [
                (3 * line_no, *(self.cell(field, line_no) for field in table.fields))
                for line_no in self.sample(range(1, 301), 300)
            ]
            for table in TABLES
        }

    def element(self) -> str:
        defaults = {
            "user_id": str(self.skewed(12)),
            "event_type": f'"{self.choice(EVENT_TYPES)}"',
            "product_id": str(self.skewed(24)),
            "event_timestamp": f'"{self.time().isoformat()}"',
            "context": '{"user_id": "x", "note": "a\\"],[ 🌿"}',
        }
        included_keys = [key for key in defaults if self.random() < 0.95]
        members = (
            f'"{key}": {self.mostly(defaults[key], EDGE_CASE_JSON)}'
            for key in included_keys
        )
        return "{" + ", ".join(members) + "}"

    def requests(self) -> list[tuple]:
        arrays = [
            ",\n".join(self.element() for _ in range(self.randint(1, 6)))
            for _ in range(90)
        ]
        bodies = [*EDGE_CASE_BODIES, *(f"[{elements}]" for elements in arrays)]
        batches = [
            (batch_id, self.time(), body) for batch_id, body in enumerate(bodies)
        ]
        return batches + self.sample(batches, 10)

    def record(self) -> list[str]:
        lines = [
            f"Transaction ID: T{self.skewed(40)}",
            f"Customer:{self.choice(_NAMES)}",
            f"Amount: {self.mostly(self.choice(_AMOUNTS), EDGE_CASE_NUMBERS)}",
            f"Status: {self.mostly('Completed', ['', 'a: b', *EDGE_CASE_TEXTS])}",
            f"Timestamp: {self.mostly(self.time().isoformat(), EDGE_CASE_TIMESTAMPS)}  ",
        ]
        malformed_lines = [["Amount:"], [" Amount: 1"], ["junk\rAmount: 2"], ["Status"]]
        lines += self.mostly([], malformed_lines, 0.3)
        return self.sample(lines, len(lines) - self.mostly(0, [1]))

    def content(self) -> str:
        lines = self.mostly([], [[""], [" \t"]])
        for _ in range(self.randint(1, 8)):
            lines += self.record() + self.choice([[""], [" ", "\t", ""]])
        return self.choice(["\n", "\r\n"]).join(lines[: self.choice([-1, None])])

    def feed(self) -> list[tuple]:
        contents = [
            None,
            "",
            " \n\t\n",
            "junk",
            "\r",
            *(self.content() for _ in range(45)),
        ]
        prefixes = [
            "feed",
            "FEED",
            "_hidden",
            ".dot",
            "a b+c%20",
            "in/dir:x",
            "é*[1]",
            "🌿",
            "\uffee",
        ]
        files = []
        for index, content in enumerate(contents + self.sample(contents, 8)):
            start = self.time()
            end = start + timedelta(
                microseconds=self.choice([0, 999, 1000, 2_500_700, -1500])
            )
            site = self.choice(["north", "North", "unknown", "", None])
            file_name = f"{self.choice(prefixes)}{index}.txt"
            files.append((file_name, site, start, self.mostly(end, [None]), content))
        return files


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the generated rows for every table in the dataset, keyed by table name."""
    builder = _EdgeCaseDataBuilder(seed)
    return {
        **builder.stored(),
        **builder.delivery(),
        "event_batches": builder.requests(),
        "feed_files": builder.feed(),
    }
