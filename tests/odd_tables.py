"""Small edge-case tables with nulls, ties, duplicates, boundary values and a hot key in a third of the rows.

All names, credentials and malformed payloads are synthetic test data.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

TEXTS = [
    "Ana",
    "ana",
    "Anna",
    " Ana ",
    "",
    " ",
    "NULL",
    "\\N",
    'a,"b"',
    "two\nlines",
    "x\r\ny",
    "Żó😀",
    "\\",
    "\uffee",
]
CUSTOMER_TYPES = ["retail", "Retail", "retail ", "wholesale", None]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 -400 149.99 150 150.01 150.50 151 200 300 300.01 1000.49 99999999.99".split(),
    ),
]
DATE_STRINGS = [
    *[
        "1/2/2021",
        "01/02/2022",
        "12/31/2022",
        "2/29/2020",
        "2023-03-11",
        "2023-03-12 02:30:00",
        "0001-01-01",
    ],
    *[
        None,
        "",
        "2/30/2023",
        "4/7/23",
        " 5/6/2023",
        "2023-01-01\n",
        "0000-01-01",
        "2023-1-1",
        "2023-01-01 24:00:00",
    ],
]

# Start of the daylight saving time gap in New York (clocks jump from 02:00 to 03:00).
START_TIME = datetime(2023, 3, 12, 2)


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    choice = rng.choice
    updates = [rng.update(n) for n in range(400)]
    return {
        "order_feed": [
            (
                n * 7 % 601,
                rng.arrival(),
                rng.order(),
                rng.customer(),
                *rng.date_and_amount(),
            )
            for n in range(600)
        ],
        "order_files": [
            (n, f"shop/{rng.randrange(25)}.csv", rng.arrival(), rng.order_file())
            for n in range(80)
        ],
        "customer_accounts": [
            (rng.customer(), choice([*TEXTS, None]), choice(CUSTOMER_TYPES))
            for _ in range(30)
        ]
        * 2,
        "reporting_orders": [rng.reporting_row() for _ in range(150)] * 2,
        "api_responses": [rng.response(n) for n in range(300)],
        "stored_users": [rng.stored_user() for _ in range(60)] * 2,
        "user_csv_files": [(n, rng.arrival(), rng.user_file()) for n in range(80)],
        "dataset_updates": updates + updates[::3],
        "task_values": [
            (n, f"run:{n % 3}+0", choice(["a/b", "c.d", ""]), START_TIME, rng.value())
            for n in range(100)
        ],
        "index_requests": [rng.index_request(n) for n in range(150)],
        "model_scores": [
            (
                n,
                f"run{rng.randrange(20)}",
                choice(["a", "b"]),
                START_TIME,
                choice([None, float("nan"), 0.5, 9.0]),
            )
            for n in range(60)
        ],
    }


class _RandomDataGenerator(Random):
    def hot_or(self, hot_value, other_values: list):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def customer(self) -> str | None:
        return self.hot_or(
            "C0", [None, "", "c1", " C2 ", *[f"C{n}" for n in range(1, 25)]]
        )

    def order(self) -> str | None:
        return self.hot_or("O0", [*[None] * 8, "", *[f"O{n}" for n in range(1, 120)]])

    def arrival(self) -> datetime:
        days = self.choice([-71, 0, 0, 1, 30, 60, 61, 200, 231, 372, 373])
        return START_TIME + timedelta(
            days=days,
            minutes=self.choice([-120, 0, 0, 30]),
            microseconds=self.randrange(2),
        )

    def date_and_amount(self) -> tuple:
        return self.hot_or("1/2/2021", DATE_STRINGS), self.hot_or(Decimal(200), AMOUNTS)

    def reporting_row(self) -> tuple:
        day = self.choice(
            [
                None,
                *[
                    date(year, month, 1)
                    for year in range(2019, 2024)
                    for month in (1, 10)
                ],
            ]
        )
        day = day and day - timedelta(self.randrange(3))
        order_id = self.hot_or("O0", [None, *[f"O{n}" for n in range(80, 160)]])
        return (
            self.customer(),
            self.choice([*TEXTS, None]),
            order_id,
            day,
            self.choice(AMOUNTS),
            self.choice(CUSTOMER_TYPES),
        )

    def order_file(self) -> str | None:
        columns = self.sample(
            ["order_id", "CUSTOMER_ID", '"purchase_date"', "amount"], 4
        )
        columns += self.choice([[], [], [], [], ["note"], [""], ["Amount"], ['"open']])
        generators = {
            "order_id": lambda: self.order() or "",
            "CUSTOMER_ID": lambda: self.choice(["{}", '"{}"']).format(
                self.customer() or ""
            ),
            "amount": lambda: self.choice(
                ["200", "200", '"151.5"', "150", "-1", "", '""', "1e3", "1.234", " 5"]
            ),
        }
        fallback_values = ["1/2/2021", "2022-02-03", "2/30/2023", "", '"a,""b"""', "7"]
        data_lines = [
            ",".join(
                generators.get(name, lambda: self.choice(fallback_values))()
                for name in columns
            )
            for _ in range(8)
        ]
        lines = self.sample(
            [*data_lines, "", "a,b", '"open,1,2,3', 'a"b,1,2,3', ",".join(columns)],
            self.randrange(12),
        )
        text = self.choice(["\n", "\r\n"]).join(
            [",".join(columns), *lines]
        ) + self.choice(["", "\n", "\r"])
        return self.choice(
            [
                *[text] * 8,
                "\ufeff" + text,
                "\n" + text,
                None,
                "",
                "\ufeff",
                "same",
                "same",
            ]
        )

    def body(self) -> str | None:
        def make_value():
            return self.choice([*TEXTS, *TEXTS, 12, True, None])

        def make_user():
            user = {
                "name": {"first": make_value(), "last": make_value()},
                "location": {
                    "country": make_value(),
                    "postcode": self.choice([7, "007"]),
                    "coordinates": {"latitude": -1.5},
                },
                "login": {"username": make_value(), "password": make_value()},
                "email": make_value(),
                "dob": {
                    "date": self.choice(["1990-02-03T00", "1990-02-30"]),
                    "age": self.choice([3, "3", 2**40]),
                },
            }
            return self.choice(
                [*[user] * 8, user | {"name": "Ana"}, user | {"login": [1]}, None, 5]
            )

        payload = json.dumps(
            {"results": [make_user() for _ in range(self.choice([1, 1, 3]))]}
        )
        invalid_payloads = [None, "", " ", "<html>", payload[:-9], payload + "}"]
        invalid_payloads += ["[]", "null", '{"results": []}', '{"results": 1}']
        return payload if self.random() < 0.75 else self.choice(invalid_payloads)

    def response(self, n: int) -> tuple:
        url = self.hot_or(
            "https://a.test/x", ["https://b.test", "no-scheme", "x://c.test/y://d/"]
        )
        fetched_at = START_TIME + timedelta(
            minutes=self.randrange(200), microseconds=self.randrange(2)
        )
        status = self.choice([200, 200, 200, 500, 404, None])
        return (
            n,
            self.hot_or(0, list(range(120))),
            self.randrange(1, 7),
            url,
            fetched_at,
            status,
            self.body(),
        )

    def stored_user(self) -> tuple:
        email = self.choice(
            [
                "",
                "x@y.INVALID",
                "plain",
                "a@b@ C.test ",
                *[f"{c}@m.test" for c in "aAbcdefghijÉé"],
            ]
        )
        username = self.choice([*TEXTS, "", "", *[f"u{n}" for n in range(40)]])
        return *self.choices(TEXTS, k=3), username, self.choice(TEXTS), email

    def user_file(self) -> str | None:
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerows(
            self.choices(TEXTS, k=self.choice([*[6] * 12, 5, 7]))
            for _ in range(self.randrange(1, 4))
        )
        content = buffer.getvalue()
        return self.choice(
            [
                *[content] * 6,
                content.rstrip("\r\n"),
                content + "\n",
                content + '"open',
                None,
                "",
            ]
        )

    def update(self, n: int) -> tuple:
        updated_at = START_TIME + timedelta(
            minutes=10 * self.randrange(60), microseconds=self.choice([0, 0, 1])
        )
        delay = timedelta(
            seconds=self.choice([-5, 0, 1, 1800, 3600, 3600.000001, 9000])
        )
        dataset = self.choice(
            [*["file_a", "file_b"] * 8, "file_c", "FILE_A", "", "a/b:é %"]
        )
        payload = self.choice([*TEXTS, None, "end\n", "end\r", "\r\r\n"])
        return (
            n * 7 % 401,
            self.hot_or(0, list(range(1, 30))),
            dataset,
            updated_at,
            updated_at + delay,
            payload,
        )

    def value(self) -> str | None:
        return self.choice(
            [
                "42",
                " 42.0\n",
                "4.2e1",
                "43",
                '"42"',
                "[42]",
                "042",
                "42 x",
                "null",
                '{"a":',
                "",
                None,
            ]
        )

    def index_request(self, n: int) -> tuple:
        doc = self.choice(
            [
                '{"a":1}',
                '{"a": 1}',
                ' {\n"é":"\\n"}',
                "{}",
                "[1]",
                '{"a":',
                '{"a":1}{}',
                "7",
                "",
                None,
            ]
        )
        key = self.hot_or("k", [None, None, None, "", "K", '{"a":1}'])
        return (
            n,
            self.choice(["notes", "Notes"]),
            self.choice(["t", None]),
            key,
            self.arrival(),
            doc,
        )
