"""Builders for raw test tables. All names, numbers and corrupted values here are synthetic."""

import csv
import io
import json
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.landed import SCHEMAS
from tillhouse.warehouse.deliveries import (
    CARD_COLUMNS,
    DATE_JSON_FIELDS,
    PRODUCT_HEADERS,
)
from tillhouse.warehouse.rules import CARD_PROVIDERS, CATEGORIES, TIME_PERIODS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
# The feed spans a DST transition: London clocks jump from 01:00 to 02:00 on its second day.
FEED_START = datetime(2023, 3, 25)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "N/A",
    "A1B2C3D4E5",
    "Åsa 😀",
    'a, "b"\nc',
    "x" * 300,
]
EDGE_CASE_DATES = [
    *(
        "2001/3/4",
        "2001 march 04",
        "MARCH 2001 4",
        "03/04/2001",
        "13/04/2001",
        "4/4/2001",
        "4 March 2001",
    ),
    *(
        "March 4, 2001",
        "2001-03-04 10:00:00",
        " 2001-3-4 ",
        "1600-02-29",
        "9999-12-31",
        "1599-12-31",
        "2001-02-30",
    ),
    *(
        "2001-03-04 24:00:00",
        "2001-03-04\n",
        "2001 Mar 04",
        "٢٠٠١-03-04",
        "2001-03-04T10:00:00",
        "31/31/2001",
    ),
]
EDGE_CASE_PHONES = [
    "+44(0)20 7946 0123",
    "0044 20 7946 0123",
    "020\t7946\t0123 ext.123",
    "+49(0) 301234567",
    "202-555-0100",
]
EDGE_CASE_PRICES = [
    "£0",
    "-£2.005",
    "£1.005",
    "3£",
    "£1,249.00",
    "£ 5",
    "1e3",
    "£999999999.995",
    "£.5",
]
EDGE_CASE_WEIGHTS = [
    "1999.9999g",
    "2",
    "40kg",
    "140 kg",
    "12 x 100g",
    "77g .",
    "16oz",
    "-1ml",
    "3x2g",
    "2lb",
    "0 x 5kg",
]


def write_table(path, table_name, rows):
    """Write dict rows to a single Parquet file with the raw table's schema. Missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, **tables):
    """Write every raw table to `data_dir` and return its path. Tables that are not provided are empty."""
    for table_name in SCHEMAS:
        write_table(
            Path(data_dir) / f"{table_name}.parquet" / "part-0.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def make_uuid(number):
    return str(uuid.UUID(int=random.Random(number).getrandbits(128)))


def make_date_row(sale_id, sold_at, period="Morning"):
    sold_at = datetime.fromisoformat(sold_at) if isinstance(sold_at, str) else sold_at
    values = (
        f"{sold_at:%H:%M:%S}",
        str(sold_at.month),
        str(sold_at.year),
        str(sold_at.day),
        period,
        make_uuid(sale_id),
    )
    return dict(zip(DATE_JSON_FIELDS, values))


class EdgeCaseTables:
    """Generator of small tables dense in edge cases: nulls, ties, duplicates, hot keys and boundary values."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def all(self):
        feed = [self.message(number) for number in range(400)]
        dates = [self.date(self.random.randrange(250)) for _ in range(450)]
        cards = [self.card() for _ in range(90)]
        return {
            "legacy_orders": [self.order(number) for number in range(1500)],
            "legacy_users": [
                {"row_index": number**7 - 5, **self.user()} for number in range(130)
            ],
            "card_details": cards + cards[:10],
            "store_details": [
                {"store_number": number, **self.store()} for number in range(30)
            ],
            "product_details": [
                {"row_index": number, **self.product(20)} for number in range(45)
            ],
            "date_details": dates + dates[:20],
            "order_feed": self.random.sample(feed + feed[:60], 460),
            "store_api_log": [self.response(number) for number in range(300)],
            "bucket_objects": [self.bucket_object(number) for number in range(90)],
            "card_documents": [self.document(number) for number in range(12)],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.8 else self.pick(*edge_cases)

    def key(self, num_keys):
        """Return a skewed random key below `num_keys`: 0 a third of the time, otherwise uniform."""
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(num_keys)

    def uuid(self, number):
        text = make_uuid(number)
        return self.mostly(
            text,
            text.upper(),
            f" {{{text}}} ",
            text.replace("-", ""),
            text[1:],
            f"{text}\n",
            None,
        )

    def code(self, prefix, number):
        return self.mostly(
            f"{prefix}{number}",
            f"{prefix.lower()}{number}",
            f"{prefix}{number} ",
            "😀",
            "ｚ",
            None,
        )

    def day(self):
        return self.mostly(
            f"{self.random.randrange(2005, 2023)}-06-15", None, "", *EDGE_CASE_DATES
        )

    def instant(self):
        half_hours = self.random.randrange(150)
        jitter_us = self.mostly(0, 1, -1)
        return FEED_START + timedelta(minutes=30 * half_hours, microseconds=jitter_us)

    def name(self):
        return {
            "first_name": self.mostly(
                self.pick("Ann", "Bo", "Éva"), " ann ", "ÉVA", *EDGE_CASE_TEXTS
            ),
            "last_name": self.mostly(
                self.pick("Ash", "Birch", "Cedar", "Elm"), *EDGE_CASE_TEXTS
            ),
        }

    def line(self, sales):
        user_id = self.key(70)
        return {
            "date_uuid": self.uuid(self.key(sales)),
            "user_uuid": self.uuid(user_id),
            "card_number": self.mostly(
                4000 + user_id,
                None,
                -1,
                4000 + user_id // 3 * 3,
                (2**63 - 1) * (user_id < 5) or None,
            ),
            "store_code": self.code("S", self.key(14)),
            "product_code": self.code("P", self.key(24)),
            "product_quantity": self.mostly(
                self.pick(1, 2), None, 0, -3, 32767, -32768, 32768
            ),
        }

    def order(self, number):
        return {"row_index": number, **self.name(), **self.line(270)}

    def message(self, number):
        return {
            **self.line(60),
            "message_id": number,
            "received_at": self.instant(),
            "kind": self.mostly(
                self.pick("new", "new", "new", "amend", "cancel"), None, "NEW"
            ),
            "row_index": self.mostly(
                self.pick(self.key(1500), 5_000_000_000 + self.key(90)), None, -7
            ),
            "sold_at": self.mostly(self.instant(), None, datetime(2021, 5, 1)),
        }

    def user(self):
        return {
            **self.name(),
            "date_of_birth": self.mostly(
                self.pick("2001-03-04", "1990-01-01", "1985-07-07"),
                None,
                *EDGE_CASE_DATES,
            ),
            "address": self.pick(*EDGE_CASE_TEXTS),
            "country_code": self.mostly(
                self.pick("GB", "GGB", "DE"), "gb", "A1B2C3D4E5\n", *EDGE_CASE_TEXTS
            ),
            "phone_number": self.mostly(
                f"(0161) 496 01{self.random.randrange(10, 30)}",
                None,
                "",
                *EDGE_CASE_PHONES,
            ),
            "join_date": self.day(),
            "user_uuid": self.uuid(self.random.randrange(90)),
        }

    def card(self):
        number = str(4000 + self.random.randrange(75))
        return {
            "card_number": self.mostly(
                number,
                f"??{number}",
                f"00{number}",
                "000",
                "9" * 38,
                "9" * 39,
                "4*",
                None,
            ),
            "expiry_date": self.mostly(
                self.pick("02/20", "12/21"), "13/21", " 01/30", "1/22", None
            ),
            "card_provider": self.mostly(
                self.pick(*CARD_PROVIDERS), "maestro", *EDGE_CASE_TEXTS
            ),
            "date_payment_confirmed": self.pick(self.day(), "2020-01-01"),
        }

    def store(self):
        return {
            "address": self.pick(*EDGE_CASE_TEXTS),
            "longitude": self.mostly("-1.25", "NaN", "12d", " 3 ", "1.", None),
            "lat": self.mostly(None, *EDGE_CASE_TEXTS),
            "locality": self.pick("Ashby", "ashby", *EDGE_CASE_TEXTS),
            "store_code": self.code("S", self.random.randrange(12)),
            "staff_numbers": self.mostly(
                self.pick("3", "9"), "0", "3n9", "40000", "J 7", None
            ),
            "opening_date": self.day(),
            "store_type": self.pick(
                "Local", "Outlet", "Web Portal", "web portal", None
            ),
            "latitude": self.pick("51.28563", "N/A"),
            "country_code": self.pick("DE", "DE", "GB", None),
            "continent": self.pick("eeEurope", "eeAmerica", "eeAsia", None),
        }

    def product(self, num_codes):
        return {
            "product_name": self.mostly(
                self.pick("Grey tent", "Mini kettle"), *EDGE_CASE_TEXTS
            ),
            "product_price": self.mostly(
                self.pick("£1.10", "£3.30"), None, *EDGE_CASE_PRICES
            ),
            "weight": self.pick(None, *EDGE_CASE_WEIGHTS),
            "category": self.mostly(
                self.pick(*CATEGORIES[:3]), "DIY", *EDGE_CASE_TEXTS
            ),
            "ean": self.pick("0012", " 7 ", "1-2", None),
            "date_added": self.day(),
            "uuid": self.uuid(1),
            "removed": self.mostly(
                "Still_avaliable", "Still_available", "Removed", None
            ),
            "product_code": self.code("P", self.random.randrange(num_codes)),
        }

    def date(self, sale_id):
        sold_at = datetime(
            self.pick(2019, 2021, 2022),
            self.pick(1, 3, 10, 12),
            self.pick(1, 27, 31),
            self.key(3),
            30,
        )
        period = self.mostly(self.pick(*TIME_PERIODS), *EDGE_CASE_TEXTS)
        row = {
            **make_date_row(sale_id, sold_at, period),
            "date_uuid": self.uuid(sale_id),
        }
        overrides = [
            {"sale_month": "02"},
            {"sale_day": " 007"},
            {"sale_day": "0"},
            {"sale_year": "1599"},
        ]
        return row | self.mostly(
            {},
            *overrides,
            {"sale_time": "24:00:00"},
            {"sale_time": " 10:00:00"},
            {"sale_year": None},
        )

    def response(self, number):
        store = {
            **self.store(),
            "store_code": "S1",
            "store_type": self.mostly("Local", None),
            "unknown": [1, {}],
        }
        store["staff_numbers"] = self.mostly(3, "3", "9")
        is_count_request = self.random.random() < 0.1
        body = json.dumps(
            {"number_stores": self.mostly(5, "3", 0, "many")}
            if is_count_request
            else store
        )
        path = self.mostly(
            f"/store_details/{self.key(7)}",
            "/store_details/002",
            "/store_details/1\n",
            "/other",
        )
        return {
            "response_id": number,
            "crawl_id": self.key(6),
            "request_path": "/number_stores" if is_count_request else path,
            "status_code": self.mostly(200, None, 404, 429, 503),
            "fetched_at": self.instant(),
            "body": self.mostly(
                body,
                body[:-1],
                f"{body} x",
                f"{body},{body}",
                f"[{body}]",
                "null",
                "{}",
                "",
                None,
            ),
        }

    def csv_body(self):
        headers = self.random.sample(
            [*PRODUCT_HEADERS.items(), ("note", "note")], self.mostly(11, 9)
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.pick("\n", "\r\n"),
            quoting=self.pick(0, csv.QUOTE_ALL),
        )
        writer.writerow(header for _, header in headers)
        for number in range(self.random.randrange(9)):
            record = {"row_index": number or "first", **self.product(28)}
            cells = [record.get(column) for column, _ in headers]
            writer.writerow(self.mostly(cells, cells[1:], [*cells, "x"], []))
        return buffer.getvalue()

    def json_body(self):
        rows = [
            self.date(self.key(self.pick(60, 300)))
            for _ in range(self.random.randrange(12))
        ]
        records = [
            {
                field: row[name]
                for name, field in DATE_JSON_FIELDS.items()
                if self.key(99) != 1
            }
            for row in rows
        ]
        for record in records[:3]:
            record["month"] = 3
        columns = {field: {} for field in DATE_JSON_FIELDS.values()}
        for index, record in enumerate(records):
            for field, value in record.items():
                columns[field][str(index)] = value
        body = json.dumps(
            self.pick(
                [*records, None, 7, "{}"], {"extra": {"99": 1}, "version": 2, **columns}
            )
        )
        return self.mostly(body, body[:-2], f"{body}]", "", "3", '{"month": [1]}', None)

    def bucket_object(self, number):
        content_type, body = self.pick(
            ("text/csv", self.csv_body()), ("application/json", self.json_body())
        )
        return {
            "object_id": number,
            "uri": self.mostly(
                f"s3://drop/a/{number}.txt",
                "s3://drop/",
                "s3:///x",
                "x s3://a/b",
                "s3://a//b\n",
            ),
            "content_type": self.mostly(content_type, None, "TEXT/CSV"),
            "modified_at": self.pick(self.instant(), FEED_START + timedelta(days=1)),
            "body": body,
        }

    def page(self):
        columns = self.random.sample(
            [*CARD_COLUMNS, "note"], self.mostly(5, 3)
        ) + self.mostly([], ["card_number"])
        rows = [
            [self.card().get(name) or "" for name in columns]
            for _ in range(self.random.randrange(8))
        ]
        lines = [
            "\t".join(self.mostly(cells, cells[:2], [*cells, "x"], columns))
            for cells in rows
        ]
        return "\n".join(["Card register", "\t".join(columns), *lines, "", "Page 1"])

    def document(self, number):
        pages = [
            self.mostly(self.page(), None, "", "Cover")
            for _ in range(self.random.randrange(5))
        ]
        return {
            "document_id": number,
            "uri": f"file:///{number}.pdf",
            "pages": self.mostly(pages, None),
        }
