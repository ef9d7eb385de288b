"""Generate small versions of all input tables with frequent ties, hot keys and malformed values.

All card numbers, names and corrupted payloads are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.support import pushed, write_tables
from tillwatch.schemas import (
    FLAGS,
    LABEL_COLUMNS,
    MODEL_INPUTS,
    PAYMENT_SCHEMA,
    TIME,
    TRANSACTION_SCHEMA,
)

# Case, padding and Unicode normalization variants. The last two sort differently in UTF-8 and UTF-16.
TEXTS = ["Café", "Café", "café", " pad ", "", 'a "b", c\\', "12", "～", "\U0001f600"]

# The first date has a DST gap: 02:30 does not exist in New York, the test session's time zone.
DAYS = [
    datetime(2024, 3, 10),
    datetime(2024, 2, 29),
    datetime(2024, 5, 1),
    datetime(2023, 12, 31),
]

INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00",
    "2024-03-10 10:00:00.5",
    "2024-03-10 10:00:00\n",
    "2024-3-10 10:00:00",
    " ",
    "",
]

INVALID_JSON_OBJECTS = [
    "null",
    "7",
    '"text"',
    "[{}, 3]",
    "[null]",
    "{} {}",
    "{'amt': 1}",
    "prose\n",
    " ",
]
INVALID_BASE64 = ["e30", "e3 0=", "e30=\n", "e30=e30=", "_-8=", "====", "    "]


def write_edge_case_tables(folder, seed=1):
    generator = _DataGenerator(seed)
    return write_tables(
        folder,
        card_transactions=[{"id": n, **generator.transaction()} for n in range(400)],
        export_lines=[
            {
                "line_id": n,
                "file_name": f"export_{n // 50}.csv",
                "line": generator.csv_line(),
            }
            for n in range(150)
        ],
        inlet_requests=[
            {
                "request_id": n,
                "received_at": generator.arrival(),
                "body": generator.text_of(generator.sent()),
            }
            for n in range(200)
        ],
        stored_transactions=[{"doc_id": n, **generator.document()} for n in range(80)],
        raw_messages=generator.topic(200, lambda: generator.push(generator.sent())),
        feature_messages=generator.topic(80, generator.feature_payload),
        result_messages=generator.topic(
            300, lambda: generator.text_of(generator.result())
        ),
        alert_messages=generator.topic(80, lambda: generator.push(generator.record())),
        label_encoders=[
            {
                "column_name": name,
                "classes": sorted([*TEXTS[1:], "F", "M", "hot", "gone"]),
            }
            for name in LABEL_COLUMNS
        ],
        model_trees=[{"tree_id": n, "nodes": nodes} for n, nodes in enumerate(_TREES)],
        linear_models=[
            {"model_name": name, "intercept": intercept}
            | {f"w_{column}": weight for column, weight in zip(MODEL_INPUTS, weights)}
            for name, intercept, weights in _LINEAR_MODELS
        ],
    )


def _stump(feature, threshold, missing_child, *leaves):
    root = {"feature": feature, "threshold": threshold, "below": 1, "not_below": 2}
    return [{**root, "missing": missing_child}, *({"leaf": leaf} for leaf in leaves)]


_TREES = [
    [{"leaf": -0.25}],
    _stump("amt", 20.0, 1, -0.5, 0.5),
    _stump("merchant", 5.0, 2, 0.25, -0.25),
    _stump("zip", 500.0, 3, 0.125, -0.125, 0.5),
    _stump("time_duration", 5.0, 1, 8.0, 0.125),
    _stump("amt_zscore", -1e-05, 2, 0.0, 0.25),
    _stump("transaction_day_of_week", 3.0, 1, -0.25, 0.0),
    _stump("uncommon_merchant", 1.0, 1, 0.0, 0.25),
]

_LINEAR_MODELS = [
    ("flags", -1.0, (0.0, 1.0, 1.0, 1.0)),
    ("amount", -2.5, (0.125, -1.0, 0.5, 1e-07)),
]


class _DataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def hot_or(self, value):
        return "hot" if self.random() < 0.33 else self.rarely(value, None)

    def arrival(self):
        offset = self.choice(
            [0, 0, 1, 999, 1500, 3_600_000_000, 3_600_000_001, 7_200_000_000]
        )
        return self.choice(DAYS[:2]) + timedelta(
            hours=1, minutes=30, microseconds=offset
        )

    def number(self):
        return self.hot_or(
            self.rarely(f"t{self.randrange(70)}", "T1", " t1", "", "7", "true")
        )

    def transaction(self):
        time_of_day = timedelta(
            hours=self.choice([0, 2, 5, 6, 11, 12, 17, 18, 20, 21, 23]), minutes=30
        )
        string_columns = [
            name for name, data_type in PAYMENT_SCHEMA.items() if data_type == "string"
        ]
        edge_case_amounts = (0.0, -0.0, -8.5, 900.0, None)
        return {
            **{name: self.hot_or(self.choice(TEXTS)) for name in string_columns},
            TIME: self.rarely(self.choice(DAYS) + time_of_day, None),
            "cc_num": self.rarely(9_999_000_000_000_001 + self.randrange(9), None),
            "merchant": self.hot_or(self.choice([*TEXTS, *"abcdefghijklmn"])),
            "gender": self.rarely(self.choice("FM"), "m", "", None),
            "amt": self.rarely(
                self.choice([5.25, 19.99, 20.0, 75.5]), *edge_case_amounts
            ),
            "zip": self.rarely(self.randrange(1000), None),
            "lat": self.rarely(self.uniform(-90, 90), None),
            "city_pop": self.rarely(self.randrange(9000), 2**31 - 1, -(2**31), None),
            "dob": self.rarely(
                date(self.randrange(1950, 2000), 7, 4), date(2058, 1, 1), None
            ),
            "trans_num": self.number(),
            "is_fraud": self.rarely(int(self.random() < 0.3), None, 2, -1),
        }

    def as_sent(self):
        payment = self.transaction()
        timestamp = (payment[TIME] or DAYS[0]).isoformat(
            self.choice(" T")
        ) + self.choice(["", "Z"])
        return {
            **payment,
            TIME: self.rarely(timestamp, *INVALID_TIMESTAMPS),
            "dob": str(payment["dob"]),
        }

    def document(self):
        metadata = {
            "stored_at": self.arrival(),
            "trans_session": self.choice(["morning", "evening"]),
        }
        return {**self.as_sent(), **metadata, "is_fraud": self.random() < 0.2}

    def sent(self):
        known_labels = {
            name: self.choice(["hot", "F", *TEXTS[1:]]) for name in LABEL_COLUMNS
        }
        return self.mangled(
            {"Id": 1, **self.as_sent(), **self.choice([known_labels, known_labels, {}])}
        )

    def mangled(self, fields):
        for name in list(fields):
            if self.random() < 0.04:
                fields[name] = self.choice(
                    [None, "12", 12, 7.0, 7.5, True, [1], {name: 1}, 10**19]
                )
            elif self.random() < 0.01:
                fields[name.upper()] = fields.pop(name)
        return fields

    def record(self):
        label_codes = {
            name: self.rarely(self.randrange(12), -1, 12, 3.0, 2.5)
            for name in LABEL_COLUMNS
        }
        numeric_fields = {
            name: self.randrange(2) for name in (*FLAGS, "zip", "time_duration")
        }
        timestamps = {
            TIME: 1_710_037_800_123,
            "dob": self.choice([-1, 0, -86_400_001, 933_033_600_000]),
        }
        amounts = {
            "amt": self.choice([19.99, 20, 20.0]),
            "amt_zscore": self.choice([-1e-05, -1.0]),
        }
        return self.mangled(
            {
                "trans_num": self.number(),
                **label_codes,
                **numeric_fields,
                **timestamps,
                **amounts,
            }
        )

    def result(self):
        prediction = {
            "predictions": self.rarely(self.choice([0, 0.0, 0, 1, 1.0]), -1, 0.5)
        }
        score = {
            "probability": self.choice(
                [0, 1e-07, 0.25, 0.5, 1, round(self.random(), 2)]
            )
        }
        return self.mangled(
            {"trans_num": self.number(), "amt": 12.5, **prediction, **score}
        )

    def text_of(self, value):
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.rarely(None, 1)
        )
        malformed = [
            text[: self.randrange(len(text))],
            f"{text} x",
            f"{text},{text}",
            f"[[{text}]]",
        ]
        return self.rarely(
            self.rarely(text, f" {text}\n"), None, "", *malformed, *INVALID_JSON_OBJECTS
        )

    def push(self, value):
        text = self.text_of(value)
        return self.rarely(
            text and pushed(text), pushed(b"\xff\xfe{}"), *INVALID_BASE64
        )

    def feature_payload(self):
        records = [
            self.rarely(self.record(), {}) for _ in range(self.choice([0, 1, 1, 1, 4]))
        ]
        text = self.text_of(self.rarely(records, self.record()))
        return self.rarely(text and text.encode(), b'[{"trans_num": "\xff"}]')

    def csv_line(self):
        values = {"id": self.randrange(50), **self.transaction()}
        fields = [values.get(name) for name in TRANSACTION_SCHEMA]
        if self.random() < 0.4:
            edge_cases = [
                "+7",
                "7.",
                ".5",
                "1e3",
                "NaN",
                " 7",
                "7,5",
                "2147483648",
                "2023-02-29",
                '"',
            ]
            fields[self.randrange(len(fields))] = self.choice(edge_cases)
        buffer = io.StringIO()
        quoting = self.rarely(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        line = buffer.getvalue()
        header = ",".join(["", *list(TRANSACTION_SCHEMA)[1:]])
        return self.rarely(
            line, None, "", header, f"{line},", line[: self.randrange(len(line))]
        )

    def topic(self, count, make_payload):
        messages = [
            {"message_id": n, "publish_time": self.arrival(), "data": make_payload()}
            for n in range(count)
        ]
        return (
            messages
            + self.choices(messages, k=count // 4)
            + [messages[0]] * (count // 2)
        )
