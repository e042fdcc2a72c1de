"""Small random tables with ties, nulls, duplicates, invalid values and skew (one key has a third of the rows).

All data is synthetic, and the malformed fields and response bodies are intentional.
"""

import csv
import io
import json
import random
from datetime import timedelta

from shortfall.sources.schemas import REPORT_FIELDS
from tests.support import utc

DRUGS = range(95, 175)
CLASSES = [
    None,
    "",
    "OTHER",
    "All",
    "a",
    "A",
    "A ",
    "β-BLOCKERS",
    "É",
    "É",
    "X.Y, `Z`",
    "IT'S",
    "B\\C",
    "😀",
    "ｚ",
]
COMPANIES = [
    None,
    "",
    "ACME INC",
    "Acme Inc.",
    "BIRCH LTÉE",
    "CEDAR & CO.",
    "DOVE",
    "ELM",
    "FIR",
    "GUM",
]
BRANDS = [
    None,
    "",
    "NA",
    "ZORVÉTH",
    "axa forte",
    'BEX, "XR"',
    " COR ",
    "DOV\nPLUS",
    "ETH",
    "F\\G",
]
INGREDIENTS = [None, "", "alpha", *(f"INGREDIENT {number}" for number in range(30))]
LABELS = ["shortage"] * 8 + ["discontinuance"] * 2 + ["Shortage", "shortage ", "", None]
REASONS = [
    None,
    "",
    "None left",
    'Maker\'s "True" fault',
    "Cold\xa0store",
    "Line\\one\ntwo",
    "{not nested}",
]
FLAGS = [True, False, False, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    products, ingredients = generator.catalog()
    return {
        "reports": generator.stored_reports(),
        "report_updates": generator.updates(),
        "products": products,
        "ingredients": ingredients,
        "report_pages": generator.pages(),
        "catalog_payloads": generator.payloads(products, ingredients),
        "report_files": generator.files(),
        "published_scores": generator.scores(),
        "saved_model": generator.model(),
        "dashboard_filters": generator.filters(),
        "market_periods": generator.market_periods(),
        "report_filings": generator.filings(),
    }


class _EdgeCaseGenerator(random.Random):
    def skewed(self, values):
        """Return the last value with probability 1/3, otherwise a uniformly random value."""
        return values[-1] if self.random() < 1 / 3 else self.choice(values)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def din(self):
        drug = self.skewed(DRUGS)
        if self.random() < 0.08:
            return self.choice([None, "", "pending", "12.5", "1-2"])
        return self.choice([f"{drug:08d}", f"{drug}", f"{drug}.0", f" {drug} "])

    def date(self, step):
        """Generate a date on a 30-day grid aligned to the cutoff, to get ties, adjacent intervals and exact 90-day gaps."""
        if self.random() < 0.12:
            return self.choice(
                [
                    None,
                    None,
                    "",
                    " ",
                    "TBD",
                    "2023-02-30",
                    "01/02/2023",
                    "2023",
                    "2023-01-01T10:00",
                ]
            )
        time_suffix = self.choice(
            [
                "",
                "",
                "",
                "T00:00:00Z",
                " 00:00:00",
                "T19:00:00-05:00",
                "T00:00:00.250+05:30",
            ]
        )
        return f"{utc(2024, 1, 1) + timedelta(days=30 * step):%Y-%m-%d}{time_suffix}"

    def record(self, report_id):
        start_step = self.randint(-70, 25)
        return {
            "id": report_id,
            "din": self.din(),
            "en_drug_brand_name": self.choice(BRANDS),
            "company_name": self.skewed(COMPANIES),
            "atc_number": self.choice([None, "A01"]),
            "atc_description": self.skewed(CLASSES),
            "type": self.choice([{"label": self.choice(LABELS)}] * 20 + [None]),
            "status": self.choice(["active", "resolved", None]),
            "shortage_reason": self.choice(
                [{"en_reason": self.choice(REASONS), "fr_reason": None}] * 5 + [None]
            ),
            "anticipated_start_date": self.choice([None, self.date(start_step - 1)]),
            "actual_start_date": self.date(start_step),
            "actual_end_date": self.date(
                start_step + self.choice([-1, 0, 1, 1, 2, 3, 9])
            ),
            "resolved": self.choice(FLAGS),
            "avoided": self.choice([*FLAGS, *[False] * 6]),
            "tier_3": self.choice(FLAGS),
            "en_comments": self.choice([None, "", 'a, "b"\r\nc\\', " N/A", "N/A"]),
        }

    def as_text(self, record):
        def serialize_field(value):
            if value is None or self.random() < 0.05:
                return self.choice(
                    [
                        None,
                        "{}",
                        "[1]",
                        "shortage",
                        "{'label': 'shortage'",
                        "{'label': 1}",
                    ]
                )
            extra_fields = self.choice(
                [
                    {},
                    {"id": 1},
                    {"inner": {"label": "x", "en_reason": ["y", None]}, "on": True},
                ]
            )
            return repr(extra_fields | value)

        return record | {
            "type": serialize_field(record["type"]),
            "shortage_reason": serialize_field(record["shortage_reason"]),
        }

    def changed_at(self):
        return (
            None
            if self.random() < 0.1
            else utc(2023, 12, 1) + timedelta(hours=84 * self.randint(0, 20))
        )

    def stored_reports(self):
        rows = [
            self.as_text(self.record(2**33 + i)) | {"updated_at": self.changed_at()}
            for i in range(500)
        ]
        return self.with_repeats(rows)

    def updates(self):
        report_versions = {
            i: [self.record(2**33 + i) for _ in range(2)] for i in range(420, 560)
        }
        rows = [
            self.choice(report_versions[self.skewed(list(report_versions))])
            | {
                "update_id": update_id,
                "updated_at": self.changed_at(),
                "received_at": utc(2024, 1, 12),
            }
            for update_id in range(300)
        ]
        return self.with_repeats(rows)

    def catalog(self):
        products = [
            {
                "drug_code": drug_code,
                "drug_identification_number": self.din(),
                "company_name": self.skewed(COMPANIES),
                "class_name": self.choice(["Human", "Human", None]),
                "brand_name": self.choice(BRANDS),
            }
            for drug_code in self.sample(range(200), 180)
        ]
        ingredients = [
            {
                "seq": seq,
                "drug_code": self.choice([None, *range(200)]),
                "ingredient_name": self.skewed(INGREDIENTS),
            }
            for seq in self.sample(range(1000), 260)
        ]
        return products, ingredients

    def body(self, document):
        text = json.dumps(
            document, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.2:
            return self.choice(
                [
                    None,
                    "",
                    "<html>",
                    "null",
                    text[:-1],
                    text[: len(text) // 2],
                    text + "x",
                    text + text,
                ]
            )
        return text

    def partly(self, fields):
        return {
            name: value
            for name, value in self.sample(list(fields.items()), len(fields))
            if self.random() > 0.04
        }

    def pages(self):
        rows = []
        for page_id in range(120):
            records = [
                self.partly(
                    self.record(self.skewed(range(300))) | {"extra": [{"id": 1}]}
                )
                for _ in range(5)
            ]
            records[0]["din"] = self.choice(DRUGS)
            envelope = {
                "total": 30,
                "limit": 5,
                "total_pages": 6,
                "remaining": self.choice([9] * 6 + [0, -1, None]),
            }
            rows.append(
                {
                    "page_id": page_id,
                    "pull_id": self.skewed(range(14)),
                    "page_offset": self.choice([0, 0, 5, 10, 15, 20, 3, -5]),
                    "page_limit": self.choice([5] * 30 + [0, 10]),
                    "http_status": self.choice([200] * 9 + [399, 400]),
                    "body": self.body(
                        self.partly(
                            envelope
                            | {"data": self.choice([records] * 12 + [[], None])}
                        )
                    ),
                }
            )
        return rows

    def payloads(self, products, ingredients):
        ingredient_records = [
            {name: value for name, value in row.items() if name != "seq"}
            for row in ingredients
        ]
        sources = [
            ("drugproduct", products),
            ("activeingredient", ingredient_records),
        ] * 6 + [("DrugProduct", products)]
        rows = []
        for payload_id in self.sample(range(500), 60):
            endpoint, records = self.choice(sources)
            document = [
                self.partly(record)
                for record in self.sample(records, self.randint(0, 20))
            ]
            body = self.body(self.choice([document] * 12 + [{"error": "busy"}]))
            rows.append({"payload_id": payload_id, "endpoint": endpoint, "body": body})
        return rows

    def files(self):
        rows = []
        for file_id in range(20):
            header = list(self.partly(REPORT_FIELDS | {"extra, column": None}))
            buffer = io.StringIO()
            line_ending = self.choice(["\n", "\r\n"])
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
            writer.writerow(header)
            for _ in range(self.randint(0, 25)):
                record = self.as_text(
                    self.record(self.choice([*range(20), "draft", None, "1.5", 2**63]))
                )
                record["tier_3"] = self.choice(["TRUE", "false", "yes", "1", None])
                values = [record.get(name) for name in header]
                writer.writerow(
                    self.choice([values] * 10 + [values[:5], [*values, ""], []])
                )
            rows.append(
                {
                    "file_id": file_id,
                    "file_name": f"{file_id}.csv",
                    "content": buffer.getvalue(),
                }
            )
        return [*rows, {"file_id": 99, "file_name": "empty.csv", "content": ""}]

    def scores(self):
        boundary_scores = [
            None,
            float("nan"),
            0.0,
            1.0,
            0.7004,
            0.7005,
            0.7006,
            0.2995,
            0.0005,
            0.5,
        ]
        return [
            {
                "din": str(drug),
                "brand_name": self.choice(BRANDS),
                "atc_description": self.skewed(CLASSES),
                "prior_shortage_count": self.randint(0, 9),
                "manufacturer_count": self.choice([None, float("nan"), 1.0, 2.5]),
                "days_since_last_shortage": self.choice([None, 0.0, 1e-7, 1e21]),
                "risk_score": self.choice(
                    [self.skewed(boundary_scores), self.random()]
                ),
            }
            for drug in [*range(20, 160), DRUGS[-1], "00000101"]
        ]

    def model(self):
        terms = [
            "intercept",
            "prior_shortage_count",
            "manufacturer_count",
            "days_since_last_shortage",
            "resolved_rate",
        ]
        terms += [
            "retired_feature",
            "class_GONE",
            *(f"class_{name}" for name in CLASSES[1::2]),
            "class_OTHER",
        ]
        return [
            {
                "term": term,
                "mean": self.random(),
                "deviation": (
                    500.0 if term.startswith("days") else self.choice([0.0, 0.5, 3.0])
                ),
                "coefficient": self.uniform(-1, 1),
            }
            for term in terms
        ]

    def filters(self):
        return [
            {
                "filter_id": filter_id,
                "search_text": self.choice(
                    [
                        None,
                        "",
                        "",
                        "éth",
                        "FORTE$",
                        "(",
                        "[a",
                        '"xr"',
                        "\\\\",
                        "^ ",
                        "'",
                    ]
                ),
                "selected_class": self.choice(
                    [None, "All", "All", self.choice(CLASSES)]
                ),
                "min_risk": self.choice([None, 0, 30, 70, 100]),
            }
            for filter_id in range(40)
        ]

    def moment(self, min_step, max_step):
        return (
            None
            if self.random() < 0.2
            else utc(2024, 1, 1) + timedelta(days=30 * self.randint(min_step, max_step))
        )

    def market_periods(self):
        drug_codes = [None, *range(210, 20, -1)]
        rows = [
            {
                "drug_code": self.skewed(drug_codes),
                "entered_at": self.moment(-9, 3),
                "left_at": self.moment(-6, 6),
            }
            for _ in range(400)
        ]
        return self.with_repeats(rows)

    def filings(self):
        return [
            {"id": 2**33 + i, "filed_at": self.moment(-70, 25)} for i in range(30, 520)
        ]
