"""Small synthetic input tables with hot keys, ties and deliberately corrupted values."""

import json
from datetime import date, timedelta
from random import Random

from freehold.feeds import AGENTS, LISTINGS, TRANSACTIONS
from tests.rows import agent, at, to_delimited_text, listing, transaction

_GENERIC_DIRTY_VALUES = [None, None, "", " ", "\t", "?", "ü😀" * 30]
_DIRTY_IDS = [
    "007",
    " 3 ",
    "-3",
    "3.0",
    "3\n",
    "٣",
    "9" * 18,
    "9" * 19,
    "0",
    "5000000000",
]
_DIRTY_NUMBERS = [
    "0",
    "-0",
    "-5",
    " 5. ",
    ".5",
    "+1.2E+3",
    "1e",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "1,000",
    "0x10",
    "2.01",
]
_DIRTY_COUNTS = [
    "0",
    "255",
    "256",
    "-1",
    "+2",
    " 2 ",
    "2.0",
    "32767",
    "32768",
    "-32768",
    "two",
]
_DIRTY_DATES = [
    "2024/1/5",
    " 2024-01-05 ",
    "2024.01.05",
    "2024-02-30",
    "2024-01-05 10:00",
    "2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2019-12-31",
    "2020-01-01",
    "2026-12-31",
    "2027-01-01",
]
_DIRTY_VALUES_BY_COLUMN = {
    **dict.fromkeys(("property_id", "transaction_id", "agent_id"), _DIRTY_IDS),
    **dict.fromkeys(
        (
            "price_local",
            "size_sqm",
            "sale_price_local",
            "commission_pct",
            "commission_amount",
        ),
        _DIRTY_NUMBERS,
    ),
    **dict.fromkeys(
        ("bedrooms", "bathrooms", "floor_number", "year_built", "experience_years"),
        _DIRTY_COUNTS,
    ),
    **dict.fromkeys(("listing_date", "transaction_date", "hire_date"), _DIRTY_DATES),
    "property_type": [" vlla ", "APARTMNT", "Availble", "loft"],
    "status": ["SOLD", " availble", "Let"],
    "payment_method": [" bank transfer ", "Instalment", "Cash\t"],
    "transaction_type": ["sale", "Sale ", "a/b=c%", "__HIVE_DEFAULT_PARTITION__"],
    "city": [
        "eastwick",
        "Eastwick ",
        "Eastwik",
        "Estwikc",
        "Éastwick",
        "Zürih",
        "Zurch",
        "Oz",
        "O",
    ],
    "country_code": [" UK", "uk", "UA", "FR"],
    "currency_code": ["gbp", " GBP ", "GBP (approx.)", "XXX"],
    "amenities": ["|", " LIFT | lift||Patio ", "Crèche", "x" * 600],
    "active": ["yes", " true ", "1", "0", "maybe"],
    "phone": ["N/A", " N/A ", "n/a", "12345"],
    "email": ["nobody", " SAM@homes.example "],
}
_LOCATIONS = [
    ("Eastwick", "UK", "GBP"),
    ("Eastwick", "UK", "GBP"),
    ("Zürich", "UAE", "AED"),
    ("Eastwick", "US", "USD"),
]


class _MessyRowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def key(self, max_key: int) -> int:
        """Return a skewed random key: about a third of the draws are the hot key, 1."""
        return 1 if self.random.random() < 1 / 3 else self.random.randint(2, max_key)

    def day(self) -> date:
        return date(2023, 1, 1) + timedelta(days=self.random.randrange(0, 900, 5))

    def spoil(self, row: dict, corruption_rate: float = 0.03) -> dict:
        return {
            column: (
                self.random.choice(
                    _GENERIC_DIRTY_VALUES + _DIRTY_VALUES_BY_COLUMN.get(column, []) * 2
                )
                if self.random.random() < corruption_rate
                else value
            )
            for column, value in row.items()
        }

    def listing(self) -> dict:
        property_id = self.key(260)
        choice = self.random.choice
        city, country, currency = _LOCATIONS[property_id % len(_LOCATIONS)]
        return self.spoil(
            listing(
                property_id=str(property_id),
                city=city,
                country_code=country,
                currency_code=currency,
                price_local=choice(["190000", "200000", "210000"]),
                size_sqm=str(self.random.randint(600, 760) / 10),
                bedrooms=choice("122"),
                amenities="|".join(
                    self.random.sample(["Lift", "Patio", "Spa"], choice([2, 3]))
                ),
                listing_date=self.day().isoformat(),
                agent_id=str(self.key(40)),
            )
        )

    def transaction(self) -> dict:
        property_id = self.key(280)
        price = self.random.randint(150, 250) * self.random.choice(
            [1000] * 20 + [10, 100_000]
        )
        _, country, currency = _LOCATIONS[property_id % len(_LOCATIONS)]
        return self.spoil(
            transaction(
                transaction_id=str(self.key(2000)),
                property_id=str(property_id),
                agent_id=str(self.key(44)),
                transaction_type=self.random.choice(["Sale", "Sale", "Rent"]),
                sale_price_local=str(price),
                currency_code=currency,
                commission_amount=str(
                    price * self.random.choice([0.02] * 8 + [0.01, 0.03])
                ),
                transaction_date=self.day().isoformat(),
                country_code=country,
            )
        )

    def agent(self) -> dict:
        agent_id = self.key(40)
        return self.spoil(
            agent(
                agent_id=str(agent_id),
                agency=f"Agency {agent_id % 7}",
                phone=(
                    "999 000 0000" if agent_id % 3 == 0 else f"+999-1000{agent_id // 2}"
                ),
                email=f"agent{(agent_id + 1) // 2}@homes.example",
            )
        )

    def staged(self, rows: list[dict]) -> list[dict]:
        """Add duplicates, non-contiguous ``stg_id`` values, and load dates that tie and are not in ``stg_id`` order."""
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        staged_rows = [
            row
            | {
                "stg_id": i * i + (i > 50) * 2**40,
                "load_date": at(
                    self.day().isoformat(), microseconds=self.random.choice([-1, 0, 0])
                ),
                "source_file": f"delivery_{self.key(9)}.csv",
            }
            for i, row in enumerate(rows)
        ]
        return self.random.sample(staged_rows, len(staged_rows))

    def rate(self) -> dict:
        choice = self.random.choice
        return {
            "base_currency": choice(["USD"] * 8 + [" usd", "GBP", None]),
            "target_currency": choice(
                ["GBP", "AED", "USD"] * 3 + ["gbp ", "QQQ", " ", None]
            ),
            "rate_to_base": choice(
                [self.random.uniform(0.5, 4)] * 12
                + [0.0, -1.0, float("nan"), float("inf"), None]
            ),
            "fetch_date": choice(
                [self.day() + timedelta(days=60)] * 12 + [date(2030, 1, 1), None]
            ),
        }

    def landed_lines(self) -> list[dict]:
        lines = []
        for feed, make_row in (
            (LISTINGS, self.listing),
            (TRANSACTIONS, self.transaction),
            (AGENTS, self.agent),
        ):
            for file_name, row_count in (
                (f"{feed.name} é+1.csv", 40),
                (f"_{feed.name}/B%.csv", 120),
                (f"{feed.name}.csv", 0),
            ):
                file_lines = to_delimited_text(
                    feed, [make_row() for _ in range(row_count)]
                ).split("\n")
                if row_count:
                    file_lines[5:5] = [
                        None,
                        "",
                        file_lines[0],
                        f'"{file_lines[1]}',
                        file_lines[2][:20],
                        feed.separator * (len(feed.fields) - 1),
                    ]
                lines += [
                    {
                        "file_name": file_name,
                        "line_no": line_no,
                        "feed": feed.name,
                        "line_text": line_text,
                    }
                    for line_no, line_text in enumerate(file_lines, start=1)
                ]
        lines.append(
            {
                "file_name": "other.csv",
                "line_no": 2,
                "feed": "Listings",
                "line_text": "a,b",
            }
        )
        return [
            line | {"landed_at": at("2026-07-01")}
            for line in self.random.sample(lines, len(lines))
        ]

    def payloads(self) -> list[dict]:
        payload = {
            "base": "USD",
            "date": "2026/1/5",
            "rates": {"GBP": 0.79, "aed": "3.6", "A": 0, "B": None, "C": [1], "": 2},
        }
        text = json.dumps(payload)
        bodies = [
            text,
            json.dumps(payload | {"note": {"base": 1}}, indent=1),
            None,
            "",
            "<html>",
            text[:-1],
            f"{text} x",
        ]
        bodies += [
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
            text.replace("base", "Base"),
            "null",
        ]
        bodies += [
            json.dumps(payload | {field: value})
            for field in payload
            for value in (None, 1, " ", [], {})
        ]
        rows = [
            {"payload_id": payload_id, "fetched_at": at("2026-01-05"), "body": body}
            for payload_id, body in enumerate(bodies)
        ]
        return rows + rows[:3]

    def log_entry(self, index: int) -> dict:
        choice = self.random.choice
        return {
            "log_id": index * 3,
            "package_name": choice(["nightly"] * 6 + ["Nightly", "weekly", None]),
            "run_start": choice([at("2026-01-01", minutes=index)] * 9 + [None]),
            "run_end": choice(
                [at("2026-01-01", minutes=index, microseconds=1500)] * 9 + [None]
            ),
            "rows_loaded": index,
            "status": choice(
                ["RUNNING"] * 4 + ["SUCCESS", "FAILED", "FAILED", "success", None]
            ),
            "error_message": choice([None, "disk\nfull"]),
        }


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _MessyRowGenerator(seed)
    snapshot_dates = [date(2026, month, 1) for month in (1, 2, 4, 5)]
    snapshots = [
        generator.agent() | {"snapshot_date": generator.random.choice(snapshot_dates)}
        for _ in range(300)
    ]
    return {
        "stg_listings": generator.staged(
            [listing(), *(generator.listing() for _ in range(700))]
        ),
        "stg_transactions": generator.staged(
            [generator.transaction() for _ in range(1500)]
        ),
        "stg_agents": generator.staged([generator.agent() for _ in range(200)]),
        "stg_currency": generator.staged([generator.rate() for _ in range(120)]),
        "listing_updates": generator.staged([generator.listing() for _ in range(500)]),
        "agent_snapshots": generator.staged(
            [*snapshots, agent(agent_id="none", snapshot_date=date(2026, 3, 1))]
        ),
        "landed_lines": generator.landed_lines(),
        "rate_payloads": generator.payloads(),
        "load_log": [generator.log_entry(i) for i in range(300)],
        "currency_names": [
            {"currency_code": code, "currency_name": code.title()}
            for code in ("GBP", "USD")
        ],
    }
