"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the names, addresses, phone numbers and corrupted text.
"""

import json
import random
from datetime import timedelta

from marketloom.plans.ingestion.feeds import FEEDS_BY_NAME, INCOME, OVERVIEW, PRICES
from marketloom.sources import schemas
from tests.support import at, day, make_response

NAN, INF = float("nan"), float("inf")
COMPANIES = [
    "AAA",
    "BBB",
    "CCC",
    "DDD.B",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "FLAT",
    "TWIN",
    "Éß",
]
EDGE_CASE_TICKERS = [
    "aaa",
    " AAA",
    "Bbb ",
    "",
    "  ",
    "éß",
    "AAA\n",
    "\tCCC",
    "\U0001f600",
    "￠",
]
VALID_NUMBERS = [
    "12",
    "+.85",
    " 1.25e1 ",
    "3.90",
    "3.9",
    "-0",
    "0",
    "7.",
    "-4E-2",
    15,
    2.5,
    -3,
    "0012",
]
INVALID_NUMBERS = [
    "None",
    "-",
    ".",
    "NaN",
    "12d",
    "1,000",
    "1_000",
    "",
    "1e999",
    "12\n",
    "\t3",
    "0x1F",
    "١٢",
    "inf",
    True,
]
VALID_DATES = [
    "2024-09-30",
    "2024-9-30",
    "2024-06-30",
    "2024-06-29",
    "2023-09-30",
    "2023-6-1",
    "2024-02-29",
    "2023-12-31",
]
INVALID_DATES = [
    "2023-02-29",
    "2024-03",
    " 2024-01-02",
    "2024-01-02\n",
    "2024-01-02T00:00",
    "24-1-2",
    "",
    None,
    20240102,
]
INVALID_RECORDS = [None, 0, "withheld", "{}", "", [], [{"date": "2024-01-01"}], True]
LABELS = ["FINANCE", "FINANCE", "FINANCE", "finance", "ENERGY", "", "None", None]
CIK_VALUES = [
    "0000000012",
    "12",
    "0000000034",
    "0000000000",
    "None",
    None,
    "12 ",
    "56",
    "0000000078\n",
    "9" * 25,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<p>busy</p>",
    '{"data": [',
    "{'Symbol': 'AAA'}",
    "[]",
    "null",
    "7",
    '"Note"',
    "{}",
]
HTML_PIECES = [
    *[
        "Item 1A.",
        "ITEM 7.",
        "item 12B.",
        "Item 123.",
        "Item 1a.",
        "Item",
        "Item 2.x",
        "İtem 3.",
        "Item 4.\u2028",
    ],
    *[
        "<p>",
        "</p>",
        "<br\n/>",
        "<!-- a <b> c -->",
        "<SCRIPT>if (a < b) x('<p>')</script >",
        "<style a>\np{}</STYLE>",
    ],
    *[
        "<styled>x</styled>",
        "<!--",
        "-->",
        "<",
        ">",
        "&amp;lt;",
        "&lt;b&gt;",
        "&nbsp;",
        "&copy;",
        "&#39;",
        "&AMP;",
    ],
    *[
        "\u00a0",
        "\r\n\t",
        "\x0b",
        "\u2003",
        "Ünï",
        "株式",
        "\u212aelvin",
        "\U0001f600",
        "R&D",
        "$1",
        "\\1",
        "—",
    ],
    *[
        "ann@a.example.",
        "a@b.example1x@c.example",
        "x@y.z",
        "555-555-0100@a.example",
        "@",
        "b%c+d@e-f.g.example-",
    ],
    *[
        "555-555-0101",
        "(555) 555-0102",
        "555.555.0103.",
        "1555-555-0104",
        "555-555-01055",
        "9(555) 555-0106",
    ],
    *["555-555.0107", "555-555-0108-555-555-0109", "555-555-0110(555) 555-0111"],
]
WORDS = [
    "risk",
    "Rates",
    "the",
    "THE",
    "cash",
    "debt",
    "2024",
    "growth.",
    "loans,",
    "naïve",
    "a-b",
    "\u212a",
    "İ",
]


def generate_messy_tables(seed):
    """Generate rows for all input tables, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    responses = generator.responses()
    return {
        "api_responses": responses,
        "request_manifest": generator.choices(responses, k=60)
        + [make_response(0, "prices", "NEVER", None)],
        "stock_prices_raw": generator.stored(
            schemas.STOCK_PRICES, generator.bars(day("2024-09-18"), 14)
        ),
        "market_data_raw": generator.stored(
            schemas.MARKET_DATA, generator.bars(day("2024-07-20"), 130)
        ),
        "company_overview_raw": generator.stored(
            schemas.COMPANY_OVERVIEW, generator.companies()
        ),
        "income_statement_raw": generator.stored(
            schemas.INCOME_STATEMENTS, generator.reports()
        ),
        "economic_indicators_raw": generator.stored(
            schemas.ECONOMIC_INDICATORS, generator.observations()
        ),
        "filing_documents": generator.filings(),
        "passage_vectors": generator.passages(),
        "analyst_questions": generator.questions(),
        "relevance_labels": generator.labels(),
        "access_grants": generator.grants(),
        "corporate_actions": generator.notices(),
    }


class _MessyDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def ticker(self, *extra_values):
        return self.mostly(
            self.choice(COMPANIES[:4]),
            COMPANIES + EDGE_CASE_TICKERS + [*extra_values] * 5,
            0.4,
        )

    def instant(self):
        start = self.choice(
            [
                "2024-11-27",
                "2024-11-30T23:00",
                "2024-12-01",
                "2024-12-01T22:00",
                "2024-12-09",
            ]
        )
        return at(start) + timedelta(
            minutes=self.choice([0, 0, 59, 60, 61, 125]),
            microseconds=self.choice([0, -1]),
        )

    def with_copies(self, rows, key_columns):
        """Deduplicate rows on ``key_columns``, then add some exact duplicates and randomise the order."""
        distinct = list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
        with_duplicates = distinct + self.choices(distinct, k=len(distinct) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def stored(self, table, rows):
        def add_lineage(row):
            loaded_at = self.mostly(self.instant(), [at("2099-01-01")], 0.05)
            lineage = {
                "ingestion_id": self.choice("xyz"),
                "source_system": self.choice("AB"),
                "endpoint_name": "E",
            }
            return {**row, **lineage, "loaded_at": loaded_at}

        return self.with_copies(map(add_lineage, rows), [*table.key, "loaded_at"])

    def bars(self, start_date, num_days):
        base_prices = [round(self.uniform(40, 60), 1) for _ in range(num_days)]
        for offset in range(num_days):
            for ticker in COMPANIES + [self.ticker(), self.ticker()]:
                if (
                    offset % 7 == 1
                    or self.random() < 0.06
                    or (ticker == "HHH" and offset > num_days / 3)
                ):
                    continue
                close = self.mostly(
                    round(base_prices[offset] + self.uniform(-9, 9)), [5.0, 400.0], 0.02
                )
                close = {
                    "FLAT": 10.0 + (offset == 100),
                    "TWIN": base_prices[offset],
                    "GGG": base_prices[offset],
                }.get(ticker, close)
                row = dict(
                    zip(
                        schemas.BAR_VALUE_COLUMNS,
                        (
                            close,
                            close + 1,
                            close - 1,
                            close,
                            self.choice([0, 7, 2**40]),
                        ),
                    )
                )
                if self.random() < 0.1:
                    row[self.choice(schemas.PRICE_COLUMNS)] = self.choice(
                        [None, NAN, INF, -INF, 0.0, -1.0, 1e3]
                    )
                row["volume"] = self.mostly(row["volume"], [-1], 0.02)
                yield {
                    **row,
                    "ticker": ticker,
                    "trade_date": start_date + timedelta(days=offset),
                }

    def amount(self):
        return self.mostly(
            float(self.choice([100, 100, 100, 101, 400])),
            [None, 0.0, -0.0, -50.0, 12.0],
        )

    def sent_value(self, data_type):
        if data_type == "string":
            return self.mostly(
                self.choice(LABELS),
                [12, True, {"b": 1, "a": [2]}, 'Say "hi" 株式\n'],
                0.1,
            )
        valid, invalid = (
            (VALID_DATES, INVALID_DATES)
            if data_type == "date"
            else (VALID_NUMBERS, [*INVALID_NUMBERS, None, [1], {}])
        )
        return self.mostly(self.choice(valid), invalid, 0.3)

    def record(self, field_mapping, table):
        fields = {
            name: self.sent_value(table.columns[column])
            for column, name in field_mapping.items()
        }
        fields[self.choice(["extra", "Extra", "", "a.b"])] = self.choice(
            [None, 1, {"Note": "nested"}]
        )
        return self.mostly(
            {name: value for name, value in fields.items() if self.random() < 0.9},
            [{}],
            0.03,
        )

    def overview(self):
        return {
            **self.record(OVERVIEW.members, OVERVIEW.table),
            **dict.fromkeys(
                ["Name", "Exchange", "Sector", "Industry"],
                self.mostly("Same", [None, "same"], 0.3),
            ),
            "Symbol": self.mostly(self.ticker("NEW1", "NEW2"), [None, 5, ["AAA"]], 0.1),
            "CIK": self.choice([*CIK_VALUES, 34]),
            "Description": self.choice(
                ["Lends cash", "Drills oil \U0001f600\n", "", None, 4, {"text": "x"}]
            ),
            "SharesOutstanding": self.sent_value("double"),
            "DividendYield": self.sent_value("double"),
            "Ratings": self.choice(
                [
                    {"buy": self.sent_value("double")},
                    {"Buy": 1},
                    [3],
                    '{"buy": 1}',
                    None,
                ]
            ),
            "Listings": self.choice(
                [[], ["X", "Y"], [5, None, "Z"], "X", '["X"]', {"0": "X"}, None]
            ),
        }

    def payload(self, record):
        return self.mostly(json.dumps(record), ["{cut", "[]", "null", ""], 0.1)

    def companies(self):
        for symbol in COMPANIES * 2 + EDGE_CASE_TICKERS + ["LONE"]:
            yield {
                "symbol": symbol,
                "company_name": self.mostly(f"{symbol} & Co", [None]),
                "market_capitalization": self.amount(),
                "cik": self.choice(CIK_VALUES),
                "sector": self.mostly("FINANCE", LABELS, 0.5),
                "industry": self.mostly("BANKS", LABELS),
                "beta": self.amount(),
                "fifty_two_week_high": self.choice([None, 50.0, 401.0, 1e3]),
                "fifty_two_week_low": self.choice([None, 4.0, 4.0, 50.0]),
                "raw_payload": self.payload(self.overview()),
            }

    def reports(self):
        quarter_ends = [
            day(f"{year}-{month:02d}-28")
            for year in (2022, 2023, 2024)
            for month in (3, 6, 9, 12)
        ]
        for ticker in [*COMPANIES, "aaa", None, "AAA"]:
            for report_type, period_ends in (
                ("QUARTERLY", quarter_ends),
                ("ANNUAL", quarter_ends[3::4] * 2),
            ):
                for end in period_ends:
                    edge_case_dates = [
                        None,
                        end + timedelta(days=2),
                        end - timedelta(days=31),
                        end - timedelta(days=90),
                    ]
                    yield {
                        "ticker": ticker,
                        "report_type": self.mostly(report_type, ["annual"], 0.02),
                        "fiscal_date_ending": self.mostly(end, edge_case_dates, 0.2),
                        "reported_currency": self.mostly(
                            None if ticker == "BBB" else "USD", ["EUR", "usd"], 0.05
                        ),
                        **{column: self.amount() for column in schemas.AMOUNT_COLUMNS},
                        "raw_payload": self.payload(
                            self.record(INCOME.members, INCOME.table)
                        ),
                    }

    def observation(self):
        return self.record(
            {"observation_date": "date", "observation_value": "value"},
            schemas.ECONOMIC_INDICATORS,
        )

    def observations(self):
        dates = [
            "2023-02-28",
            "2024-02-28",
            "2024-02-29",
            "2023-09-30",
            "2024-09-30",
            "2024-10-15",
            "2025-09-30",
        ]
        for name in ["CPI", "CPI", "cpi", "REAL_GDP", "UNEMPLOYMENT_RATE"]:
            for observation_date in dates[4:] if name == "REAL_GDP" else dates:
                yield {
                    "indicator_name": name,
                    "observation_date": self.mostly(
                        day(observation_date), [None], 0.08
                    ),
                    "observation_value": self.mostly(self.amount(), [None, 0.0]),
                    "unit": "index",
                    "series_interval": "monthly",
                    "raw_payload": self.payload(self.observation()),
                }

    def sent_bar(self):
        names = PRICES.members.values()
        fields = {
            name: self.mostly(
                self.choice([*VALID_NUMBERS, None]), INVALID_NUMBERS, 0.02
            )
            for name in names
        }
        invalid_volumes = [
            "12.0",
            12.0,
            "1e3",
            None,
            "",
            str(2**63),
            2**63,
            "1 2",
            True,
        ]
        fields["5. volume"] = self.mostly(
            self.choice(["7", 7, " +3 ", "-1", str(2**40)]), invalid_volumes, 0.06
        )
        fields.pop(self.mostly(None, list(fields), 0.04), None)
        return {
            **fields,
            **self.mostly({}, [{"6. split": None}, {"Information": "late"}]),
        }

    def several(self, make_record):
        return [
            self.mostly(make_record(), INVALID_RECORDS, 0.04)
            for _ in range(self.choice([0, 1, 2, 2, 3]))
        ]

    def body(self, feed):
        if feed == "overview":
            return self.overview()
        if feed == "prices":
            bars = self.several(self.sent_bar)
            body = {
                "Time Series (Daily)": {
                    self.mostly(self.choice(VALID_DATES), INVALID_DATES[:7], 0.04): b
                    for b in bars
                }
            }
        elif feed == "income":
            body = {
                name: self.several(lambda: self.record(INCOME.members, INCOME.table))
                for name in INCOME.containers
            }
            body["symbol"] = self.ticker(None, 7)
        else:
            body = {
                "unit": self.choice(["percent", "", None, 0, False]),
                "data": self.several(self.observation),
            }
        corrupted_field = self.mostly(None, list(body), 0.15)
        return {
            name: (
                self.choice([None, [], {}, "[]", "{}"])
                if name == corrupted_field
                else value
            )
            for name, value in body.items()
            if self.random() < 0.95
        }

    def responses(self):
        rows = []
        for response_id in self.sample(range(-5, 2000), 600):
            feed = self.mostly(
                self.choice(list(FEEDS_BY_NAME)), ["news", "Prices", ""], 0.02
            )
            notices = [
                {"Note": None},
                {"Note": "wait"},
                {"Information": "used up", "Note": "x"},
                {"Information": 5},
            ]
            body = {
                **self.body(feed),
                **self.mostly({}, [*notices, {"note": "fine"}], 0.08),
            }
            body_json = json.dumps(
                body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
            )
            entity = (
                self.choice(["CPI", "CPI", "cpi"])
                if feed == "indicators"
                else self.ticker()
            )
            row = make_response(
                response_id,
                feed,
                entity,
                self.mostly(body_json, MALFORMED_BODIES, 0.08),
            )
            row["fetched_at"] = self.instant()
            row["endpoint"] = self.mostly(row["endpoint"], ["OTHER"], 0.05)
            row["http_status"] = self.mostly(200, [None, 204, 399, 400, 599, 600], 0.1)
            row["series_interval"] = (
                self.choice(["monthly", "annual", None])
                if feed == "indicators"
                else None
            )
            rows.append(row)
        return rows

    def filings(self):
        lengths = [1, 40, 41, 199, 200, 201, 360, 361, 777]
        bodies = [" ".join(self.choices(WORDS, k=length)) for length in lengths] + [
            None,
            "",
            "<p> </p>",
            "— …",
        ]
        for _ in range(40):
            fragments = self.choices(HTML_PIECES + WORDS, k=self.choice([2, 30]))
            bodies.append(
                "".join(fragment + self.mostly(" ", [""]) for fragment in fragments)
            )
        rows = [
            {
                "filing_id": self.randrange(-3, 130),
                "ticker": self.ticker(None),
                "form_type": self.choice(["10-K", None]),
                "filed_date": self.mostly(
                    day("2024-07-10") + timedelta(days=self.randrange(150)), [None]
                ),
                "fetched_at": self.instant(),
                "contact": self.mostly(self.contact(), [None]),
                "body": body,
            }
            for body in bodies * 2
        ]
        return self.with_copies(rows, ["filing_id", "fetched_at"])

    def contact(self):
        return {
            "full_name": self.choice(
                ["Ann Example", " ann example", "", "Zoë 株", None]
            ),
            "email": self.choice(
                ["ann@a.example", "a@b@c.example\n", "none", "", "end@", None]
            ),
            "phone": self.choice(
                [
                    "(555) 555-0100",
                    "0101",
                    "12",
                    "+1 555\n555 0102 x",
                    "٣٣٣٣ 12345",
                    "",
                    None,
                ]
            ),
        }

    def embedding(self):
        values = [self.gauss(0, 1) for _ in range(64)]
        fixed_vectors = [
            [1.0, *[0.0] * 63],
            [4.0, *[0.0] * 63],
            [-1.0] * 64,
            [1e-40] * 64,
            [3e38] * 64,
        ]
        invalid_vectors = [None, [], values[:32], [0.0] * 64, [*values, 1.0]]
        invalid_vectors += [
            [invalid_value, *values[1:]] for invalid_value in (None, NAN, -INF)
        ]
        return self.mostly(values, fixed_vectors * 3 + invalid_vectors, 0.4)

    def text(self, num_words):
        random_text = " ".join(self.choices(WORDS, k=num_words))
        return self.mostly(
            random_text, [None, "", " \t", "— …", "stock\nwording\u00a0risk"], 0.3
        )

    def searchable(self):
        filters = {
            "ticker": self.ticker(None),
            "form_type": self.choice(["10-K", "8-K", None]),
        }
        return {**filters, "embedding": self.embedding()}

    def passages(self):
        return [
            {
                **self.searchable(),
                "passage_id": passage_id,
                "filing_id": self.randrange(50),
                "filed_date": self.choice([day("2024-01-05"), day("2025-03-01"), None]),
                "passage_text": self.text(self.choice([3, 50, 100, 301])),
            }
            for passage_id in self.sample(range(-10, 200), 150)
        ]

    def questions(self):
        return [
            {
                **self.searchable(),
                **self.mostly({}, [{"ticker": None, "form_type": None}], 0.6),
                "question_id": question_id,
                "asked_at": self.instant(),
                "role_name": self.choice(
                    ["research", "research", "trainee", "guest", "nobody", None]
                ),
                "question_text": self.mostly(self.text(3), ["unheard of"], 0.1),
            }
            for question_id in range(-2, 38)
        ]

    def labels(self):
        return [
            {
                "question_id": self.randrange(20, 42),
                "passage_id": self.randrange(40),
                "relevant": self.choice([0, 1, 1, None, 2]),
                "judged_at": self.instant(),
            }
            for _ in range(900)
        ]

    def grants(self):
        return [
            {
                "role_name": self.choice(
                    ["research", "research", "trainee", "guest", "Research"]
                ),
                "ticker": self.ticker(),
                "granted_at": self.instant(),
                "revoked_at": self.mostly(None, [self.instant()], 0.4),
            }
            for _ in range(40)
        ]

    def notices(self):
        effective_dates = [
            "2024-07-20",
            "2024-09-21",
            "2024-09-25",
            "2024-10-05",
            "2024-12-31",
            "2025-01-01",
        ]
        return [
            {
                "action_id": action_id,
                "ticker": self.ticker(None),
                "effective_date": self.mostly(
                    day(self.choice(effective_dates)), [None]
                ),
                "split_ratio": self.mostly(
                    self.choice([2.0, 0.25, 4.0, 1.0]), [None, 0.0, -2.0, NAN, INF], 0.3
                ),
                "announced_at": at(self.choice(["2024-07-01", "2024-07-02"])),
            }
            for action_id in self.sample(range(100), 70)
        ]
