"""Generate random test tables that satisfy only their primary keys. All values are synthetic.

Values are drawn from very small pools so that records collide and requests depend on each other.
The data is skewed: one reservation and one sailor account for about a third of all references.
Many strings are deliberately malformed.
"""

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.support import INPUT_TABLES, Tables, day

MULTIBYTE_CHARS = "\N{SAILBOAT}\N{WATER WAVE}"
COUNTRIES = ["Portugal", "Avalon", "Ødland"]
BOAT_CLASSES = ["Sloop", "Ketch"]
JURISDICTION_IDS = ["J1", "J2", "J3"]
WHITESPACE_PADDING = [
    " ",
    "\t\n",
    "\x1f",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
BAD_DATES = [
    "2024-02-30",
    "2024-6-1",
    "2024",
    "0000-01-01",
    "2024-06-01T00",
    "٢٠٢٤-06-01",
    "x",
]
BAD_NUMBERS = [
    "1e1",
    ".5",
    "5.",
    "1,5",
    "",
    "--1",
    "1000",
    "999.9999995",
    "9" * 45,
    "1\n",
    "NaN",
]
EDGE_LENGTHS = ["0.004", "0.005", "999.995", "-1"]
EDGE_YEARS = ["+01900", "1899", "2147483648", "2020.0"]
POINTS = [
    (Decimal(latitude), Decimal(longitude))
    for latitude, longitude in [
        *[
            ("38.5", "-9.25"),
            ("41", "-8.5"),
            ("0", "0"),
            ("-0.5", "-0.000001"),
            ("12", "100"),
        ],
        *[
            ("10", "179.995"),
            ("10", "-179.996"),
            ("89.999", "0"),
            ("89.999", "180"),
            ("90", "45"),
        ],
        *[("20", "20"), ("20.016", "20"), ("20.032", "20"), ("20.05", "20")],
    ]
]


def generate_messy_tables(seed: int, n_requests: int = 2500) -> Tables:
    return _MessyTableGenerator(seed).tables(n_requests)


class _MessyTableGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.regulars = [f"s{n}@club.example" for n in range(10)] + [
            "S0@club.example",
            "l" * 55,
        ]
        self.guests = [f"g{n}@club.example" for n in range(16)]
        self.boats = [(self.choice(COUNTRIES), f"B{n}") for n in range(12)]
        self.boats += [("Portugal", "twin"), ("Avalon", "twin")]
        self.boats += [("Dryland", "D"), ("Atlantis", "A")]
        self.bookings = [self._booking() for _ in range(40)]

    def tables(self, n_requests: int) -> Tables:
        boat_keys = [*self.boats[1:], ("Avalon", "spare"), ("Avalon", "c" * 18)]
        tables = {
            "countries": self._countries(),
            "boat_classes": self._classes(),
            "jurisdictions": self._jurisdictions(),
            "locations": [self._location(n, *point) for n, point in enumerate(POINTS)],
            "sailors": [
                self._sailor(email) for email in self.regulars + self.guests[:10]
            ],
            "boats": [self._boat(*key) for key in boat_keys],
            "certificates": [self._certificate(n) for n in range(70)],
            "reservations": [
                key | {"responsible": self._odd(self._person(), None)}
                for key in self.bookings[:30]
            ],
            "crew": [self._crew_row() for _ in range(110)],
            "trips": [self._trip(n) for n in range(-20, 160)],
            "form_requests": [self._request(7 * n - 500) for n in range(n_requests)],
            "load_rows": [self._load_row(n) for n in range(600)],
        }
        for table in INPUT_TABLES:
            rows_by_key = {
                tuple(row[name] for name in table.key): row
                for row in tables[table.name]
            }
            rows = list(rows_by_key.values())
            rows += self.choices(rows, k=len(rows) // 5) if table.has_copies else []
            tables[table.name] = self.sample(rows, len(rows))
        return tables

    def _odd(
        self, default: object, *alternatives: object, rate: float = 0.08
    ) -> object:
        return self.choice(alternatives) if self.random() < rate else default

    def _skewed(self, pool: Sequence) -> object:
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def _person(self) -> str:
        return self._odd(self._skewed(self.regulars), *self.guests, rate=0.1)

    def _booking(self) -> dict:
        start = self.randrange(8)
        end = start + self._odd(self.randrange(12), -2, 400, 5000, rate=0.15)
        country, cni = self.choice(self.boats)
        return {
            "start_date": day(start),
            "end_date": day(end),
            "country": country,
            "cni": cni,
        }

    def _list(self, *pool: object) -> list | None:
        return self._odd(self.choices(pool, k=self.randrange(5)), None)

    def _countries(self) -> list[dict]:
        rows = [
            *zip(COUNTRIES, ["PRT", "AVA", "ODL"], ["p.svg", "a.svg", "o.svg"]),
            *[
                ("Dryland", "DRY", "d" * 150),
                ("East", "TWO", "e.svg"),
                ("West", "TWO", "e.svg"),
            ],
            *[("Blank", None, None), ("Void", None, None), ("n" * 71, "LONG", "l.svg")],
        ]
        return [dict(zip(("country_name", "iso_code", "flag"), row)) for row in rows]

    def _classes(self) -> list[dict]:
        max_lengths = {"Sloop": 10, "Ketch": 20, "Raft": 0, "k" * 25: 30, "k" * 51: 30}
        rows = [
            {"class_name": name, "max_length": Decimal(length)}
            for name, length in max_lengths.items()
        ]
        return [*rows, {"class_name": "Unrated"}]

    def _jurisdictions(self) -> list[dict]:
        types = [
            "Territorial Sea",
            "International Waters",
            "international waters",
            None,
            "t" * 31,
        ]
        pairs = [
            (type_name, country)
            for type_name in types
            for country in ("Portugal", None, "Atlantis")
        ]
        return [
            {
                "jurisdiction_code": f"J{n}",
                "jurisdiction_name": self._odd("Sound", None, "w" * 81),
                "jurisdiction_type": type_name,
                "country_name": country,
            }
            for n, (type_name, country) in enumerate(pairs, 1)
        ]

    def _location(self, index: int, latitude: Decimal, longitude: Decimal) -> dict:
        country = self._odd(
            self.choice(COUNTRIES[1:]), None, "Atlantis", "Blank", rate=0.2
        )
        return {
            "latitude": latitude,
            "longitude": longitude,
            "location_name": self._odd(
                self.choice(["Quay", MULTIBYTE_CHARS * 40]), None, "p" * 81, rate=0.2
            ),
            "country_name": "Portugal" if index < 2 else country,
        }

    def _sailor(self, email: str) -> dict:
        surnames = [
            "Santos",
            "dos Santos",
            "santos",
            "Santos ",
            "\N{FULLWIDTH TILDE}",
            MULTIBYTE_CHARS[::-1],
        ]
        edge_case_subtypes = [
            None,
            [],
            ["Junior", "Senior"],
            ["senior"],
            [None],
            [None, "Senior", "Senior"],
        ]
        return {
            "email": email,
            "firstname": self._odd(
                self.choice(["Al", "Éa", "al"]), None, "", "f" * 70, rate=0.2
            ),
            "surname": self._odd(self.choice(surnames), None, "s" * 81),
            "subtypes": self._odd(
                [self._odd("Senior", "Junior", rate=0.3)],
                *edge_case_subtypes,
                rate=0.25,
            ),
        }

    def _boat(self, country: str, cni: str) -> dict:
        return {
            "country": country,
            "cni": cni,
            "boat_name": self._odd(
                self.choice(["Gull", "Gull ", cni]), None, "b" * 31, rate=0.2
            ),
            "boat_class": self._odd(
                self.choice(BOAT_CLASSES), None, "Unrated", "k" * 25, "?", rate=0.2
            ),
            "boat_length": self._odd(
                Decimal(self.choice([8, 10, 15, 20])), None, Decimal(0)
            ),
            "year_of_registr": self._odd(self.choice([1900, 2020]), None, 1899),
            "picture_url": self._odd(None, "u.png", "u" * 301),
        }

    def _certificate(self, certificate_id: int) -> dict:
        issued_at = datetime.combine(
            day(self.randrange(-20, 40)), time(self.choice([0, 23]))
        )
        validity_period = timedelta(
            self.choice([-1, 0, 0, 1, 3, 8, 20]), minutes=self.choice([0, 30])
        )
        valid_for_entries = [
            {
                "country_name": self._odd(name, None, "Atlantis"),
                "max_length": self._odd(max_length, None),
            }
            for name in COUNTRIES
            for max_length in (Decimal(10), Decimal(20))
        ]
        return {
            "certificate_id": certificate_id,
            "sailor": self._odd(self._skewed(self.regulars[:6]), "nobody@club.example"),
            "boat_class": self._odd(self.choice(BOAT_CLASSES), None, "?"),
            "issue_date": issued_at,
            "expiry_date": self._odd(issued_at + validity_period, None),
            "valid_for": self._list(*valid_for_entries, None),
            "valid_in": self._list(*JURISDICTION_IDS, *JURISDICTION_IDS, None, "J0"),
        }

    def _crew_row(self) -> dict:
        is_responsible = self._odd(self.random() < 0.4, None)
        return {
            **self.choice(self.bookings[:34]),
            "sailor": self._person(),
            "is_responsible": is_responsible,
        }

    def _trip(self, trip_id: int) -> dict:
        takeoff = self.randrange(40)
        invalid_points = [(None, None), (POINTS[0][0], None), (Decimal(1), Decimal(1))]
        origin, destination = (
            self._odd(self._skewed(POINTS), *invalid_points) for _ in range(2)
        )
        return {
            "trip_id": trip_id,
            **self._skewed(self.bookings[:20] + self.bookings[28:33]),
            "takeoff": day(takeoff),
            "arrival": self._odd(
                day(takeoff + self.randrange(-1, 4)), None, day(3), day(200)
            ),
            "skipper": self._odd(self._person(), None),
            "insurance": self._odd("policy", None, "i" * 55, "i" * 61),
            **dict(zip(("from_latitude", "from_longitude"), origin)),
            **dict(zip(("to_latitude", "to_longitude"), destination)),
            "crosses": self._list(*JURISDICTION_IDS, *JURISDICTION_IDS, None, "J0"),
        }

    def _typed(self, value: object) -> str | None:
        """Simulate raw user input by occasionally padding, blanking or corrupting the value."""
        padded = (
            f"{self.choice(WHITESPACE_PADDING)}{value}{self.choice(WHITESPACE_PADDING)}"
        )
        invalid_values = [
            None,
            "",
            self.choice(WHITESPACE_PADDING),
            f"\N{ZERO WIDTH SPACE}{value}",
        ]
        return self._odd(
            self._odd(str(value), padded, rate=0.2), *invalid_values, rate=0.02
        )

    def _date(self, value: object) -> str:
        return self._odd(str(value), *BAD_DATES, rate=0.02)

    def _number(self, value: object) -> str:
        high_precision = f"{value:+.6f}4{'9' * 40}"
        valid = self._odd(str(value), high_precision, f"{value:012.7f}")
        return self._odd(valid, *BAD_NUMBERS, rate=0.02)

    def _key(self, *parts: object) -> str:
        text = "||".join(self._odd(str(part), f" {part}\t") for part in parts)
        malformed_keys = [
            f"{text}||",
            text.replace("||", "|", 1),
            text.replace("||", "|||", 1),
            "||",
        ]
        return self._odd(text, *malformed_keys, rate=0.03)

    def _request(self, request_id: int) -> dict:
        page = self.choice(["sailors", "reservations", *["authorised", "trips"] * 2])
        insert_action, delete_action = (
            ("add", "remove") if page == "authorised" else ("create", "delete")
        )
        action = self._odd(
            insert_action,
            delete_action,
            rate=0.25 if page in ("reservations", "trips") else 0.5,
        )
        sample_uniformly = page == "reservations" or self.random() < 0.5
        reservation_key = (
            self.choice(self.bookings) if sample_uniformly else self.bookings[0]
        )
        start, end, country, cni = reservation_key.values()
        start = self._date(start)
        end = self._date(end)
        cni = self._odd(cni, "c" * 18, rate=0.02)
        takeoff = self.randrange(-2, 60)
        origin, destination = (self._odd(self.choice(POINTS), (1, 1)) for _ in range(2))
        fields = {
            "form_action": self._odd(
                action, action.upper(), action.title(), "update", "add", ""
            ),
            "email": self._odd(
                self._skewed(self.guests), *self.regulars, "e" * 101, rate=0.2
            ),
            "firstname": self._odd(f"N{request_id}", MULTIBYTE_CHARS * 30, "f" * 61),
            "surname": self._odd("New", "s" * 61),
            "stype": self._odd(self.choice(["junior", "senior", "SENIOR"]), "captain"),
            **{"start_date": start, "end_date": end, "country": country, "cni": cni},
            "boat_key": self._key(country, cni),
            "rkey": self._key(start, end, country, cni),
            **{role: self._person() for role in ("responsible", "sailor", "skipper")},
            "takeoff": self._date(day(takeoff)),
            "arrival": self._date(day(takeoff + self._odd(self.randrange(5), -1))),
            "insurance": self._odd("policy", MULTIBYTE_CHARS * 25, "i" * 51),
            "from_loc": self._key(*map(self._number, origin)),
            "to_loc": self._key(*map(self._number, destination)),
        }
        return {
            "request_id": request_id,
            # Timestamps span Lisbon's daylight saving time gap.
            "submitted_at": datetime(2026, 3, 29)
            + timedelta(minutes=self.randrange(-90, 240)),
            "page": self._odd(page, page.title(), "home", rate=0.02),
            **{name: self._typed(value) for name, value in fields.items()},
        }

    def _load_row(self, load_id: int) -> dict:
        country = self._odd(self.choice(COUNTRIES), "Atlantis", "n" * 71)
        start, end, boat_country, cni = self.choice(self.bookings).values()
        point = self._odd(self.choice(POINTS), *((n, n) for n in range(30)), rate=0.7)
        fields_by_table = {
            "boats": {
                "country": country,
                "cni": f"B{self.randrange(20)}",
                "boat_name": self._odd("Gull", "", MULTIBYTE_CHARS * 15, "b" * 31),
                "boat_class": self._odd(self.choice(BOAT_CLASSES), "?", "k" * 25),
                "boat_length": self._odd(self._number(10), *EDGE_LENGTHS, rate=0.15),
                "year_of_registr": self._odd("2020", *EDGE_YEARS, rate=0.15),
                "picture_url": self._odd(None, "u.png", "u" * 301),
            },
            "locations": {
                **dict(zip(("latitude", "longitude"), map(self._number, point))),
                "location_name": self._odd(f"Port {load_id}", "p" * 81),
                "country_name": country,
            },
            "crew": {
                **{"start_date": self._date(start), "end_date": self._date(end)},
                **{"boat_country": boat_country, "cni": cni, "sailor": self._person()},
                "is_responsible": self._odd(
                    self.choice(["true", "FALSE"]), "yes", "1", " true"
                ),
            },
        }
        target_table = self.choice(list(fields_by_table))
        pairs = [
            pair
            for pair in fields_by_table[target_table].items()
            if self.random() > 0.03
        ]
        pairs += self._odd([], pairs[:1], [("colour", "red")], [(None, "x")])
        self.shuffle(pairs)
        values = [self._odd(value, None, f"{value} ", rate=0.02) for _, value in pairs]
        return {
            "load_id": load_id,
            "batch_date": day(load_id // 100),
            "target_table": self._odd(target_table, None, "trips", "Boats", rate=0.04),
            "column_names": self._odd([name for name, _ in pairs], None, [], rate=0.03),
            "column_values": self._odd(values, None, [], values[1:], rate=0.03),
        }
