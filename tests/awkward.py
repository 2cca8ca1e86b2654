"""Small edge-case input tables with many ties, nulls, boundary timestamps and malformed text.

All numbers and malformed lines are synthetic test data.
"""

from datetime import datetime, timedelta
from random import Random

from ringrank.sources.schemas import CALL_COLUMNS

SKEWED_CLIENT_ID = 7

_EDGE_CASE_PHONES = (
    *(
        None,
        "",
        "  ",
        "abc",
        "ABC",
        "0000000000",
        "99999999999",
        "118765432",
        "011987654321",
    ),
    *("1187654321 ", " 1187654321", "1187654321\t", "1187654321\n", "1187654321\xa0"),
    *("(11) 8765-4321", "１" * 10, "\U0001f4de", "x" * 300),
)
_VALID_PHONES = tuple(f"11876543{suffix:02d}" for suffix in range(10, 70))

# Scope, window and snapshot boundaries, plus the hours skipped and repeated by DST transitions.
_BOUNDARY_TIMESTAMPS = tuple(
    datetime.fromisoformat(timestamp)
    for timestamp in (
        *(
            "2026-01-01",
            "2026-01-31 12:00",
            "2026-02-01",
            "2026-03-08 02:30",
            "2026-06-01",
        ),
        *("2026-07-01", "2026-07-01 12:00", "2026-07-17", "2026-07-24", "2026-07-31"),
        *("2026-07-31 12:00", "2026-08-01", "2026-07-16", "2026-11-01 01:30"),
    )
)
_TIME_OFFSETS = (
    *(
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(minutes=30),
        timedelta(hours=24),
    ),
    *(timedelta(minutes=30, microseconds=1), timedelta(days=30), timedelta(seconds=30)),
)

_MALFORMED_FIELDS = {
    "call_id": (
        "",
        "NULL",
        "+1",
        " 1",
        "1.0",
        "9223372036854775808",
        "0" * 30 + "7",
        "١",
    ),
    "client_id": ("-", "-5", "1e3", "null", "12\n", "-9223372036854775808"),
    "phone": ("NULL", " NULL", "a;b", '"11"'),
    "call_ts": (
        *(
            "2026-02-30 10:00:00",
            "2024-02-29 23:59:59.999",
            "0000-01-01 00:00:00",
            "2026-07-01",
        ),
        *(
            "0001-01-01 00:00:00",
            "1582-10-10 00:00:00",
            "2026-07-01 24:00:00",
            "01/07/2026 10:00",
        ),
        *("2026-07-01 10:00:60", "2026-07-01T10:00:00", "2026-07-01 10:00:00.1"),
        *("2026-03-08 02:30:00", "2026-07-01 10:00:00Z", "2026-7-1 10:00:00"),
    ),
    "connected": ("2", "-0", "01", "true", ""),
    "connected_secs": ("2147483647", "2147483648", "-2147483648"),
    "mailing_id": ("5\r", "5\r\r", "5 "),
}


def generate_edge_case_tables(
    seed: int, num_calls: int = 1200
) -> dict[str, list[dict]]:
    """Generate all input tables by sampling from values chosen to cause collisions."""
    generator = _RandomRowGenerator(seed)
    call_log = [
        generator.call(call_id)
        for call_id in generator.sample(range(1, 3 * num_calls), num_calls)
    ]
    return {
        "call_log": call_log,
        "aux_config": [
            {"record_id": record_id, "field_id": field_id}
            for record_id, field_id in (
                *[
                    (101, 2126),
                    (102, 2126),
                    (102, 2126),
                    (103, 2126),
                    (103, 2126),
                    (103, 2126),
                ],
                *[(101, 7), (104, 7), (None, 2126), (105, None)],
            )
        ],
        "client_register": [
            {
                "client_id": client_id,
                "client_code": generator.pick(None, "", " c ", f"C{client_id}", "same"),
            }
            for client_id in range(-1, 70)
            if client_id % 9
        ],
        "call_feed": generator.repeated(
            [
                generator.change(change_id, call_log)
                for change_id in range(num_calls // 5)
            ]
        ),
        "call_extract": [
            {
                "line_id": line_id,
                "file_name": f"site{line_id % 3}.txt",
                "raw_line": line,
            }
            for line_id, line in enumerate(generator.lines())
        ],
        "aux_config_history": [generator.edit(edit_id) for edit_id in range(80)],
        "campaigns": [
            {
                "campaign_id": n,
                "campaign_name": generator.pick(None, "Ação"),
                "capacity_level": level,
            }
            for n, level in enumerate(["low", "medium", "high", "mass", "LOW", None], 1)
        ],
        "mailing_entries": generator.repeated(
            [generator.entry() for _ in range(num_calls // 3)]
        ),
        "product_propensity": generator.repeated(
            [generator.propensity() for _ in range(num_calls // 2)]
        ),
        "message_log": generator.repeated(
            [generator.message(message_id) for message_id in range(num_calls // 2)]
        ),
        "trial_arms": [generator.enrollment() for _ in range(70)],
    }


class _RandomRowGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def client(self) -> int | None:
        typical_id = self.randrange(-1, 50)
        boundary_id = self.pick(2**63 - 1, -(2**63))
        return self.choices(
            [SKEWED_CLIENT_ID, None, boundary_id, typical_id, typical_id % 6],
            [30, 3, 1, 45, 21],
        )[0]

    def pair(self) -> dict:
        client_id = self.client()
        if client_id == SKEWED_CLIENT_ID:
            phone = self.pick(
                _VALID_PHONES[0], self.choice(_VALID_PHONES[:12] + _EDGE_CASE_PHONES)
            )
        elif self.random() < 0.1:
            phone = self.choice(_EDGE_CASE_PHONES)
        else:
            phone = _VALID_PHONES[
                ((client_id or 0) + self.randrange(1 + (client_id or 0) % 3)) % 60
            ]
        return {"client_id": client_id, "phone": phone}

    def time(self) -> datetime | None:
        boundary_ts = self.choice(_BOUNDARY_TIMESTAMPS) + self.pick(
            -1, 1
        ) * self.choice(_TIME_OFFSETS)
        uniform_ts = datetime(2025, 12, 20) + timedelta(
            minutes=30 * self.randrange(48 * 230)
        )
        july_ts = datetime(2026, 7, 1) + timedelta(hours=3 * self.randrange(8 * 12))
        outlier_ts = self.pick(
            None, None, datetime.min, datetime(1582, 10, 10), datetime.max
        )
        return self.choices(
            [boundary_ts, uniform_ts, july_ts, outlier_ts], [40, 39, 18, 3]
        )[0]

    def long_talk(self) -> int:
        return 2**31 - 1 if self.random() < 0.03 else 200_000

    def call(self, call_id: int) -> dict:
        pair = self.pair()
        connect_rate = (0.03, 0.3, 0.6, 0.95)[(pair["client_id"] or 0) % 4]
        return {
            "call_id": call_id,
            **pair,
            "call_ts": self.time(),
            "connected": (
                1 if self.random() < connect_rate else self.pick(0, 0, 0, 0, None, 2)
            ),
            "connected_secs": self.pick(
                None, 0, -7, -100, 9, 30, 61, 1800, 3600, self.long_talk()
            ),
            "process_type_id": self.pick(
                None, 101, 102, 103, 104, 105, 140, 140, 140, 140
            ),
            "campaign_id": self.pick(None, 1, 2, 3, 4, 5, 6, 9),
            "mailing_id": self.pick(None, 1, 2, 3),
        }

    def change(self, change_id: int, call_log: list[dict]) -> dict:
        call_id = self.pick(self.choice(call_log[:60])["call_id"], -self.randrange(40))
        return {
            "change_id": change_id,
            "change_kind": self.pick(
                "insert", "update", "update", "delete", "DELETE", "merge"
            ),
            "changed_ts": datetime(2026, 8, self.randrange(1, 15)),
            **self.call(call_id),
        }

    def lines(self) -> list[str | None]:
        def make_line(**overrides: str) -> str:
            row = self.call(self.randrange(40)) | {
                "call_ts": "2026-07-05 10:00:00",
                "connected": 1,
            }
            fields = {
                name: "" if value is None else str(value) for name, value in row.items()
            }
            return ";".join({**fields, **overrides}.values())

        header = ";".join(CALL_COLUMNS)
        bom = "\N{BYTE ORDER MARK}"
        lines = [
            None,
            "",
            "\r",
            bom,
            f"{bom}\r",
            header,
            f"{bom}{header}\r",
            "call_id",
            ";" * 8,
        ]
        lines += [
            f"{bom}{make_line()}\r",
            f"{bom * 2}{make_line()}",
            f"{make_line()};",
            make_line()[:9],
            "x" * 9999,
        ]
        lines += [
            make_line(**{name: text})
            for name, texts in _MALFORMED_FIELDS.items()
            for text in texts
        ]
        return self.repeated(lines + [make_line() for _ in range(50)])

    def edit(self, edit_id: int) -> dict:
        return {
            "edit_id": edit_id,
            "record_id": self.pick(None, 101, 102, 104, 140),
            "field_id": self.pick(2126, 2126, 2126, 7, None),
            "changed_ts": self.pick(self.time(), self.choice(_BOUNDARY_TIMESTAMPS[:6])),
            "is_active": self.pick(0, 1, 1, 2, None),
        }

    def entry(self) -> dict:
        random_pair = {
            "client_id": self.randrange(45, 60),
            "phone": self.choice(_VALID_PHONES),
        }
        return {
            "mailing_id": self.randrange(3),
            "campaign_id": self.pick(None, 1, 2, 3, 4, 5, 6, 9),
            **self.pick(self.pair(), self.pair(), random_pair),
            "loaded_ts": self.time(),
        }

    def propensity(self) -> dict:
        return {
            "client_id": self.client(),
            "product": self.pick(
                "life", "life", "Life", "", None, "a/b=c%", "long" * 100
            ),
            "propensity": self.pick(
                0.0, 0.5, 1.0, self.random(), -1.0, 45.0, float("nan"), None
            ),
            "scored_ts": self.pick(self.time(), _BOUNDARY_TIMESTAMPS[10]),
        }

    def message(self, message_id: int) -> dict:
        return {
            "message_id": message_id,
            **self.pair(),
            "sent_ts": self.time(),
            "channel": self.pick("hsm", "sms", " Hsm ", "SMS", "sms\t", "voice", None),
            "delivery_status": self.pick(
                "read", " REPLIED ", "sent", "failed", "read\t", None
            ),
            "campaign_id": self.pick(None, 1),
        }

    def enrollment(self) -> dict:
        return {
            "client_id": self.pick(None, *range(60)),
            "arm": self.pick(
                "control", "control", "treatment", "treatment", "Control", None
            ),
            "assigned_ts": self.time(),
        }
