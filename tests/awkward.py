"""Generator for a test dataset with a high proportion of edge cases.

All data is synthetic, including the malformed tokens and truncated lines.
"""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assentry.schemas import CONSENT_ASKED, CONSENT_GIVEN, PAGEVIEW
from tests.builders import (
    NO_CONSENT_TOKEN,
    CONSENT_TOKEN,
    token,
    write_raw_events,
    make_zip,
)

VALID_HOURS = [
    datetime(2024, 2, 24) + timedelta(days=day, hours=hour)
    for day in (0, 1, 2, 4, 5, 6, 7, 8, 14, 15)
    for hour in (2, 3, 23)
]
INVALID_HOURS = [
    "2024-02-30-10",
    "2024-03-01-24",
    "2024-03-01-5",
    "007",
    "a b%41:c+{d}*",
    "",
]
# Seconds from the start of the arrival hour, at the session, hour and clock skew boundaries.
OFFSETS = [0, 0, 1, 899, 900, 1799, 1800, 1801, 3599, 3600, 3601, -1, -1800]
LARGE_OFFSETS = [86400, 86401, -86400, -86401, -90000, 10**8, -(18 * 10**8)]
INVALID_TIMESTAMPS = [
    "",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00Z",
    "1709287200000",
    "2024-03-01 24:00:00",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-3-1 10:00:00",
]
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
DOMAINS = [
    "a.example",
    "A.example",
    "b.example",
    "c.example ",
    "",
    "ｚ.example",
    "\U0001d41a.x",
]
EDGE_CASE_TYPES = [
    "PageView",
    " consent.given ",
    "pageview\t",
    "consent.asKed",
    "heartbeat",
    "",
]
EDGE_CASE_TOKENS = [
    None,
    "",
    "undefined",
    "{}",
    "null",
    CONSENT_TOKEN[:-1],
    f"[{CONSENT_TOKEN}]",
    json.dumps(CONSENT_TOKEN),
    json.dumps({"purposes": json.dumps({"enabled": ["p1"]})}),
    '{"purposes":{"enabled":"[1]","disabled":["p1"]},"vendors":{"enabled":["v1","v2"]}}',
    '{"purposes":{"enabled":[null],"disabled":[null]},"vendors":{"enabled":{"v1":true}}}',
    '{"purposes":{"enabled":[1,2,2],"disabled":["1"]},"vendors":{"enabled":[7,"v1",null]}}',
    '{"Purposes":{"enabled":["p1"]},"vendors":[1]}',
    ' {"purposes": {"enabled": ["donn\\u00e9es", "", "p 1"]}, "vendors": {"enabled": [""]}}',
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "{}",
    "504",
    "null",
    '"text"',
    "[]",
    '[{"id":"in-array"},{"id":"too"}]',
    '{"id":"cut","user":{"id":"u"',
    '{"id":"bad-inside","user":{"id":tru},"type":"pageview"}',
    '{"ID":"upper","datetime":"x","type":true,"domain":5,"user":"text","datehour":"own"}',
    '{"id":{"a": [1, 2]},"datetime":"","type":"pageview","domain":"d","user":{}}',
    '{"id":"7","user.id":"top","user":{"id":"inner","x":null},"":"{}","n":"5","f":-1.5}',
    '{"id":"8","datetime":"","type":"t","domain":"d","user":[{"id":"u"}],"_corrupt_record":"x"}',
]


def write_edge_case_dataset(output_dir: Path, events: int = 2500, seed: int = 1) -> str:
    """Write all six tables, based on roughly ``events`` events, and return the directory."""
    generator = _DatasetGenerator(seed)
    raw_events = generator.deliveries(events) + (generator.bursts() if events else [])
    reloads = [
        {**row, "load_no": load_no}
        for load_no in (1, 2, 3)
        for row in generator.redeliver(raw_events)
    ]
    reloads += [{**row, "load_no": 4, "domain": None} for row in raw_events[:1]]
    late_events = [
        {**row, "batch_no": batch_no}
        for batch_no in (1, 3)
        for row in generator.redeliver(raw_events)
    ]
    write_raw_events(output_dir / "raw_events.parquet", raw_events)
    write_raw_events(output_dir / "hour_reloads.parquet", reloads, "load_no")
    write_raw_events(output_dir / "late_events.parquet", late_events, "batch_no")

    files = generator.files(events // 5)
    line_rows = [
        (path, line_no, line)
        for path in files
        for line_no, line in enumerate(files[path], 1)
    ]
    _write(
        output_dir / "event_lines.parquet",
        line_rows,
        path="string",
        line_no="int64",
        line="string",
    )
    valid_zips = [make_zip({path: "\n".join(lines)}) for path, lines in files.items()]
    archives = [
        (f"{i}.zip", content) for i, content in enumerate(valid_zips + valid_zips[:1])
    ]
    archives += [("cut-off.zip", content[:-30]) for content in valid_zips[:1]]
    _write(
        output_dir / "event_archives.parquet",
        archives,
        archive_name="string",
        content="binary",
    )
    user_ids = ["hot", "hot", None, "", "U1", " u2", "unknown", "u3"][:events]
    request_times = [
        VALID_HOURS[20],
        VALID_HOURS[9] + timedelta(seconds=0.5),
        *VALID_HOURS[:5],
        None,
    ]
    requests = list(zip(range(len(user_ids)), user_ids, request_times))
    column_types = {
        "request_id": "int64",
        "user_id": "string",
        "requested_at": "timestamp[us]",
    }
    _write(output_dir / "erasure_requests.parquet", requests, **column_types)
    return str(output_dir)


def _write(file: Path, rows: list[tuple], /, **column_types: str) -> None:
    records = [dict(zip(column_types, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(list(column_types.items()))), file
    )


class _DatasetGenerator(random.Random):
    def rarely(self, default, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def token(self) -> str | None:
        def sample_ids(prefix: str, count: int) -> list[str]:
            return [
                f"{prefix}{i}" for i in range(count) if self.random() < 1 / (i + 1.5)
            ]

        valid_token = token(
            sample_ids("p", 5),
            sample_ids("v", 90),
            sample_ids("p", 2)[1:],
            sample_ids("v", 3)[1:],
        )
        return self.rarely(
            self.rarely(valid_token, [NO_CONSENT_TOKEN], 0.3), EDGE_CASE_TOKENS, 0.2
        )

    def event(self) -> dict:
        hour = self.choice(VALID_HOURS)
        offset = self.rarely(
            self.rarely(self.randrange(3600), OFFSETS, 0.7), LARGE_OFFSETS
        )
        visitor = int(self.paretovariate(0.4))
        user_id = self.rarely(self.rarely(f"u{visitor}", ["hot"], 0.35), [None, ""])
        domain = self.rarely(f"small{visitor % 9 + self.randrange(2)}", DOMAINS, 0.3)
        row = {
            "id": self.rarely(
                f"{self.getrandbits(14):04x}", ["", "undefined", "0"], 0.05
            ),
            "datetime": self.rarely(
                str(hour + timedelta(seconds=offset)), INVALID_TIMESTAMPS
            ),
            "type": self.rarely(
                self.choice([PAGEVIEW, PAGEVIEW, CONSENT_ASKED, CONSENT_GIVEN]),
                EDGE_CASE_TYPES,
            ),
            "domain": self.rarely(domain, DOMAINS[:1], 0.4),
            "user": {
                "id": user_id,
                "country": self.choice(["FR", "FR", "de", "", None]),
                "token": self.token(),
            },
        }
        if self.random() < 0.08:
            row[self.choice(list(row))] = None
        return {
            **row,
            "datehour": self.rarely(f"{hour:%Y-%m-%d-%H}", INVALID_HOURS, 0.06),
        }

    def copy(self, row: dict) -> dict:
        column = self.choice([*row, "user"])
        return {**row, column: self.event()[column], "id": row["id"]}

    def deliveries(self, count: int) -> list[dict]:
        rows = [self.event() for _ in range(count)]
        rows += [self.copy(self.choice(rows)) for _ in range(count // 3)]
        rows += [
            {**row, "user": {**row["user"], "token": self.token()}}
            for row in self.sample(rows, count // 10)
            if row["user"]
        ]
        self.shuffle(rows)
        return rows

    def bursts(self) -> list[dict]:
        """Generate bursts for a stuck clock and for users at and just below the bot threshold."""
        burst_specs = [
            ("stuck", CONSENT_GIVEN, 60),
            ("stuck", CONSENT_ASKED, 20),
            ("stuck", PAGEVIEW, 15),
        ]
        burst_specs += [
            ("fast", PAGEVIEW, 20),
            ("brisk", PAGEVIEW, 19),
            (None, PAGEVIEW, 150),
        ]
        return [
            {
                "id": f"{i % 3}-{user_id}-{event_type}-{i}",
                "datetime": "2024-03-10 02:30:00",
                "type": event_type,
                "domain": self.choice(DOMAINS[:2]),
                "user": {"id": user_id, "country": "FR", "token": self.token()},
                "datehour": "2024-03-10-02",
            }
            for user_id, event_type, count in burst_specs
            for i in range(count)
        ]

    def redeliver(self, raw_events: list[dict]) -> list[dict]:
        hours = {
            row["datehour"]
            for row in self.sample(raw_events[:8], min(len(raw_events), 3))
        }
        hours.add(self.choice(INVALID_HOURS))
        rows = [
            row
            for row in raw_events
            if row["datehour"] in hours and self.random() < 0.8
        ]
        mutated_rows = [
            {**self.copy(row), "datehour": row["datehour"]} for row in rows + rows[::4]
        ]
        return mutated_rows + [{**row, "datehour": "2024-04-01-00"} for row in rows[:5]]

    def files(self, count: int) -> dict[str, list[str]]:
        file_names = [
            "a.json",
            "b.json",
            "a b+%20.json",
            "_c.json",
            "d.json.tmp",
            "deeper=1/e.json",
        ]
        directories = [
            "datehour=2024-03-01-10",
            "datehour=007",
            "datehour=a b%41:c+",
            "other",
            ".",
        ]
        files = defaultdict(list)
        for row in self.deliveries(count):
            del row["datehour"]
            if row["user"] and row["user"]["token"] == NO_CONSENT_TOKEN:
                row["user"] = {**row["user"], "token": json.loads(CONSENT_TOKEN)}
            line = self.rarely(
                json.dumps(row, ensure_ascii=self.random() < 0.5), EDGE_CASE_LINES, 0.25
            )
            files[f"{self.choice(directories)}/{self.choice(file_names)}"].append(line)
        if count:
            files["datehour=only-blank/a.json"] = [""]
            files["datehour=only-skipped/a.txt"] = ["{}"]
            files["top.json"] = files["nested/datehour=007/a.json"] = ["{}"]
        return files
