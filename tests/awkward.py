"""Generate a small test dataset dominated by edge cases.

All data is synthetic, including the malformed feed text. Timestamps fall on a five-minute grid with
small offsets, so they land on and around every boundary. They cluster around midnight, the staleness
cutoff and the daylight saving time gap. One hot segment accounts for a third of the readings.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from roadflow.sources.dataset import TABLE_SCHEMAS
from tests.rows import HEADER, arrow, make_line, make_segment

NAN, INFINITY = float("nan"), float("inf")

_SESSION_STARTS = [
    datetime(2024, 3, 7, 23, 0),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 7, 10),
    datetime(2024, 3, 10, 23, 0),
    datetime(2024, 3, 14, 23, 0),
    datetime(2024, 3, 15, 16, 50),
]
_SEGMENT_IDS = [7, 7, 7, 7, 7, 0, -4, 1, 2, 3, 4, 5, 6, 8, 99]
_SPEEDS = [-3, -2, -1, -1, 0, 0, 4, 9, 9, 10, 12, 13, 20, 21, 25, 26, 40, 40, 120]
_STREET_NAMES = [
    "Main",
    "Main",
    "Main",
    "Main",
    "main",
    "Main ",
    "",
    "Łąka",
    "😀",
    "\uffff",
    None,
]
_NOTICES = ["", "", "", None, " Works ", "works", "FÊTE", "\tworks", "  "]
_EDGE_CASE_FIELDS = {
    "speed": [
        "+7",
        " 7",
        "7.0",
        "",
        "007",
        "2147483647",
        "2147483648",
        "٧",
        "7\u2028",
        '1"2',
    ],
    "segment_id": ["-2147483648", "4294967297", "-0", "S-1"],
    "segment_length": ["", "1.", ".5", ".", "4e-1", "4e", " 0.5\t", "-Infinity", "1 2"],
    "start_latitude": ["NaN", "nan", "inf", "+Infinity", "4.2E1", "-0.0", "1_0"],
    "last_update": [
        "2024-02-30 10:00:00.0",
        "2024-02-29 23:59:59.9",
        "2024-03-08 24:00:00.0",
        "2024-03-08 10:00:60.0",
        "2024-03-08 10:00:00",
        "2024-03-08T10:00:00.0",
        "2024-03-08 10:00:00.12",
        '2024-03"-08 10:00:00.0',
    ],
    "comments": ["a, b", 'say ""hi"", twice', "_comments", " padded ", "\u0085"],
    "to_street": ["Elm, N", ",,"],
    "street": ["55th, W", "", "😀", "\uffff"],
}


class _EdgeCaseGenerator(random.Random):
    def publish_time(self) -> datetime:
        grid_time = self.choice(_SESSION_STARTS) + timedelta(
            minutes=5 * self.randrange(22)
        )
        jitter = timedelta(
            milliseconds=self.choice([0, 0, 0, 0, 1, -1, 59_999, 60_000])
        )
        return (grid_time + jitter).replace(tzinfo=UTC)

    def measurement(self, published_at: datetime) -> dict:
        grid_time = published_at.replace(
            tzinfo=None, minute=published_at.minute // 5 * 5, second=0
        )
        age = timedelta(
            minutes=self.choice([0, 0, 0, 0, 5, 5, 60, 65, -60, 7 * 24 * 60])
        )
        jitter = timedelta(milliseconds=self.choice([0, 0, 0, 0, 100, -100]))
        segment_id = self.choice(_SEGMENT_IDS)
        is_stuck = segment_id == 7 and grid_time.day % 2 == 0 and self.random() < 0.9
        return {
            "segment_id": segment_id,
            "last_update": grid_time.replace(microsecond=0) - age + jitter,
            "speed": 9 if is_stuck else self.choice(_SPEEDS),
        }

    def feed_line(self, published_at: datetime) -> str:
        fields = self.measurement(published_at)
        fields["last_update"] = f"{fields['last_update']:%Y-%m-%d %H:%M:%S.%f}"[:-5]
        if self.random() < 0.3:
            name = self.choice(list(_EDGE_CASE_FIELDS))
            fields[name] = self.choice(_EDGE_CASE_FIELDS[name])
        text = make_line(**fields)
        malformed_lines = [
            *("", "   ", ",,,", HEADER, HEADER.replace('"', ""), f"\ufeff{text}"),
            *(f"{text},,", f'{text},"spare"', f" {text}\t", text.replace(",", " ,\t")),
            *(
                text.replace('"', ""),
                text.rpartition(",")[0] + ",",
                text.rpartition(",")[0] + ", ",
            ),
        ]
        return self.choice(malformed_lines) if self.random() < 0.2 else text

    def feed_text(self, published_at: datetime) -> str:
        header = self.choice(
            [HEADER] * 5 + [f"\ufeff{HEADER}", HEADER.upper(), f"\n\r\n{HEADER}", ""]
        )
        lines = [
            header,
            *(self.feed_line(published_at) for _ in range(self.randrange(12))),
        ]
        if self.random() < 0.25:
            column_indices = self.sample(range(14), 14) + self.choice([[], [], [10]])
            column_indices = [
                i for i in column_indices if i != self.choice([0, 0, 0, 20, 20, 4])
            ]
            rows = (text.split(",") for text in lines)
            lines = [
                ",".join(row[i] for i in column_indices if i < len(row)) for row in rows
            ]
        line_ending = self.choice(["\n", "\n", "\r\n", "\r"])
        text = line_ending.join(lines) + line_ending
        return self.choice(
            [text] * 8 + [text[:-9], text.rstrip(), "", "\n\n", "<html>\n"]
        )

    def description(self) -> dict:
        return {
            "street": self.choice(_STREET_NAMES),
            "direction": self.choice(["NB", "NB", "NB", "SB", "EB", "WB", "nb", None]),
            "segment_length": self.choice(
                [0.7] * 12 + [0.25, 2.5, 0.0, -1.0, NAN, INFINITY, None]
            ),
        }

    def point(self) -> tuple:
        grid_point = (
            self.choice([0.0, -0.0, 0.01, -0.01]),
            self.choice([0.0, 0.01, -0.01]),
        )
        edge_case_points = [
            (None, 0.0),
            (NAN, NAN),
            (0.0, NAN),
            (91.0, 0.0),
            (INFINITY, 0.0),
            (90.0, 180.0),
        ]
        return self.choice(edge_case_points) if self.random() < 0.15 else grid_point

    def readings(self) -> list[dict]:
        rows = []
        for message_id in range(260):
            published_at = self.publish_time()
            for line_no in range(self.randrange(1, 12)):
                row = make_segment(0, self.point(), self.point()) | self.measurement(
                    published_at
                )
                if self.random() < 0.15:
                    row |= self.description() | {
                        "from_street": self.choice(_STREET_NAMES)
                    }
                metadata = {
                    "message_id": str(message_id),
                    "publish_time": published_at,
                    "line_no": line_no,
                }
                rows.append(row | metadata | {"comments": self.choice(_NOTICES)})
        return rows

    def register(self) -> list[dict]:
        rows = []
        for segment_id in [*range(40), -4]:
            start, end = self.point(), self.point()
            if segment_id % 2 and self.random() < 0.7:
                prev_segment = rows[-1]
                start = (prev_segment["end_latitude"], prev_segment["end_longitude"])
                end = (prev_segment["start_latitude"], prev_segment["start_longitude"])
            updated_at = self.choice(
                [None, datetime(2024, 1, 1), datetime(2025, 1, 1), _SESSION_STARTS[-1]]
            )
            speed = self.choice([None, 30, 30, 40, 50, 60, *_SPEEDS])
            rows.append(
                make_segment(
                    segment_id,
                    start,
                    end,
                    speed,
                    last_update=updated_at,
                    **self.description(),
                )
            )
        return rows

    def deliveries(self, messages: list[dict]) -> list[dict]:
        rows = []
        for message in [
            *messages[5:],
            *messages[-30:],
            messages[0] | {"message_id": "unknown"},
        ]:
            delay = timedelta(
                minutes=self.choice([1, 1, 1, 2, 5, 6, 7, 11, 16, 61, 1440])
            )
            arrival_time = (
                message["publish_time"].replace(second=0, microsecond=0) + delay
            )
            rows.append(
                {"message_id": message["message_id"], "arrival_time": arrival_time}
            )
        return rows

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    publish_times = [generator.publish_time() for _ in range(220)]
    messages = [
        {
            "message_id": str(n),
            "publish_time": ts,
            "payload": generator.feed_text(ts) if n % 15 else None,
        }
        for n, ts in enumerate(publish_times)
    ]
    edge_case_names = [
        "_hidden.csv",
        ".dot",
        "a b+c%20.csv",
        "10:00.csv",
        "[x]*.csv",
        "straße.gz",
    ]
    file_names = edge_case_names + [f"area{n}.csv" for n in range(70)]
    tables = {
        "feed_messages": generator.with_copies(messages),
        "message_deliveries": generator.with_copies(generator.deliveries(messages)),
        "snapshot_files": [
            {
                "file_name": name,
                "modified_time": ts,
                "file_text": generator.feed_text(ts),
            }
            for name, ts in zip(file_names, publish_times)
        ],
        "archive_lines": generator.with_copies(
            [
                {"file_name": f"{ts:%d}.txt", "line_text": generator.feed_line(ts)}
                for ts in publish_times * 4
            ]
            + [
                {"file_name": "joined.txt", "line_text": generator.feed_text(ts)}
                for ts in publish_times[:5]
            ]
        ),
        "segment_readings": generator.with_copies(generator.readings()),
        "road_segments": generator.register(),
    }
    for name, rows in tables.items():
        pq.write_table(arrow(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(arrow([], schema), folder / f"{name}.parquet")
    return str(folder)
