"""Small edge-case tables: nulls, duplicates, ties, extreme values and a hot key with a third of the rows.

All data is synthetic, including the deliberately malformed lines.
"""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
LABELS = ["A"] * 10 + ["B"] * 6 + ["a", " A", "AB", "", "Α", None]
HOT_ITEM = 7
ITEMS = [0, -7, 1, 8192, 7 + 8191, 7 + 2**31 - 1, 2**63 - 1, -(2**63), 2**53 + 1, None]

POINT_LINES = [
    *(
        "",
        " \t",
        "x,y,label",
        "1,2",
        "1,2,3,A",
        "1,2,A,",
        ",2,A",
        "NaN,2,A",
        "1e999,2,B",
        "0x1p3,2,A",
        "1d,2,A",
    ),
    *(
        ".,2,A",
        "1e,2,A",
        "1 1,2,A",
        "−1,2,A",
        "١,2,A",
        " 1,2,A",
        '"1",2,A',
        "9" * 5000 + ",2,A",
    ),
    *(
        "5.,.5,A",
        "+1E0,-2e-1,B",
        " 1 ,\t2\x0b,A\r",
        "1,2,",
        "1,2, A",
        "0.0,1,A",
        "-0.0,1,B",
        "1e-999,1,A",
        "1,2,A ",
    ),
]
ITEM_LINES = [
    *(
        "",
        " ",
        "-",
        "12.0",
        "1e3",
        "0x10",
        "1 2",
        "--1",
        "−5",
        "٥",
        "7L",
        "\x007",
        str(2**63),
        "9" * 5000,
    ),
    *(
        "+7",
        "007",
        "-0",
        "\t7\r",
        "\x0b7\x0c",
        "0" * 5000 + "7",
        str(2**63 - 1),
        str(-(2**63)),
    ),
]

INT = pa.int32()
LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float64())


def write_edge_case_tables(output_dir: Path, sample_dir: Path) -> None:
    """Write each generated table as a directory of three Parquet files.

    The initial centers and hash coefficients are copied from ``sample_dir``.
    """
    rng = random.Random(5)

    def write(name, rows, **types):
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(
                [dict(zip(types, row)) for row in rows[part::3]],
                pa.schema(types.items()),
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def sample_near_centers(center_set, stddev, count):
        center_rows = pq.read_table(sample_dir / "start_centers.parquet").to_pylist()
        centers = sorted(
            row["center"]
            for row in center_rows
            if row["center_set"] == center_set and row["cluster_idx"] < 5
        )
        return [
            [rng.gauss(value, stddev) for value in rng.choice(centers)]
            for _ in range(count)
        ]

    def add_invalid_vectors(vectors):
        valid = vectors[0]
        return vectors + [
            None,
            [],
            valid[1:],
            valid + [0.0],
            *([invalid] + valid[1:] for invalid in (None, NAN, INF, -INF)),
        ]

    def sample_item():
        return sample_skewed(HOT_ITEM, ITEMS * 6 + list(range(100, 220)))

    for name in ("start_centers", "hash_coeffs"):
        shutil.copyfile(sample_dir / f"{name}.parquet", output_dir / f"{name}.parquet")

    locations = sample_near_centers("city", 0.04, 250)
    days = [
        datetime(2031, 3, 9, 2, 30) + timedelta(days=day)
        for day in (0, 1, 6, 7, 20, 40)
    ] + [datetime(2031, 4, 14)]

    def sample_fleet_id(i):
        return maybe_null(sample_skewed(1, [2, 3, -4, 10 + i % 60]))

    pickups = [
        (
            3 * i - 50,
            location,
            rng.choice(LABELS),
            sample_fleet_id(i),
            maybe_null(rng.choice(days)),
            load_no,
        )
        for i, location in enumerate(
            add_invalid_vectors(
                [sample_skewed(locations[0], locations) for _ in range(700)]
            )
        )
        for load_no in [rng.choice([0, 1, 2, 5, 9])]
    ]
    write(
        "geo_points",
        pickups,
        point_id=LONG,
        features=VECTOR,
        grp=TEXT,
        fleet_id=LONG,
        picked_at=TIME,
        load_no=INT,
    )

    features = sample_near_centers("profile", 9, 250)
    profiles = [
        (i, vector, rng.choice(LABELS))
        for i, vector in enumerate(add_invalid_vectors(features + features[:30]))
    ]
    write("profile_points", profiles, profile_id=LONG, features=VECTOR, grp=TEXT)

    vectors = add_invalid_vectors(
        [[rng.gauss(0, 1) for _ in range(64)] for _ in range(80)]
    )
    embeddings = [(-i, vector, maybe_null(i % 10)) for i, vector in enumerate(vectors)]
    write(
        "embeddings",
        embeddings,
        vec_id=LONG,
        embedding=pa.list_(pa.float32()),
        label=INT,
    )

    lines = [("odd.csv", line) for line in POINT_LINES * 2] + [
        ("Broken.csv", "1;2;A"),
        ("", "1,2,B"),
    ]
    lines += [
        ("broken.csv", f"{x!r},{y!r},{rng.choice(LABELS) or ''}") for x, y in locations
    ]
    write(
        "point_lines",
        [(i, *line) for i, line in enumerate(lines)],
        line_id=LONG,
        file_name=TEXT,
        line=TEXT,
    )

    texts = ITEM_LINES * 2 + [str(sample_item()) for _ in range(600)]
    batched_lines = [
        (rng.choice([0, 1, 2, 4, 8, 9, 11, 12]), text) for text in texts
    ] + [(3, "?")]
    rows = [
        (i, batch, days[0] + timedelta(seconds=batch + i % 2), text)
        for i, (batch, text) in enumerate(batched_lines)
    ]
    write("item_lines", rows, line_id=LONG, batch_id=LONG, batch_time=TIME, line=TEXT)

    noon = datetime(2031, 5, 6, 12)
    timestamps = [
        days[0],
        noon,
        noon - timedelta(microseconds=1),
        noon + timedelta(minutes=59),
        noon - timedelta(hours=30),
    ]
    feeds = ["Main", "main ", "", None]
    batch_ids = [-1, 0, 3, 4, 7, 20]
    events = [
        (
            rng.choice(batch_ids),
            sample_skewed("main", feeds),
            sample_item(),
            maybe_null(rng.choice(timestamps)),
        )
        for _ in range(900)
    ]
    events += [(5, "unreadable", None, noon), (20, "late", 555, noon)]
    events += [(i % 8, "flat", 1000 + i, noon) for i in range(30)]
    write(
        "item_events",
        events + events[:20],
        batch_id=LONG,
        feed=TEXT,
        item=LONG,
        sent_at=TIME,
    )

    history = [
        (value, rng.choice([0, 1, 2**40]), maybe_null(rng.choice(timestamps)))
        for value in [HOT_ITEM, *range(180, 260)]
    ]
    write("item_history", history, item=LONG, freq=LONG, last_seen=TIME)

    probes = [
        (i, rng.choice([sample_item(), 10_000 + i]), maybe_null(rng.randrange(-3, 23)))
        for i in range(150)
    ]
    write("item_probes", probes + probes[:10], probe_id=LONG, item=LONG, batch_id=LONG)
