"""Builders for small player test tables. All names and malformed text are synthetic."""

import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from featurecast import presets

INF, NAN = math.inf, math.nan
JANUARY_2021 = 12 * 2021


def _fields(names, data_type):
    return [(name, data_type) for name in names]


SCHEMAS = {
    "players": pa.schema(
        _fields(["row_id"], pa.int64())
        + _fields(presets.TEXT_COLUMNS, pa.string())
        + _fields(presets.NUMERIC_COLUMNS, pa.float64())
        + _fields(["scout_notes"], pa.string())
    ),
    "player_csv": pa.schema(
        _fields(["file_id", "line_no"], pa.int64())
        + _fields(["line_text"], pa.string())
    ),
    "player_files": pa.schema([("file_id", pa.int64()), ("content", pa.binary())]),
    "player_updates": pa.schema(
        _fields(["update_id"], pa.int64())
        + _fields(presets.PLAYER_COLUMNS, pa.string())
        + _fields(["updated_at", "received_at"], pa.timestamp("us"))
    ),
    "player_snapshots": pa.schema(
        _fields(["snapshot_id"], pa.int64())
        + _fields(["player", "team", "position"], pa.string())
        + _fields(presets.SNAPSHOT_NUMERIC_COLUMNS, pa.float64())
        + _fields(["observed_at", "received_at"], pa.timestamp("us"))
    ),
}

DEFAULT_PLAYER = {
    "player": "/ada-example/1",
    "team": "Example FC",
    "name": "Ada Example",
    "position": "Centre-Forward",
    "height": 180,
    "age": 24,
    "appearance": 20,
    "goals": 10,
    "assists": 5,
    "yellow_cards": 3,
    "second_yellow_cards": 1,
    "red_cards": 1,
    "goals_conceded": 0,
    "clean_sheets": 0,
    "minutes_played": 1800,
    "days_injured": 30,
    "games_injured": 5,
    "award": 2,
    "current_value": 1_000_000,
    "highest_value": 2_000_000,
    "position_encoded": 4,
    "winger": 0,
}
HEADER = ",".join(DEFAULT_PLAYER)
POSITIONS = [
    "Goalkeeper",
    "DEFENDER Left-Back",
    "Winger / Midfield",
    "Second Striker",
    None,
]


def player(row_id, **overrides):
    return {"row_id": row_id, **DEFAULT_PLAYER, **overrides}


def update(update_id, day=1, **overrides):
    timestamp = datetime(2025, 1, 1) + timedelta(days=day - 1)
    string_fields = {name: str(value) for name, value in DEFAULT_PLAYER.items()}
    return {
        "update_id": update_id,
        **string_fields,
        "updated_at": timestamp,
        "received_at": timestamp,
        **overrides,
    }


def make_snapshot(snapshot_id, name, month, value, day=10, **overrides):
    """Build a snapshot row, where ``month`` is the offset from January 2021."""
    timestamp = datetime(2021 + month // 12, month % 12 + 1, day)
    snapshot_fields = {
        "snapshot_id": snapshot_id,
        "player": name,
        "current_value": value,
    }
    return {
        **DEFAULT_PLAYER,
        **snapshot_fields,
        "observed_at": timestamp,
        "received_at": timestamp,
        **overrides,
    }


def line(**overrides):
    return ",".join(str(value) for value in {**DEFAULT_PLAYER, **overrides}.values())


def make_csv_records(file_id, *lines, first_line=1):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=first_line)
    ]


def write_tables(data_dir, **rows_by_table):
    """Write all five tables as Parquet, empty unless rows are given, and return the directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir, name, rows):
    """Append a part file to a table directory, with a later mtime than the existing files."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)
    os.utime(path, (1_700_000_000 + part_index,) * 2)


def histories(n_players, months=24, first_month=0, seed=1, next_value=None):
    """Generate consecutive monthly snapshots for each player.

    If given, ``next_value(value, row, rng)`` computes the following month's value.
    """
    rng = random.Random(seed)
    rows = []
    for player_index in range(n_players):
        value = rng.lognormvariate(13.5, 0.7)
        for month in range(first_month, first_month + months):
            row = make_snapshot(
                len(rows) + 1,
                f"/p/{player_index}",
                month,
                value,
                position=POSITIONS[player_index % len(POSITIONS)],
                age=18 + player_index % 17 + month / 12,
                goals=rng.randint(0, 20),
                appearance=rng.randint(1, 38),
                games_injured=rng.choice([None, *range(12)]),
                yellow_cards=rng.randint(0, 9),
            )
            rows.append(row)
            value = (
                next_value(value, row, rng)
                if next_value
                else value * rng.uniform(0.85, 1.17)
            )
    return rows


def make_edge_case_players():
    ages = [-1, 0, 20, 20.01, 24, 28, 32, 100, 100.5, INF, NAN]
    flags = [1.9, -0.5, -1.5, 2.0**63, -(2.0**63), 1e300, INF, NAN, None]
    notes = [
        'said "no", twice\\',
        "a\r\nb\rc\n",
        " padded\t",
        "",
        "N/A",
        "⚽,\n" * 9000,
        "#1",
    ]
    return [
        player(1),
        player(2),
        player(
            3, player="\u00a0/ada-example/1\t", team=" Other\u3000", current_value=5
        ),
        player(4, **dict.fromkeys(DEFAULT_PLAYER)),
        player(5, player=" ", **dict.fromkeys(presets.NUMERIC_COLUMNS, NAN)),
        player(
            6, player="/p/0", team=None, **dict.fromkeys(presets.NUMERIC_COLUMNS, 0)
        ),
        player(
            7, player="/p/1", team="", **dict.fromkeys(presets.NUMERIC_COLUMNS, INF)
        ),
        player(8, player="/p/2", **dict.fromkeys(presets.NUMERIC_COLUMNS, -1)),
        player(
            9,
            player="/P/2",
            team="NA",
            appearance=3,
            games_injured=-3,
            yellow_cards=NAN,
        ),
        player(
            10,
            player="/p/3",
            current_value=NAN,
            goals=None,
            position="goalkeeper, defender",
        ),
        player(
            11,
            player="/p/3",
            current_value=None,
            goals=NAN,
            position="goalkeeper, defender",
        ),
        *(
            player(
                20 + i, player=f" /p/{4 + i}", age=age, goals=i, current_value=3e5 * i
            )
            for i, age in enumerate(ages)
        ),
        *(
            player(40 + i, player=f"/w/{i}", winger=flag, position=POSITIONS[i % 5])
            for i, flag in enumerate(flags)
        ),
        *(
            player(60 + i, player=f"/n/{i}", scout_notes=text)
            for i, text in enumerate(notes)
        ),
    ]


def make_edge_case_updates():
    raw_numbers = [
        " 12 ",
        "8e5",
        "014.",
        ".5",
        "+1.40E+06",
        "-Infinity",
        "\tINF\n",
        "1e999",
        "-0",
    ]
    raw_numbers += [
        "1,200",
        "12d",
        "1_000",
        "0x1A",
        "NAN",
        " ",
        "-",
        ".",
        "1e",
        "١٢",
        "\u00a012",
    ]
    raw_numbers += ["N/A", " N/A", "", None, "12d", "1,200", "infinit"]
    return [
        update(1, day=9, current_value="7"),
        update(1, day=9, current_value="7"),
        update(3, day=9, current_value="9", team=None),
        update(2, day=9, current_value="8"),
        update(
            4,
            day=2,
            current_value="6",
            received_at=datetime(2025, 3, 31, 23, 59, 59, 999999),
        ),
        update(5, player="NULL"),
        update(6, player="\u2003"),
        update(7, player="/p/0", updated_at=None),
        update(8, player=" NULL", position="nan"),
        update(9, **{**dict.fromkeys(DEFAULT_PLAYER), "player": "/p/1\n"}),
        *(
            update(
                20 + i,
                day=3 + i % 3,
                player=f"/u/{i % 9}",
                goals=text,
                current_value=text,
            )
            for i, text in enumerate(raw_numbers)
        ),
        update(3, day=9, current_value="9", team=None),
    ]


def make_edge_case_snapshots():
    month_end = datetime(2023, 3, 31, 23, 59, 59, 999999)
    late_arrival = datetime(2025, 1, 5)
    rows = [
        row
        for row in histories(14, months=24, first_month=24)
        if row["snapshot_id"] != 12
    ]
    return [
        *rows,
        *rows[30:34],
        *(make_snapshot(500 + m, "/constant/1", m, 250_000) for m in range(16)),
        *(make_snapshot(520 + m, "/gap/1", m, 1000 * m) for m in range(29) if m != 14),
        *(
            make_snapshot(560 + m, " /p/1", m, (-1, 0, 9e5)[m % 3], age=NAN)
            for m in range(17)
        ),
        *(
            make_snapshot(580 + m, "", m, 5e5 + m * m, goals=INF, appearance=0)
            for m in range(15)
        ),
        make_snapshot(600, "/p/0", 35, 777_000, received_at=late_arrival),
        make_snapshot(601, "/p/1", 30, 888_000, received_at=late_arrival),
        make_snapshot(602, "/p/2", 30, 1, day=2, received_at=late_arrival),
        make_snapshot(603, "/p/3", 26, 999_000, observed_at=month_end),
        make_snapshot(
            604, "/p/3", 27, 5, observed_at=month_end + timedelta(microseconds=1)
        ),
        *(
            make_snapshot(610 + i, "/p/4", 30, invalid, day=28)
            for i, invalid in enumerate([None, NAN, INF])
        ),
        make_snapshot(620, None, 3, 100),
        make_snapshot(621, "/undated/1", 3, 100, observed_at=None),
        make_snapshot(
            622, "/p/5", 50, 640_000, **dict.fromkeys(["position", "age", "appearance"])
        ),
    ]


def make_edge_case_csv():
    reversed_cols = list(reversed(DEFAULT_PLAYER))
    incomplete_cols = [name for name in DEFAULT_PLAYER if name not in ("goals", "age")]
    return [
        *make_csv_records(
            1,
            HEADER,
            line(),
            line(),
            "",
            "/short/1,Team",
            line() + ",",
            line(
                team='"Works, ""Reserves"""',
                name='"two\r\nlines"',
                goals='"N/A"',
                age='" 31 "',
            ),
            line(team='"open'),
            line(team='mid"dle'),
            line(team='"closed"x'),
            line(team=' "padded"'),
            line(
                team='""', name='""""', position=" NA ", minutes_played="", goals="1.5m"
            ),
            line(name='"' + 'long "", ' * 9000 + '"', current_value="inf"),
            line(team='"a,b"') + ",extra",
            " ",
            "," * 21,
            *(
                line(player=f"/p/{n}", goals=n, current_value=2e5 * n)
                for n in range(12)
            ),
        ),
        *make_csv_records(
            2,
            "\ufeff"
            + ",".join(
                f'"\u00a0{name.title().replace("_", " ")} "' for name in reversed_cols
            ),
            ",".join(
                str({**DEFAULT_PLAYER, "player": "/p/1 "}[name])
                for name in reversed_cols
            ),
        ),
        *make_csv_records(
            3,
            f"{HEADER},Scout  Notes,a.`b`,Line No,GA P90,,${{env:HOME}}",
            line() + ",x,y,1,2,3,4",
        ),
        *make_csv_records(
            4, ",".join(presets.REQUIRED_COLUMNS), "30,1,2,3,4,5,6,7,8,Winger,9,10,11"
        ),
        *make_csv_records(5, ",".join(incomplete_cols), line(), "", 'bad"quote'),
        *make_csv_records(6, ",".join(incomplete_cols) + ", Team", line()),
        *make_csv_records(7, HEADER.replace("award", '"award'), line()),
        *make_csv_records(8, "", line()),
        *make_csv_records(9, "\ufeff", line()),
        *make_csv_records(10, line(), "", first_line=2),
        *make_csv_records(11, HEADER),
        *make_csv_records(12, "just,this"),
        *make_csv_records(13, line(), HEADER, first_line=0),
    ]


def make_edge_case_tables():
    return {
        "players": make_edge_case_players(),
        "player_updates": make_edge_case_updates(),
        "player_snapshots": make_edge_case_snapshots(),
        "player_csv": make_edge_case_csv(),
    }
