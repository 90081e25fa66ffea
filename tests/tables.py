"""Input tables for the tests. All log lines and corrupted values in this module are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strayfinder.sources.tables import SCHEMAS, table_path
from tests.comparing import sample_data_dir

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
}
_KEYLESS_TABLES = ("page_views", "stand_faults")
_NON_NULL_COLUMNS = ("line", "time_text", "ip", "code_list", "type_id")


def make_access_line(
    ip: str = "192.0.2.1",
    time: str = "17/Apr/2019:04:11:50 +0000",
    request: str = "GET /a HTTP/1.1",
    status: object = 200,
    size: object = 1024,
    referrer: str = "-",
    agent: str = "demo agent/1.0",
) -> str:
    """Build a web server access log line."""
    return f'{ip} - - [{time}] "{request}" {status} {size} "{referrer}" "{agent}"'


VALID_EDGE_CASE_ACCESS_LINES = [
    make_access_line(ip="-", request="-", status="-", size="-", agent="-"),
    make_access_line(request="", referrer="", agent=""),
    make_access_line(ip='odd"[ip\t', agent="x [en] $1 \\ \u2028 \x85 情報"),
    make_access_line(
        request="GET /?page=?page=12?page=last&page=2 HTTP/1.HTTP/1.11",
        size="9" * 18,
        status="007",
    ),
    make_access_line(request="GET /" + "long/" * 20_000),
    make_access_line(time="16/Apr/2019:19:34:42+0000"),
    make_access_line(time="18/Apr/2019:06:55:14 +1800"),
    make_access_line(time="17/Apr/2019:07:25:15 -0530"),
    make_access_line(time="10/Mar/2019:02:30:00 +0000"),
    make_access_line(time="29/Feb/2020:23:59:59 -0000"),
]

MALFORMED_ACCESS_LINES = [
    "",
    " ",
    make_access_line() + " ",
    make_access_line() + "\u2028",
    make_access_line() * 2,
    make_access_line()[:-1],
    make_access_line(ip=""),
    make_access_line(request='GET /"quoted"'),
    make_access_line(status=20),
    make_access_line(status="٢٠٠"),
    make_access_line(size="9" * 19),
    make_access_line(size="+1"),
    *[
        make_access_line(time=time)
        for time in (
            "",
            "29/Feb/2019:00:00:00 +0000",
            "00/Apr/2019:00:00:00 +0000",
            "17/apr/2019:00:00:00 +0000",
            "17/Apr/2019:24:00:00 +0000",
            "17/Apr/2019:23:59:60 +0000",
            "17/Apr/2019:00:00:00 +1801",
            "17/Apr/2019:00:00:00 +0060",
            "17/Apr/2019:00:00:00  +0000",
            "17/Apr/2019:00:00:00",
        )
    ],
]

EDGE_CASE_VIEW_LINES = [
    "2021-07-05     ",
    '2021-07-05\tnoon\t"web/a\t007\t\t::1',
    "2020-02-29 09:15:00 web/é 999999999999999999 1 192.0.2.1",
]

MALFORMED_VIEW_LINES = [
    "",
    "2021-07-05 09:15:00 web/a 7 12",
    "2021-07-05 09:15:00  web/a 7 12 192.0.2.1",
    "2021-02-29 09:15:00 web/a 7 12 192.0.2.1",
    "2021-7-5 09:15:00 web/a 7 12 192.0.2.1",
    "2021-07-05T 09:15:00 web/a 7 12 192.0.2.1",
    "2021-07-05 09:15:00 web/a -7 12 192.0.2.1",
    "2021-07-05 09:15:00 web/a 7 1000000000000000000 192.0.2.1",
]


def build_arrow_table(table_name: str, rows: Sequence[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema from tuples or dicts. Dicts may omit columns."""
    schema = pa.schema(
        [
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[table_name].split(",")
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, rows_by_table.get(table_name, [])),
            table_path(output_dir, table_name),
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the smallest sample tables, shuffled, with added nulls, NaNs, infinities, duplicates and edge-case lines."""
    rng = random.Random(5)
    tables = {
        table_name: read_rows(sample_data_dir("sf0.001"), table_name)
        for table_name in SCHEMAS
    }
    for table_name, rows in tables.items():
        for row in rows:
            for column in list(row)[table_name not in _KEYLESS_TABLES :]:
                if (
                    column not in _NON_NULL_COLUMNS
                    and table_name != "parcel_codes"
                    and rng.random() < 0.005
                ):
                    is_float = isinstance(row[column], float)
                    row[column] = (
                        rng.choice([None, math.nan, math.inf, -math.inf])
                        if is_float
                        else None
                    )
        if table_name in _KEYLESS_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)

    for table_name, lines in (
        ("access_log", VALID_EDGE_CASE_ACCESS_LINES + MALFORMED_ACCESS_LINES),
        ("page_view_lines", EDGE_CASE_VIEW_LINES + MALFORMED_VIEW_LINES),
    ):
        tables[table_name] += [
            {"line_id": -line_number, "line": line}
            for line_number, line in enumerate(lines * 2, start=1)
        ]
    tables["access_probes"].append(
        {"probe_id": -1, "ip": "-", "time_text": "soon", "request_method": '"GET" /a'}
    )
    tables["stand_days"].append({"row_id": -1})
    tables["grocery_customers"].append(
        {"customer_id": -1, "fresh": -0.0, "milk": -0.0, "grocery": 0.0}
    )
    tables["parcels"].append({"parcelid": -1})
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
