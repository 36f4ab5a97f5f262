"""Small input tables for tests. All values are synthetic, and some are deliberately corrupt."""

import datetime as dt
import random
import shutil
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.session import create_small_df
from shelfcast.sources import tables

MONDAY = dt.date(2020, 1, 6)
HEADER = "id,date,store_nbr,item_nbr,unit_sales,onpromotion"
LONG_SERIES = (2, 11)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> dt.date:
    return MONDAY + dt.timedelta(days=offset)


def timestamp_at(hours: float) -> dt.datetime:
    return dt.datetime(2020, 4, 1) + dt.timedelta(hours=hours)


def make_sales_series(spark, units: list[float | None]):
    """Build a sales DataFrame for one store and item on consecutive days, starting on a Monday."""
    rows = [
        (index, day(index), 1, 1, value, False) for index, value in enumerate(units)
    ]
    return create_small_df(spark, rows, tables.DAILY_SALES.schema)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write the input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in (*tables.RETAIL_TABLES, tables.SALES_FILES, tables.FORECAST_REQUESTS):
        fields = [field.split() for field in table.schema.split(", ")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        rows = rows_by_table.get(table.name, [])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


def copy_with_tables(data_dir: str, folder: Path, **overrides: pa.Table) -> str:
    """Copy a data directory and overwrite the given tables in the copy."""
    shutil.copytree(data_dir, folder)
    for name, table in overrides.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    traffic = [
        (day(offset), store, rng.choice([None, nan, 0.0, 700.0, 1000.0, 1500.0]))
        for offset in range(80)
        for store in (1, 2, 3, 9)
        if rng.random() < 0.9
    ]
    return write_tables(
        folder,
        daily_sales=sales,
        products=[
            (10, "BAKER'S/2GO", 1, 1),
            (11, ' "CAFÉ", té\\ ', 2, 0),
            (12, "", 2, 1),
            (13, None, 3, 0),
            (14, "СОЛЕНЬЯ\nи ещё", 3, 0),
            (99, "NEVER SOLD", 4, 0),
        ],
        stores=[
            (1, "Ébrola", "North", "A", 1),
            (2, " ebrola", "", None, 2),
            (4, "Zeta", None, "b", 2),
        ],
        oil_prices=[
            (
                day(offset),
                rng.choice([None, nan]) if offset % 5 == 2 else 50.0 + offset / 2,
            )
            for offset in range(2, 100)
            if day(offset).weekday() < 5
        ],
        store_traffic=traffic + traffic[::7],
        holiday_events=[
            (day(3), "Holiday", "Local", "Zeta", "Founding", True),
            (day(3), "Work Day", "National", None, None, None),
            (day(9), "holiday", "national ", None, "", False),
            *[(day(20), "Event", "Regional", "North", " ", None)] * 2,
            (day(40), None, None, None, "Two\nlines", False),
            (day(82), "Bridge", "National", None, "Coming up", False),
        ],
        sales_files=_generate_deliveries(sales),
        forecast_requests=_generate_requests(rng),
    )


def _generate_sales(rng: random.Random) -> list[tuple]:
    def sample_units() -> float | None:
        typical_values = [float(rng.randint(0, 60)), round(rng.uniform(0, 90), 3)]
        return rng.choices(
            [*typical_values, None, nan, -3.0, 900.0], [30, 10, 1, 1, 1, 1]
        )[0]

    records = [
        (offset, store, item, sample_units())
        for offset in range(80)
        for store in (1, 2, 3, 4)
        for item in (10, 11, 12, 13, 14, 15)
        if offset not in (30, 31) and rng.random() < 0.9 / (item - 9)
    ]
    records += [(rng.randrange(30), *LONG_SERIES, sample_units()) for _ in range(250)]
    records += [(44, *LONG_SERIES, sample_units()) for _ in range(250)]
    records += [(offset, 1, 16, rng.choice([None, nan])) for offset in range(5)]
    records += [(offset, 3, 17, 0.0) for offset in range(12)] + [(79, 4, 17, 2.5)]
    records.sort(key=lambda record: record[0] + (9 if rng.random() < 0.05 else 0))
    rows = [
        (
            index**4,
            day(offset),
            store,
            item,
            value,
            rng.choice([True, False, False, None]),
        )
        for index, (offset, store, item, value) in enumerate(records)
    ]
    rng.shuffle(rows)
    return rows


def _generate_deliveries(sales: list[tuple]) -> list[tuple]:
    only_row_in_series = next(row for row in sales if row[2:4] == (4, 17))
    row_to_update = sales[0]
    new_lines = [
        "5,2020-03-27,1,10,4,true",
        "6,2020-04-04,7,70,1.250,",
        "6,2020-04-04,7,70,2,",
    ]
    new_sales_csv = "\n".join([HEADER, *new_lines, ""])
    contents = [
        new_sales_csv,
        f"{HEADER}\r\n{only_row_in_series[0]},2020-02-05,4,10,,FALSE\r\n\r\n5,2020-03-27,1,10,-2,True",
        'note,"date",id,store_nbr,item_nbr,unit_sales,onpromotion\n'
        f'"a, ""b""",{row_to_update[1]},"{row_to_update[0]}",{row_to_update[2]},{row_to_update[3]},NaN,""\n'
        '"open,2020-03-27,7,1,10,1,true\nx"y,2020-03-27,7,1,10,1,true\n',
        f"{HEADER}\n7,2020-02-30,1,10,1,true\n7,2020-03-27,1,10\n{HEADER}\n7,2020-03-27,1,10,ten,\n"
        f"{2**63},2020-03-27,1,10,1,\n7,2020-03-27, 1,10,1,\n7,2020-03-27,1,10,1,yes\n",
        "id,date,store_nbr,item_nbr,unit_sales\n8,2020-03-27,1,10,1\n",
        HEADER,
        "",
        None,
        new_sales_csv,
    ]
    arrival_hours = [5, 1, 2, 3, 3, 4, 6, 7, 0]
    return [
        (
            100 + index,
            f"delivery_{index}.csv",
            timestamp_at(arrival_hours[index]),
            content,
        )
        for index, content in enumerate(contents)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def sample_value(typical_value, *edge_cases):
        return typical_value if rng.random() < 0.85 else rng.choice([None, *edge_cases])

    rows = [
        (
            1000 + index,
            timestamp_at(rng.randrange(72)),
            *rng.choice([LONG_SERIES, (rng.randint(1, 5), rng.randint(10, 18))]),
            sample_value(day(rng.randint(80, 120))),
            sample_value(rng.random() < 0.3),
            sample_value(float(rng.randrange(0, 2000, 25)), nan, -1.0),
            sample_value(61.5, nan, -1.0),
            sample_value(rng.randint(0, 1), 2),
            sample_value(0, 1, -1),
            sample_value(1, -1),
            *(sample_value(None, 1, -1) for _ in range(3)),
            sample_value(rng.choice([0.0, 0.5, 10.0, 20.125, 100.0, 300.0]), nan, -5.0),
        )
        for index in range(400)
    ]
    rows += rows[::9] + rows[:1] * 200
    rng.shuffle(rows)
    return rows
