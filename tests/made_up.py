"""Test data builders. All sales, counts, addresses and geocode responses are synthetic, including malformed ones."""

import csv
import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.dataset import SCHEMAS
from wardlens.sources.layouts import GUEST_SHEET, SALE_FILES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(table_name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[ddl])
        for name, ddl in map(str.split, SCHEMAS[table_name].split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows).to_pylist(), SCHEMAS[table_name]
    )


def make_files_df(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    return table(spark, "transaction_files", list(contents.items()))


def folder(path: Path, contents: dict[str, bytes]) -> str:
    path.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (path / name).write_bytes(content)
    return str(path)


def make_sale(
    ward="北区", year=2020, quarter=1, price=30_000_000, area=60, **raw
) -> dict:
    """Build a raw Osaka City sale record. Use ``raw`` to set or override any column."""
    return {
        "municipality": f"大阪市{ward}",
        "transaction_period": None if year is None else f"{year}年第{quarter}四半期",
        "transaction_price": None if price is None else str(price),
        "area_sqm": None if area is None else str(area),
        "received_at": datetime(2026, 1, 1),
        **raw,
    }


def assign_sale_ids(sales: list[dict]) -> list[dict]:
    return [{"id": f"s{index:05d}", **sale} for index, sale in enumerate(sales)]


def make_raw_sales_df(spark: SparkSession, sales: list[dict]) -> DataFrame:
    return table(spark, "raw_transactions", assign_sale_ids(sales))


def make_sales_csv(sales: list[dict]) -> bytes:
    buffer = io.StringIO()
    records = ([sale.get(name) or "" for name in SALE_FILES.names] for sale in sales)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows([SALE_FILES.header, *records])
    return buffer.getvalue().encode("cp932")


def make_utf8_file(*lines: str, ending: str = "\n") -> bytes:
    return "".join(line + ending for line in lines).encode("utf-8-sig")


def make_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from each sheet's row XML. Worksheet parts are numbered in reverse order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        entries, relationships = "", ""
        for index, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - index}.xml"
            entries += (
                f'<sheet name="{name}" sheetId="{index + 1}" r:id="link{index}"/>'
            )
            relationships += f'<Relationship Id="link{index}" Target="{"/xl/" if index % 2 else ""}{part}"/>'
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
        namespaces = f'xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {namespaces}><sheets>{entries}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
            )
    return buffer.getvalue()


def make_sheet_row(row_number: int, **cells: str | float) -> str:
    """Build the XML for a worksheet row from cell values keyed by column letter."""
    xml = (
        (
            f'<c r="{letter}{row_number}" t="inlineStr"><is><t>{value}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{letter}{row_number}"><v>{value}</v></c>'
        )
        for letter, value in cells.items()
    )
    return f'<row r="{row_number}">{"".join(xml)}</row>'


def make_geocode_response(
    station: str, *coordinates: tuple[object, object], status: str = "OK"
) -> tuple[str, str]:
    results = [
        {"geometry": {"location": {"lat": lat, "lng": lng}}} for lat, lng in coordinates
    ]
    return f"{station}駅, 大阪府", json.dumps({"results": results, "status": status})


def make_model_cells(*cells: tuple) -> list[dict]:
    """Build model table rows, each from a score and up to two conditions.

    A condition is (feature, low, high) for a range, (feature, category) for equality or (feature,) for null.
    """
    rows = []
    for cell_id, (score, *conditions) in enumerate(cells, start=1):
        row = {
            "cell_id": cell_id,
            "term": " & ".join(condition[0] for condition in conditions) or "intercept",
            "score": float(score),
        }
        for suffix, (feature, *operands) in zip("ab", conditions):
            row |= {
                f"feature_{suffix}": feature,
                f"test_{suffix}": ["missing", "equal", "range"][len(operands)],
            }
            if len(operands) == 1:
                row[f"category_{suffix}"] = operands[0]
            elif operands:
                row[f"low_{suffix}"], row[f"high_{suffix}"] = (
                    None if bound is None else float(bound) for bound in operands
                )
        rows.append(row)
    return rows


def make_edge_case_sales() -> list[dict]:
    """Generate sales with skewed ward and station keys, missing periods, nulls and unparseable values."""
    rng = random.Random(7)
    years = [year for year in range(2014, 2026) if year != 2018]
    stations = ["甲"] * 6 + [
        "乙",
        "乙 ",
        "丙",
        "丁",
        "戊",
        "己",
        "庚",
        "",
        'a,"b"\r\nc',
        None,
    ]

    def make_random_sale(
        ward: str, year: int | None, quarter: int | None = None
    ) -> dict:
        area = rng.randrange(20, 100, 5)
        year_built = rng.randrange(1970, 2020)
        price = (
            int(
                area
                * (200 + 6 * (year_built - 1970) + 15 * ((year or 2020) - 2014))
                * rng.uniform(0.8, 1.2)
            )
            * 1000
        )
        quarter = quarter or rng.randint(1, 4)
        return make_sale(
            ward,
            year,
            quarter,
            price=rng.choice(
                [price] * 20
                + [f" {price} ", None, "1,200", f"{price}\n", "9" * 19, "-5"]
            ),
            area=rng.choice([area] * 40 + [0, None, "2,000㎡以上", "47.5", "６０", ""]),
            building_year=rng.choice(
                [f"{year_built}年"] * 12 + ["戦前", "昭和50年", None]
            ),
            time_to_station=rng.choice(
                [
                    "3",
                    "10",
                    "11",
                    " 7",
                    "30分～60分",
                    "1H〜1H30",
                    "2H～",
                    "2H〜",
                    "10～20",
                    None,
                ]
            ),
            nearest_station=rng.choice(stations),
            layout=rng.choice(["１Ｋ", "２ＬＤＫ", "３ＬＤＫ", "3LDK", "", None]),
            structure=rng.choice(["ＲＣ", "ＳＲＣ", None]),
            renovation=rng.choice(["改装済み", "改装済み ", "未改装", None]),
            transaction_notes=rng.choice(
                [None] * 5 + [f"note {rng.random()}", "長" * 4100]
            ),
            coverage_ratio=rng.choice(["60", "80", "80%"]),
            received_at=datetime(year or 2020, 3 * quarter - 2, 1)
            + timedelta(hours=rng.randrange(24 * 400)),
        )

    sales = [
        make_random_sale(ward, rng.choice(years))
        for ward in ["中央区"] * 900 + ["此花区"] * 500 + ["鶴見区"] * 60
    ]
    sales += [
        make_random_sale("欠区", rng.choice([2015, 2016, 2021, 2024]))
        for _ in range(80)
    ]
    sales += [make_random_sale("", rng.choice(years)) for _ in range(30)]
    sales += [
        make_random_sale("新区", 2025),
        make_random_sale("此花区 ", 2024, 2),
        make_random_sale("無期区", None),
        make_random_sale("中央区", None),
    ]
    sales += [
        make_sale("平区", year, quarter, nearest_station="平")
        for year in years
        for quarter in (1, 2, 3, 4)
    ]
    sales += [make_sale("無価区", year, price=None) for year in (2023, 2024, 2025)] + [
        make_sale("欠区", 2022, price=None)
    ]
    sales += [
        make_sale("零区", 2023, price=0),
        make_sale("零区", 2025, area=0),
        make_sale(transaction_period="令和3年第2四半期"),
    ]
    sales += [make_sale("中央区", 2026, nearest_station=None)]
    sales += [
        make_sale(municipality=municipality)
        for municipality in ("堺市北区", " 大阪市北区", "南大阪市", None)
    ]
    return assign_sale_ids(sales + sales[:40])


def make_edge_case_tables() -> dict[str, list]:
    lag_column = "median_price_1year_ago"
    residents = [
        (
            f"大阪府大阪市{ward}" if year == 2025 else ward,
            year,
            None if year == 2021 else 7,
            year + len(ward),
            5,
            year,
        )
        for ward in ("中央区", "此花区", "欠区")
        for year in range(2016, 2026)
    ]
    addresses = ["大阪府大阪市中央区1"] * 3 + [
        "大阪府大阪市此花区西区",
        "大阪府堺市北区",
        "大阪府堺市区",
        "北区",
        "番地",
        None,
    ]
    return {
        "raw_transactions": make_edge_case_sales(),
        "raw_residents": [
            *residents,
            ("大阪府大阪市鶴見区", 1, 2, 3, 4, 2019),
            ("短", 1, 2, 3, 4, 2025),
        ],
        "raw_guests": [
            (year, "大阪府", None if year == 2020 else year * 10)
            for year in (2025, 2013, 2020, 2016, 2024)
        ],
        "raw_lodgings": [{"facility_location": address} for address in addresses],
        "geocode_replies": [
            make_geocode_response("夢洲", (34.65, 135.38)),
            make_geocode_response("甲", (34.7, 135.5), (0, 0)),
            make_geocode_response("乙", (35, 136)),
            make_geocode_response("平", (34.65, 135.38)),
            make_geocode_response("", (-34.6, -44.6)),
            make_geocode_response("丙", ("34.7", 135.5), (34.7, 135.5)),
            make_geocode_response("丁", (34.7, 135.5), status="OVER_QUERY_LIMIT"),
            ("戊駅, 大阪府", make_geocode_response("戊", (34.7, 135.5))[1][:-1]),
            ("己駅, 大阪府", None),
        ],
        "event_calendar": [
            ("expo", "此花区", "announcement", 2016),
            ("expo", "此花区", "announcement", 2016),
            ("expo", "此花区", "development_start", 2023),
            ("expo", "此花区", "development_start", 2019),
            ("expo", "此花区", "implementation", 2027),
            ("expo", "鶴見区", "Implementation", 2020),
            ("expo", None, "announcement", 2014),
            ("expo", "欠区", "announcement", None),
            ("ir", "此花区", "implementation", 2029),
            ("ir", "遠市", "announcement", 2020),
            ("fair", "中央区", "announcement", 2015),
        ],
        "price_model_terms": make_model_cells(
            (20e6,),
            (-20e6, ("municipality", "零区")),
            (3e6, ("municipality", "中央区")),
            (0, ("structure", "ＲＣ")),
            (-9e6, ("area_sqm", 1, 40)),
            (8e6, ("area_sqm", 70, None)),
            (1e6, ("area_sqm",)),
            (
                2e6,
                ("ir_implementation_flag", 1, None),
                ("distance_to_yumeshima_km", None, 20),
            ),
            (5e5, ("transaction_year", 2026, 2028), ("layout", "１Ｋ")),
            (7e5, ("transaction_year", 2027, None), ("total_counts", 0, None)),
            (-4e5, ("median_price_3year_ago", 1, 450_000)),
            *(
                (step * 2e5, (lag_column, step * 20_000, (step + 1) * 20_000))
                for step in range(1, 40)
            ),
            (-30e6, ("building_before_war_flag", 1, None)),
        ),
        "transaction_files": [
            (
                "2020_a.csv",
                make_sales_csv(
                    [make_sale(), make_sale(), make_sale(municipality="堺市")]
                ),
            )
        ],
        "resident_files": [
            ("2020.csv", make_utf8_file("区名,男,女,計,世帯数", "北区,1,2,3,4"))
        ],
        "guest_workbooks": [
            (
                "2020.xlsx",
                make_workbook({GUEST_SHEET: make_sheet_row(4, A="大阪府", N=9)}),
            )
        ],
        "lodging_files": [
            (
                "a.csv",
                make_utf8_file(
                    "業種,施設名称,施設所在地,緯度,経度",
                    "民泊,宿,大阪府大阪市北区1,34.7,135.5",
                ),
            )
        ],
    }


def write_dataset(path: Path, tables: dict[str, list]) -> str:
    path.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), path / f"{table_name}.parquet"
        )
    return str(path)


def write_edge_case_dataset(path: Path, **overrides: list) -> str:
    return write_dataset(path, make_edge_case_tables() | overrides)
