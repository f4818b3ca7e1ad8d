"""Layouts of the source files supplied by the data providers."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class CsvLayout:
    """The encoding of a CSV source and the mapping from its expected header fields to column names.

    ``aliases`` maps alternative header names to the same columns. A ``fixed`` layout requires an exact match with
    the expected header.
    """

    encoding: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    fixed: bool = True

    @property
    def header(self) -> list[str]:
        return list(self.columns)

    @property
    def names(self) -> list[str]:
        return list(self.columns.values())


# Use code page 932: plain Shift-JIS lacks ①, 髙 and ㎡ and decodes the tilde to a different character.
SALE_FILES = CsvLayout(
    encoding="cp932",
    columns={
        "種類": "property_type",
        "価格情報区分": "price_info_class",
        "市区町村コード": "municipality_code",
        "都道府県名": "prefecture",
        "市区町村名": "municipality",
        "地区名": "district",
        "最寄駅：名称": "nearest_station",
        "最寄駅：距離（分）": "time_to_station",
        "取引価格（総額）": "transaction_price",
        "間取り": "layout",
        "面積（㎡）": "area_sqm",
        "建築年": "building_year",
        "建物の構造": "structure",
        "用途": "current_use",
        "今後の利用目的": "future_use",
        "都市計画": "city_planning",
        "建ぺい率（％）": "coverage_ratio",
        "容積率（％）": "floor_area_ratio",
        "取引時期": "transaction_period",
        "改装": "renovation",
        "取引の事情等": "transaction_notes",
    },
)

RESIDENT_FILES = CsvLayout(
    encoding="utf-8",
    columns={
        "区名": "municipality",
        "外国人男": "foreign_male_counts",
        "外国人女": "foreign_female_counts",
        "計": "total_counts",
        "外国人を含む世帯数": "include_foreign_household_counts",
    },
    aliases={
        "男": "foreign_male_counts",
        "女": "foreign_female_counts",
        "世帯数": "include_foreign_household_counts",
    },
    fixed=False,
)

LODGING_FILES = CsvLayout(
    encoding="utf-8",
    columns={
        "業種": "industry",
        "施設名称": "facility_name",
        "施設所在地": "facility_location",
        "緯度": "latitude",
        "経度": "longitude",
    },
)

# The annual sheet of a lodging statistics workbook: regions in column A, foreign guest counts in column N.
GUEST_SHEET = "第3表(年計)"
GUEST_REGION_COLUMN = 1
GUEST_COUNT_COLUMN = 14
