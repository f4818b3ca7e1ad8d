"""Study parameters: locations, events and year ranges.

Plans use these values as defaults; the underlying operators do not depend on them.
"""

from datetime import date
from typing import NamedTuple

PREFECTURE = "大阪府"
CITY = "大阪市"
HOST_WARD = "此花区"
CONTROL_WARD = "鶴見区"
VENUE_STATION = "夢洲"

# The two major events (a World Expo and an integrated resort) and their phases.
EVENTS = ("expo", "ir")
PHASES = (
    "announcement",
    "development_start",
    "development_completion",
    "implementation",
)

# Expo milestones: candidate site announcement, host selection, groundbreaking and opening.
MILESTONES = (
    (date(2015, 7, 28), "候補地発表"),
    (date(2018, 11, 24), "開催決定"),
    (date(2023, 4, 13), "起工式"),
    (date(2025, 4, 13), "万博開催"),
)

# Trend growth is measured from the groundbreaking quarter to each quarter in which the Expo was open.
GROUNDBREAKING_QUARTER = date(2023, 4, 1)
EVENT_QUARTERS = {
    "q2": date(2025, 4, 1),
    "q3": date(2025, 7, 1),
    "q4": date(2025, 10, 1),
}


class Years(NamedTuple):
    """An inclusive range of years."""

    first: int
    last: int

    def each(self) -> range:
        return range(self.first, self.last + 1)


class Fold(NamedTuple):
    """A backtest fold: the training years and the subsequent test years."""

    train: Years
    test: Years


BASE_YEAR = 2025
TRAINING_YEARS = Years(2014, BASE_YEAR)
FORECAST_YEARS = Years(BASE_YEAR, 2030)
SCENARIO_YEARS = Years(BASE_YEAR + 1, 2030)
RUN_UP_YEARS = Years(2023, BASE_YEAR)

FOLDS = (
    Fold(train=Years(2014, 2016), test=Years(2017, 2019)),
    Fold(train=Years(2014, 2019), test=Years(2020, 2022)),
    Fold(train=Years(2014, 2022), test=Years(2023, 2025)),
)
