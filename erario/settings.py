"""Report settings: the focus entity, budget functions, years and completeness thresholds."""

from dataclasses import dataclass, field
from typing import Any


def _setting_field(default: Any, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class ReportSettings:
    """Parameters shared by the indicators, the charts and the analyses."""

    min_entities: int = _setting_field(
        25, "a year is complete once this many entities have reported"
    )
    expected_entities: int = _setting_field(
        26, "a year is drawn as full when exactly this many have reported"
    )
    focus: str = _setting_field(
        "Tavoraió", "reports highlight the entities whose name contains this text"
    )
    function_codes: tuple[str, ...] = _setting_field(
        ("10", "12"), "the functions that are followed over time"
    )
    panel_accounts: tuple[str, ...] = _setting_field(
        ("10 - Saúde", "12 - Educação"), "the labels that get a chart panel"
    )
    breakdown_code: str = _setting_field(
        "10", "the function that is broken down into its subfunctions"
    )
    first_year: int = _setting_field(
        2020, "the first year of the comparisons over time"
    )
    last_year: int = _setting_field(2024, "the last year of the comparisons over time")
    chart_year: int = _setting_field(
        2024, "the year of the single-year charts, complete or not"
    )


DEFAULTS = ReportSettings()
