"""Measure definitions and default years for the panel."""

from __future__ import annotations

from dataclasses import dataclass

from panelwright.operators.reshape import wide_column_name


@dataclass(frozen=True)
class Measure:
    """A panel column and its source variable in the observations.

    In wide format, the measure has a `<prefix>_<year>` column for each year in `wide_years`. Count
    measures are truncated to whole numbers in the panel.
    """

    column: str
    variable: str
    is_count: bool = False
    prefix: str = ""
    wide_years: range = range(0)

    @property
    def wide_columns(self) -> dict[int, str]:
        """Mapping from year to wide-format column name."""
        return {
            year: wide_column_name(self.prefix or self.column, year)
            for year in self.wide_years
        }


POPULATION = Measure("population", "Count_Person", True, "pop", range(2010, 2020))
INCOME = Measure("income", "Median_Income_Person", False, "inc", range(2011, 2021))
AGE = Measure("age", "Median_Age_Person", False, "age", range(2010, 2020))
CRIME = Measure(
    "crime", "Count_CriminalActivities_CombinedCrime", True, "crime", range(2008, 2020)
)
MEASURES = (POPULATION, INCOME, AGE, CRIME)
MEASURE_COLUMNS = tuple(measure.column for measure in MEASURES)

PANEL_YEARS = range(2011, 2020)
SNAPSHOT_YEARS = (2011, 2019)
