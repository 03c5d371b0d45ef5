import pytest

from tests.builders import raw_table
from tests.compare import assert_same_rows


@pytest.fixture
def gives(spark):
    """Return a helper that runs a report on raw events and checks its rows, optionally on selected columns."""

    def assert_report_rows(
        report, events: list[dict], expected: list[tuple], columns: str = "*"
    ) -> None:
        assert_same_rows(
            report(raw_table(spark, events)).select(*columns.split()), expected
        )

    return assert_report_rows
