import pytest

from tripmart.months import Month, month_range, months_in_years, parse_year, month_span


def test_month_round_trips_through_string_and_ordinal():
    december = Month.parse("2023-12")
    assert str(december) == "2023-12"
    assert Month.from_ordinal(december.ordinal + 1) == Month(2024, 1)


@pytest.mark.parametrize(
    "text", ["2024-13", "2024-00", "2024-1", "24-01", "2024-01-01", ""]
)
def test_rejects_malformed_month(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        Month.parse(text)


@pytest.mark.parametrize("year", [None, "", "24", "20x4", 2024.5, 12024, "２０２４"])
def test_rejects_missing_or_malformed_year(year):
    with pytest.raises(ValueError, match="four-digit year"):
        parse_year(year)


def test_month_ranges_cross_year_boundaries():
    expected = [Month(2023, 11), Month(2023, 12), Month(2024, 1)]
    assert month_range(Month(2023, 11), Month(2024, 1)) == expected
    assert month_span({Month(2024, 1), Month(2023, 11)}) == expected
    assert month_span([]) == []
    with pytest.raises(ValueError, match="before it starts"):
        month_range(Month(2024, 1), Month(2023, 11))


def test_months_in_years_returns_twelve_months_per_distinct_year():
    assert months_in_years([2024, "2023", 2024]) == month_range(
        Month(2023, 1), Month(2024, 12)
    )
