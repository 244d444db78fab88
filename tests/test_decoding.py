"""Property-based tests for the CSV and XLSX cell decoders. Corrupt inputs are synthetic."""

import csv
import io
from contextlib import suppress

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.sources import decoding
from tests.support.builders import make_raw_line, make_workbook, workbook_from_lines

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

cell_text = st.text(
    st.characters(categories=["L", "N", "P", "S", "Zs"], include_characters='\t\r\n",')
)
grids = st.integers(2, 5).flatmap(
    lambda width: st.lists(st.lists(cell_text, min_size=width, max_size=width))
)


def grid_to_rows(grid):
    return [
        (row_no, {index: text for index, text in enumerate(cells) if text})
        for row_no, cells in enumerate(grid, 1)
    ]


@deterministic_settings
@given(grids)
def test_text_round_trips_unchanged(grid):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(grid)

    assert list(decoding.iter_csv_rows(buffer.getvalue().encode())) == grid_to_rows(
        grid
    )
    assert list(decoding.iter_workbook_rows(make_workbook(*grid))) == grid_to_rows(grid)


@deterministic_settings
@given(st.integers() | st.floats(allow_nan=False, allow_infinity=False))
def test_numbers_round_trip_without_scientific_notation(number):
    ((_, cells),) = decoding.iter_workbook_rows(make_workbook([number]))

    assert type(number)(cells[0]) == number and "e" not in cells[0].lower()


@settings(deterministic_settings, max_examples=1_000)
@given(st.data())
def test_corrupt_input_raises_only_decoding_errors(data):
    corrupt_bytes = bytearray(
        workbook_from_lines([make_raw_line(), make_raw_line("2")])
    )
    for _ in range(3):
        corrupt_bytes[data.draw(st.integers(0, len(corrupt_bytes) - 1))] = data.draw(
            st.integers(0, 255)
        )

    for decoder in (decoding.iter_workbook_rows, decoding.iter_csv_rows):
        with suppress(*decoding.DECODING_ERRORS):
            list(decoder(bytes(corrupt_bytes)))
