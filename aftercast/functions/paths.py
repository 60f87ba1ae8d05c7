"""Parse landing file paths: the folder, the processing state, and the location and capture time in the file name."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from aftercast.functions.columns import alias_columns
from aftercast.functions.times import KST, UTC, parse_local_time

MINUTE_TIMESTAMP_FORMAT = "yyyy-MM-dd_HH-mm"

_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d_\d\d-\d\d)"
_GRID_CELL_PATTERN = r"(\d+_\d+)"
_COORDINATES_PATTERN = r"(-?\d+(?:\.\d+)?_-?\d+(?:\.\d+)?)"


class FileNameLayout(NamedTuple):
    """A capture job's file naming convention: a regex for the file stem, and how to parse its groups."""

    label: str
    stem: str
    place_group: int | None = 1
    time_group: int = 2
    time_format: str = MINUTE_TIMESTAMP_FORMAT
    offset: str = UTC

    def place(self, path: Column) -> Column:
        """Extract the raw location from the file name; null if the name does not match this layout."""
        return (
            self._group(path, self.place_group)
            if self.place_group
            else lit(None).cast("string")
        )

    def captured_at(self, path: Column) -> Column:
        """Parse the timestamp in the file name; null if it is invalid or the name does not match this layout."""
        return parse_local_time(
            self._group(path, self.time_group), self.time_format, self.offset
        )

    def _group(self, path: Column, group_index: int) -> Column:
        pattern = rf"^{self.stem}\.json\z"
        name = file_name(path)
        return when(name.rlike(pattern), regexp_extract(name, pattern, group_index))


# File name layouts of the five capture jobs.
KMA_OBSERVATION_LAYOUT = FileNameLayout(
    "kma_obs", f"kma_obs_{_TIMESTAMP_PATTERN}_KST", None, 1, offset=KST
)
KMA_FORECAST_LAYOUT = FileNameLayout(
    "kma_usfc", f"kma_usfc_{_GRID_CELL_PATTERN}_{_TIMESTAMP_PATTERN}_KST", offset=KST
)
NWS_LAYOUT = FileNameLayout(
    "nws", f"nws_hr_fc_{_GRID_CELL_PATTERN}_{_TIMESTAMP_PATTERN}"
)
METNO_LAYOUT = FileNameLayout(
    "metno", f"metno_hr_fc_{_COORDINATES_PATTERN}_{_TIMESTAMP_PATTERN}"
)
OWM_LAYOUT = FileNameLayout(
    "owm",
    rf"(\d\d-\d\d-\d{{4}}_\d\d-\d\d-\d\d)_{_COORDINATES_PATTERN}",
    2,
    1,
    "MM-dd-yyyy_HH-mm-ss",
)
FILE_NAME_LAYOUTS = (
    KMA_OBSERVATION_LAYOUT,
    KMA_FORECAST_LAYOUT,
    NWS_LAYOUT,
    METNO_LAYOUT,
    OWM_LAYOUT,
)


def file_name(path: Column) -> Column:
    """Return the last component of the path."""
    return substring_index(path, "/", -1)


def is_in_folder(path: Column, folder: str) -> Column:
    """Check whether a file is directly inside ``folder``; "" is the root and ``*`` matches one folder name."""
    prefix = f"{folder}/" if folder else ""
    literal_parts = prefix.split("*")
    pattern = "[^/]+".join(map(re.escape, literal_parts))
    # The regex makes the prefix check redundant, but only the prefix check can be pushed down to the file scan.
    return path.startswith(literal_parts[0]) & path.rlike(rf"^{pattern}[^/]*\z")


def path_in_subfolder(path: Column, subfolder: Column) -> Column:
    """Return the path with ``subfolder`` inserted before the file name."""
    name = file_name(path)
    return concat(left(path, length(path) - length(name)), subfolder, lit("/"), name)


def file_state(path: Column) -> Column:
    """Return "done" or "invalid" if that is the name of the file's parent folder, otherwise "pending"."""
    state = regexp_extract(path, r"(?:^|/)(done|invalid)/[^/]*\z", 1)
    return when(state == "", "pending").otherwise(state)


def parse_file_name(path: Column) -> Column:
    """Parse a file name into a (layout, place, captured_at) struct; null if no layout yields a valid timestamp."""
    candidates = []
    for layout in FILE_NAME_LAYOUTS:
        captured_at = layout.captured_at(path)
        fields = alias_columns(
            layout=lit(layout.label), place=layout.place(path), captured_at=captured_at
        )
        candidates.append(when(captured_at.isNotNull(), struct(*fields)))
    return coalesce(*candidates)
