"""Column expressions over file paths: names, recording ids and folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the folder that holds blank (dark) recordings of a session.
BLANK_FOLDER_NAME = "blank"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def recording_id(path) -> Column:
    """File name without its last '.' and extension; case kept."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def folder(path) -> Column:
    """Path up to (not including) the last '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def folder_name(path) -> Column:
    """Name of the folder that directly holds the file."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def is_blank_file(path) -> Column:
    return folder_name(path) == F.lit(BLANK_FOLDER_NAME)


def is_recording_file(path) -> Column:
    """An ND2 recording (extension in any case) that is not a '._' resource copy."""
    name = file_name(path)
    return F.lower(name).endswith(".nd2") & ~name.startswith("._")


def strip_trailing_slash(path) -> Column:
    return F.regexp_replace(_col(path), r"/+$", "")


def strip_space(text) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")
