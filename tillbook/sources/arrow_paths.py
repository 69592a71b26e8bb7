"""Resolve Hadoop paths to Arrow file systems so that tasks can open files directly."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style location that is not percent-encoded."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", location, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
    )


def arrow_reaches(folder_path: str) -> bool:
    """Check whether Arrow can access the folder. Spark supports more file systems and may have other credentials."""
    try:
        filesystem, path = arrow_path(folder_path)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False
